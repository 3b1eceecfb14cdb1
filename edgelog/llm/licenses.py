"""Licence scanning with ordered signature rules, using only Spark SQL expressions.

Each text is split into words and intersected with the rule keywords, which rules out most texts.
At each keyword occurrence, only that keyword's rules are matched against the surrounding words.
Detections contained in a higher-ranked one are then suppressed. Everything runs in the scan stage,
without a shuffle.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    from_json,
    lit,
    lower,
    replace,
    split,
)

from edgelog.functions.steps import with_derived_columns

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of words in a signature before and after its keyword.
LEAD_WORDS = 16
TRAIL_WORDS = 32
_KEYWORD_MARKUP = re.compile(r"([^<>]*)<([a-z0-9|]+)>([^<>]*)")
_RULES_BY_KEYWORD_SCHEMA = """map<string, array<struct<
    label: string, priority: int, rank: int, base: boolean, lead: string, trail: string>>>"""


@dataclass(frozen=True)
class Rule:
    """A regular expression over space-joined words, one of which is marked as its ``<keyword>``.

    ``priority`` ranges from 0 to 100. Detections of a ``base`` rule are counted individually and
    keep their label even when a higher-ranked detection contains them.
    """

    label: str
    pattern: str
    priority: int
    base: bool = False


BASE_RULES = (
    Rule("mit", "under the <mit> license", 70, base=True),
    Rule("apache-2", "<apache> license version 2", 80, base=True),
    Rule("cc-by-nc", "<cc> by nc", 60, base=True),
)


def load_bundled_rules() -> list[Rule]:
    """Return the base rules followed by those in ``license_rules.txt``, in file order."""
    text = resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    return [*BASE_RULES, *parse_rules(text)]


def parse_rules(text: str) -> Iterator[Rule]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    priority, macros = 0, {}
    for line in map(str.strip, text.splitlines()):
        if section := re.fullmatch(r"\[(\d+)\]", line):
            priority = int(section[1])
        elif macro := re.fullmatch(r"([A-Z]+) = (.+)", line):
            macros[macro[1]] = macro[2]
        elif line and not line.startswith("#"):
            label, pattern = line.split(None, 1)
            for name, expansion in macros.items():
                pattern = pattern.replace(name, expansion)
            yield Rule(label, pattern, priority)


def scan_licenses(
    docs_df: DataFrame,
    rules: Sequence[Rule] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and licence ``detections`` ordered by keyword position.

    A detection has a ``label``, zero-based word offsets ``start`` and ``end`` (exclusive), its
    rule's ``priority`` and ``base`` flag, and a ``suppressed`` flag. It is suppressed if contained
    in a higher-priority detection, a longer one of the same priority, or one of the same span and
    priority from an earlier rule.

    Words are runs of ASCII letters and digits and any non-ASCII characters, with A-Z lower-cased.
    Null text is treated as empty. Each input row produces one output row, even if its id is null
    or duplicated. Other columns are ignored.
    """
    rules_by_keyword = _index_rules_by_keyword(
        load_bundled_rules() if rules is None else rules
    )
    # These are the only two non-ASCII letters that lower-case to ASCII. Once they are replaced,
    # F.lower gives the same words as lower-casing A-Z, and rules also match accented capitals.
    text = coalesce(text_column, lit(""))
    for letter in "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}":
        text = replace(text, lit(letter), lit("\N{REPLACEMENT CHARACTER}"))
    tokenized_df = docs_df.select(
        col(id_column).alias("id"),
        array_remove(split(lower(text), SEPARATORS), "").alias("words"),
        from_json(lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA).alias(
            "rules"
        ),
    )
    max_distance = LEAD_WORDS + TRAIL_WORDS
    scanned_df = with_derived_columns(
        tokenized_df,
        _keywords="array_intersect(words, map_keys(rules))",
        _places="""IF(size(_keywords) = 0, array(), filter(
            sequence(0, size(words) - 1), at -> array_contains(_keywords, words[at])))""",
        _contexts=f"""transform(_places, at -> struct(
            at AS at,
            array_join(slice(words, greatest(at - {LEAD_WORDS}, 0) + 1,
                             least(at, {LEAD_WORDS}) + 1), ' ') AS before,
            array_join(slice(words, at + 1, {TRAIL_WORDS + 1}), ' ') AS after))""",
        _matches="""transform(_contexts, place -> transform(rules[words[place.at]], rule -> struct(
            place.at AS at, rule AS rule,
            regexp_substr(place.before, rule.lead) AS lead,
            regexp_substr(place.after, rule.trail) AS trail)))""",
        _found="""transform(_matches, tried -> transform(
            filter(tried, m -> m.lead IS NOT NULL AND m.trail IS NOT NULL),
            m -> struct(m.rule.label AS label,
                        m.at + 1 - size(split(m.lead, ' ')) AS start,
                        m.at + size(split(m.trail, ' ')) AS `end`,
                        m.rule.priority AS priority, m.rule.base AS base, m.rule.rank AS rank)))""",
        # The keywords of overlapping detections are at most ``max_distance`` words apart, so only
        # that many keyword occurrences need to be checked on each side.
        detections=f"""flatten(transform(_found, (here, place) -> transform(here, d -> struct(
            d.label AS label, d.start AS start, d.`end` AS `end`,
            d.priority AS priority, d.base AS base,
            exists(slice(_found, greatest(place - {max_distance}, 0) + 1, {2 * max_distance + 1}),
                   near -> exists(near, other -> other.start <= d.start AND other.`end` >= d.`end`
                       AND array(other.priority, other.`end` - other.start, -other.rank)
                         > array(d.priority, d.`end` - d.start, -d.rank))) AS suppressed))))""",
        n_words="bigint(size(words))",
    )
    return scanned_df.select(col("id").alias(id_column), "n_words", "detections")


def _index_rules_by_keyword(rules: Sequence[Rule]) -> dict[str, list[dict]]:
    """Index rules by keyword, splitting each into patterns that end and start at the keyword."""
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(rules):
        match = _KEYWORD_MARKUP.fullmatch(rule.pattern)
        if not match:
            raise ValueError(f"a rule must mark exactly one <keyword>: {rule.pattern}")
        lead, keywords, trail = match.groups()
        metadata = {
            "label": rule.label,
            "priority": rule.priority,
            "rank": rank,
            "base": rule.base,
        }
        for keyword in keywords.split("|"):
            patterns = {
                "lead": f"(?<![^ ]){lead}{keyword}$",
                "trail": f"^{keyword}{trail}(?![^ ])",
            }
            rules_by_keyword[keyword].append(metadata | patterns)
    return rules_by_keyword
