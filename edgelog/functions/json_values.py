"""Strict JSON parsing and typed field extraction.

Spark's JSON readers accept single quotes, trailing text and mismatched types, all of which must
cause a log entry to be rejected. ``with_json`` parses a column strictly, and the field helpers
return SQL expressions that read one key from its result.

Spark's parser rejects numbers of more than 1,000 digits and nesting of about 1,000 levels. Input
beyond those limits is treated as invalid JSON, even if the offending key would have been ignored.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from edgelog.functions.steps import with_derived_columns

MAX_BIGINT = 2**63 - 1

# Inside valid JSON, a closing brace outside a string is followed by a comma or another closing
# bracket. Any other closing brace ends a top-level object, regardless of its nesting depth.
_TOP_LEVEL_FRAGMENT = (
    r"(?=[^ \t\r\n])"
    r'(?:"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"?|[^"}]++|\}(?=[ \t\r\n]*+[,}\]]))*+'
    r"\}?"
)

# Matches text with no unpaired surrogate escapes, which Spark would decode as "?".
_NO_LONE_SURROGATES = r"(?is)\A(?:[^\\]++|\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]).)*+\z"

# Maps each key of the parsed object to the JSON type name of its value.
TYPES_BY_KEY = """
    transform_values(
        variant_get(json, '$[0]', 'map<string, variant>'),
        (key, value) -> coalesce(
            try_element_at(
                map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
                    'ARRAY', 'array', 'OBJECT', 'object'),
                substring_index(schema_of_variant(value), '<', 1)),
            'number'))"""


def split_objects(text_col: str) -> str:
    """Split concatenated JSON objects, which may share or span lines, into an array of strings.

    Only whitespace between fragments is dropped, so the input is valid if and only if every
    fragment is valid.
    """
    return f"regexp_extract_all({text_col}, r'{_TOP_LEVEL_FRAGMENT}', 0)"


def with_json(df: DataFrame, text_col: str, keys: Iterable[str] = ()) -> DataFrame:
    """Add a ``json`` column, null unless ``text_col`` is a single JSON object with unique keys.

    The variant parser is strict and preserves types, but ignores anything after the first value.
    To detect trailing text, the input is wrapped in an array with its own hash, which must parse
    as the second element. The string values of ``keys`` are stored in ``fields`` using a second,
    lenient parse, which is faster than extracting them from the variant.
    """
    exprs = {
        "_hash": f"xxhash64({text_col})",
        "_parsed": f"try_parse_json(concat('[', {text_col}, ',', _hash, ']'))",
        "json": rf"""
            CASE WHEN {text_col} RLIKE r'\A\s*\{{'
                      AND try_variant_get(_parsed, '$[1]', 'bigint') = _hash
                      AND (NOT contains({text_col}, r'\u') OR {text_col} RLIKE r'{_NO_LONE_SURROGATES}')
                 THEN _parsed END""",
    }
    if schema := ", ".join(f"{key} string" for key in keys):
        exprs["fields"] = (
            f"CASE WHEN json IS NOT NULL THEN from_json({text_col}, '{schema}') END"
        )
    return with_derived_columns(df, **exprs)


def _get_variant(key: str) -> str:
    return f"variant_get(json, '$[0].{key}')"


def _has_type(key: str, type_name: str) -> str:
    return f"schema_of_variant({_get_variant(key)}) = '{type_name}'"


def is_present(key: str) -> str:
    """Check whether the object contains a key, even if its value is null."""
    return f"({_get_variant(key)} IS NOT NULL)"


def is_missing(key: str) -> str:
    """Check whether a key is absent or its value is null."""
    return f"(fields.{key} IS NULL)"


def as_text(key: str) -> str:
    """Extract a string value, or any other value serialized as JSON. Null if missing."""
    return f"fields.{key}"


def as_string(key: str) -> str:
    """Extract a JSON string, or null. The first character usually suffices as a type check."""
    is_unambiguous_string = rf"fields.{key} NOT RLIKE r'\A[-0-9tf\[{{\x22]'"
    return (
        f"IF({is_unambiguous_string} OR {_has_type(key, 'STRING')}, fields.{key}, NULL)"
    )


def as_integer(key: str) -> str:
    """Extract a 64-bit JSON integer with no fraction or exponent, or null for any other value."""
    return f"IF({_has_type(key, 'BIGINT')}, try_cast(fields.{key} AS bigint), NULL)"


def as_number(key: str, max_value: int = MAX_BIGINT) -> str:
    """Extract a quoted or unquoted integer from 0 to ``max_value``, or null if invalid."""
    number = f"try_cast(fields.{key} AS bigint)"
    in_range = "true" if max_value == MAX_BIGINT else f"{number} <= {max_value}"
    return rf"IF(fields.{key} RLIKE r'\A\+?[0-9]+\z' AND {in_range}, {number}, NULL)"


def as_flag(key: str) -> str:
    """Extract a boolean from a JSON boolean or a quoted or unquoted 0 or 1, or null if invalid."""
    return rf"""
        CASE WHEN fields.{key} RLIKE r'\A\+?0*[01]\z' THEN endswith(fields.{key}, '1')
             WHEN {_has_type(key, 'BOOLEAN')} THEN fields.{key} = 'true' END"""


def as_array(key: str, element_type: str) -> str:
    """Extract a JSON array, or null. Elements incompatible with ``element_type`` become null."""
    return f"try_variant_get(json, '$[0].{key}', 'array<{element_type}>')"
