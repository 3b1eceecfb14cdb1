"""PII candidate span extraction, and the labelers that vote on each candidate."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from edgelog.llm.weak_supervision import ABSTAIN, NO, YES

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "birth_date", "address", "name")
CONTEXT_CHARACTERS = 40

# Gazetteers: common given and family names, words that indicate a place or organisation,
# mail providers, card issuer prefixes, and IBAN lengths by country.
GIVEN_NAMES = frozenset(
    """ahmed alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel
    david elena elizabeth emily emma fatima francisco george hans helen isabel james jane javier
    jean jennifer jessica john jorge jose josé joseph juan julia karen klaus laura linda lucia
    lucía luis manuel maria maría marie mary matthew michael michel miguel mohammed monika
    nathalie nicolas olga olivia patricia paul pedro peter petra philippe pierre priya richard
    robert sabine sarah sophie stefan susan thomas ursula wei william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown chen clark davis doe dubois dupont durand fernandez fernández
    fischer garcia garcía gonzalez gonzález harris hoffmann jackson johnson jones khan kim kumar
    lee lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller
    nguyen patel perez pérez petit robinson rodriguez rodríguez rossi sanchez sánchez schmidt
    schneider schulz silva singh smith taylor thompson wagner walker wang weber williams wilson
    zhang""".split()
)
NON_PERSON_WORDS = frozenset(
    """airport avenue bank bay bridge center centre city college company corporation county
    foundation hall hospital hotel inc institute island lake library license ltd museum park press
    river road school square station street university""".split()
)
MAIL_PROVIDERS = (
    "gmail",
    "gmx",
    "hotmail",
    "icloud",
    "outlook",
    "proton",
    "yahoo",
    "yandex",
)
CARD_ISSUERS = re.compile(r"(?:4\d|5[1-5]|2[2-7]|35|6[025])\d{14}|3[47]\d{13}")
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# Cue words preceding a candidate: positive cues support its kind, negative cues suggest non-PII.
_CUES = {
    "email": "e-?mail|contact|write to|reach me|courriel|correo",
    "ip": "ip|ipv6|host|client|logged in from",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "ssn": "ssn|social security",
    "birth_date": "born|dob|birth|birthday|geboren|née? le|naissance|nacid[oa]|nacimiento",
    "address": "address|lives? at|living at|ship to|wohnt|adresse|habite|dirección|vive en",
    "name": "mr|mrs|ms|mx|dr|prof|dear|name is|name:|signed|regards|herr|frau|mme|señora?",
}
_POSITIVE_CUE_PATTERNS = {
    kind: re.compile(rf"\b(?:{cues})(?!\w)", re.I) for kind, cues in _CUES.items()
}
_POSITIVE_CUE_PATTERNS["name"] = re.compile(rf"\b(?:{_CUES['name']})[.,:]?\s+$", re.I)
_NEGATIVE_CUE_PATTERN = re.compile(
    r"\b(?:version|build|isbn|doi|order|invoice|serial|sku|part|tracking|ticket|published|updated"
    r"|released|saint|san|santa|fort|mount)\W+(?:(?:no|number|id|on)\W+)?$",
    re.I,
)
# These words start a sentence or greeting more often than they start a name.
_NAME_STOPWORDS = (
    "Mr|Mrs|Ms|Mx|Dr|Prof|Dear|Herr|Frau|Mme|Señor|Señora|The|Contact|Call|Ask|Hi|Hello"
)


class Candidate(NamedTuple):
    """A span in code points, end exclusive. ``base`` spans count as PII regardless of votes."""

    kind: str
    start: int
    end: int
    base: bool


def is_luhn_valid(digits: str) -> bool:
    """Return whether a number ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet := p.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for p in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and is_luhn_valid(digits)


def _is_public_address(value: str) -> bool:
    try:
        address = ipaddress.ip_address(value)
    except ValueError:
        return False
    return not (address.is_loopback or address.is_link_local or address.is_reserved)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_regex_validator(pattern: str) -> Callable[[str], bool]:
    return lambda value: re.fullmatch(pattern, value) is not None


# Base patterns, each with a validator that its matches must pass. The patterns avoid rescanning
# characters: the email pattern consumes a run whether or not a domain follows it.
_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_BASE_DETECTORS = {
    "email": (
        re.compile(rf"[A-Za-z0-9._%+-]++(?:@{_DOMAIN})?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda v: 9 <= len(_extract_digits(v)) <= 15,
    ),
}
_AT = r" ?[\[({]at[\])}] ?"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
# Looser patterns, whose matches must be confirmed by the labelers and classifier.
_NUMBER_PATTERNS = {
    "ip": r"(?<!:)(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?!:)",
    "card": r"\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ .-])\d{6}\2\d{5}",
    "phone": r"(?:\+\d{1,3} ?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}\d)?",
    "ssn": r"(?<!-)\d{3}-\d\d-\d{4}(?!-)",
    "birth_date": rf"\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}"
    rf"|(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}}",
    "address": rf"\d{{1,5}},? (?:(?:{_WORD} ){{1,3}}(?:{_STREET})|rue (?:de la |de |du )?{_WORD})"
    rf"|(?:{_WORD}(?:straße|weg|gasse)|Calle(?: {_WORD}){{1,3}},?) \d{{1,4}}",
}
_LOOSE_NUMBER_PATTERNS = {
    kind: re.compile(rf"(?<!\w)(?:{pattern})(?!\w)".replace(r"\d", "[0-9]"))
    for kind, pattern in _NUMBER_PATTERNS.items()
}
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+", re.I
)
_OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}", "[AT]", "(AT)", "{AT}")
_NAME = re.compile(
    rf"(?<!\w)(?!(?:{_NAME_STOPWORDS}) ){_WORD}(?: [A-Z]\.)? {_WORD}(?:-{_WORD})?(?!\w)"
)
_CAPITAL_AFTER_WORD = re.compile(r" [A-ZÀ-ÖØ-Þ](?<=[a-zß-öø-ÿ]..)")
_DIGIT = re.compile("[0-9]")
_AT_SIGN = re.compile("@")

_FORMAT_VALIDATORS = {
    "email": _make_regex_validator(r".*\b[A-Za-z]{2,24}"),
    "ip": lambda value: _is_public_address(value) if ":" in value else _is_ipv4(value),
    "card": _is_card,
    "phone": _make_regex_validator(r"\+.*|\(.*|[2-9]..([.-])...\1....|0[1-9].*"),
    "iban": _is_iban,
    "ssn": _make_regex_validator(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
    "address": _make_regex_validator(r"[^0].*"),
}


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield valid base matches, then loose matches not covered by base matches of the same kind.

    Base matches are leftmost and do not overlap within a kind. Invalid matches are not retried.
    """
    digit_lines = list(_find_matching_lines(_DIGIT, text))
    covered_offsets = {kind: set() for kind in KINDS}
    for kind, (pattern, is_valid) in _BASE_DETECTORS.items():
        for line in (
            _find_matching_lines(_AT_SIGN, text) if kind == "email" else digit_lines
        ):
            for match in pattern.finditer(text, *line):
                if is_valid(match[0]):
                    covered_offsets[kind].update(range(*match.span()))
                    yield Candidate(kind, *match.span(), True)
    searches = [
        (kind, pattern, digit_lines) for kind, pattern in _LOOSE_NUMBER_PATTERNS.items()
    ]
    searches.append(("name", _NAME, _find_matching_lines(_CAPITAL_AFTER_WORD, text)))
    if any(at_sign in text for at_sign in _OBFUSCATED_AT_SIGNS):
        searches.append(("email", _OBFUSCATED_EMAIL, [(0, len(text))]))
    for kind, pattern, lines in searches:
        for line in lines:
            for match in pattern.finditer(text, *line):
                if not covered_offsets[kind].issuperset(range(*match.span())):
                    yield Candidate(kind, *match.span(), False)


def _find_matching_lines(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each matching line. No pattern spans multiple lines."""
    end = 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def by_format(kind: str, value: str, before: str, after: str) -> int:
    """Regex labeler: validate the value's syntax and check digits for its kind."""
    if kind not in _FORMAT_VALIDATORS:
        return ABSTAIN
    return YES if _FORMAT_VALIDATORS[kind](value) else NO


def by_placeholder(kind: str, value: str, before: str, after: str) -> int:
    """Regex labeler: reject placeholders used in forms and manuals (000-000-0000, 123-45-6789)."""
    digits = _extract_digits(value)
    is_placeholder = len(digits) >= 8 and (
        len(set(digits)) == 1 or digits in "01234567890123456789"
    )
    return NO if is_placeholder else ABSTAIN


def by_known_start(kind: str, value: str, before: str, after: str) -> int:
    """Gazetteer labeler: check given names, card issuer prefixes and IBAN lengths by country."""
    if kind == "name":
        return YES if value.split()[0].lower() in GIVEN_NAMES else ABSTAIN
    if kind == "card":
        return ABSTAIN if CARD_ISSUERS.fullmatch(_extract_digits(value)) else NO
    if kind == "iban" and value[:2] in IBAN_LENGTHS:
        return YES if len(value.replace(" ", "")) == IBAN_LENGTHS[value[:2]] else NO
    return ABSTAIN


def by_known_end(kind: str, value: str, before: str, after: str) -> int:
    """Gazetteer labeler: accept surnames and mail providers; reject places and organisations."""
    if kind == "name":
        last_word = value.split()[-1].lower()
        if NON_PERSON_WORDS.intersection(
            [last_word, *re.findall(r"^ (\w+)", after.lower())]
        ):
            return NO
        return YES if last_word in FAMILY_NAMES else ABSTAIN
    has_known_provider = kind == "email" and any(
        provider in value.lower() for provider in MAIL_PROVIDERS
    )
    return YES if has_known_provider else ABSTAIN


def by_cue(kind: str, value: str, before: str, after: str) -> int:
    """Context labeler: accept spans preceded by a cue for their kind. Birth dates require one."""
    if _POSITIVE_CUE_PATTERNS[kind].search(before):
        return YES
    return NO if kind == "birth_date" else ABSTAIN


def by_other_meaning(kind: str, value: str, before: str, after: str) -> int:
    """Context labeler: reject spans whose preceding words indicate a version, order or place."""
    return NO if _NEGATIVE_CUE_PATTERN.search(before) else ABSTAIN


LABELERS = (
    by_format,
    by_placeholder,
    by_known_start,
    by_known_end,
    by_cue,
    by_other_meaning,
)
NUM_SHAPE_FEATURES = 4


def featurize_candidate(text: str, candidate: Candidate) -> tuple[list[int], list[int]]:
    """Return the labeler votes for a candidate, and shape features that no labeler uses."""
    kind, start, end, _ = candidate
    value = text[start:end]
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + CONTEXT_CHARACTERS]
    shape_features = (
        value.isdigit(),
        before.rstrip(" ").endswith(":"),
        before[-1:] in ("", "\n"),
        _DIGIT.search(before[-2:] + after[:2]) is not None,
    )
    return [labeler(kind, value, before, after) for labeler in LABELERS], [
        *map(int, shape_features)
    ]
