"""ASCII case-insensitive text matching and report label formatting."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, substring, translate

LABEL_LENGTH = 69


def matches_any_pattern(column: str, *patterns: str) -> Column:
    """Check whether the entire value matches any pattern, ignoring ASCII case.

    ``%`` matches any sequence of characters. ``ilike`` would also case-fold non-ASCII characters
    such as the Kelvin sign. A Java regex folds ASCII only and tests all patterns in one call.
    """
    alternatives = "|".join(_like_to_regex(pattern) for pattern in patterns) or "(?!)"
    return rlike(column, lit(f"(?is){alternatives}"))


def _like_to_regex(pattern: str) -> str:
    start = "" if pattern.startswith("%") else r"\A"
    end = "" if pattern.endswith("%") else r"\z"
    return (
        start
        + ".*".join(re.escape(part) for part in pattern.strip("%").split("%"))
        + end
    )


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def label(column: str) -> Column:
    """Truncate a string for display. Apply after grouping, as truncated labels may collide."""
    return substring(column, 1, LABEL_LENGTH)
