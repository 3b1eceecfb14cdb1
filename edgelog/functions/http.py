"""Site-independent predicates and aggregations for HTTP requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from edgelog.functions.text import matches_any_pattern


def is_page(path_col: str = "url_path") -> Column:
    """Check for a trailing slash, which distinguishes a page from an asset or a feed."""
    return col(path_col).endswith("/")


def is_cache_hit(state_col: str = "cache_state") -> Column:
    """Check for a CDN cache hit, including variants such as ``HIT-STALE``."""
    return matches_any_pattern(state_col, "hit%")


def is_server_error(status_col: str = "status") -> Column:
    """Check for a 5xx response status."""
    return col(status_col).between(500, 599)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that match a condition, treating null as false."""
    return count_if(condition) / count("*")
