"""UTC date and time helpers that use epoch seconds to be independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

MINUTE = 60
HOUR = 3600
DAY = 86400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return lit(as_utc(dt))


def utc_date(timestamp_col: str, shift_seconds: int = 0) -> Column:
    """Return the UTC date of a timestamp column, optionally shifted by ``shift_seconds``."""
    days = f"floor((unix_seconds({timestamp_col}) + {shift_seconds}) / {DAY})"
    return expr(f"date_from_unix_date(CAST({days} AS int))")


def floor_time(timestamp_col: str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``seconds``."""
    epoch = f"unix_seconds({timestamp_col})"
    return expr(f"timestamp_seconds({epoch} - pmod({epoch}, {seconds}))")


def add_seconds(timestamp_col: str, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp column."""
    return expr(f"timestamp_seconds(unix_seconds({timestamp_col}) + {seconds})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from ``start_col`` to ``end_col``."""
    return expr(f"unix_seconds({end_col}) - unix_seconds({start_col})")
