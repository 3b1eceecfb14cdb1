"""Parse request timestamps in epoch seconds, RFC 2822 or RFC 3339 format.

Spark's built-in parsers are too lenient (they accept a bare year or a missing offset) and apply
daylight saving to zone names, so timestamps are computed from components extracted by regex.
"""

from pyspark.sql import DataFrame

from edgelog.functions.clock import DAY, HOUR, MINUTE
from edgelog.functions.steps import with_derived_columns

# RFC 2822 weekday, month and zone names, with zones as fixed hhmm offsets. UT, GMT and
# single-letter military zones are treated as +0000.
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
ZONE_OFFSETS = {
    "EST": -500,
    "EDT": -400,
    "CST": -600,
    "CDT": -500,
    "MST": -700,
    "MDT": -600,
    "PST": -800,
    "PDT": -700,
}

# Bounds in epoch seconds: years -262143 to 262142 are valid input, but only years 1 to 9999
# can be stored in a timestamp column.
LAST_VALID_YEAR = 262142
VALID_EPOCHS = (-8334601228800, 8210266876799)
STORABLE_EPOCHS = (-62135596800, 253402300799)

_HH = r"(?:[01]\d|2[0-3])"
_MM = r"[0-5]\d"
_SS = r"(?:[0-5]\d|60)"
_RFC_3339 = rf"(?i)\A(\d{{4}})-(\d\d)-(\d\d)[T ]({_HH}):({_MM}):({_SS})(?:\.\d+)?(Z|[+-]{_HH}:{_MM})\z"
_RFC_2822 = (
    rf"(?i)\A\s*(?:({'|'.join(WEEKDAYS)}),\s*)?(\d\d?)\s+({'|'.join(MONTHS)})\s+(\d{{2,9}})"
    rf"\s+({_HH}):({_MM})(?::({_SS}))?"
    rf"\s+([+-]{_HH}{_MM}|UT|GMT|{'|'.join(ZONE_OFFSETS)}|[A-IK-Z])(?:\s*\([^()]*\))*+\z"
)


def _find_in_set(expr: str, values: tuple[str, ...]) -> str:
    return f"find_in_set({expr}, '{','.join(values)}')"


def with_start_time(
    df: DataFrame, text_expr: str, number_expr: str = "CAST(NULL AS bigint)"
) -> DataFrame:
    """Add ``request_start_time`` and ``time_form`` from a time given as text or as a number.

    ``text`` and ``number`` are SQL expressions. The form is ``epoch_number``, ``epoch_string``,
    ``rfc2822`` or ``rfc3339``, and null for a value that is no valid time. A leap second or a
    year outside 1 to 9999 is valid but gives a null time. Fractions of a second are cut off.
    """
    zone_map_args = ", ".join(
        f"'{name}', {offset}" for name, offset in ZONE_OFFSETS.items()
    )
    return with_derived_columns(
        df,
        _text=text_expr,
        _number=number_expr,
        _form=rf"""
            CASE WHEN _number IS NOT NULL THEN 'epoch_number'
                 WHEN _text RLIKE r'\A[+-]?\d+\z' THEN 'epoch_string'
                 WHEN _text RLIKE r'{_RFC_3339}' THEN 'rfc3339'
                 WHEN _text RLIKE r'{_RFC_2822}' THEN 'rfc2822' END""",
        # Year, month, day, hour, minute, second, zone and weekday.
        _parts=f"""
            split(upper(CASE _form
                WHEN 'rfc3339' THEN regexp_replace(_text, r'{_RFC_3339}', '$1,$2,$3,$4,$5,$6,$7,')
                WHEN 'rfc2822' THEN regexp_replace(_text, r'{_RFC_2822}', '$4,$3,$2,$5,$6,$7,$8,$1')
            END), ',')""",
        _year="""
            int(_parts[0]) + CASE WHEN length(_parts[0]) > 3 THEN 0
                                  WHEN length(_parts[0]) = 2 AND _parts[0] < '50' THEN 2000
                                  ELSE 1900 END""",
        _month=f"IF(_form = 'rfc3339', int(_parts[1]), {_find_in_set('_parts[1]', MONTHS)})",
        _second="int(concat('0', _parts[5]))",
        _offset=f"""
            IF(length(_parts[6]) > 3, int(replace(_parts[6], ':', '')),
               coalesce(try_element_at(map({zone_map_args}), _parts[6]), 0))""",
        _local_minute=f"""
            CASE WHEN _year <= {LAST_VALID_YEAR} THEN unix_seconds(try_make_timestamp(
                _year, _month, int(_parts[2]), int(_parts[3]), int(_parts[4]), 0, 'UTC')) END""",
        _weekday=f"weekday(date_from_unix_date(int(floor(_local_minute / {DAY})))) + 1",
        _epoch=f"""
            CASE WHEN _form = 'epoch_number' THEN _number
                 WHEN _form = 'epoch_string' THEN try_cast(_text AS bigint)
                 WHEN _parts[7] = '' OR {_find_in_set('_parts[7]', WEEKDAYS)} = _weekday
                 THEN _local_minute + _second - _offset DIV 100 * {HOUR} - _offset % 100 * {MINUTE}
            END""",
        time_form=f"""
            CASE WHEN _epoch >= {VALID_EPOCHS[0]} AND _epoch <= {VALID_EPOCHS[1]} THEN _form END""",
        request_start_time=f"""
            CASE WHEN _epoch >= {STORABLE_EPOCHS[0]} AND _epoch <= {STORABLE_EPOCHS[1]}
                      AND _second IS DISTINCT FROM 60
                 THEN timestamp_seconds(_epoch) END""",
    )
