"""Parse feed strings into numbers, dates and timestamps. Invalid or out-of-range values become null.

Spark's casts accept input that the feed formats do not allow (time zones, partial dates, non-ASCII digits),
so every cast is guarded by a regex. Surrounding spaces are ignored. `text` is always a column name or
another SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourselake.schemas import MONEY, QUANTITY, TIMESTAMP

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PATTERNS = {
    "bigint": r"[+-]?\d++",
    QUANTITY: r"[+-]?\d++(?:\.\d++)?",
    MONEY: _MANTISSA + r"(?:[eE][+-]?0*\d{1,4})?",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?",
}
# Month names as they appear on broker pages.
_MONTHS = "January February March April May June July August September October November December".split()
# Zero or underflowing values that must bypass the cast: it rejects '0e99' and would take hours on '1e-99999999'.
_ZERO_OR_UNDERFLOW = (
    rf"(?=[+-]?[0.]++[eE]){_MANTISSA}[eE][+-]?\d++|{_MANTISSA}[eE]-0*+\d{{5,}}"
)


def build_parse_sql(text: str, data_type: str) -> str:
    """Build a SQL expression that parses `text` as one of the declared column types."""
    if data_type == "string":
        return text
    if data_type == "date":
        return f"date({build_parse_sql(text, TIMESTAMP)})"
    cast_sql = _build_regex_guard_sql(
        text, _PATTERNS[data_type], f"try_cast({text} AS {data_type})"
    )
    return (
        f"coalesce({cast_sql}, {_build_regex_guard_sql(text, _ZERO_OR_UNDERFLOW, '0')})"
        if data_type == MONEY
        else cast_sql
    )


def to_whole(text: str) -> Column:
    """Parse ASCII digits with an optional sign as a bigint."""
    return F.expr(build_parse_sql(text, "bigint"))


def to_money(text: str) -> Column:
    """Parse a number with an optional decimal point and exponent, rounding half away from zero to six places."""
    return F.expr(build_parse_sql(text, MONEY))


def to_quantity(text: str) -> Column:
    """Parse a number with an optional sign and fraction, rounding half away from zero to two places."""
    return F.expr(build_parse_sql(text, QUANTITY))


def to_timestamp(text: str) -> Column:
    """Parse a valid date, optionally followed by 'T' or a space and HH:MM:SS[.ffffff], with no time zone."""
    return F.expr(build_parse_sql(text, TIMESTAMP))


def to_day(text: str) -> Column:
    """Parse a timestamp string and return its date."""
    return F.expr(build_parse_sql(text, "date"))


def to_period(text: str) -> Column:
    """Parse a range like 'January 8th 2026 - January 15th 2026' into a (period_start, period_end) struct.

    Return null if either date is invalid or the start is after the end.
    """
    date_regex = (
        rf"({'|'.join(_MONTHS)}) ([0-9]{{1,2}})(?:st|nd|rd|th) ([1-9][0-9]{{3}})"
    )
    parts = [
        F.regexp_extract(F.expr(text), rf"\A *+{date_regex} - {date_regex} *+\z", group)
        for group in range(1, 7)
    ]
    start, end = (
        F.concat_ws("-", year, F.array_position(F.lit(_MONTHS), month), day).try_cast(
            "date"
        )
        for month, day, year in (parts[:3], parts[3:])
    )
    return F.when(
        start <= end, F.struct(start.alias("period_start"), end.alias("period_end"))
    )


def _build_regex_guard_sql(text: str, pattern: str, value_sql: str) -> str:
    return rf"if({text} RLIKE r'\A *+(?:{pattern}) *+\z', {value_sql}, NULL)"
