"""Calendar labels and timestamp formatting, all independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourselake.schemas import TIMESTAMP

# Day labels for the trading week, starting on Sunday. Saturday is the only non-trading day.
SESSION_DAY_LABELS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Weekend/Holiday",
)
# Month and weekday names in the calendar dimension are padded with spaces to this width.
NAME_WIDTH = 9


def session_day_label(date_col: Column) -> Column:
    """The weekday's English name, but 'Weekend/Holiday' for Saturday and for null."""
    labels = F.array(*map(F.lit, SESSION_DAY_LABELS))
    return F.coalesce(
        F.element_at(labels, F.dayofweek(date_col)), F.lit(SESSION_DAY_LABELS[-1])
    )


def format_padded_name(date_col: Column, pattern: str) -> Column:
    """Format a date as its month ('MMMM') or weekday ('EEEE') name, right-padded to a fixed width."""
    return F.rpad(F.date_format(date_col, pattern), NAME_WIDTH, " ")


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as 'YYYY-MM-DD HH:MM:SS.ffffff'.

    `date_format` would convert through the session time zone and shift times that fall in a DST transition.
    """
    text = timestamp.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def timestamp_literal(value: datetime.date | None) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal. Plain `lit` would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast(TIMESTAMP)
