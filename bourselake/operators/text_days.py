"""Date filters on raw timestamp strings that allow Parquet row group skipping.

A valid timestamp starts with its date or with padding. Parquet checks prefix predicates against its statistics and
dictionaries. A filter on a parsed timestamp cannot be pushed down, and one malformed value can defeat range pruning.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions.parsing import to_timestamp


def extract_date_text(column: str) -> Column:
    """Extract the date portion of a timestamp string, ignoring leading spaces."""
    return F.left(F.ltrim(column), F.lit(10))


def build_prefix_filter(column: str, prefixes: Sequence[Column | str]) -> Column:
    """Build a predicate matching values that start with any of `prefixes`, or with a padding space."""
    return _any_of([F.col(column).startswith(prefix) for prefix in (" ", *prefixes)])


def filter_to_latest_day(raw: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose timestamp is valid and falls on the latest date in the data."""
    max_date = raw.select(
        F.to_date(F.max(to_timestamp(column))).cast("string")
    ).scalar()
    return raw.filter(
        build_prefix_filter(column, [max_date])
        & (extract_date_text(column) == max_date)
        & F.isnotnull(to_timestamp(column))
    )


def prune_days_before(
    raw: DataFrame, column: str, watermark: Column | None
) -> DataFrame:
    """Prune rows from days before the watermark, if there is one. Callers must still apply an exact filter."""
    start_date = (
        None
        if watermark is None
        else raw.sparkSession.range(1, numPartitions=1)
        .select(F.to_date(watermark))
        .first()[0]
    )
    return (
        raw
        if start_date is None
        else raw.filter(build_prefix_filter(column, get_date_prefixes_from(start_date)))
    )


def get_date_prefixes_from(start_date: datetime.date) -> list[str]:
    """Return a few dozen prefixes that match every date on or after `start_date` and no earlier date."""
    year = f"{start_date.year:04}"
    days = [
        f"{year}-{start_date.month:02}-{day:02}" for day in range(start_date.day, 32)
    ]
    months = [f"{year}-{month:02}" for month in range(start_date.month + 1, 13)]
    years = [
        f"{year[:position]}{digit}"
        for position in range(4)
        for digit in range(int(year[position]) + 1, 10)
    ]
    return days + months + years


def _any_of(predicates: list[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
