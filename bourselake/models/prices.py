"""Convert raw price rows to bars: the parsing, key generation and deduplication shared by all price jobs.

A snapshot is identified by its raw symbol and raw `as_of_date` string, compared exactly. Its bar is the
row retained after deduplication, parsed into typed columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions.keys import surrogate_key
from bourselake.functions.parsing import build_parse_sql, to_day, to_timestamp
from bourselake.operators.ranking import keep_first, keep_first_in_place
from bourselake.operators.rows import filter_to_max_value, with_column_evaluated_once
from bourselake.operators.text_days import (
    extract_date_text,
    build_prefix_filter,
    filter_to_latest_day,
)
from bourselake.schemas import PRICE_SCHEMA, RAW_PRICE_SCHEMA
from bourselake.scratch import materialize

SNAPSHOT_KEYS = ("stock_symbol", "as_of_date")
# Ties on `landed_at` within a snapshot are broken by these raw string columns, in order, descending.
TIE_BREAKERS = tuple(name for name in RAW_PRICE_SCHEMA if name not in SNAPSHOT_KEYS)

# Above this many days, push down month prefixes instead. Affects only data skipping, not results.
_MAX_PUSHDOWN_PREFIXES = 32


def snapshot_time() -> Column:
    """Parse the raw `as_of_date` as a timestamp, returning null if it is invalid."""
    return to_timestamp("as_of_date")


def parse_price_rows(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse raw rows into the bar schema, followed by `passthrough_cols`. Unparseable values become null."""
    keyed = raw.withColumn("stock_date_key", surrogate_key(*SNAPSHOT_KEYS))
    parse_exprs = [
        f"{build_parse_sql(name, data_type)} AS {name}"
        for name, data_type in PRICE_SCHEMA.items()
    ]
    parsed = keyed.selectExpr("stock_date_key", *parse_exprs, *passthrough_cols)
    # Nearly every job filters on these two columns, so avoid reparsing them in each filter.
    return with_column_evaluated_once(
        with_column_evaluated_once(parsed, "as_of_date", "as_of_date"),
        "trade_date",
        "trade_date",
    )


def deduplicate_keep_last(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest raw row per snapshot and `extra_keys` by `landed_at`, so corrections take precedence."""
    return keep_first_in_place(raw, [*SNAPSHOT_KEYS, *extra_keys], _newest_first())


def deduplicate_keep_first(raw: DataFrame) -> DataFrame:
    """Keep the earliest raw row per snapshot by `landed_at`, ignoring corrections."""
    return keep_first_in_place(
        raw, SNAPSHOT_KEYS, [F.asc("landed_at"), *map(F.desc, TIE_BREAKERS)]
    )


def bars(raw: DataFrame) -> DataFrame:
    """Return one parsed bar per snapshot with a valid timestamp."""
    return parse_price_rows(deduplicate_keep_last(raw)).filter("as_of_date IS NOT NULL")


def latest_day_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows from the latest snapshot date."""
    return filter_to_latest_day(raw, "as_of_date")


def live_bars(raw: DataFrame) -> DataFrame:
    """Return the latest snapshot date's bars. Only those rows are shuffled, which distributes them across cores."""
    return parse_price_rows(
        keep_first(latest_day_rows(raw), SNAPSHOT_KEYS, _newest_first())
    )


def closing_bars(all_bars: DataFrame, stored: bool = False) -> DataFrame:
    """Return the last bar per stock and trading day, regardless of polling frequency.

    Set `stored` if the bars are persisted and cheap to rescan, to avoid shuffling a stock's only bar of a day.
    """
    valid_bars = all_bars.filter("stock_symbol IS NOT NULL AND trade_date IS NOT NULL")
    deduplicate = keep_first_in_place if stored else keep_first
    return deduplicate(
        valid_bars,
        ["stock_symbol", "trade_date"],
        [F.desc("as_of_date"), F.desc("stock_date_key")],
    )


def get_bars_for_trade_dates(raw: DataFrame, date_filter: Column) -> DataFrame:
    """Return the bars matching a predicate on `trade_date`, without deduplicating the full history.

    A correction can change a snapshot's trade date, so the predicate must be applied after deduplication. Raw rows
    are pruned by snapshot date, which all versions share. The collected set has at most one entry per calendar day.
    """
    candidates = raw.withColumn("trade_date", to_day("trade_date")).filter(date_filter)
    days = candidates.select(
        F.collect_set(to_day("as_of_date").cast("string"))
    ).first()[0]
    prefix_levels = (
        sorted({day[:width] for day in days})
        for width in map(len, ("YYYY-MM-DD", "YYYY-MM", ""))
    )
    prefixes = next(
        level for level in prefix_levels if len(level) <= _MAX_PUSHDOWN_PREFIXES
    )
    deduped = deduplicate_keep_last(
        raw.filter(
            build_prefix_filter("as_of_date", prefixes)
            & extract_date_text("as_of_date").isin(days)
        )
    )
    # Filter on the trade date first, so the remaining columns are parsed only for matching rows.
    with_date = deduped.withColumns(
        {"_trade_text": F.col("trade_date"), "trade_date": to_day("trade_date")}
    )
    filtered = with_date.filter(date_filter).withColumn(
        "trade_date", F.col("_trade_text")
    )
    return parse_price_rows(filtered).filter("as_of_date IS NOT NULL")


def get_latest_closing_bars(raw: DataFrame) -> DataFrame:
    """Return the closing bars for the latest trade date.

    Tries the latest trade date in the raw rows first. Falls back to deduplicating the full history only
    if corrections moved all of that date's rows to other dates.
    """
    valid_rows = raw.filter(F.isnotnull("stock_symbol") & F.isnotnull(snapshot_time()))
    latest_raw_day = valid_rows.select(F.max(to_day("trade_date"))).first()[0]
    latest_bars = materialize(
        closing_bars(
            get_bars_for_trade_dates(raw, F.col("trade_date") == F.lit(latest_raw_day))
        )
    )
    return (
        filter_to_max_value(closing_bars(bars(raw)), "trade_date")
        if latest_bars.isEmpty()
        else latest_bars
    )


def _newest_first() -> list[Column]:
    return [F.desc("landed_at"), *map(F.desc, TIE_BREAKERS)]
