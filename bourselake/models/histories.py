"""Incremental loads for the append-only history tables, and detection of rows missed by their watermark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions.dates import session_day_label, timestamp_literal
from bourselake.functions.keys import surrogate_key
from bourselake.functions.parsing import to_day
from bourselake.models import brokers, prices
from bourselake.operators.joins import lookup_join
from bourselake.operators.marks import (
    compute_daily_watermarks,
    replay_daily_loads,
    is_loaded_by_run,
)
from bourselake.operators.rows import with_column_evaluated_once
from bourselake.operators.text_days import prune_days_before
from bourselake.schemas import BAR_SCHEMA, PRICE_SCHEMA
from bourselake.scratch import materialize


def before_last_landing_day(raw: DataFrame) -> Column:
    """Return a predicate matching rows that landed before the latest landing day in `raw`."""
    last_day = raw.select(F.to_date(F.max("landed_at"))).first()[0]
    return F.col("landed_at") < timestamp_literal(last_day)


def with_week_and_day(bars: DataFrame) -> DataFrame:
    """Add the ISO week (`no_of_weeks`) and weekday label (`no_of_days`) of each bar's snapshot."""
    day = F.to_date("as_of_date")
    return bars.select(
        *BAR_SCHEMA,
        F.weekofyear(day).alias("no_of_weeks"),
        session_day_label(day).alias("no_of_days")
    )


def replay_daily_bar_loads(
    raw: DataFrame, watermark: Column | None = None
) -> DataFrame:
    """Replay one incremental load per landing day and return the labelled bars to append to the price history."""
    recent_rows = prune_days_before(raw, "as_of_date", watermark)
    return with_week_and_day(
        prices.bars(replay_daily_loads(recent_rows, prices.snapshot_time(), watermark))
    )


def replay_daily_pressure_loads(
    raw: DataFrame, watermark: Column | None = None
) -> DataFrame:
    """Replay one incremental load per landing day and return the rows to append to the broker pressure history."""
    recent_rows = prune_days_before(raw, "scraped_at", watermark)
    loaded_rows = replay_daily_loads(
        brokers.staged(recent_rows, "landed_at"), F.col("scraped_date"), watermark
    )
    return brokers.pressure(brokers.summary(loaded_rows))


def get_bars_for_new_dates(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Return the bars for trade dates that are not yet in the stored history."""
    existing_dates = history.select("trade_date").distinct()
    source_dates = raw.select(to_day("trade_date").alias("trade_date")).distinct()
    # Safe to collect to the driver: there is at most one value per calendar day.
    new_dates = (
        source_dates.join(existing_dates, "trade_date", "left_anti")
        .select(F.collect_set("trade_date"))
        .first()[0]
    )
    return prices.get_bars_for_trade_dates(raw, F.col("trade_date").isin(new_dates))


def find_missed_bars(raw: DataFrame) -> DataFrame:
    """Find bars whose current version was missed by the daily watermark-based loads, with the reason.

    A snapshot can only be loaded by the run for its first landing day, so keys and landing days resolve
    most cases. Value columns are read only for loaded snapshots that were redelivered on a later day.
    """
    dated_rows = raw.withColumn("landed_on", F.to_date("landed_at"))
    landings = dated_rows.groupBy(*prices.SNAPSHOT_KEYS).agg(
        F.min("landed_on").alias("landed_on"),
        (F.min("landed_on") < F.max("landed_on")).alias("landed_again"),
    )
    event_time = F.col("time")
    reason = (
        F.when(
            F.col("started") & is_loaded_by_run(event_time),
            F.when(F.col("landed_again"), "corrected"),
        )
        .when(event_time <= F.col("mark"), "late")
        .when(event_time.isNotNull(), "skipped_day")
    )
    candidates = materialize(
        with_column_evaluated_once(landings, "time", prices.snapshot_time())
        .join(
            F.broadcast(compute_daily_watermarks(raw, prices.snapshot_time())),
            "landed_on",
        )
        .select(
            *prices.SNAPSHOT_KEYS,
            F.col("landed_on").alias("first_landed_on"),
            reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )
    redelivered = lookup_join(
        dated_rows,
        candidates.filter("reason = 'corrected'"),
        prices.SNAPSHOT_KEYS,
        "left_semi",
    )
    return lookup_join(
        candidates,
        _find_unchanged_snapshots(redelivered),
        prices.SNAPSHOT_KEYS,
        "left_anti",
    ).select(
        surrogate_key(*prices.SNAPSHOT_KEYS).alias("stock_date_key"),
        "stock_symbol",
        prices.snapshot_time().alias("as_of_date"),
        "first_landed_on",
        "reason",
    )


def _find_unchanged_snapshots(dated_rows: DataFrame) -> DataFrame:
    """Return the keys of snapshots whose bar is identical at the end of their first and last landing days."""
    daily_versions = prices.deduplicate_keep_last(dated_rows, "landed_on").withColumn(
        "snapshot", F.struct(*prices.SNAPSHOT_KEYS)
    )
    bar = F.struct(*PRICE_SCHEMA)
    return (
        prices.parse_price_rows(daily_versions, "snapshot", "landed_on")
        .groupBy("snapshot")
        .agg(
            (F.min_by(bar, "landed_on") == F.max_by(bar, "landed_on")).alias(
                "unchanged"
            )
        )
        .filter("unchanged")
        .select("snapshot.*")
    )
