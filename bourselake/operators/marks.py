"""Replay a series of high-watermark incremental loads in one pass instead of run by run.

A run appends only rows whose event time is above the stored maximum, which is always the latest
event time seen by earlier runs. Each run's watermark is therefore a running maximum over the runs,
and a row can only be loaded by the first run that sees it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourselake.operators.joins import lookup_join

_MOST_BROADCAST_LOADS = 1_000_000


def compute_daily_watermarks(df: DataFrame, event_time: Column) -> DataFrame:
    """Compute one watermark per `landed_at` date, few enough for an unpartitioned window and a broadcast.

    `landed_on` is the date, `newest` its maximum event time, and `mark` the maximum over all earlier
    dates. `started` is false if the first run had nothing to load: an initially empty table has a null
    watermark, which no event time ever exceeds.
    """
    daily_max = df.groupBy(F.to_date("landed_at").alias("landed_on")).agg(
        F.max(event_time).alias("newest")
    )
    date_window = Window.orderBy("landed_on")
    return daily_max.withColumns(
        {
            "mark": F.max("newest").over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "started": F.isnotnull(F.first("newest").over(date_window)),
        }
    )


def is_loaded_by_run(event_time: Column) -> Column:
    """Check whether a row joined to `compute_daily_watermarks` is on its run's latest date and above the watermark."""
    return (F.to_date(event_time) == F.to_date("newest")) & _is_above_watermark(
        event_time
    )


def replay_daily_loads(
    df: DataFrame, event_time: Column, stored_watermark: Column | None = None
) -> DataFrame:
    """Return the rows that one run per landing date would load, if each run reads only its latest event date.

    `stored_watermark` is the maximum event time of an existing table; rows at or below it are ignored.
    """
    if stored_watermark is None:
        runs = compute_daily_watermarks(df, event_time).filter("started")
    else:
        df = df.filter(event_time > stored_watermark)
        runs = compute_daily_watermarks(df, event_time)
    matches_run_date = F.to_date("landed_at") == F.col("landed_on")
    return df.join(
        F.broadcast(runs), matches_run_date & is_loaded_by_run(event_time), "left_semi"
    )


def compute_load_watermarks(df: DataFrame, event_time: Column) -> DataFrame:
    """Return one row per `landed_at`, with `mark` set to the maximum event time of all earlier loads."""
    loads = df.groupBy("landed_at").agg(F.max(event_time).alias("newest"))
    return with_preceding_max(loads, "landed_at", "newest", "mark").drop("newest")


def filter_above_watermark(
    df: DataFrame, event_time: Column, watermarks: DataFrame
) -> DataFrame:
    """Keep rows whose event time is later than that of every row with an earlier `landed_at`.

    `watermarks` is the output of `compute_load_watermarks` for `df`, ideally cached. It is counted because Spark
    would estimate its size from `df` and shuffle all of `df` to join against only a few loads.
    """
    if watermarks.count() <= _MOST_BROADCAST_LOADS:
        watermarks = F.broadcast(watermarks)
    return (
        lookup_join(df, watermarks, ["landed_at"])
        .filter(_is_above_watermark(event_time))
        .drop("mark")
    )


def with_preceding_max(df: DataFrame, time: str, value: str, name: str) -> DataFrame:
    """Add column `name` with the maximum `value` of all earlier rows. Expects one row per `time`."""
    return _with_running_extreme(df, time, value, name, F.asc, F.max, F.greatest)


def with_following_min(df: DataFrame, time: str, value: str, name: str) -> DataFrame:
    """Add column `name` with the minimum `value` of all later rows. Expects one row per `time`."""
    return _with_running_extreme(df, time, value, name, F.desc, F.min, F.least)


def _is_above_watermark(event_time: Column) -> Column:
    return F.when(F.isnull("mark"), F.isnotnull(event_time)).otherwise(
        event_time > F.col("mark")
    )


def _with_running_extreme(
    df: DataFrame,
    time: str,
    value: str,
    name: str,
    sort_fn: Callable,
    agg_fn: Callable,
    combine_fn: Callable,
) -> DataFrame:
    """Add a running min or max by combining a window partitioned by day with a window over daily aggregates."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    with_date = df.withColumn("_day", F.to_date(time))
    daily = with_date.groupBy("_day").agg(agg_fn(value).alias("_other_days"))
    daily = daily.withColumn(
        "_other_days", agg_fn("_other_days").over(preceding.orderBy(sort_fn("_day")))
    )
    intraday_extreme = agg_fn(value).over(
        preceding.partitionBy("_day").orderBy(sort_fn(time))
    )
    joined = with_date.join(F.broadcast(daily), "_day", "left")
    return joined.withColumn(name, combine_fn("_other_days", intraday_extreme)).drop(
        "_day", "_other_days"
    )
