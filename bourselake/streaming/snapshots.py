"""Streaming jobs that deduplicate price snapshots by first arrival. Loads must arrive complete and in order.

Spark's watermark-based deduplication is unsuitable here: it keeps an arbitrary row within a micro-batch,
evaluates lateness at batch boundaries, and lets one future-dated snapshot mark all subsequent rows as late.
Instead, lateness is evaluated per row, and keys that can still recur are kept in state between batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.models import daily, prices
from bourselake.operators.rows import max_subquery
from bourselake.schemas import BAR_SCHEMA, LANDED_AT_SCHEMA, MONEY_TOTAL
from bourselake.sinks.merged import CopyOnWriteTable
from bourselake.sinks.tables import AppendOnlyTable
from bourselake.streaming.base import MicroBatchState, StreamJob

ALLOWED_LATENESS = "INTERVAL 48 HOURS"

_SNAPSHOT_SCHEMA = {**BAR_SCHEMA, **LANDED_AT_SCHEMA}
_KEY_COLUMNS = ("stock_date_key", "as_of_date", "landed_at")
_AGGREGATED_COLUMNS = ("stock_symbol", "volume", "amount", "percent_change")
_DAILY_SUMMARY_SCHEMA = {
    "snapshot_day": "date",
    "snapshots": "bigint",
    "total_stocks": "bigint",
    "total_volume": "bigint",
    "total_amount": MONEY_TOTAL,
    "avg_return": "double",
    "gainers": "bigint",
    "losers": "bigint",
}


class SnapshotDedup(StreamJob):
    """Appends deduplicated snapshots. State retains only the keys still within the allowed lateness."""

    name = "snapshot_dedup"
    source_table = "stock_market_data"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.snapshots = AppendOnlyTable(
            spark, f"{self.folder}/snapshots", _SNAPSHOT_SCHEMA
        )
        self.open_keys = MicroBatchState(
            spark, f"{self.folder}/open_keys", _project_snapshot_schema(*_KEY_COLUMNS)
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        seen_df = self.open_keys.before(batch_no)
        appended_df = self.snapshots.append(
            _deduplicate_snapshots(batch, seen_df), batch_no
        )
        state_df = seen_df.unionByName(appended_df.select(*_KEY_COLUMNS))
        self.open_keys.hand_on(
            state_df.filter(F.col("as_of_date") >= _compute_watermark(state_df)),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.snapshots.read()


class DailySummary(StreamJob):
    """Maintains exact market totals per snapshot day. State retains only the days that can still change."""

    name = "daily_summary"
    source_table = "stock_market_data"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.summary = CopyOnWriteTable(
            spark, f"{self.folder}/summary", _DAILY_SUMMARY_SCHEMA
        )
        self.open_days = MicroBatchState(
            spark,
            f"{self.folder}/open_days",
            _project_snapshot_schema(*_KEY_COLUMNS, *_AGGREGATED_COLUMNS),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        snapshot_day = F.to_date("as_of_date").alias("snapshot_day")
        previous_state_df = self.open_days.before(batch_no)
        seen_df = previous_state_df.filter(
            snapshot_day >= F.to_date(_compute_watermark(previous_state_df))
        )
        state_df = self.open_days.hand_on(
            seen_df.unionByName(
                _deduplicate_snapshots(batch, seen_df).select(seen_df.columns)
            ),
            batch_no,
        )
        totals_df = state_df.groupBy(snapshot_day).agg(
            F.count("*").alias("snapshots"), *daily.market_summary_aggregates()
        )
        self.summary.upsert(totals_df, ["snapshot_day"])

    def result(self) -> DataFrame:
        return self.summary.read()


def stream_snapshot_dedup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the first arrival of each snapshot that is at most 48 hours late, and return all stored snapshots."""
    return SnapshotDedup(spark, output_dir).drain(source_dir)


def stream_daily_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return market totals per snapshot day, using first arrivals that are at most 48 hours late."""
    return DailySummary(spark, output_dir).drain(source_dir)


def _project_snapshot_schema(*names: str) -> dict[str, str]:
    return {name: _SNAPSHOT_SCHEMA[name] for name in names}


def _deduplicate_snapshots(batch: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the first arrival of each unseen snapshot that is within the allowed lateness.

    Out-of-order loads are checked against the latest landing time so far, since older keys have been evicted.
    """
    arrival_time = F.greatest("landed_at", max_subquery(seen_df, "landed_at"))
    on_time_df = batch.filter(
        arrival_time <= prices.snapshot_time() + F.expr(ALLOWED_LATENESS)
    )
    return prices.parse_price_rows(
        prices.deduplicate_keep_first(on_time_df), "landed_at"
    ).join(seen_df, "stock_date_key", "left_anti")


def _compute_watermark(snapshots: DataFrame) -> Column:
    """Return the event-time watermark: snapshots older than this in subsequent loads are dropped as late."""
    return max_subquery(snapshots, "landed_at") - F.expr(ALLOWED_LATENESS)
