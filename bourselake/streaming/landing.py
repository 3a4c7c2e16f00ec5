"""Append-only streaming jobs that ingest price responses into the raw table and loads into the history table."""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import prices
from bourselake.operators.marks import filter_above_watermark, compute_load_watermarks
from bourselake.schemas import (
    BAR_SCHEMA,
    LANDED_AT_SCHEMA,
    PAYLOAD_SCHEMA,
    RAW_PRICE_SCHEMA,
)
from bourselake.session import cached
from bourselake.sinks.tables import AppendOnlyTable, HistoryTable
from bourselake.sources import feeds
from bourselake.sources.tables import spread
from bourselake.streaming.base import StreamJob


class PriceLanding(StreamJob):
    """Decodes price responses in any arrival order. Invalid payloads are quarantined unchanged in `rejected`."""

    name = "price_landing"
    source_table = "price_payloads"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        entry_schema = {
            "payload_id": "bigint",
            "entry_no": "int",
            **RAW_PRICE_SCHEMA,
            **LANDED_AT_SCHEMA,
        }
        self.entries = AppendOnlyTable(
            spark, f"{self.folder}/stock_market_data.parquet", entry_schema
        )
        self.rejected = AppendOnlyTable(
            spark, f"{self.folder}/rejected", PAYLOAD_SCHEMA
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        decoded_df = feeds.decode_prices(spread(batch)).selectExpr(
            "payload_id",
            "fetched_at",
            "if(entries IS NULL, body, NULL) AS body",
            "entries",
        )
        with cached(decoded_df):
            self.entries.append(feeds.explode_price_rows(decoded_df), batch_no)
            self.rejected.append(
                decoded_df.filter("entries IS NULL").drop("entries"), batch_no
            )

    def result(self) -> DataFrame:
        return self.entries.read()


class HistoryAppend(StreamJob):
    """Appends each load's bars above the high watermark of earlier loads. Loads must arrive complete and in order.

    The watermark is a running maximum over the loads within a micro-batch, and comes from the stored table
    across micro-batches, so the result does not depend on how loads are batched.
    """

    name = "history_append"
    source_table = "stock_market_data"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.history = HistoryTable(
            spark,
            f"{self.folder}/history",
            "as_of_date",
            {**BAR_SCHEMA, **LANDED_AT_SCHEMA},
            fills_when_empty=True,
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(
            compute_load_watermarks(batch, prices.snapshot_time())
        ) as watermarks_df:
            new_rows_df = prices.deduplicate_keep_last(
                filter_above_watermark(batch, prices.snapshot_time(), watermarks_df)
            )
            self.history.append(
                prices.parse_price_rows(new_rows_df, "landed_at"), batch_no
            )

    def result(self) -> DataFrame:
        return self.history.read()


def stream_price_landing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the entries of each new price response exactly once, and return all entries ingested so far."""
    return PriceLanding(spark, output_dir).drain(source_dir)


def stream_history_append(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new bars above the high watermark to the price history, and return the full history."""
    return HistoryAppend(spark, output_dir).drain(source_dir)
