"""Read and write helpers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import brokers, prices
from bourselake.operators.text_days import filter_to_latest_day
from bourselake.scratch import resolve_output_folder
from bourselake.sinks.tables import replace_table
from bourselake.sources.tables import read_table
from bourselake.warehouse import Warehouse


def read_raw_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw price table."""
    return read_table(spark, source_dir, "stock_market_data")


def read_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed, deduplicated snapshots for all days."""
    return prices.bars(read_raw_prices(spark, source_dir))


def read_live_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed, deduplicated snapshots for the latest day."""
    return prices.live_bars(read_raw_prices(spark, source_dir))


def read_closing_bars(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one bar per stock and trading day, from `warehouse_dir` if given, otherwise from the raw prices."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read("closing_bars")
    return prices.closing_bars(read_bars(spark, source_dir))


def read_staged_brokers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed broker rows."""
    return brokers.staged(read_table(spark, source_dir, "broker_holding"))


def read_latest_broker_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the broker summary for the latest scrape date, reading only that date's row groups."""
    return brokers.summary(
        brokers.staged(
            filter_to_latest_day(
                read_table(spark, source_dir, "broker_holding"), "scraped_at"
            )
        )
    )


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse in a job's output folder."""
    return Warehouse(spark, resolve_output_folder(spark, output_dir))


def store_in_warehouse(
    table_name: str, df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write a warehouse table to its layer and read it back without `loaded_at`."""
    return (
        open_warehouse(df.sparkSession, output_dir)
        .store(table_name, df)
        .drop("loaded_at")
    )


def store(table_name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite the table `<output_dir>/<table_name>` and read it back without `loaded_at`."""
    return replace_table(
        df, f"{resolve_output_folder(df.sparkSession, output_dir)}/{table_name}"
    ).drop("loaded_at")
