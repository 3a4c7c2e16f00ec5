"""Jobs that build the staging and conformed layers directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import brokers, companies, prices
from bourselake.plans.common import (
    read_bars,
    read_closing_bars,
    read_latest_broker_summary,
    read_live_bars,
    read_raw_prices,
    read_staged_brokers,
    store_in_warehouse,
)
from bourselake.schemas import PRICE_SCHEMA
from bourselake.sources.tables import read_table


def stg_company(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw company table unchanged to isolate a running build from concurrent reloads."""
    return store_in_warehouse(
        "stg_company", read_table(spark, source_dir, "company"), output_dir
    )


def stg_latest_prices(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all raw price rows for the latest snapshot day, keeping the values as strings.

    The stored table also keeps `data_type` and `landed_at` as tie-breakers for downstream deduplication.
    """
    latest_prices = prices.latest_day_rows(read_raw_prices(spark, source_dir))
    return store_in_warehouse("stg_latest_prices", latest_prices, output_dir).select(
        *PRICE_SCHEMA
    )


def stg_broker_holding(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all raw broker rows with a positive integer quantity and a scrape timestamp, each null if invalid."""
    return store_in_warehouse(
        "stg_broker_holding", read_staged_brokers(spark, source_dir), output_dir
    )


def company_conformed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the companies and number them consecutively from 1."""
    conformed = companies.conformed(read_table(spark, source_dir, "company"))
    return store_in_warehouse("company_conformed", conformed, output_dir)


def price_rows_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all raw price rows, including duplicates, with the types and keys shared by all price jobs."""
    return prices.parse_price_rows(read_raw_prices(spark, source_dir), "landed_at")


def bar_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the full price history, keeping the most recently ingested bar per stock and snapshot."""
    return store_in_warehouse("bar_history", read_bars(spark, source_dir), output_dir)


def live_bars(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bars for the latest snapshot day, the input to all daily reports."""
    return store_in_warehouse(
        "live_bars", read_live_bars(spark, source_dir), output_dir
    )


def closing_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last bar per stock and trading day, the input to the rolling indicators."""
    return read_closing_bars(spark, source_dir)


def broker_weekly_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the buy, sell and net quantities per broker and stock as of the latest scrape date."""
    summary = read_latest_broker_summary(spark, source_dir)
    return store_in_warehouse("broker_weekly_summary", summary, output_dir)


def broker_summary_all_dates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the buy, sell and net quantities per broker and stock for every scrape date."""
    summary = brokers.summary(read_staged_brokers(spark, source_dir))
    return store_in_warehouse("broker_summary_all_dates", summary, output_dir)
