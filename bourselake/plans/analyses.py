"""Jobs that join prices with dimensions and broker activity, or compute approximate market-wide statistics.

If `warehouse_dir` is set, jobs read the closing bars stored there instead of recomputing them from raw prices.
"""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import brokers, companies, estimates, market, prices
from bourselake.plans.common import (
    read_closing_bars,
    read_raw_prices,
    read_staged_brokers,
    store,
)
from bourselake.sources.tables import read_table


def sector_daily_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily sector performance: turnover, share of market turnover, mean return, gainers and losers."""
    unique_companies = companies.deduplicate_by_id(
        read_table(spark, source_dir, "company")
    )
    return market.compute_sector_performance(
        read_closing_bars(spark, source_dir, warehouse_dir), unique_companies
    )


def price_band_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate stock counts and trading activity by day and price band."""
    return market.aggregate_by_price_band(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )


def calendar_month_bars(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one bar per stock and calendar month: open, high, low, close and totals."""
    return market.build_monthly_bars(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )


def market_calendar(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the calendar dimension for the full price history, showing holidays and extra sessions."""
    return market.build_trading_calendar(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )


def daily_leaderboards_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the top-ten leaderboards by turnover, volume, gain and loss for all trading days."""
    return market.leaderboards(read_closing_bars(spark, source_dir, warehouse_dir))


def stock_market_beta(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute market beta, alpha and R squared for each stock with at least 30 daily returns."""
    return market.compute_betas(read_closing_bars(spark, source_dir, warehouse_dir))


def broker_flow_value(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank brokers per scrape date by the value of their trades at the last known closing prices."""
    summary = brokers.summary(read_staged_brokers(spark, source_dir))
    return brokers.compute_flow_value(
        summary, read_closing_bars(spark, source_dir, warehouse_dir)
    )


def sentiment_forward_return(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute seven-session forward returns after each broker sentiment label, to assess its predictive value."""
    summary = brokers.summary(read_staged_brokers(spark, source_dir))
    return brokers.compute_forward_returns(
        summary, read_closing_bars(spark, source_dir, warehouse_dir)
    )


def broker_volume_share(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the top buyers' and sellers' share of each stock's volume per scraped period."""
    summary = brokers.summary(read_staged_brokers(spark, source_dir))
    return brokers.compute_volume_shares(
        summary, read_closing_bars(spark, source_dir, warehouse_dir)
    )


def broker_accumulation_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each broker's buying or selling streaks in a stock across scrapes, with their length and quantity."""
    return brokers.find_accumulation_streaks(
        brokers.summary(read_staged_brokers(spark, source_dir))
    )


def approx_market_breadth(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct stock and snapshot counts per day, per month and overall from stored daily sketches."""
    sketches = estimates.build_daily_sketches(
        prices.parse_price_rows(read_raw_prices(spark, source_dir))
    )
    return estimates.estimate_market_breadth(
        store("daily_sketches", sketches, output_dir)
    )


def approx_return_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each day's returns and turnover."""
    return estimates.estimate_return_quantiles(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )
