"""Jobs that each rebuild one warehouse dimension or report directly from the raw tables.

The historical reports here are computed from a full backfill. In a warehouse run they read the stored
history tables instead, and all reports share a single pass over the raw prices.
"""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import brokers, companies, daily, dimensions, historical, prices
from bourselake.plans.common import (
    read_bars,
    read_latest_broker_summary,
    read_live_bars,
    read_raw_prices,
    store_in_warehouse,
)
from bourselake.sources.tables import read_table


def dim_company(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the company dimension from the latest day's distinct symbols and names."""
    return store_in_warehouse(
        "dim_company",
        dimensions.companies(read_live_bars(spark, source_dir)),
        output_dir,
    )


def dim_market(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the market session dimension from the latest day's snapshot labels, with a hashed surrogate key."""
    return store_in_warehouse(
        "dim_market",
        dimensions.market_sessions(read_live_bars(spark, source_dir)),
        output_dir,
    )


def broker_pressure(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each stock's buying and selling pressure, top brokers and sentiment for the latest week."""
    summary = read_latest_broker_summary(spark, source_dir)
    return store_in_warehouse("broker_pressure", brokers.pressure(summary), output_dir)


def companies_not_traded(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report registered companies with no price on the latest day. Empty if any price has a null symbol."""
    conformed = companies.conformed(read_table(spark, source_dir, "company"))
    # Deduplication never removes a symbol, so the day's raw rows can be used instead of its bars.
    latest_prices = prices.latest_day_rows(read_raw_prices(spark, source_dir))
    return store_in_warehouse(
        "companies_not_traded",
        companies.not_traded(conformed, latest_prices),
        output_dir,
    )


def daily_market_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report market totals, mean return, and gainer and loser counts for the latest snapshot day."""
    report = daily.market_summary(read_live_bars(spark, source_dir))
    return store_in_warehouse("daily_market_summary", report, output_dir)


def daily_top_amount(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the latest session's top 10 bars by turnover."""
    return store_in_warehouse(
        "daily_top_amount",
        daily.top_amount(read_live_bars(spark, source_dir)),
        output_dir,
    )


def daily_top_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the latest session's top 10 bars by volume."""
    return store_in_warehouse(
        "daily_top_volume",
        daily.top_volume(read_live_bars(spark, source_dir)),
        output_dir,
    )


def daily_most_volatile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the latest session's top 10 bars by price range as a percentage of the previous close."""
    return store_in_warehouse(
        "daily_most_volatile",
        daily.most_volatile(read_live_bars(spark, source_dir)),
        output_dir,
    )


def daily_gainers_losers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the latest session's top 10 gainers and top 10 losers by percent change."""
    report = daily.gainers_and_losers(read_live_bars(spark, source_dir))
    return store_in_warehouse("daily_gainers_losers", report, output_dir)


def history_top_amount(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the all-time top 10 stocks by turnover."""
    return store_in_warehouse(
        "history_top_amount",
        historical.top_amount(read_bars(spark, source_dir)),
        output_dir,
    )


def history_top_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the all-time top 10 stocks by volume."""
    return store_in_warehouse(
        "history_top_volume",
        historical.top_volume(read_bars(spark, source_dir)),
        output_dir,
    )


def history_market_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report all-time market totals, mean return, and counts of rising and falling bars in a single row."""
    report = historical.market_summary(read_bars(spark, source_dir))
    return store_in_warehouse("history_market_summary", report, output_dir)


def history_most_volatile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the all-time top 10 stocks by annualised volatility."""
    report = historical.most_volatile(read_bars(spark, source_dir))
    return store_in_warehouse("history_most_volatile", report, output_dir)


def history_gainers_losers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the all-time top and bottom 100 stocks by mean percent change."""
    report = historical.gainers_and_losers(read_bars(spark, source_dir))
    return store_in_warehouse("history_gainers_losers", report, output_dir)
