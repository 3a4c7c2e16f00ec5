"""Jobs that compute dashboard indicators from closing bars, one per stock and trading day.

Each job reads the raw prices directly, or the closing bars stored in `warehouse_dir` if given.
`warehouse_kpi_build` writes the closing bars and all indicators in a single pass over the raw prices.
"""

from pyspark.sql import DataFrame, SparkSession

from bourselake.models import indicators, prices
from bourselake.plans.common import read_closing_bars, read_raw_prices


def kpi_market_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the number of companies traded, total volume and mean closing price per trading day."""
    return indicators.market_daily(read_closing_bars(spark, source_dir, warehouse_dir))


def kpi_momentum(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the percent change in closing price over 1, 7 and 30 sessions per stock and day."""
    return indicators.momentum(read_closing_bars(spark, source_dir, warehouse_dir))


def kpi_volatility(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the 30-session rolling mean and standard deviation of returns per stock and day."""
    return indicators.volatility(read_closing_bars(spark, source_dir, warehouse_dir))


def kpi_liquidity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the volume and its 7- and 30-session moving averages per stock and day."""
    return indicators.liquidity(read_closing_bars(spark, source_dir, warehouse_dir))


def kpi_latest_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stock's last price and its change in points and percent for the latest session."""
    return indicators.latest_movers(
        prices.get_latest_closing_bars(read_raw_prices(spark, source_dir))
    )


def kpi_latest_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all stocks in the latest session by turnover."""
    return indicators.latest_turnover(
        prices.get_latest_closing_bars(read_raw_prices(spark, source_dir))
    )


def kpi_weekly_movers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the 7-session price change and its direction for each stock in the latest session."""
    return indicators.weekly_movers(read_closing_bars(spark, source_dir, warehouse_dir))


def kpi_monthly_movers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the 30-session price change and its direction for each stock in the latest session."""
    return indicators.monthly_movers(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )


def smoothed_price_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute 7- and 30-session exponential moving averages of each stock's close for chart trend lines."""
    return indicators.smoothed_prices(
        read_closing_bars(spark, source_dir, warehouse_dir)
    )
