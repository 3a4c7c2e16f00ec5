"""Dashboard indicators computed from closing bars.

There is one closing bar per stock and day, so window partition size is bounded by the number of trading
days. Lookback periods are measured in the stock's own bars, not calendar days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import (
    MILLION,
    mean,
    to_micro_units,
    percent_change,
    sum_as_bigint,
)
from bourselake.operators.ranking import number_rows
from bourselake.operators.rows import filter_to_max_value
from bourselake.operators.smoothing import with_exponential_moving_averages
from bourselake.scratch import materialize

WEEK, MONTH = 7, 30


def stock_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by trade date."""
    return Window.partitionBy("stock_symbol").orderBy("trade_date")


def trailing_window(length: int) -> WindowSpec:
    """Return a per-stock rolling window of up to `length` bars, ending at the current bar."""
    return stock_window().rowsBetween(1 - length, 0)


def market_daily(closing: DataFrame) -> DataFrame:
    """Aggregate the number of companies traded, total volume and mean closing price per trading day."""
    return closing.groupBy("trade_date").agg(
        F.count("*").alias("companies_traded"),
        sum_as_bigint("volume").alias("total_volume"),
        mean("closing_price").alias("avg_closing_price"),
    )


def momentum(closing: DataFrame) -> DataFrame:
    """Compute the percent change in closing price over 1, 7 and 30 bars."""
    lookbacks = {"daily_return_pct": 1, "pct_change_7d": WEEK, "pct_change_30d": MONTH}
    changes = closing.withColumns(
        {name: _lagged_percent_change(lookback) for name, lookback in lookbacks.items()}
    )
    # The hash key is larger than the rest of the row, so add it after the shuffle.
    company_key = F.md5("stock_symbol").alias("company_key")
    return changes.select(
        "stock_symbol", "trade_date", company_key, "closing_price", *lookbacks
    )


def volatility(closing: DataFrame) -> DataFrame:
    """Compute the rolling 30-bar count, mean and sample standard deviation of percent changes."""
    month_window = trailing_window(MONTH)
    return closing.withColumn("change", to_micro_units(F.col("percent_change"))).select(
        "stock_symbol",
        "trade_date",
        F.count("change").over(month_window).alias("observations"),
        (F.avg("change").over(month_window) / MILLION).alias("avg_pct_change_30d"),
        (F.stddev_samp("change").over(month_window) / MILLION).alias(
            "stddev_pct_change_30d"
        ),
    )


def liquidity(closing: DataFrame) -> DataFrame:
    """Compute rolling 7- and 30-bar mean volume, and each day's percent difference from the 30-bar mean."""
    return closing.select(
        "stock_symbol",
        "trade_date",
        "volume",
        F.avg("volume").over(trailing_window(WEEK)).alias("avg_volume_7d"),
        F.avg("volume").over(trailing_window(MONTH)).alias("avg_volume_30d"),
    ).withColumn(
        "volume_vs_30d_pct", percent_change(F.col("volume"), F.col("avg_volume_30d"))
    )


def latest_movers(latest_closing: DataFrame) -> DataFrame:
    """Return each stock's last traded price, point change and percent change as reported by the feed."""
    return latest_closing.selectExpr(
        "stock_symbol",
        "trade_date",
        "closing_price AS ltp",
        "difference_rs AS point_change",
        "percent_change AS pct_change",
    )


def latest_turnover(latest_closing: DataFrame) -> DataFrame:
    """Rank all stocks by descending turnover, nulls last."""
    stocks = latest_closing.selectExpr(
        "stock_symbol", "trade_date", "amount AS turnover", "closing_price AS ltp"
    )
    return number_rows(
        stocks, [F.desc_nulls_last("turnover"), F.asc("stock_symbol")], "rank"
    )


def weekly_movers(closing: DataFrame) -> DataFrame:
    """Compute the 7-bar percent change and direction for stocks that traded on the latest date."""
    return _find_movers(closing, WEEK, "weekly_direction")


def monthly_movers(closing: DataFrame) -> DataFrame:
    """Compute the 30-bar percent change and direction for stocks that traded on the latest date."""
    return _find_movers(closing, MONTH, "monthly_direction")


def smoothed_prices(closing: DataFrame) -> DataFrame:
    """Compute exponential moving averages of each stock's closing price, with spans of 7 and 30 bars."""
    closes = closing.select("stock_symbol", "trade_date", "closing_price").filter(
        "closing_price IS NOT NULL"
    )
    spans = {"ema_7": WEEK, "ema_30": MONTH}
    return with_exponential_moving_averages(
        closes, "stock_symbol", "trade_date", "closing_price", spans
    )


def _lagged_percent_change(lookback: int) -> Column:
    return percent_change(
        F.col("closing_price"), F.lag("closing_price", lookback).over(stock_window())
    )


def _find_movers(closing: DataFrame, lookback: int, direction_col: str) -> DataFrame:
    change_col = f"pct_change_{lookback}d"
    last_bars = (
        closing.withColumns(
            {
                change_col: _lagged_percent_change(lookback),
                "next_date": F.lead("trade_date").over(stock_window()),
            }
        )
        .filter("next_date IS NULL")
        .selectExpr("stock_symbol", "trade_date", "closing_price AS ltp", change_col)
    )
    label = (
        F.when(F.col(change_col) > 0, "Gain")
        .when(F.col(change_col) < 0, "Loss")
        .otherwise("Flat")
    )
    return filter_to_max_value(materialize(last_bars), "trade_date").withColumn(
        direction_col, label
    )
