"""Reports on live bars (those from the latest snapshot day). The input grain is the snapshot, not the stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import (
    sum_money,
    rounded_mean,
    rounded_ratio,
    sum_as_bigint,
)
from bourselake.operators.ranking import top_k, top_k_per_leaderboard
from bourselake.operators.rows import filter_to_max_value

TOP_N = 10


def breadth_aggregates() -> list[Column]:
    """Return aggregate expressions that count advancing and declining bars."""
    return [
        F.expr("count_if(percent_change > 0) AS gainers"),
        F.expr("count_if(percent_change < 0) AS losers"),
    ]


def market_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for stock count, volume, turnover, mean return and market breadth."""
    return [
        F.count_distinct("stock_symbol").alias("total_stocks"),
        sum_as_bigint("volume").alias("total_volume"),
        sum_money("amount").alias("total_amount"),
        rounded_mean("percent_change", 6).alias("avg_return"),
        *breadth_aggregates(),
    ]


def market_summary(live_bars: DataFrame) -> DataFrame:
    """Aggregate market totals per trade date. A redelivered old session or a null date gets its own row."""
    return live_bars.groupBy("trade_date").agg(*market_summary_aggregates())


def top_amount(live_bars: DataFrame) -> DataFrame:
    """Return the latest session's top bars by turnover."""
    return _rank_by_measure(live_bars, "amount")


def top_volume(live_bars: DataFrame) -> DataFrame:
    """Return the latest session's top bars by volume."""
    return _rank_by_measure(live_bars, "volume")


def most_volatile(live_bars: DataFrame) -> DataFrame:
    """Return the latest session's top bars by price range relative to the previous close.

    Bars with a null or zero previous close have null volatility; they sort last but are still ranked.
    """
    ranges = _get_latest_session(live_bars).withColumn(
        "true_range", F.expr("max_price - min_price")
    )
    volatility_desc = F.try_divide("true_range", "previous_closing").desc_nulls_last()
    return top_k(
        ranges.filter("true_range IS NOT NULL"),
        [volatility_desc, *_tie_breakers()],
        TOP_N,
    ).select(
        "stock_symbol",
        "company_name",
        "trade_date",
        "max_price",
        "min_price",
        "true_range",
        rounded_ratio(100 * F.col("true_range"), F.col("previous_closing"), 4).alias(
            "volatility_pct"
        ),
        "percent_change",
        "volume",
        "rank",
    )


def gainers_and_losers(live_bars: DataFrame) -> DataFrame:
    """Rank the latest session's top gainers and losers by percent change. With few bars, the lists can overlap."""
    valid_bars = _get_latest_session(live_bars).filter("percent_change IS NOT NULL")
    sides = {"gainer": F.col("percent_change"), "loser": F.negative("percent_change")}
    return top_k_per_leaderboard(
        valid_bars, "side", sides, _tie_breakers(), TOP_N
    ).select(
        "stock_symbol",
        "company_name",
        "trade_date",
        "previous_closing",
        "closing_price",
        "percent_change",
        "change_rs",
        "volume",
        "rank",
        "side",
    )


def _get_latest_session(live_bars: DataFrame) -> DataFrame:
    return filter_to_max_value(live_bars, "trade_date").withColumnRenamed(
        "difference_rs", "change_rs"
    )


def _tie_breakers() -> list[Column]:
    return [
        F.asc_nulls_last("stock_symbol"),
        F.asc("as_of_date"),
        F.asc("stock_date_key"),
    ]


def _rank_by_measure(live_bars: DataFrame, measure: str) -> DataFrame:
    valid_bars = _get_latest_session(live_bars).filter(F.isnotnull(measure))
    return top_k(valid_bars, [F.desc(measure), *_tie_breakers()], TOP_N).select(
        "stock_symbol",
        "company_name",
        "trade_date",
        measure,
        "closing_price",
        "percent_change",
        "change_rs",
        "rank",
    )
