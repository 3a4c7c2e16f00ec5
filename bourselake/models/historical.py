"""Reports over the full price history. All snapshots are included, and a renamed stock forms two groups."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import (
    as_decimal,
    sum_as_decimal,
    sum_money,
    rounded_mean,
    sum_as_bigint,
)
from bourselake.models.daily import market_summary_aggregates
from bourselake.operators.ranking import top_k, top_k_per_leaderboard

TOP_N = 10
MOVERS_PER_SIDE = 100
TRADING_DAYS_PER_YEAR = 252

_STOCK_KEYS = ("stock_symbol", "company_name")


def top_amount(history: DataFrame) -> DataFrame:
    """Return the top stocks by total turnover. Null amounts count as 0, including in the mean."""
    amount = F.coalesce("amount", F.lit(0))
    stocks = history.groupBy(*_STOCK_KEYS).agg(
        _count_trading_days("no_of_day"),
        sum_money("amount").alias("total_amount"),
        rounded_mean(amount, 2).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
    )
    return top_k(stocks, [F.desc("total_amount"), *_tie_breakers()], TOP_N)


def top_volume(history: DataFrame) -> DataFrame:
    """Return the top stocks by total volume. Null volumes count as 0, including in the mean."""
    volume = F.coalesce("volume", F.lit(0))
    stocks = history.groupBy(*_STOCK_KEYS).agg(
        _count_trading_days("no_of_day"),
        sum_as_bigint("volume").alias("total_volume"),
        rounded_mean(as_decimal(volume), 2).alias("avg_volume"),
        F.max(volume).alias("max_volume"),
        sum_as_decimal("volume").alias("exact_volume"),
    )
    return top_k(stocks, [F.desc("exact_volume"), *_tie_breakers()], TOP_N).drop(
        "exact_volume"
    )


def market_summary(history: DataFrame) -> DataFrame:
    """Aggregate market totals into one row. For empty input, both distinct counts are 0 and the rest are null."""
    return history.agg(
        *market_summary_aggregates(),
        _count_trading_days("no_of_day"),
        F.count("*").alias("bars")
    ).selectExpr(
        "total_stocks",
        "no_of_day",
        "total_volume",
        "total_amount",
        "avg_return",
        "if(bars > 0, gainers, NULL) AS gain_stocks",
        "if(bars > 0, losers, NULL) AS loss_stocks",
    )


def most_volatile(history: DataFrame) -> DataFrame:
    """Return the top stocks by annualised volatility, among those with returns on at least two days."""
    return_stddev = F.stddev_samp("percent_change")
    stocks = (
        history.filter("percent_change IS NOT NULL")
        .groupBy(*_STOCK_KEYS)
        .agg(
            _count_trading_days("total_trading_days"),
            F.round(return_stddev, 6).alias("daily_volatility_sd"),
            F.round(return_stddev * math.sqrt(TRADING_DAYS_PER_YEAR), 6).alias(
                "annualized_volatility_sd"
            ),
            rounded_mean("percent_change", 6).alias("avg_daily_return_pct"),
            F.max("percent_change").alias("max_single_day_gain_pct"),
        )
    )
    return top_k(
        stocks.filter("total_trading_days > 1"),
        [F.desc("annualized_volatility_sd"), *_tie_breakers()],
        TOP_N,
    )


def gainers_and_losers(history: DataFrame) -> DataFrame:
    """Rank the top gainers and losers by mean percent change. Null means sort last in both lists."""
    stocks = history.groupBy(*_STOCK_KEYS).agg(
        _count_trading_days("no_of_day"),
        rounded_mean("percent_change", 6).alias("avg_percent_change"),
        F.count_if(F.col("percent_change") > 0).alias("gain_days"),
        F.count_if(F.col("percent_change") < 0).alias("loss_days"),
        rounded_mean("difference_rs", 6).alias("change_rs"),
        rounded_mean(as_decimal(F.col("volume")), 2).alias("avg_volume"),
    )
    sides = {
        "gainer": F.col("avg_percent_change"),
        "loser": F.negative("avg_percent_change"),
    }
    return top_k_per_leaderboard(
        stocks, "side", sides, _tie_breakers(), MOVERS_PER_SIDE
    ).select(*stocks.columns, "rank", "side")


def _count_trading_days(alias: str) -> Column:
    return F.count_distinct("trade_date").alias(alias)


def _tie_breakers() -> list[Column]:
    return [F.asc_nulls_last(name) for name in _STOCK_KEYS]
