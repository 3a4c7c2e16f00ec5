"""Market analytics over closing bars: sectors, price bands, monthly bars, leaderboards and betas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import mean, sum_money, percent_of, sum_as_bigint
from bourselake.models import dimensions
from bourselake.models.daily import TOP_N, breadth_aggregates
from bourselake.operators.ranking import keep_first, top_k_per_leaderboard
from bourselake.schemas import MONEY_TOTAL
from bourselake.scratch import materialize

MIN_BETA_OBSERVATIONS = 30


def compute_sector_performance(closing: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute turnover, mean return and breadth per day and sector. `companies` must have one row per company.

    A symbol shared by several companies maps to the one with the lowest id, so each bar is counted once.
    """
    sectors = keep_first(companies, ["stock_symbol"], [F.asc_nulls_last("company_id")])
    daily_turnover = F.sum("total_amount").over(Window.partitionBy("trade_date"))
    return (
        closing.join(
            sectors.select("stock_symbol", "sector_name"), "stock_symbol", "left"
        )
        .fillna({"sector_name": "UNKNOWN"})
        .groupBy("trade_date", "sector_name")
        .agg(
            F.count("*").alias("stocks"),
            sum_money("amount").alias("total_amount"),
            mean("percent_change").alias("avg_return"),
            *breadth_aggregates(),
        )
        .withColumn(
            "turnover_share_pct", percent_of(F.col("total_amount"), daily_turnover)
        )
    )


def aggregate_by_price_band(closing: DataFrame) -> DataFrame:
    """Aggregate trading activity by day and price band. Null or unmatched prices go to band 0, 'Unbanded'."""
    price = F.col("closing_price")
    band_cases = [
        F.when(price.between(lower, upper), key)
        for key, _, lower, upper in dimensions.PRICE_BANDS
    ]
    band_names = dimensions.price_bands(closing.sparkSession).select(
        "price_band_key", "band_name"
    )
    return (
        closing.withColumn("price_band_key", F.coalesce(*band_cases, F.lit(0)))
        .join(F.broadcast(band_names), "price_band_key", "left")
        .fillna({"band_name": "Unbanded"})
        .groupBy("trade_date", "price_band_key", "band_name")
        .agg(
            F.count("*").alias("stocks"),
            sum_as_bigint("volume").alias("total_volume"),
            sum_money("amount").alias("total_amount"),
            mean("percent_change").alias("avg_return"),
        )
    )


def build_monthly_bars(closing: DataFrame) -> DataFrame:
    """Build monthly OHLC bars and totals per stock, for dates covered by the calendar dimension."""
    calendar = dimensions.calendar(closing.sparkSession)
    return (
        closing.join(F.broadcast(calendar), "trade_date")
        .groupBy("stock_symbol", "year", "quarter", "month")
        .agg(
            F.count("*").alias("trading_days"),
            F.expr(
                "min_by(opening_price, trade_date) FILTER (WHERE opening_price IS NOT NULL) AS opening_price"
            ),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
            F.expr(
                "max_by(closing_price, trade_date) FILTER (WHERE closing_price IS NOT NULL) AS closing_price"
            ),
            sum_as_bigint("volume").alias("total_volume"),
            sum_money("amount").alias("total_amount"),
        )
    )


def build_trading_calendar(closing: DataFrame) -> DataFrame:
    """Build a calendar from the first to the last trade date, with the number of stocks traded each day."""
    sessions = materialize(
        closing.groupBy("trade_date").agg(F.count("*").alias("stocks"))
    )
    date_range = sessions.agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    return (
        dimensions.build_calendar(date_range)
        .join(F.broadcast(sessions), "trade_date", "left")
        .withColumn("is_market_day", F.isnotnull("stocks"))
        .fillna({"stocks": 0})
    )


def leaderboards(closing: DataFrame) -> DataFrame:
    """Return each day's top ten by turnover, volume, gain and loss, with the ranked value as `measure`."""
    amount, volume, change = (
        F.col(name).cast(MONEY_TOTAL) for name in ("amount", "volume", "percent_change")
    )
    scores = {"amount": amount, "volume": volume, "gainer": change, "loser": -change}
    ranked = top_k_per_leaderboard(
        closing, "board", scores, [F.asc("stock_symbol")], TOP_N, ["trade_date"]
    )
    board = F.col("board")
    measure = (
        F.when(board == "amount", amount)
        .when(board == "volume", volume)
        .otherwise(change)
    )
    entries = ranked.select(
        "trade_date", "board", "rank", "stock_symbol", measure.alias("measure")
    )
    return entries.filter("measure IS NOT NULL")


def compute_betas(closing: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each stock's daily returns on the mean market return.

    Beta, alpha and `r_squared` are null if the market return is constant; `r_squared` also if the stock's is.
    """
    returns = materialize(
        closing.select("stock_symbol", "trade_date", "percent_change").dropna()
    )
    # One row per trading day, so small enough to broadcast.
    market_returns = returns.groupBy("trade_date").agg(
        mean("percent_change").alias("market")
    )
    market_varies, stock_varies = (
        F.min(name) < F.max(name) for name in ("market", "own")
    )
    return (
        returns.join(F.broadcast(market_returns), "trade_date")
        .withColumn("own", F.col("percent_change").cast("double"))
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("observations"),
            F.when(market_varies, F.regr_slope("own", "market")).alias("beta"),
            F.when(market_varies, F.regr_intercept("own", "market")).alias("alpha"),
            F.when(market_varies & stock_varies, F.regr_r2("own", "market")).alias(
                "r_squared"
            ),
        )
        .filter(F.col("observations") >= MIN_BETA_OBSERVATIONS)
    )
