"""Broker activity models: staged scrapes, weekly summaries, buy/sell pressure and traded value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import (
    as_decimal,
    sum_as_decimal,
    sum_money,
    round_to_bigint,
    percent_change,
    percent_of,
    rounded_ratio,
    sum_as_bigint,
)
from bourselake.functions.parsing import to_period, to_timestamp
from bourselake.operators.joins import lookup_join, as_of_join
from bourselake.operators.ranking import keep_first, top_k_per_leaderboard
from bourselake.operators.rows import filter_to_max_value
from bourselake.scratch import materialize

# Minimum buy or sell share of traded quantity, in percent, for a bullish or bearish sentiment.
SENTIMENT_THRESHOLD_PCT = 60
LEADERS_PER_SIDE = 3
FORWARD_SESSIONS = 7

STOCK_WEEK_KEYS = ("scraped_date", "symbol", "period_range")


def staged(raw: DataFrame, *kept: str) -> DataFrame:
    """Stage raw broker rows with absolute integer quantities and parsed timestamps, passing through `kept` columns."""
    return raw.withColumn("scraped_at", to_timestamp("scraped_at")).select(
        F.col("broker").alias("broker_id"),
        "symbol",
        F.col("type").alias("transaction_type"),
        round_to_bigint(F.abs("quantity")).alias("quantity"),
        "scraped_at",
        F.to_date("scraped_at").alias("scraped_date"),
        "period_range",
        *kept,
    )


def get_latest_scrapes(staged_rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest scrape per date, stock, period, broker and transaction type."""
    order = [F.desc("scraped_at"), F.desc_nulls_last("quantity")]
    dated_rows = staged_rows.filter("scraped_date IS NOT NULL")
    return keep_first(
        dated_rows, [*STOCK_WEEK_KEYS, "broker_id", "transaction_type"], order
    )


def with_side_quantities(scrapes: DataFrame) -> DataFrame:
    """Split quantity into `buy_qty` and `sell_qty`. Null quantities and other transaction types count as 0."""
    return scrapes.withColumns(
        {
            f"{side}_qty": F.expr(
                f"if(lower(trim(transaction_type)) = '{side}', coalesce(quantity, 0), 0)"
            )
            for side in ("buy", "sell")
        }
    )


def summary(staged_rows: DataFrame) -> DataFrame:
    """Aggregate buy, sell and net quantities per scrape date, stock, broker and period."""
    return (
        with_side_quantities(get_latest_scrapes(staged_rows))
        .groupBy("scraped_date", "symbol", "broker_id", "period_range")
        .agg(
            F.try_sum("buy_qty").alias("buy_qty"),
            F.try_sum("sell_qty").alias("sell_qty"),
        )
        .withColumn("net_qty", F.expr("buy_qty - sell_qty"))
    )


def latest_summary(staged_rows: DataFrame) -> DataFrame:
    """Return the broker summary for the latest scrape date."""
    return summary(filter_to_max_value(staged_rows, "scraped_date"))


def compute_sentiment(quantities: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `buy_qty` and `sell_qty` totals, each side's share and the sentiment per stock and week."""
    totals = quantities.groupBy(*STOCK_WEEK_KEYS).agg(
        F.try_sum("buy_qty").alias("total_buy_qty"),
        F.try_sum("sell_qty").alias("total_sell_qty"),
        *extra_aggs,
    )
    buy_qty = as_decimal(F.col("total_buy_qty"))
    sell_qty = as_decimal(F.col("total_sell_qty"))
    total_qty = F.nullif(buy_qty + sell_qty, F.lit(0))
    threshold = total_qty * SENTIMENT_THRESHOLD_PCT
    status = (
        F.when(100 * buy_qty >= threshold, "BULLISH")
        .when(100 * sell_qty >= threshold, "BEARISH")
        .otherwise("NEUTRAL")
    )
    return totals.withColumns(
        {
            "weekly_buy_pressure_pct": rounded_ratio(100 * buy_qty, total_qty, 2),
            "weekly_sell_pressure_pct": rounded_ratio(100 * sell_qty, total_qty, 2),
            "sentiment_status": status,
        }
    )


def pressure(broker_summary: DataFrame) -> DataFrame:
    """Compute sentiment per stock and week, with the top net buyers and sellers formatted like '12 (340)'.

    Brokers are ranked across all periods of a stock and date but reported under their own period, so a
    stock scraped under two periods has null rank columns. The few top-ranked rows are unioned with the
    summary rows so that a single aggregation produces both the totals and the rank columns.
    """
    sides = {"buyer": F.col("net_qty"), "dumper": F.negative("net_qty")}
    tie_breakers = [F.asc_nulls_last("broker_id"), F.asc_nulls_last("period_range")]
    top_brokers = top_k_per_leaderboard(
        broker_summary,
        "side",
        sides,
        tie_breakers,
        LEADERS_PER_SIDE,
        ["scraped_date", "symbol"],
    )
    label = F.expr(
        "concat(broker_id, ' (', if(side = 'buyer', net_qty, abs(net_qty)), ')')"
    )
    has_keys = F.expr("symbol IS NOT NULL AND period_range IS NOT NULL")
    labels = top_brokers.select(
        *STOCK_WEEK_KEYS, "side", "rank", F.when(has_keys, label).alias("label")
    )

    rank_exprs = {
        f"rank_{rank}_{side}": f"max(label) FILTER (WHERE side = '{side}' AND rank = {rank})"
        for side in sides
        for rank in range(1, LEADERS_PER_SIDE + 1)
    }
    combined = broker_summary.unionByName(labels, allowMissingColumns=True)
    return compute_sentiment(
        combined, *[F.expr(f"{expr} AS {name}") for name, expr in rank_exprs.items()]
    ).select(
        "scraped_date",
        "period_range",
        "symbol",
        "total_buy_qty",
        "total_sell_qty",
        "weekly_buy_pressure_pct",
        "weekly_sell_pressure_pct",
        *rank_exprs,
        "sentiment_status",
    )


def compute_flow_value(broker_summary: DataFrame, closing: DataFrame) -> DataFrame:
    """Value each broker's buys and sells per scrape date at the last known close, and rank by turnover."""
    closes = _select_closes_for_join(closing.filter("closing_price IS NOT NULL"))
    positions = as_of_join(
        broker_summary.filter("broker_id IS NOT NULL"), closes, "symbol", "scraped_date"
    )
    value_exprs = {
        f"{side}_value": F.expr(f"{side}_qty * closing_price")
        for side in ("buy", "sell")
    }
    # Each window partition has one row per broker, regardless of trading activity.
    turnover_window = Window.partitionBy("scraped_date").orderBy(
        F.expr("buy_value + sell_value").desc(), "broker_id"
    )
    return (
        positions.withColumns(value_exprs)
        .groupBy("scraped_date", "broker_id")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.isnull("closing_price")).alias("unpriced_positions"),
            *[sum_money(name).alias(name) for name in value_exprs],
        )
        .withColumns(
            {
                "net_value": F.expr("buy_value - sell_value"),
                "rank": F.row_number().over(turnover_window),
            }
        )
    )


def compute_forward_returns(broker_summary: DataFrame, closing: DataFrame) -> DataFrame:
    """Aggregate stocks' seven-session forward returns per scrape date and sentiment."""
    symbol_window = Window.partitionBy("symbol").orderBy("scraped_date")
    forward_close = F.lead("closing_price", FORWARD_SESSIONS).over(symbol_window)
    returns = _select_closes_for_join(closing.filter("closing_price > 0")).select(
        "symbol",
        "scraped_date",
        percent_change(forward_close, F.col("closing_price")).alias("forward_return"),
    )
    return (
        as_of_join(
            compute_sentiment(broker_summary.filter("symbol IS NOT NULL")),
            returns,
            "symbol",
            "scraped_date",
        )
        .groupBy("scraped_date", "sentiment_status")
        .agg(
            F.count("*").alias("signals"),
            F.count("forward_return").alias("measured"),
            F.count_if(F.col("forward_return") > 0).alias("rises"),
            F.count_if(F.col("forward_return") < 0).alias("falls"),
            F.avg("forward_return").alias("avg_forward_return_pct"),
        )
    )


def compute_volume_shares(broker_summary: DataFrame, closing: DataFrame) -> DataFrame:
    """Compute the listed brokers' share of market volume per scrape date, stock and period.

    A period's session count and volume are differences of running totals, which avoids a range join to the bars.
    """
    grouped = broker_summary.filter(
        "symbol IS NOT NULL AND period_range IS NOT NULL"
    ).groupBy(*STOCK_WEEK_KEYS)
    totals = grouped.agg(
        *[
            sum_as_bigint(f"{side}_qty").alias(f"total_{side}_qty")
            for side in ("buy", "sell")
        ]
    )
    periods = materialize(
        totals.withColumn("period", to_period("period_range"))
    ).select("*", "period.*")
    window = Window.partitionBy("stock_symbol").orderBy("trade_date")
    running_totals = F.struct(
        F.count("*").over(window).alias("sessions"),
        sum_as_decimal("volume").over(window).alias("volume"),
    )
    series = materialize(
        closing.select("stock_symbol", "trade_date", running_totals.alias("running"))
    )
    for name, day in {
        "before": F.date_sub("period_start", 1),
        "through": F.col("period_end"),
    }.items():
        periods = as_of_join(
            periods.withColumn("day", day),
            series.toDF("symbol", "day", name),
            "symbol",
            "day",
        )

    sessions, volume = (
        F.zeroifnull(f"through.{x}") - F.zeroifnull(f"before.{x}")
        for x in ("sessions", "volume")
    )
    positive_volume = F.when(volume > 0, volume)
    return periods.select(
        *STOCK_WEEK_KEYS,
        "period_start",
        "period_end",
        "total_buy_qty",
        "total_sell_qty",
        sessions.alias("sessions"),
        volume.alias("market_volume"),
        *[
            percent_of(F.col(f"total_{side}_qty"), positive_volume).alias(
                f"{side}_share_pct"
            )
            for side in ("buy", "sell")
        ],
    )


def find_accumulation_streaks(broker_summary: DataFrame) -> DataFrame:
    """Find maximal streaks of two or more consecutive scrapes of a stock where a broker stays a net buyer or seller.

    Both windows have one row per scrape date in each partition, so partition size is bounded by the number of dates.
    """
    valid_rows = broker_summary.filter("symbol IS NOT NULL AND broker_id IS NOT NULL")
    net_quantities = materialize(
        valid_rows.groupBy("symbol", "broker_id", "scraped_date").agg(
            sum_as_decimal("net_qty").alias("net")
        )
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("scraped_date"))
    )
    scrapes = (
        net_quantities.select("symbol", "scraped_date")
        .distinct()
        .withColumn("age", recency_rank)
    )
    streak_keys = ["symbol", "broker_id", "direction"]
    return (
        lookup_join(
            net_quantities.filter("net != 0"), scrapes, ["symbol", "scraped_date"]
        )
        .withColumn("direction", F.expr("if(net > 0, 'accumulating', 'dumping')"))
        .withColumn(
            "run",
            F.col("age")
            - F.row_number().over(Window.partitionBy(*streak_keys).orderBy("age")),
        )
        .groupBy(*streak_keys, "run")
        .agg(
            F.min("scraped_date").alias("first_date"),
            F.max("scraped_date").alias("last_date"),
            F.count("*").alias("scrapes"),
            F.sum("net").try_cast("bigint").alias("net_qty"),
            (F.min("age") == 1).alias("ongoing"),
        )
        .filter("scrapes >= 2")
        .drop("run")
    )


def _select_closes_for_join(closing: DataFrame) -> DataFrame:
    return closing.selectExpr(
        "stock_symbol AS symbol", "trade_date AS scraped_date", "closing_price"
    )
