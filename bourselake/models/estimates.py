"""Approximate market statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.scratch import materialize

# 2^14 registers per sketch: at most 16 KB, with a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14
# The relative rank error of a daily quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_daily_sketches(parsed_rows: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of stocks and snapshots per trade date."""
    valid_rows = parsed_rows.dropna(subset=["stock_symbol", "as_of_date", "trade_date"])
    # Hash symbols first because sketches ignore empty strings, and a blank symbol still counts as a stock.
    return valid_rows.groupBy("trade_date").agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(F.xxhash64("stock_symbol"), SKETCH_SIZE_LOG2).alias("stocks"),
        F.hll_sketch_agg(F.xxhash64("stock_date_key"), SKETCH_SIZE_LOG2).alias(
            "snapshots"
        ),
    )


def estimate_market_breadth(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct stocks and snapshots per day, per month and overall."""
    day = F.col("trade_date").cast("string")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("month"),
        F.substring(day, 1, 7),
        F.lit("all"),
        F.lit("all"),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("stocks")).alias("approx_stocks"),
            F.hll_sketch_estimate(F.hll_union_agg("snapshots")).alias(
                "approx_snapshots"
            ),
        )
    )


def estimate_return_quantiles(closing: DataFrame) -> DataFrame:
    """Estimate daily quantiles of percent change and turnover. Each result is an observed value.

    Spark computes approximate percentiles as doubles, which are less precise than monetary decimals.
    A second pass therefore maps each estimate back to its exact decimal value.
    """
    measures = materialize(closing.select("trade_date", "percent_change", "amount"))
    values = measures.unpivot(
        "trade_date", ["percent_change", "amount"], "measure", "value"
    ).dropna()
    values = values.withColumn("rough", F.col("value").cast("double"))
    # Only two rows per trading day, so this is small enough to broadcast.
    estimates = values.groupBy("trade_date", "measure").agg(
        F.percentile_approx("rough", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        )
    )
    exact_aggs = [
        F.expr(f"min(value) FILTER (WHERE rough = estimates[{i}]) AS {name}")
        for i, name in enumerate(QUANTILES)
    ]
    return (
        values.join(F.broadcast(estimates), ["trade_date", "measure"])
        .groupBy("trade_date", "measure")
        .agg(F.count("*").alias("observations"), *exact_aggs)
    )
