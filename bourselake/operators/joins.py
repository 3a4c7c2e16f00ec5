"""Joins whose large side may be skewed and whose other side may be too big to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` table that has one row per join key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    and a table just grouped by the join keys would not be reshuffled. A null-safe condition is hashed
    differently from that grouping, so both sides are shuffled and the skew join optimization applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def null_aware_anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` is not in `other`, following SQL NOT IN null semantics.

    A null in `other` gives an empty result, and a null in `df` is kept only if `other` is empty. Spark's
    built-in NOT IN broadcasts `other` regardless of size; this handles nulls with a scalar subquery instead.
    """
    distinct_keys = other.select(key).distinct()
    has_null = distinct_keys.select(F.bool_or(F.isnull(key))).scalar()
    null_guard = has_null.isNull() | (~has_null & F.isnotnull(key))
    return lookup_join(df.filter(null_guard), distinct_keys, [key], "left_anti")


def as_of_join(df: DataFrame, series: DataFrame, key: str, date_col: str) -> DataFrame:
    """Join each row to the latest `series` row with the same key on or before its date.

    `series` must have at most one row per key and date. Only the distinct key and date pairs from `df` are
    unioned with it, so each window partition is bounded by the number of dates, regardless of row count.
    """
    values = F.struct(*[name for name in series.columns if name not in (key, date_col)])
    history = series.select(
        key, date_col, F.lit(False).alias("_asked"), values.alias("_values")
    )
    lookup_dates = df.select(key, date_col).distinct().withColumn("_asked", F.lit(True))
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = (
        history.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_values", F.last("_values", ignorenulls=True).over(as_of_window))
        .filter("_asked")
        .select(key, date_col, "_values.*")
    )
    return lookup_join(df, forward_filled, [key, date_col])
