"""Deduplicate, rank and number rows without sending a large group to a single task.

Every `order` must be a total ordering of the rows it compares, or task retries could produce different results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourselake.scratch import materialize

# Size of the duplicate-key Bloom filter in 64-bit words. About 1% false positives at five million duplicate keys.
_FILTER_WORDS = 1 << 20


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`. Null keys are grouped together.

    Spark limits each group to `k` rows per input partition before the shuffle, so skewed groups
    stay small. Prepending a hash to the keys lets both sorts compare one number per row instead
    of comparing strings.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).filter(f"rank <= {k:d}")


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_k_per_group(rows, keys, order, 1).drop("rank")


def keep_first_in_place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate like `keep_first`, but avoid sorting or shuffling rows whose key is unique.

    Only key hashes are counted. Duplicate hashes are broadcast as a Bloom filter of bounded size, and matching
    rows are compared on their full keys, so a false positive shuffles an extra row without changing the result.
    `rows` is scanned three times, so it should be cheap to read and must be deterministic.
    """
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(_FILTER_WORDS))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = F.broadcast(bloom_filter).join(
        hashed.withColumn("_word", word_index), "_word", "right"
    )
    maybe_duplicate = F.equal_null(bit_mask.bitwiseAND(F.col("_bits")), bit_mask)
    deduped = keep_first(
        probed.filter(maybe_duplicate).drop("_hash", "_word", "_bits"), keys, order
    )
    return deduped.unionByName(
        probed.filter(~maybe_duplicate).drop("_hash", "_word", "_bits")
    )


def top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows overall with a 1-based `rank`. The limit is applied before the window."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_leaderboard(
    rows: DataFrame,
    label: str,
    scores: Mapping[str, Column],
    tie_breakers: Sequence[Column],
    k: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute several top-k leaderboards in one pass, such as gainers and losers.

    `scores` maps each leaderboard's name, written to the `label` column, to its ranking expression,
    sorted descending with nulls last. Rankings are partitioned by the `within` columns.
    """
    boards = F.array(
        *[
            F.struct(F.lit(name).alias(label), score.alias("_score"))
            for name, score in scores.items()
        ]
    )
    entries = rows.select("*", F.inline(boards))
    # Doubles compare much faster than wide decimals, so the exact score is only used to resolve near ties.
    order = [
        F.col("_score").cast("double").desc_nulls_last(),
        F.desc("_score"),
        *tie_breakers,
    ]
    return top_k_per_group(entries, [*within, label], order, k).drop("_score")


def number_rows(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers as a bigint column, without a single-partition sort.

    Rows are sorted into range partitions and materialized with their positions, so that task retries
    cannot change the numbering. Offsets come from a running sum over one row count per partition.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(rows.orderBy(*order).withColumns(position_cols))
    partition_stats = indexed.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (cumulative_count - F.col("last_place")).alias("_shift")
    )
    numbered = indexed.join(F.broadcast(offsets), "_slice").withColumn(
        name, F.expr("_place + _shift")
    )
    return numbered.drop(*position_cols, "_shift")
