"""Shard a corpus with a two-pass external shuffle, using only DataFrame operations.

The first pass assigns rows to memory-sized buckets by a seeded hash. The second permutes each bucket with
Fisher-Yates and writes it. The concatenated buckets form a uniform shuffle of the corpus, which is split into
shards whose row counts differ by at most one.

Each task processes a few consecutive buckets. Its load is therefore independent of the corpus size and the number
of shuffle partitions, and it writes one contiguous range of the output instead of a small file in every shard.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourselake.llm.corpus import pack_row, unpack_row
from bourselake.llm.prefix_sums import with_prefix_sum
from bourselake.operators.rows import with_column_evaluated_once
from bourselake.scratch import materialize

# Per-row memory overhead, mostly from computing the permutation.
_BYTES_PER_ROW = 512
# The default JSON options omit nulls and microseconds, so distinct rows could serialise identically.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    size: Column,
    key: str = "doc_id",
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
    buckets_per_task: int = 8,
) -> DataFrame:
    """Write `df` in seeded random order to Parquet partitions `path/shard=N`, and return the written rows.

    All columns are preserved, and `shard` and `slot` (a contiguous zero-based index within the shard) are added.
    `size` estimates each row's bytes, treating null as zero, and determines the number of buckets. The order depends
    on the data, `seed` and `bucket_bytes`, but not on the partitioning or `buckets_per_task`. Reading a shard's files
    in part-number order returns its rows in slot order. `path` must not exist.

    Null keys, duplicate keys and duplicate rows are all kept and shuffled independently. If there are fewer
    rows than shards, some shards are empty and have no directory.
    """
    keyed_df = df.select(
        F.xxhash64(F.lit(seed), key).alias("ticket"), size.alias("size"), pack_row(df)
    )
    num_rows, num_keys, total_bytes = keyed_df.agg(
        F.count("*"), F.count_distinct("ticket"), F.sum("size")
    ).first()
    num_buckets = max(
        1, math.ceil(((total_bytes or 0) + num_rows * _BYTES_PER_ROW) / bucket_bytes)
    )
    shuffle_input = (
        keyed_df.drop("size")
        if num_keys == num_rows
        else _with_row_shuffle_keys(keyed_df, seed)
    )
    bucketed_df = shuffle_input.withColumn(
        "bucket", F.pmod("ticket", F.lit(num_buckets))
    )

    bucket_sizes = materialize(
        bucketed_df.groupBy("bucket").agg(F.count("*").cast("int").alias("rows"))
    )
    bucket_offsets = with_prefix_sum(
        bucket_sizes,
        "rows",
        "bucket",
        F.shiftright("bucket", num_buckets.bit_length() // 2),
    )
    permutations = with_fisher_yates(
        bucket_offsets, "rows", F.xxhash64(F.lit(seed), "bucket")
    ).select("bucket", "before", "places")

    num_tasks = min(
        num_buckets,
        max(
            math.ceil(num_buckets / buckets_per_task),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    task_id = F.expr(f"int(bucket * {num_tasks} div {num_buckets})")
    bucketed_df, permutations = (
        side.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for side in (bucketed_df, permutations)
    )

    row_number = F.row_number().over(
        Window.partitionBy("task", "bucket").orderBy(*shuffle_input.drop("row").columns)
    )
    # A sort-merge join reads each bucket's permutation in place and prevents broadcasting all the permutations.
    joined_df = bucketed_df.withColumn("arrival", row_number).join(
        permutations.hint("merge"), ["task", "bucket"]
    )
    positioned_df = joined_df.selectExpr(
        "row", "before + element_at(places, arrival) AS position"
    )
    sharded_df = positioned_df.withColumn(
        "shard", F.expr(f"int(position * {num_shards:d} div {max(num_rows, 1)})")
    )
    slot = F.expr(
        f"position - (shard * {num_rows}L + {num_shards:d} - 1) div {num_shards:d}"
    )
    result = unpack_row(
        sharded_df, slot=slot, shard=F.col("shard")
    ).sortWithinPartitions("shard", "slot")
    result.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(result.schema).parquet(path)


def _with_row_shuffle_keys(df: DataFrame, seed: int) -> DataFrame:
    """Derive shuffle keys (`ticket`) from entire rows, for inputs with duplicate keys.

    Identical rows are aggregated for this shuffle, then expanded into numbered copies. Rows are compared by the
    SHA-256 of their JSON, so columns may be of any type, and counting the rows per bucket shuffles only digests.
    """
    digest = F.unhex(F.sha2(F.to_json("row", _LOSSLESS_JSON_OPTIONS), 256)).alias(
        "digest"
    )
    row_counts = df.groupBy(digest).agg(
        F.count("*").alias("copies"), F.any_value("row").alias("row")
    )
    # Explode in two stages to keep the arrays small for heavily duplicated rows.
    chunks = row_counts.selectExpr(
        "*", "explode(sequence(0, copies - 1, 65536)) AS base"
    )
    copies = chunks.selectExpr(
        "row",
        "digest",
        "explode(sequence(base, least(base + 65536, copies) - 1)) AS copy",
    )
    return copies.select(
        F.xxhash64(F.lit(seed), "digest", "copy").alias("ticket"), "digest", "row"
    )


def with_fisher_yates(df: DataFrame, count_col: str, seed: Column) -> DataFrame:
    """Add `places`, the final position of each of `count_col` items after a Fisher-Yates shuffle.

    Step i swaps position i with `xxhash64(seed, i) mod (i + 1)`. SQL arrays are immutable, so applying the swaps
    one by one would take quadratic time. Each item's moves are traced instead. Step i makes two moves: move 2i+1
    puts item i at the drawn position, and move 2i puts the displaced item at position i. A move's successor is
    move 2k, where k is the next step to draw its position. Sorting the moves by position gives each its successor,
    and pointer doubling finds every item's final move.
    """
    size = F.col(count_col)

    def get_position(move: Column) -> Column:
        step = F.shiftright(move, 1)
        return F.when(move % 2 == 0, step).otherwise(
            F.pmod(F.xxhash64(seed, step), step + 1).cast("int")
        )

    def with_position(move: Column) -> Column:
        return F.struct(get_position(move).alias("place"), move.alias("stay"))

    def with_successor(entry: Column, index: Column) -> Column:
        next_entry = F.get("places", index + 1)
        successor = F.when(
            next_entry["place"] == entry["place"], next_entry["stay"].bitwiseAND(-2)
        )
        return F.struct(
            entry["stay"].alias("stay"),
            successor.otherwise(entry["stay"]).alias("successor"),
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(pointers, lambda move: F.get(pointers, move))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(size)))
    steps = [
        F.sort_array(F.transform(F.sequence(F.lit(0), 2 * size - 1), with_position)),
        F.aggregate(
            passes,
            F.sort_array(F.transform("places", with_successor))["successor"],
            double_pointers,
        ),
        F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda item: get_position(F.get("places", 2 * item + 1)),
        ),
    ]
    for step in steps:
        df = with_column_evaluated_once(df, "places", step)
    return df
