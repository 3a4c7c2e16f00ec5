import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bourselake.llm import reports
from bourselake.llm.sharding import with_fisher_yates, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, read_rows, tuples


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in tuples(assignments):
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_permutation_matches_sequential_fisher_yates(spark):
    sizes_df = spark.range(1, 70).selectExpr(
        "id", "int(if(id = 69, 3000, id)) AS count"
    )
    swap_indices_col = F.expr(
        "transform(sequence(0, count - 1), step -> pmod(xxhash64(id, step), step + 1))"
    )
    for swap_indices, positions in tuples(
        with_fisher_yates(sizes_df, "count", F.col("id")).select(
            swap_indices_col, "places"
        )
    ):
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_permutations_are_approximately_uniform(spark):
    sizes_df = spark.range(6000).withColumn("count", F.lit(3))
    permutation_counts = Counter(
        tuple(row[-1])
        for row in tuples(with_fisher_yates(sizes_df, "count", F.col("id")))
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


@pytest.mark.parametrize(
    "more", [[], [(7, "copy")] * 200 + make_edge_case_rows()], ids=["unique", "odd"]
)
def test_writes_each_row_once_in_order_determined_by_seed(spark, tmp_path, more):
    rows = [(n, f"text {n}") for n in range(400)] + more

    def write_and_collect(name, rows, partitions, seed):
        docs_df = create_documents_df(spark, rows, partitions).withColumn(
            "Shard", F.lit("replaced")
        )
        return write_shards(
            docs_df,
            f"{tmp_path}/{name}",
            7,
            F.length("text"),
            seed=seed,
            bucket_bytes=20_000,
        ).toArrow()

    shards = write_and_collect("first", rows, 3, seed=1)
    assert_same_rows(
        shards.drop_columns(["slot", "shard"]),
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )
    assert_balanced_and_contiguous(shards.select(["shard", "slot"]), 7)
    assert_same_rows(write_and_collect("again", rows[::-1], 1, seed=1), shards)
    assert (
        len(
            set(tuples(write_and_collect("other", rows, 3, seed=2)))
            & set(tuples(shards))
        )
        < len(rows) / 4
    )
    duplicates_per_shard = Counter(
        row["shard"] for row in shards.to_pylist() if row["text"] == "copy"
    )
    assert max(duplicates_per_shard.values(), default=0) < 50


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_preserves_microsecond_differences_between_rows_with_same_key(
    spark, tmp_path, kind
):
    docs_df = spark.range(6).selectExpr(
        "7L AS doc_id", f"cast(timestamp_micros(nullif(id % 3, 2)) AS {kind}) AS seen"
    )
    assert_same_rows(
        write_shards(docs_df, f"{tmp_path}/shards", 2, F.lit(0)).drop("slot", "shard"),
        docs_df,
    )


def test_file_count_is_bounded_and_files_are_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(spark, [(n, f"text {n}") for n in range(800)])
    results = []
    for buckets_per_task in (1, 100):
        output_dir = tmp_path / str(buckets_per_task)
        bucket_options = {"bucket_bytes": 20_480, "buckets_per_task": buckets_per_task}
        results.append(
            write_shards(docs_df, str(output_dir), 4, F.lit(0), **bucket_options)
        )
        files_by_shard = [
            sorted(output_dir.glob(f"shard={shard}/part-*")) for shard in range(4)
        ]
        for part_files in files_by_shard:
            assert [
                slot
                for file in part_files
                for slot in pq.read_table(file)["slot"].to_pylist()
            ] == list(range(200))
        num_tasks = min(
            20, max(20 // buckets_per_task, spark.sparkContext.defaultParallelism)
        )
        assert num_tasks <= sum(map(len, files_by_shard)) < num_tasks + 4
    assert_same_rows(*results)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    shards_df = write_shards(
        create_documents_df(spark, rows), f"{tmp_path}/shards", 5, F.length("text")
    )
    assert_same_rows(
        shards_df.select("doc_id", "text", "slot"), [(*row, 0) for row in rows]
    )


def test_report_matches_shard_contents(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(tiny_dir, "documents")
    }
    index_df = reports.shard_index(spark, tiny_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(index_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(index_df.select("shard", "slot"), 40)
