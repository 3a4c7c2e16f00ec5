import pyarrow as pa
import pytest

from bourselake.llm.__main__ import COMMANDS, main
from tests.llm.corpora import create_documents_df, create_test_df, generate_text
from tests.support import assert_same_rows

TABLES = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


@pytest.fixture(scope="module")
def nulls_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in TABLES.items():
        create_test_df(spark, schema, [(None,) * len(schema)] * 2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("command", [command.__name__ for command in COMMANDS])
def test_commands_preserve_row_count_for_duplicate_all_null_rows(
    spark, nulls_dir, tmp_path, command
):
    assert main(["--save", f"{tmp_path}/result", command, nulls_dir]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_saves_deduplicated_texts(spark, tmp_path):
    rows = [
        (1, f"before {generate_text(1)}"),
        (2, f"{generate_text(1)} after"),
        (3, generate_text(3)),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        main(
            ["--save", f"{tmp_path}/clean", "passage_deduplicated_texts", str(tmp_path)]
        )
        == 0
    )
    deduplicated_df = spark.read.parquet(f"{tmp_path}/clean").select("doc_id", "text")
    assert_same_rows(
        deduplicated_df, [(1, "before"), (2, "after"), (3, generate_text(3))]
    )


def test_writes_shards_to_output_dir(spark, nulls_dir, tmp_path):
    assert main(["shard_index", nulls_dir, "--output-dir", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 2
