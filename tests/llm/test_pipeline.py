import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bourselake.scratch import materialize
from tests.llm.corpora import create_test_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows, tuples

DOCUMENTS_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
LEAKED_QUESTION = generate_text("question", 20)
# Extra columns with names that collide with the stages' internal columns and types that Spark cannot sort, hash or group by.
EDGE_CASE_COLUMNS = {
    "drawn_for": "'mine'",
    "ranges": "map('k', 1)",
    "root": "parse_json('[1, true]')",
    "copy": "named_struct('text', array(map(1, x'00ff')))",
    "label": "double('nan')",
    "position": "cast(NULL AS date)",
    "odd `name`": "1",
}


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    documents = [
        (doc_id, text, None, [None, "web"][(doc_id or 0) % 2]) for doc_id, text in rows
    ]
    create_test_df(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_test_df(
        spark, {"doc_id": pa.int64(), "quality": pa.int32()}, labels
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    create_test_df(
        spark, {"item_id": pa.int64(), "text": pa.string()}, benchmark_items
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 10 * n + 10)) for n in range(60)]
    # Deliberately corrupted synthetic text.
    corrupted_rows = [
        (n, generate_text(n).replace(" ", "$$$ ")) for n in range(100, 130)
    ]
    labels = [(n, 1) for n, _ in clean_rows] + [(n, 0) for n, _ in corrupted_rows]
    injected_rows = [
        (200, clean_rows[5][1]),
        (201, f"{generate_text(201)} {LEAKED_QUESTION}"),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + corrupted_rows + injected_rows + make_edge_case_rows(),
        labels,
        [(1, LEAKED_QUESTION), (2, None)],
    )

    docs_df, id_counts = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == input_columns + ["slot", "shard"] * (
            name == "sharding"
        )
        id_counts[name] = Counter(
            doc_id for (doc_id,) in tuples(docs_df.select("doc_id"))
        )

    assert not id_counts["quality"].keys() & {*range(100, 130), 9000, 9001, 9002, 9003}
    assert id_counts["quality"] - id_counts["near_duplicates"] == {200: 1, 9100: 1}
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == {201: 1}
    assert id_counts["decontamination"].keys() >= {*range(60), None, -5}
    assert (
        id_counts["mixing"]
        <= id_counts["decontamination"] + id_counts["decontamination"]
        and id_counts["mixing"][0] == 2
    )
    assert id_counts["sharding"] == id_counts["mixing"]


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_preserves_extra_columns_of_any_name_and_type(spark, tmp_path, name, stage):
    rows = [(n, generate_text(n)) for n in (1, 1, 2, 3, 4)]
    corpus_dir = write_corpus(spark, tmp_path, rows, [], [(1, LEAKED_QUESTION)])
    extra_columns = {
        column: F.expr(expression) for column, expression in EDGE_CASE_COLUMNS.items()
    }
    docs_df = materialize(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(extra_columns)
    )

    def collect_json_rows(df):
        return {row for (row,) in tuples(df.select(F.to_json(F.struct("*"))))}

    result_df = stage(spark, docs_df, corpus_dir).drop("slot", "shard")
    assert result_df.dtypes == docs_df.dtypes
    assert (
        collect_json_rows(result_df) == collect_json_rows(docs_df)
        or name == "mixing"
        and set() < collect_json_rows(result_df) < collect_json_rows(docs_df)
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert_same_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])), []
    )


def test_shards_exclude_low_quality_duplicate_and_contaminated_documents(
    spark, tiny_dir, tmp_path
):
    shards_df = corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    texts = dict(tuples(shards_df.select("doc_id", "text")))
    benchmark_pattern = re.compile(
        "|".join(re.escape(row["text"]) for row in read_rows(tiny_dir, "benchmark"))
    )
    assert len(set(texts.values())) == len(texts) > 100
    assert not any(map(benchmark_pattern.search, texts.values()))
    assert not texts.keys() & {
        row["doc_id"] for row in read_rows(tiny_dir, "labels") if row["quality"] == 0
    }
    assert len(list(tmp_path.glob("shards/shard=*"))) == 40
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.STAGES[-1][1](
            spark, shards_df.limit(1), tiny_dir, str(tmp_path)
        )
