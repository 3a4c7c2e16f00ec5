import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bourselake.llm import reports
from bourselake.llm.vector_join import find_near_duplicate_vectors
from tests.llm.corpora import (
    create_test_df,
    find_connected_components,
    get_min_id,
    run_corpus_sql,
)
from tests.support import assert_same_rows, assert_same_table

VECTORS_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}
INVALID_VECTORS = [
    None,
    [],
    [0, 0, 0],
    [1, None, 0],
    [1, math.nan, 0],
    [1, math.inf, 0],
]


def cluster_brute_force(rows, min_cosine):
    vectors = [
        np.array(vector or [0], np.float32).astype(float) for _, vector, _ in rows
    ]
    valid_mask = [np.isfinite(vector).all() and vector.any() for vector in vectors]
    normalized = [
        vector / np.linalg.norm(vector) if is_valid else None
        for vector, is_valid in zip(vectors, valid_mask)
    ]

    def is_linked(a, b):
        comparable = (
            rows[a][2] is not None
            and rows[a][2] == rows[b][2]
            and len(vectors[a]) == len(vectors[b])
        )
        return bool(
            a != b
            and valid_mask[a]
            and valid_mask[b]
            and comparable
            and normalized[a] @ normalized[b] >= min_cosine
        )

    components = find_connected_components(len(rows), is_linked)
    indices = range(len(rows))
    return [
        (
            rows[a][0],
            sum(is_linked(a, b) for b in indices),
            get_min_id(rows, components[a]),
        )
        for a in indices
    ]


def test_pairs_across_cells_and_tiles_are_counted_once(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(450, 3)).tolist(),
        *(1 + 0.05 * rng.normal(size=(150, 3))).tolist(),
    ]
    vectors += [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1, 1],
        [2, 2],
        [1, 1, 1, 0],
        [1e-30] * 3,
        [1e30] * 3,
        *[[1, 1, 1]] * 5,
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (700, [1, 1, 1], None),
        (701, [1, 1, 1], None),
        (702, [1, 1, 1], 2),
        (None, [1, 1, 1], 2),
        rows[3],
    ]
    result_df = find_near_duplicate_vectors(
        create_test_df(spark, VECTORS_SCHEMA, rows), 0.99, ["label"], tile_rows=40
    )
    assert_same_rows(result_df, cluster_brute_force(rows, 0.99))


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    noise_scales = np.repeat([0.001, 0.05, 0.12, 0.3], [250, 100, 100, 100])[:, None]
    vectors = (1 + noise_scales * rng.normal(size=(550, 4))).tolist()
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate(vectors + vectors[::10])
    ]
    result_df = find_near_duplicate_vectors(
        create_test_df(spark, VECTORS_SCHEMA, rows), 0.99, ["label"], tile_rows=30
    )
    assert_same_rows(result_df, cluster_brute_force(rows, 0.99))


@pytest.mark.parametrize("length, min_cosine", [(2, 0.9999), (6, 0.9), (24, 0.6)])
def test_pairs_matched_in_both_cells_are_counted_once(spark, length, min_cosine):
    vectors = (
        np.random.default_rng(length)
        .normal(size=(4000, length))
        .astype(np.float32)
        .astype(float)
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = (normalized @ normalized.T >= min_cosine).sum(axis=1) - 1
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        create_test_df(spark, VECTORS_SCHEMA, rows), min_cosine
    )
    assert_same_rows(
        result_df.select("vec_id", "n_links"), list(enumerate(link_counts.tolist()))
    )


def test_threshold_comparison_uses_double_precision(spark):
    rng, rows = np.random.default_rng(4), []
    for pair_index in range(40):
        base, orthogonal = np.linalg.qr(rng.normal(size=(300, 2)))[0].T
        cosine = 0.98 + (-1e-11, 1e-11)[pair_index % 2]
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_index, base.tolist()),
            (2 * pair_index + 1, rotated.tolist()),
        ]
    vectors_df = create_test_df(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )
    result_df = find_near_duplicate_vectors(vectors_df, 0.98).select(
        "vec_id", "n_links"
    )
    assert_same_rows(result_df, [(vec_id, vec_id // 2 % 2) for vec_id, _ in rows])


def test_counts_links_in_dense_cluster_too_large_for_pairwise_comparison(spark):
    vectors_df = spark.range(200_000).selectExpr(
        "id AS vec_id", "array(1D, 2D, 3 + id / 1e7) AS embedding"
    )
    counts_df = (
        find_near_duplicate_vectors(vectors_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_same_rows(counts_df, [(199_999, 0, 200_000)])


def test_handles_empty_input_and_single_null_vector(spark):
    assert (
        find_near_duplicate_vectors(create_test_df(spark, VECTORS_SCHEMA, [])).count()
        == 0
    )
    assert_same_rows(
        find_near_duplicate_vectors(
            create_test_df(spark, VECTORS_SCHEMA, [(4, None, 1)])
        ),
        [(4, 0, 4)],
    )


def test_report_matches_reference_sql_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    near_duplicates = np.repeat(
        rng.normal(size=(100, 64)), 6, axis=0
    ) + 0.14 * rng.normal(size=(600, 64))
    rows = [
        dict(zip(VECTORS_SCHEMA, (n, vector, n % 2)))
        for n, vector in enumerate(near_duplicates.tolist() + INVALID_VECTORS)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(VECTORS_SCHEMA)),
        tmp_path / "embeddings.parquet",
    )
    expected = run_corpus_sql(tmp_path, "embeddings", reports.EMBEDDING_DUPLICATES_SQL)
    assert set(expected["n_links"].to_pylist()) == {0, 1, 2}
    assert_same_table(reports.embedding_duplicates(spark, str(tmp_path)), expected)
