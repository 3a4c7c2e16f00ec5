import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from bourselake.llm import recipe, reports
from bourselake.llm.crf import LinearChainCRF
from bourselake.llm.line_quality import train_quality_model
from tests.llm.corpora import (
    create_documents_df,
    create_test_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_rows, tuples

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def good_line(seed, words=20):
    return generate_text(seed, words).capitalize() + "."


def bad_line(seed, words=20):
    """Generate a deliberately corrupted line of synthetic text."""
    return generate_text(seed, words).upper().replace(" ", "### ")


def test_crf_matches_brute_force_and_numerical_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(7, 3))
    parameters = rng.normal(size=7)
    lengths = np.array([4, 0, 1, 2])
    labels = np.array([1, 0, 0, 1, 1, 0, 1])

    def build_crf(values):
        return LinearChainCRF(values[:3], values[3:].reshape(2, 2))

    def compute_path_weight(path):
        transitions = [*pairwise(path[:4]), *pairwise(path[5:])]
        return np.exp(
            features @ crf.weights @ path
            + sum(crf.transitions[transition] for transition in transitions)
        )

    crf = build_crf(parameters)
    paths = np.array(list(product([0, 1], repeat=7)))
    path_weights = np.array([compute_path_weight(path) for path in paths])
    loss, gradient = crf.loss(features, lengths, labels)
    assert crf.marginals(features, lengths) == pytest.approx(
        path_weights @ paths / path_weights.sum()
    )
    assert loss == pytest.approx(
        -np.log(compute_path_weight(labels) / path_weights.sum())
    )
    perturbed_losses = [
        build_crf(parameters + step).loss(features, lengths, labels)[0]
        for step in 1e-6 * np.eye(7)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_scores_each_line_and_weights_by_length(spark):
    rows = [
        (n, "\n".join((good_line if n % 2 else bad_line)(f"{n} {k}") for k in range(3)))
        for n in range(80)
    ]
    edge_case_labels = [
        (1, 1),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 0),
        (555, 0),
        (9000, 1),
        (9007, 1),
        (9100, 1),
    ]
    labels_df = create_test_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(80)] + edge_case_labels
    )
    model = train_quality_model(
        create_documents_df(spark, rows + make_edge_case_rows()), labels_df
    )

    lines = [good_line("a", 80), good_line("b"), bad_line("c", 10), good_line("d")]
    test_df = create_documents_df(
        spark, [(1, "\n\n".join(lines)), *make_edge_case_rows()], partitions=1
    )
    (score, marginals), *edge_case_scores = tuples(
        test_df.select(model.score("text"), model.line_scores("text"))
    )
    assert [value > 0.5 for value in marginals] == [True, True, False, True]
    assert score == pytest.approx(np.average(marginals, weights=list(map(len, lines))))
    assert edge_case_scores[:4] == [(0.0, [])] * 4 and all(
        0 <= value <= 1 for value, _ in edge_case_scores
    )


@pytest.mark.parametrize("rows", [[], [(1, bad_line(1))]])
def test_model_trained_without_labels_accepts_all_documents(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = train_quality_model(docs_df, create_test_df(spark, LABELS_SCHEMA, []))
    assert docs_df.filter(model.score("text") >= recipe.MIN_QUALITY).count() == len(
        rows
    )


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 4 == 2]
    create_test_df(spark, LABELS_SCHEMA, [(n, 0) for n in held_out_ids]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    model = recipe.build_quality_model(
        spark,
        create_documents_df(spark, [(n, bad_line(n)) for n in held_out_ids]),
        str(tmp_path),
    )
    assert not model.chain.weights[1:].any()


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = tuples(reports.quality_scores(spark, sample_dir))
    assert len(scored_rows) == len(read_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.7)
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
