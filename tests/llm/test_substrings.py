import random
from collections import Counter

import numpy as np
import pytest

from bourselake.llm import reports, substrings
from bourselake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table


def deduplicate_brute_force(rows, window_size):
    def get_windows(words):
        return [
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    window_counts = Counter(
        window for _, text in rows for window in get_windows(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(words))
            if window_counts[window] > 1
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ), len(words), len(removed_indices)


def test_handles_repeated_passages_periodic_text_and_edge_cases(spark):
    shared_passage = generate_text("shared", 35)
    short_passage = generate_text("short", 34)
    rows = [
        (1, f"{generate_text(1)} {shared_passage}\n{short_passage} {generate_text(2)}"),
        (2, shared_passage.replace(" ", "\t ")),
        (3, f"{short_passage} {generate_text(3)} {shared_passage.upper()}"),
        (4, f"{generate_text(4, 50)} between {generate_text(4, 50)}"),
        (5, "a " * 35),
        (6, "b " * 36),
        (7, "c d e " * 1500),
        *make_edge_case_rows(),
    ]
    expected = list(deduplicate_brute_force(rows, 35))
    assert [num_removed for *_, num_removed in expected[:7]] == [
        35,
        35,
        0,
        100,
        0,
        36,
        4500,
    ]
    assert_same_rows(
        remove_repeated_passages(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    "minimiser_words, bucket_windows", [(3, 10**6), (5, 60), (20, 1)]
)
def test_result_is_independent_of_bucketing(
    spark, monkeypatch, minimiser_words, bucket_windows
):
    monkeypatch.setattr(substrings, "_SORTED_BYTES", 500)
    rng = random.Random(minimiser_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), 14, minimiser_words, bucket_windows
    )
    assert_same_rows(deduplicated_df, deduplicate_brute_force(rows, 14))


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "window_hashes",
        lambda codes, width: np.zeros(len(codes), np.uint64),
    )
    is_duplicate = substrings._flag_duplicate_windows(
        np.array([1, 2, 3, 1, 2], np.int32), np.arange(4), 2
    )
    assert is_duplicate.tolist() == [True, False, False, True]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        remove_repeated_passages(create_documents_df(spark, rows)),
        deduplicate_brute_force(rows, 35),
    )


def test_report_matches_reference_sql(spark, tiny_dir):
    expected = run_corpus_sql(tiny_dir, "documents", reports.REPEATED_PASSAGES_SQL)
    assert_same_table(reports.repeated_passages(spark, tiny_dir), expected)
