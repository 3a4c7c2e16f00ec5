import random

import pyarrow as pa
import pytest
import xxhash

from bourselake.llm import reports
from bourselake.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    create_test_df,
    find_connected_components,
    get_min_id,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, read_rows, tuples


def compute_reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        format(xxhash.xxh64_intdigest(shingle, 42), "064b") for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def cluster_brute_force(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return [
        (row[0], fingerprint, get_min_id(rows, component))
        for row, fingerprint, component in zip(rows, fingerprints, components)
    ]


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    base_words = generate_text(1, 900).split()
    near_duplicates = [
        (n, " ".join([*base_words[: 7 * n], "changed", *base_words[7 * n + 1 :]]))
        for n in range(12)
    ]
    rows = [
        *near_duplicates,
        (20, "Two  WORDS\n"),
        (21, "two words"),
        (22, "É"),
        (23, "é"),
        (24, "a b c d e"),
        *make_edge_case_rows(),
    ]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    expected = cluster_brute_force(rows)
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in tuples(groups_df)
        ],
        expected,
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 0
            }
        )
        > 3
    )


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_hamming_edges_produce_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < 200:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted(set(fingerprints))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": pa.array(fingerprints, pa.uint64()).view(pa.int64())})
    )
    edges = {
        frozenset(node % 2**64 for node in edge)
        for edge in tuples(find_hamming_edges(fingerprints_df, radius, 3000))
    }
    expected = find_connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    assert (
        find_connected_components(
            len(fingerprints),
            lambda a, b: frozenset((fingerprints[a], fingerprints[b])) in edges,
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(1)),
        (None, generate_text(1)),
        (None, generate_text(2)),
        (2, generate_text(3)),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, (7, None), (8, "")])
    )
    expected = [
        (2, generate_text(1)),
        (None, generate_text(2)),
        (2, generate_text(3)),
        (7, None),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_breaks_ties_on_remaining_columns_regardless_of_input_order(spark):
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    rows = [
        (1, generate_text(1), "web"),
        (1, generate_text(1), "books"),
        (2, generate_text(1), "atlas"),
        (3, generate_text(3), None),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = drop_near_duplicates(
            create_test_df(spark, schema, input_rows)
        )
        assert_same_rows(
            deduplicated_df.select("doc_id", "source"), [(1, "books"), (3, None)]
        )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in cluster_brute_force(rows)
    ]
    assert_same_rows(reports.simhash_duplicates(spark, tiny_dir), expected)
