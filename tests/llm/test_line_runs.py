import os
import random
from unittest import mock

import pyarrow as pa
import pytest

from bourselake.llm import line_runs, recipe
from bourselake.llm.line_runs import remove_repeated_lines
from bourselake.llm.suffix_array import suffix_array
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def test_suffix_array_matches_naive_suffix_sort(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([-(2**63), 7, 2**62], k=rng.randint(1, 15)) for _ in range(12)
    ] + [[7] * 11, [7] * 6]
    suffixes = sorted(
        (s[start:], 20 * n + start)
        for n, s in enumerate(sequences)
        for start in range(len(s))
    )
    symbols = pa.table(
        {
            "position": [position for _, position in suffixes],
            "symbol": [suffix[0] for suffix, _ in suffixes],
        }
    )
    expected = [
        (
            position,
            rank,
            len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, position) in enumerate(suffixes)
    ]
    assert_same_rows(suffix_array(spark.createDataFrame(symbols)), expected)


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_deduplication_matches_brute_force(spark, min_lines):
    rng = random.Random(2)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(40):
        lines = [
            rng.choice([*"aaabbcde", f"once {rng.random()}"])
            for _ in range(rng.randint(1, 12))
        ]
        removed_indices = set()
        for start in range(len(lines) - min_lines + 1):
            if (window := tuple(lines[start : start + min_lines])) in seen:
                removed_indices.update(range(start, start + min_lines))
            seen.add(window)
        rows.append((doc_id, "\n".join(lines)))
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines), len(removed_indices))
        )
    assert_same_rows(
        remove_repeated_lines(create_documents_df(spark, rows[::-1]), min_lines),
        expected,
    )


def test_handles_blank_lines_duplicates_and_edge_cases(spark):
    rows = [
        (1, "menu\nlogin\nstory one"),
        (2, "\nstory two\n\n menu\r\n\nlogin\n\nend\n"),
        (3, "menu\nstory three\nlogin"),
        (4, "x\nx\nx"),
        *[(doc_id, "menu\nlogin\nstory one") for doc_id in range(5, 40)],
    ]
    expected = [
        (1, "menu\nlogin\nstory one", 3, 0),
        (2, "\nstory two\n\nend\n", 4, 2),
        (3, "menu\nstory three\nlogin", 3, 0),
        (4, "x", 3, 2),
        *[(doc_id, "", 3, 3) for doc_id in range(5, 40)],
        *[
            (doc_id, text or "", int(bool((text or "").strip())), 0)
            for doc_id, text in make_edge_case_rows()
        ],
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    assert_same_rows(remove_repeated_lines(docs_df, min_lines=2), expected)
    single_line_overrides = {
        "menu\nstory three\nlogin": ("story three", 3, 2),
        "x": ("", 1, 1),
    }
    expected = [
        row if row[3] else (row[0], *single_line_overrides.get(row[1], row[1:]))
        for row in expected
    ]
    assert_same_rows(remove_repeated_lines(docs_df), expected)


def test_recipe_removes_boilerplate_line_and_empties_duplicate_single_line_document(
    spark,
):
    rows = [(n, f"opening {n}\nshare this page\nending {n}") for n in range(20)] + [
        (20, generate_text(1)),
        (21, generate_text(1)),
    ]
    expected = [
        (*rows[0], 3, 0),
        *[(n, f"opening {n}\nending {n}", 3, 1) for n in range(1, 20)],
    ]
    expected += [(20, generate_text(1), 1, 0), (21, "", 1, 1)]
    assert_same_rows(
        remove_repeated_lines(
            create_documents_df(spark, rows), recipe.MIN_REPEATED_LINES
        ),
        expected,
    )


def test_single_line_deduplication_uses_suffix_array(spark):
    docs_df = create_documents_df(
        spark, [(1, "menu\nlogin\nstory"), (2, "login\nmenu")]
    )
    with mock.patch.object(
        line_runs, "suffix_array", wraps=suffix_array
    ) as suffix_array_spy:
        assert_same_rows(
            remove_repeated_lines(docs_df, min_lines=1),
            [(1, "menu\nlogin\nstory", 3, 0), (2, "", 2, 2)],
        )
    assert [call.args[0].count() for call in suffix_array_spy.call_args_list] == [4]


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, "", 0, 0)])])
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert_same_rows(remove_repeated_lines(create_documents_df(spark, rows)), expected)
