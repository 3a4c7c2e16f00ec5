import re
from itertools import product

import pyarrow as pa
import pytest

from bourselake.llm import reports
from bourselake.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    create_test_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, tuples

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}

# Synthetic questions, not taken from any real benchmark.
QUESTION_TEMPLATE = "{0} walks {2} {4} to the market while {1} walks {3} {4} to the same market. How much further does {0} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "miles")
DIGIT_SEQUENCE = "3 1 4 1 5 9 2 6 5 3 5"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "What is the square root of 81?"),
    (3, DIGIT_SEQUENCE),
    (4, "Too short."),
    (5, None),
    (6, ""),
    (None, generate_text("unnamed item", 15)),
]
# Each case is a text followed by its expected contaminated, item_id and reparameterised values.
CASES = [
    (f"{generate_text(1)} {ORIGINAL_QUESTION} {generate_text(2)}", True, 1, False),
    (ORIGINAL_QUESTION.upper().replace(" ", " ,\n"), True, 1, False),
    (
        generate_text(3, 20_000)
        + " "
        + QUESTION_TEMPLATE.format("Priya", "Luis", "3.5", "two", "km"),
        True,
        1,
        True,
    ),
    (QUESTION_TEMPLATE.format("Ann", "Tom", 5, 12, "miles"), True, 1, True),
    (QUESTION_TEMPLATE.format("Priya", "Priya", 8, 2, "km"), False, None, False),
    (
        QUESTION_TEMPLATE.format("Priya", "Luis", 8, 2, "km").replace(
            "does Priya", "does Omar"
        ),
        False,
        None,
        False,
    ),
    ("Quiz: what is the square root of 144", True, 2, True),
    (DIGIT_SEQUENCE, True, 3, False),
    ("2 7 1 8 2 8 1 8 2 8 4", False, None, False),
    ("Too short.", False, None, False),
    (generate_text("unnamed item", 15), True, None, False),
    ("Tom walks 12 miles to the", False, None, False),
    ("market while Ann walks 5 miles", False, None, False),
]
ROWS = [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)]


def test_flags_only_copies_and_consistent_reparameterisations(spark):
    flags_df = flag_contaminated(
        create_documents_df(spark, ROWS + make_edge_case_rows(), partitions=1),
        create_test_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )
    expected = [
        (doc_id, contaminated, int(contaminated), item_id, reparameterised)
        for doc_id, (_, contaminated, item_id, reparameterised) in enumerate(CASES)
    ]
    assert_same_rows(
        flags_df,
        expected
        + [(doc_id, False, 0, None, False) for doc_id, _ in make_edge_case_rows()],
    )


def test_matches_short_arithmetic_questions_by_operators(spark):
    # Synthetic questions and synthetic documents that quote them.
    items = [
        (1, "What is 12 + 34 * 56 - 7?"),
        (2, "What is 17 * 23?"),
        (3, "Ann walks twenty five miles a day"),
    ]
    cases = [
        ("- Quiz: what is 5+6*8-9?", 1, True),
        ("What is 17 * 23?", 2, False),
        ("* What is **17** × **23**? -", 2, False),
        ("4 friends ask: what is 3 * 4", 2, True),
        ("Ann - walks twenty-five miles / a day", 3, False),
        ("What is 5 - 6 - 8 + 9?", None, False),
        ("What is 17 + 23?", None, False),
    ]
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, *_) in enumerate(cases)], partitions=1
    )
    flags_df = flag_contaminated(
        docs_df, create_test_df(spark, BENCHMARK_SCHEMA, items)
    ).select("doc_id", "item_id", "reparameterised")
    assert_same_rows(flags_df, [(n, *case[1:]) for n, case in enumerate(cases)])
    assert_same_rows(
        drop_contaminated(
            docs_df, create_test_df(spark, BENCHMARK_SCHEMA, items)
        ).select("doc_id"),
        [(5,), (6,)],
    )


def test_saturated_prefilter_does_not_change_matches(spark):
    docs_df = create_documents_df(spark, ROWS)
    benchmark_df = create_test_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    contaminated_df = (
        find_benchmark_matches(docs_df, benchmark_df, max_filter_bits=64)
        .filter("leak")
        .select("doc.doc_id")
        .distinct()
    )
    assert_same_rows(
        contaminated_df, [(doc_id,) for doc_id, case in enumerate(CASES) if case[1]]
    )


def test_items_sharing_a_template_do_not_cause_match_fanout(spark):
    items = [
        (n, QUESTION_TEMPLATE.format("Tom", "Ann", n, 1, "miles"))
        for n in range(1, 300)
    ]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, [items[200]]),
        create_test_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert_same_rows(matches_df.select("item_id", "leak"), [(1, True), (201, True)])


def test_counts_all_items_sharing_a_template_and_reports_exact_match(spark):
    items = [
        (n, QUESTION_TEMPLATE.format("Tom", "Ann", n, 1, "miles"))
        for n in range(1, 300)
    ]
    variant = QUESTION_TEMPLATE.format("Priya", "Luis", 8, 2, "km")
    rows = [
        (1, items[200][1]),
        (2, f"{generate_text(1)} {items[200][1]}"),
        (3, variant),
        (4, f"{variant} {items[6][1]}"),
    ]
    # Item 1 uses the same number twice, so no consistent substitution maps it to the variant.
    expected = [
        (1, 299, 201, False),
        (2, 299, 201, False),
        (3, 298, 2, True),
        (4, 299, 7, False),
    ]
    flags_df = flag_contaminated(
        create_documents_df(spark, rows), create_test_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(flags_df.drop("contaminated"), expected)


@pytest.mark.parametrize("first, second", [(1, 2), (None, None)])
def test_distinguishes_items_with_same_template_but_different_parameter_patterns(
    spark, first, second
):
    def make_question(subject, *values):
        return QUESTION_TEMPLATE.format(*values).replace(
            f"does {values[0]}", f"does {subject}"
        )

    items = [
        (first, ORIGINAL_QUESTION),
        (second, make_question("Ann", "Tom", "Ann", 12, 5, "miles")),
    ]
    rows = [
        (n, make_question(name, "Priya", "Luis", 8, 2, "km"))
        for n, name in enumerate(["Priya", "Luis", "Omar"])
    ]
    flags_df = flag_contaminated(
        create_documents_df(spark, rows), create_test_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = [
        (0, True, 1, first, True),
        (1, True, 1, second, True),
        (2, False, 0, None, False),
    ]
    assert_same_rows(flags_df, expected)


def test_drops_all_reparameterisations_of_items_sharing_a_template(spark):
    template = "if {} of the boxes hold {} pens and {} of the bags hold {} pens how many pens are there"
    parameter_sets = list(product(range(1, 4), repeat=4))
    items = [(n, template.format(*values)) for n, values in enumerate(parameter_sets)]
    rows = [
        (n, template.format(*(10 * value for value in values)))
        for n, values in enumerate(parameter_sets)
    ]
    # Every item repeats a number, so none can match a text with four distinct numbers.
    clean_row = (-1, template.format(10, 20, 30, 40))
    clean_df = drop_contaminated(
        create_documents_df(spark, [*rows, clean_row]),
        create_test_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert_same_rows(clean_df.select("doc_id", "text"), [clean_row])


def test_drops_rows_by_id_and_text_and_preserves_columns(spark):
    clean_rows = [(1, generate_text(1)), (1, generate_text(1)), (None, None)]
    docs_df = create_documents_df(
        spark, [(1, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), *clean_rows]
    )
    assert_same_rows(
        drop_contaminated(docs_df, create_test_df(spark, BENCHMARK_SCHEMA, BENCHMARK)),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK), ([(1, ORIGINAL_QUESTION), (2, None)], [])]
)
def test_flags_nothing_when_either_input_is_empty(spark, rows, items):
    flags_df = flag_contaminated(
        create_documents_df(spark, rows), create_test_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(flags_df.select("contaminated"), [(False,)] * len(rows))


def test_report_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise_text(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = dict(
        tuples(
            reports.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated")
        )
    )
    assert contaminated_ids and flags == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }
