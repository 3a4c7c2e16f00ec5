"""Tests comparing the relational operators with brute-force results."""

import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourselake.operators import joins, marks, quality, ranking
from bourselake.operators.chains import compute_depth_from_head
from bourselake.operators.components import connected_components
from bourselake.operators.rows import create_literal_df
from bourselake.operators.smoothing import with_exponential_moving_averages
from tests.support import assert_same_rows, settings, tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("filter_words", [1, 16, 1 << 20])
def test_deduplication_is_independent_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(ranking, "_FILTER_WORDS", filter_words)
    rng = random.Random(3)
    rows = [
        (*rng.choices([None, *map(str, range(40))], k=2), number)
        for number in range(1500)
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=["a", "b", "count"]))
    expected = {row[:2]: row for row in rows}.values()
    assert_same_rows(
        ranking.keep_first_in_place(df, ["a", "b"], [F.desc("count")]), expected
    )


def test_row_numbers_are_consecutive_across_partitions_with_skew(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, NULL, id % 7) AS score")
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = ranking.number_rows(
            df, [F.desc_nulls_last("score"), F.asc("id")], "number"
        )
    sorted_rows = sorted(
        tuples(df), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, start=1)]
    )


def test_leaderboards_rank_nulls_last_and_can_overlap(spark):
    df = create_literal_df(
        spark, {"name": "string", "change": "int"}, [("a", 1), ("b", None), ("c", 1)]
    )
    score_by_side = {"up": F.col("change"), "down": -F.col("change")}
    leaderboards_df = ranking.top_k_per_leaderboard(
        df, "side", score_by_side, [F.asc("name")], 3
    ).select("side", "rank", "name")
    assert_same_rows(
        leaderboards_df,
        [
            (side, rank, name)
            for side in score_by_side
            for rank, name in enumerate("acb", start=1)
        ],
    )


@pytest.mark.parametrize(
    ("others", "left"),
    [
        (["a", "a"], ["", "b"]),
        (["a", None], []),
        ([], ["a", "", "b", None]),
        ([""], ["a", "b"]),
    ],
)
def test_anti_join_treats_null_as_unknown(spark, others, left):
    def make_symbols_df(values):
        return create_literal_df(
            spark, {"symbol": "string"}, [(value,) for value in values]
        )

    assert_same_rows(
        joins.null_aware_anti_join(
            make_symbols_df(["a", "", "b", None]), make_symbols_df(others), "symbol"
        ),
        make_symbols_df(left),
    )


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    jan_1, jan_2, jan_3, jan_4 = (date(2026, 1, day) for day in (1, 2, 3, 4))
    schema = {"key": "string", "day": "date"}
    right_df = create_literal_df(
        spark, {**schema, "value": "int"}, [("a", jan_2, 1), ("a", jan_4, None)]
    )
    expected = [
        ("a", jan_1, None),
        ("a", jan_2, 1),
        ("a", jan_3, 1),
        ("a", jan_3, 1),
        ("a", jan_4, None),
    ]
    expected += [("b", jan_3, None), (None, jan_3, None)]
    left_df = create_literal_df(spark, schema, [row[:2] for row in expected])
    assert_same_rows(joins.as_of_join(left_df, right_df, "key", "day"), expected)


def test_running_min_and_max_cross_day_boundaries(spark):
    rng = random.Random(1)
    times = [datetime(2026, 1, 1) + timedelta(hours=7 * step) for step in range(40)]
    values = [
        None,
        *(rng.choice([None, *range(step, step + 30)]) for step in range(39)),
    ]
    df = spark.createDataFrame(
        list(zip(times, values)), "time timestamp_ntz, value int"
    )
    actual = marks.with_following_min(
        marks.with_preceding_max(df, "time", "value", "before"),
        "time",
        "value",
        "after",
    )

    def aggregate_non_null(agg_func, window_values):
        return agg_func(
            (value for value in window_values if value is not None), default=None
        )

    expected = [
        (
            times[i],
            values[i],
            aggregate_non_null(max, values[:i]),
            aggregate_non_null(min, values[i + 1 :]),
        )
        for i in range(40)
    ]
    assert_same_rows(actual, expected)


def test_connected_components_handle_chain_and_star_graphs_across_partitions(spark):
    nodes = random.Random(2).sample(range(-(10**6), 10**6), 3000)
    chain = nodes[:1500]
    star = nodes[1500:2500]
    pairs = list(zip(nodes[2500::2], nodes[2501::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *pairs,
        *pairs,
    ]
    left, right = zip(*edges)
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = connected_components(
            spark.createDataFrame(pa.table({"left": left, "right": right}))
        )
    components = [(component, min(component)) for component in (chain, star, *pairs)]
    assert_same_rows(
        actual,
        [
            (node, root)
            for component, root in components
            for node in component
            if node != root
        ],
    )


def test_chain_traversal_stops_at_root_missing_parent_or_cycle(spark):
    expected = [
        ("long", n, n - 1 if n else 1500, 2990 - n if n <= 2990 else None)
        for n in range(3000)
    ]
    expected += [
        ("loop", 1, 2, 0),
        ("loop", 2, 3, 1),
        ("loop", 3, 4, 2),
        ("loop", 4, 2, 3),
        ("loop", 5, 2, None),
    ]
    expected += [
        ("gap", 9, 8, 0),
        ("gap", 8, 7, 1),
        ("gap", 6, 5, None),
        ("gap", 5, None, None),
    ]
    expected += [
        ("self", 1, 1, 0),
        ("lost head", 1, None, None),
        ("no head", 1, None, None),
    ]
    expected += [("root", 2, 1, 0), ("root", 1, None, 1)]
    edges_df = spark.createDataFrame(
        [row[:3] for row in expected], "chain string, node bigint, parent bigint"
    )
    heads = [
        ("long", 2990),
        ("loop", 1),
        ("gap", 9),
        ("self", 1),
        ("lost head", -1),
        ("root", 2),
    ]
    actual = compute_depth_from_head(
        edges_df, spark.createDataFrame(heads, "chain string, head bigint")
    )
    assert_same_rows(
        actual, [(chain, node, depth) for chain, node, _, depth in expected]
    )


def test_ema_preserves_state_across_arrow_batches(spark):
    df = spark.range(200).selectExpr(
        "id % 11 % 4 AS key", "id", "id * 37 % 101 AS value"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        actual = tuples(
            with_exponential_moving_averages(df, "key", "id", "value", {"level": 7})
        )
    expected = []
    for key in range(4):
        series = [row for row in tuples(df) if row[0] == key]
        ema_values = accumulate(
            (float(row[2]) for row in series),
            lambda ema, value: ema + (value - ema) / 4,
        )
        expected += [(*row, ema) for row, ema in zip(series, ema_values)]
    assert_same_rows(actual, expected)


def test_quality_checks_count_null_rows_and_duplicate_values(spark):
    rows = [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("", 4),
        ("", 5),
        ("b", 6),
        (None, 7),
        (None, 8),
        (None, 9),
    ]
    df = create_literal_df(spark, {"name": "string", "id": "int"}, rows)
    checks = (quality.NOT_NULL, quality.UNIQUE)
    results = quality.run_tests({"t": df}, {"t": {"name": checks, "id": checks}})
    expected_failures = [
        ("t", "name", "not_null", 3, False),
        ("t", "name", "unique", 2, False),
    ]
    assert_same_rows(
        results,
        [*expected_failures, *(("t", "id", check, 0, True) for check in checks)],
    )
    assert not quality.all_passed(results)
    assert quality.all_passed(
        quality.run_tests({"t": df.limit(0)}, {"t": {"name": checks}})
    )
    with pytest.raises(ValueError, match="positive"):
        quality.run_tests({"t": df}, {"t": {"id": ["positive"]}})
