"""Test scalar functions on edge cases. The malformed strings are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourselake.functions import arithmetic, dates, keys, parsing

PARSING_CASES = {
    parsing.to_whole: {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1.0", "1e2", "1,000", "", "\t1", "1\n", "１", None]
        ),
    },
    parsing.to_money: {
        ".5": Decimal("0.5"),
        "5.": 5,
        " 1e3 ": 1000,
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.00000049999999999999999999999999999999999999999": 0,
        "99999999999999.9999994": Decimal("99999999999999.999999"),
        **dict.fromkeys(["0e99", "-0.0E+400", "1e-400", "1e-99999999999"], 0),
        **dict.fromkeys(
            [
                "99999999999999.9999995",
                "1e99999999999",
                "NaN",
                "Infinity",
                "1,234",
                ".",
                "e5",
                "0.0.e1",
            ]
        ),
    },
    parsing.to_quantity: {
        " -12.345 ": Decimal("-12.35"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999.995", "1e3", "1,234", "-", ".5", "5.", "NaN"]
        ),
    },
    parsing.to_timestamp: {
        " 2026-01-11 ": datetime(2026, 1, 11),
        "2026-03-08T02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500000),
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
        **dict.fromkeys(
            [
                "2026-02-29",
                "0000-01-01",
                "2026-1-11",
                "2026-01-11T24:00:00",
                "2026-01-11T15:00",
                "now",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-01-11T15:00:00Z",
                "2026-01-11T15:00:00.1234567",
                "2026-01-11T15:00:60",
                "2026-01-11T",
            ]
        ),
    },
    parsing.to_day: {
        "2026-01-11T23:59:59": date(2026, 1, 11),
        "2026-01-11T25:00:00": None,
    },
    keys.match_key: {" AbÇ ": "abÇ", "\tA": "\ta", "  ": None, None: None},
}


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_parses_valid_strings_and_returns_null_for_invalid(spark, reader):
    cases = PARSING_CASES[reader]
    assert dict(zip(cases, evaluate(spark, reader("text"), text=list(cases)))) == cases


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    actual_keys = evaluate(
        spark, keys.surrogate_key("a", "b"), a=["AAA", "AAA", None], b=[None, "", "AAA"]
    )
    hash_inputs = [
        f"AAA-{keys.NULL_KEY_PLACEHOLDER}",
        "AAA-",
        f"{keys.NULL_KEY_PLACEHOLDER}-AAA",
    ]
    assert actual_keys == evaluate(spark, F.md5("text"), text=hash_inputs)


@pytest.mark.parametrize("places", [2, 4, 6])
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, places):
    rng = random.Random(places)
    unit = Decimal("0.000001")
    pairs = [
        (rng.randint(-(10**9), 10**9) * unit, rng.choice([-8, 2, 3, 7, 40, 625]))
        for _ in range(300)
    ]
    just_below_midpoint = (Decimal(5 * 10**15).scaleb(-places - 1) - unit, 10**15)
    numerators, denominators = zip(*pairs, just_below_midpoint)

    def compute_expected_ratio(numerator, denominator):
        scaled_ratio = Fraction(numerator) / denominator * 10**places
        return (
            int(scaled_ratio + Fraction(1 if scaled_ratio > 0 else -1, 2)) / 10**places
        )

    ratio_expr = arithmetic.rounded_ratio(F.col("a"), F.col("b"), places)
    actual = evaluate(
        spark,
        ratio_expr,
        a=pa.array([*numerators, 1], pa.decimal128(30, 6)),
        b=[*denominators, 0],
    )
    assert actual == [*map(compute_expected_ratio, numerators, denominators), None]


def test_sum_as_bigint_returns_null_on_overflow(spark):
    assert evaluate(
        spark, arithmetic.sum_as_bigint("volume"), volume=[2**63 - 1, 1, None]
    ) == [None]


def test_only_saturday_and_null_are_labelled_as_holidays(spark):
    days = [date(2026, 1, 4), date(2026, 1, 9), date(2026, 1, 10), None]
    labels = evaluate(spark, dates.session_day_label(F.col("day")), day=days)
    assert labels == ["Sunday", "Friday", "Weekend/Holiday", "Weekend/Holiday"]


def test_timestamp_in_dst_gap_is_formatted_without_shifting(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 2, 30, 0, 50)]
    formatted = (
        spark.range(1)
        .select(
            *[
                dates.format_timestamp_micros(dates.timestamp_literal(ts))
                for ts in timestamps
            ]
        )
        .first()
    )
    assert tuple(formatted) == (
        "2026-03-08 02:30:00.000000",
        "2026-03-08 02:30:00.000050",
    )
