"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from bourselake.models.estimates import QUANTILES
from bourselake.plans import analyses
from tests.support import make_price_row, run_reference_sql, tuples, write_tables


def assert_quantiles_are_close(spark, source_dir):
    values = defaultdict(list)
    for bar in run_reference_sql("closing_bars", source_dir).to_pylist():
        for measure in ("percent_change", "amount"):
            if bar[measure] is not None:
                values[bar["trade_date"], measure].append(bar[measure])
    for day, measure, observation_count, *estimates in tuples(
        analyses.approx_return_quantiles(spark, source_dir)
    ):
        sorted_values = sorted(values.pop((day, measure)))
        assert observation_count == len(sorted_values) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * observation_count) <= 0.01 * observation_count + 1
                for rank in ranks
            )
    assert not values


def test_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    assert_quantiles_are_close(spark, source_dir)


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    amounts = (Decimal("12345678901234.000001") + i * 7919 % 5000 for i in range(5000))
    rows = [
        make_price_row(str(amount), "2026-01-05", "2026-01-05", amount=str(amount))
        for amount in amounts
    ]
    assert_quantiles_are_close(spark, write_tables(tmp_path, stock_market_data=rows))


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    rows_by_period = defaultdict(list)
    for row in run_reference_sql("price_rows_typed", source_dir).to_pylist():
        if None not in (row["stock_symbol"], row["as_of_date"], row["trade_date"]):
            day = row["trade_date"].isoformat()
            for period in (("day", day), ("month", day[:7]), ("all", "all")):
                rows_by_period[period].append(
                    (row["stock_symbol"], row["stock_date_key"])
                )
    for grain, period, raw_row_count, *estimates in tuples(
        analyses.approx_market_breadth(spark, source_dir)
    ):
        rows = rows_by_period.pop((grain, period))
        assert raw_row_count == len(rows)
        for estimate, values in zip(estimates, zip(*rows)):
            assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))
    assert not rows_by_period
