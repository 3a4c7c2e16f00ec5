"""Tests for history tables across multiple runs: backfills, incremental loads and idempotency."""

from datetime import datetime
from itertools import groupby

import pytest

from bourselake.plans import histories
from bourselake.sources.tables import read_table
from bourselake.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    make_broker_row,
    make_price_row,
    read_rows,
    run_reference_sql,
    tuples,
    write_tables,
)

# Each row's symbol describes its outcome in daily incremental loads that use a high-water mark.
LANDED_PRICE_ROWS = [
    make_price_row("stored", "2026-01-04T15:00:00", "2026-01-04T16:00"),
    make_price_row("corrected", "2026-01-04T15:00:00", "2026-01-04T16:00", volume="1"),
    make_price_row("corrected", "2026-01-04T15:00:00", "2026-01-05T09:00", volume="2"),
    make_price_row("late", "2026-01-04T15:00:00", "2026-01-05T09:00"),
    make_price_row("stored", "2026-01-04T15:30:00", "2026-01-05T09:00"),
    make_price_row("skipped_day", "2026-01-06T15:00:00", "2026-01-07T16:00"),
    make_price_row("stored", "2026-01-07T15:00:00", "2026-01-07T16:00"),
]


def test_backfill_matches_daily_warehouse_runs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landed_rows = []
    for day, rows in groupby(LANDED_PRICE_ROWS, lambda row: row["landed_at"].date()):
        landed_rows += rows
        source = write_tables(tmp_path / str(day), stock_market_data=landed_rows)
        warehouse.run(
            {"stock_market_data": read_table(spark, source, "stock_market_data")},
            up_to=["share_history"],
        )
    incremental_df = warehouse.read("share_history").drop("loaded_at")
    assert_same_rows(
        incremental_df.select("stock_symbol", "volume"),
        [("corrected", 1), *[("stored", None)] * 3],
    )
    assert_same_rows(histories.share_history(spark, source), incremental_df)


def test_reports_reason_for_each_missed_bar(spark, tmp_path):
    missed_df = histories.history_missed_bars(
        spark, write_tables(tmp_path, stock_market_data=LANDED_PRICE_ROWS)
    )
    assert_same_rows(
        missed_df.select("stock_symbol", "reason"),
        [(r, r) for r in ("corrected", "late", "skipped_day")],
    )


def test_history_stays_empty_when_initial_load_is_empty(spark, tmp_path):
    source = write_tables(
        tmp_path,
        stock_market_data=[
            make_price_row("AAA", "pending", "2026-01-01"),
            *LANDED_PRICE_ROWS,
        ],
        broker_holding=[
            make_broker_row("1", 5, "Buy", scraped=None, landed="2026-01-01"),
            make_broker_row("1", 5, "Buy"),
        ],
    )
    assert histories.share_history(spark, source).isEmpty()
    assert histories.broker_pressure_history(spark, source).isEmpty()
    assert_same_rows(
        histories.history_missed_bars(spark, source),
        run_reference_sql("history_missed_bars", source),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (histories.share_history, "stock_market_data"),
        (histories.broker_pressure_history, "broker_holding"),
    ],
)
def test_incremental_load_and_rerun_match_full_history(
    spark, awkward_dir, tmp_path, job, table
):
    initial_rows = [
        row
        for row in read_rows(awkward_dir, table)
        if row["landed_at"] < datetime(2026, 1, 12)
    ]
    output = str(tmp_path / "output")
    expected = run_reference_sql(job.__name__, awkward_dir)
    assert (
        0
        < job(
            spark, write_tables(tmp_path / "early", **{table: initial_rows}), output
        ).count()
        < len(expected)
    )
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, output), expected)


@pytest.mark.parametrize(
    "job",
    [
        histories.stock_history_fact,
        histories.history_append_unseen_days,
        histories.history_upsert,
    ],
)
def test_reloading_same_batch_is_idempotent(spark, tmp_path, job):
    correction = make_price_row(
        "stored", "2026-01-04T15:00:00", "2026-01-07T16:00", volume="3"
    )
    source = write_tables(
        tmp_path / "source", stock_market_data=[*LANDED_PRICE_ROWS, correction]
    )
    output = tmp_path / "output"
    initial_rows = tuples(job(spark, source, str(output)))
    initial_mtimes = get_data_file_mtimes(output)
    assert_same_rows(initial_rows, run_reference_sql(job.__name__, source))
    assert_same_rows(job(spark, source, str(output)), initial_rows)
    assert initial_mtimes.items() <= get_data_file_mtimes(output).items()
