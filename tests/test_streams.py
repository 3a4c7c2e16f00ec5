"""Streaming tests: file-by-file processing with a restart mid-batch must match a single-batch run."""

import os
from datetime import date, datetime, timedelta
from fnmatch import fnmatch

import pyarrow.parquet as pq
import pytest

from bourselake.schemas import SOURCE_SCHEMAS, to_ddl
from bourselake.sinks.tables import AppendOnlyTable
from bourselake.sources.tables import build_glob_below
from bourselake.streaming.boards import BrokerPressure, LatestQuotes
from bourselake.streaming.landing import HistoryAppend, PriceLanding
from bourselake.streaming.snapshots import DailySummary, SnapshotDedup
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_price_row,
    read_rows,
    stopping_before_marker,
)
from tests.test_feeds import VALID_BODY, make_payloads


def append_source_files(source_dir, table_name, *batches):
    """Append one Parquet file per batch to a source table, with increasing modification times."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(table_dir.iterdir()))):
        path = table_dir / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), path)
        os.utime(path, (1_800_000_000 + file_index,) * 2)
    return str(source_dir)


def split_by_landing_time(rows):
    boundaries = [
        datetime.min,
        datetime(2026, 1, 20, 18),
        datetime(2026, 1, 22),
        datetime.max,
    ]
    return [
        [row for row in rows if start <= row["landed_at"] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]


def split_round_robin(rows):
    return [rows[start::3] for start in range(3)]


def drain_with_restart(spark, job_class, batches, base_dir):
    first_batch, *remaining_batches = batches
    source = append_source_files(
        base_dir / "source", job_class.source_table, first_batch
    )
    output = str(base_dir / "output")
    job_class(spark, output).drain(source)
    append_source_files(base_dir / "source", job_class.source_table, *remaining_batches)
    with stopping_before_marker(job_class.name):
        job_class(spark, output).drain(source, files_per_batch=1)
    return job_class(spark, output).drain(source, files_per_batch=1)


def test_payloads_are_ingested_exactly_once_across_restart(spark, tiny_dir, tmp_path):
    result_df = drain_with_restart(
        spark,
        PriceLanding,
        split_round_robin(read_rows(tiny_dir, "price_payloads")),
        tmp_path,
    )
    assert_same_rows(result_df, PriceLanding(spark).drain(tiny_dir))


def test_retried_source_append_is_ingested_exactly_once(spark, tmp_path):
    source_table = AppendOnlyTable(spark, f"{tmp_path}/price_payloads.parquet")
    job = PriceLanding(spark, str(tmp_path / "output"))
    for committed_count, payload in enumerate(make_payloads([VALID_BODY] * 2, [0, 1])):
        df = spark.createDataFrame(
            make_arrow_table("price_payloads", [payload]),
            to_ddl(SOURCE_SCHEMAS["price_payloads"]),
        )
        with stopping_before_marker("price_payloads"):
            source_table.append(df)
        assert job.drain(str(tmp_path)).count() == committed_count
        source_table.append(df)
    assert_same_rows(job.drain(str(tmp_path)).select("payload_id"), [(0,), (1,)])


@pytest.mark.parametrize("limit", [0, 1, 9, 10, 100, 2059])
def test_glob_matches_only_batch_ids_below_limit(limit):
    patterns = build_glob_below(limit).strip("{}").split(",")
    assert [
        n
        for n in range(11_000)
        if any(fnmatch(str(n), pattern) for pattern in patterns)
    ] == list(range(limit))


def test_latest_quotes_writes_only_changed_rows_between_full_snapshots(spark, tmp_path):
    quotes = [make_price_row(symbol, "2026-01-01", "2026-01-01") for symbol in "ABC"]
    updates = [
        [make_price_row("A", f"2026-01-0{day}", "2026-01-09", volume=str(day))]
        for day in (2, 3, 4)
    ]
    job = LatestQuotes(spark, str(tmp_path / "output"))
    job.batches_per_board = 2
    result_df = job.drain(
        append_source_files(tmp_path / "source", "stock_market_data", quotes, *updates),
        files_per_batch=1,
    )
    assert_same_rows(
        result_df.select("stock_symbol", "volume"), [("A", 4), ("B", None), ("C", None)]
    )
    assert [job.quotes.read([batch_id]).count() for batch_id in range(4)] == [
        3,
        1,
        3,
        1,
    ]


def store_with_replay(job, batches):
    """Store each micro-batch twice to simulate Spark replaying a batch after failing before its commit."""
    for batch_id, rows in enumerate(batches):
        batch_df = job.spark.createDataFrame(
            rows, to_ddl(SOURCE_SCHEMAS[job.source_table])
        )
        for _ in range(2):
            job.store(job.transform(batch_df), batch_id)


LOADS = [
    [
        make_price_row("OLD", "2026-01-01", "2026-01-01"),
        make_price_row("FUTURE", "2030-01-01", "2026-01-01"),
    ],
    [
        make_price_row("EDGE", "2026-01-04", "2026-01-04", volume="1"),
        make_price_row("NEW", "2026-01-05", "2026-01-05T23:00"),
    ],
    [
        make_price_row("EDGE", "2026-01-04", "2026-01-06", volume="2"),
        make_price_row("IN TIME", "2026-01-04", "2026-01-06"),
        make_price_row("LATE", "2026-01-03T23:59:59", "2026-01-06"),
        make_price_row("FUTURE", "2030-01-01", "2026-01-06"),
    ],
    [
        make_price_row("OLD", "2026-01-01", "2026-01-01"),
        make_price_row("OUT OF TURN", "2026-01-01", "2026-01-01"),
    ],
]


def test_deduplication_evicts_only_keys_older_than_watermark(spark):
    job = SnapshotDedup(spark)
    store_with_replay(job, LOADS)
    expected = [
        ("OLD", None),
        ("FUTURE", None),
        ("EDGE", 1),
        ("NEW", None),
        ("IN TIME", None),
    ]
    assert_same_rows(job.result().select("stock_symbol", "volume"), expected)
    state_timestamps = [
        row.as_of_date for row in job.open_keys.before(len(LOADS)).collect()
    ]
    assert len(state_timestamps) == 4 and min(state_timestamps) == datetime(
        2026, 1, 6
    ) - timedelta(hours=48)


def test_daily_summary_retains_days_evicted_from_state(spark):
    job = DailySummary(spark)
    store_with_replay(job, LOADS)
    expected_counts = [
        (date(2026, 1, 1), 1),
        (date(2026, 1, 4), 2),
        (date(2026, 1, 5), 1),
        (date(2030, 1, 1), 1),
    ]
    assert_same_rows(job.result().select("snapshot_day", "snapshots"), expected_counts)
    assert job.open_days.before(len(LOADS)).filter("stock_symbol = 'OLD'").isEmpty()


def test_history_stream_starts_from_first_parseable_batch(spark):
    job = HistoryAppend(spark)
    store_with_replay(job, [[make_price_row("AAA", "pending", "2026-01-01")], LOADS[1]])
    assert_same_rows(job.result().select("stock_symbol"), [("EDGE",), ("NEW",)])
