"""Test helpers for building source tables and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bourselake import files
from bourselake.schemas import QUANTITY, SOURCE_SCHEMAS, TIMESTAMP
from bourselake.statements import build_statement

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    TIMESTAMP: pa.timestamp("us"),
    QUANTITY: pa.decimal128(18, 2),
}


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named source table's schema. Missing keys become null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {c: _ARROW_TYPES[dtype] for c, dtype in SOURCE_SCHEMAS[name].items()}
        ),
    )


def write_tables(source_dir, **tables):
    """Write every source table to `source_dir` as Parquet. Omitted tables are written empty."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(source_dir) / f"{name}.parquet",
        )
    return str(source_dir)


def read_rows(source_dir, name):
    return pq.read_table(Path(source_dir) / f"{name}.parquet").to_pylist()


def make_price_row(symbol, as_of, landed, **overrides):
    """Build a raw price row. `trade_date` defaults to the snapshot date unless overridden."""
    row = {
        "stock_symbol": symbol,
        "as_of_date": as_of,
        "trade_date": as_of and as_of.strip()[:10],
    }
    return {**row, "landed_at": datetime.fromisoformat(landed), **overrides}


def make_broker_row(
    broker,
    quantity,
    trade_type,
    symbol="AAA",
    period="week 1",
    scraped="2026-01-08 17:00:00",
    landed="2026-01-09",
):
    """Build a raw broker row."""
    return {
        "broker": broker,
        "quantity": None if quantity is None else Decimal(str(quantity)),
        "type": trade_type,
        "symbol": symbol,
        "period_range": period,
        "scraped_at": scraped,
        "landed_at": datetime.fromisoformat(landed),
    }


def parse_quantity(text):
    """Parse a broker quantity as the loaders do. Return None if it is not a plain number or overflows."""
    if not re.fullmatch(r" *[+-]?[0-9]{1,20}(\.[0-9]+)? *", text or ""):
        return None
    quantity = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return quantity if abs(quantity) < 10**16 else None


def run_sql(source_dir, sql, **tables):
    """Run a DuckDB query against the tables in `source_dir` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS.keys() - tables.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name, source_dir, **tables):
    """Run a job's reference SQL, with `tables` overriding inputs of the same name."""
    return run_sql(source_dir, build_statement(name, given=tables), **tables)


def tuples(rows):
    """Convert a DataFrame, an Arrow table, or a list of dicts or tuples to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual, expected = Counter(tuples(actual)), Counter(tuples(expected))

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    extra, missing = (
        sorted(rows.elements(), key=non_float_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"


def assert_same_table(result, expected):
    """Assert that `result` has the same column names, types and rows as the expected Arrow table."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


def get_data_file_mtimes(directory):
    """Map each data file under `directory` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def get_job_ids():
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None)
        return range(0 if jobs.isEmpty() else jobs.head().jobId() + 1)

    initial_job_count = len(get_job_ids())
    yield stages
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in get_job_ids()[initial_job_count:]
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a process crashing mid-job."""


@contextmanager
def stopping_before_marker(path_part):
    """Simulate a crash just before the enclosed job writes a marker file whose path contains `path_part`."""
    write_marker = files.write_marker

    def write_marker_or_crash(spark, path, text=""):
        if path_part in path and not text:
            raise SimulatedCrash(f"stopped before {path}")
        write_marker(spark, path, text)

    with mock.patch.object(files, "write_marker", write_marker_or_crash), pytest.raises(
        Exception, match="stopped before"
    ):
        yield
