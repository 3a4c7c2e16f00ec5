"""Test shuffle, sort and read volumes of full-history jobs. The long company names are synthetic padding."""

import random

import pytest

from bourselake.models import audits
from bourselake.operators import marks
from bourselake.plans import common
from bourselake.sinks.tables import replace_table
from bourselake.streaming.landing import stream_history_append
from tests.support import (
    assert_same_rows,
    finished_stages,
    make_price_row,
    settings,
    run_reference_sql,
    write_tables,
)

STOCKS, DAYS, NAME_BYTES = 100, 10, 4000
TABLE_BYTES = STOCKS * DAYS * NAME_BYTES


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    rng = random.Random(1)
    days = [f"2026-01-{10 + offset}" for offset in range(DAYS)]
    rows = [
        make_price_row(
            str(stock),
            f"{day}T15:00:00",
            day,
            company_name=rng.randbytes(NAME_BYTES // 2).hex(),
            volume="1",
        )
        for day in days
        for stock in range(STOCKS)
    ]
    corrections = [{**row, "volume": "many"} for row in rows[::STOCKS]]
    return write_tables(
        tmp_path_factory.mktemp("wide"), stock_market_data=rows + corrections
    )


def sum_shuffle_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_partitioned_write_does_not_buffer_validated_rows_in_memory(
    spark, wide_dir, tmp_path
):
    validated_df = audits.validate_price_rows(common.read_raw_prices(spark, wide_dir))
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    with finished_stages(spark) as stages:
        stored_df = replace_table(validated_df, str(tmp_path), partition_by="verdict")
    assert_same_rows(
        stored_df.groupBy("verdict").count(),
        [("clean", STOCKS * DAYS), ("quarantined", DAYS)],
    )
    assert max(stage.peakExecutionMemory() for stage in stages) < 0.3 * TABLE_BYTES
    assert spark.conf.get(config_key) == original_value


def test_stream_history_append_does_not_shuffle_full_rows(spark, wide_dir):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), finished_stages(spark) as stages:
        history_df = stream_history_append(spark, wide_dir)
    assert_same_rows(history_df, run_reference_sql("stream_history_append", wide_dir))
    assert 0 < sum_shuffle_bytes(stages) < 0.3 * TABLE_BYTES


def test_history_matches_reference_when_loads_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(marks, "_MOST_BROADCAST_LOADS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            stream_history_append(spark, awkward_dir),
            run_reference_sql("stream_history_append", awkward_dir),
        )
