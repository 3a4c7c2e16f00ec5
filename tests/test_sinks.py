"""Table sink tests: recovery from interrupted writes and preservation of unaffected data."""

from datetime import date
from types import SimpleNamespace
from unittest import mock

import pytest

from bourselake import files, scratch
from bourselake.operators.rows import create_literal_df
from bourselake.sinks.merged import CopyOnWriteTable
from bourselake.sinks.revised import MergeOnReadTable
from bourselake.sinks.tables import (
    AppendOnlyTable,
    HistoryTable,
    read_current_version,
    replace_table,
)
from tests.support import assert_same_rows, get_data_file_mtimes, stopping_before_marker

TABLE_SCHEMA = {"key": "string", "day": "date", "value": "int"}
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, TABLE_SCHEMA, rows)


def test_replace_table_overwrites_existing_rows(frame, tmp_path):
    replace_table(frame(("a", MONDAY, 1)), str(tmp_path / "table"))
    assert_same_rows(
        replace_table(frame(("b", None, 2)), str(tmp_path / "table")), [("b", None, 2)]
    )


def test_failed_replace_preserves_previous_version(spark, frame, tmp_path):
    for key in "abc":
        replace_table(frame((key, MONDAY, 1)), str(tmp_path))
        with pytest.raises(Exception, match="broken row"):
            replace_table(
                spark.range(4).selectExpr(
                    "if(id = 3, raise_error('broken row'), id) AS id"
                ),
                str(tmp_path),
            )
        with stopping_before_marker("slot"):
            replace_table(frame(("unfinished", MONDAY, 1)), str(tmp_path))
        assert_same_rows(read_current_version(spark, str(tmp_path)), [(key, MONDAY, 1)])


def test_append_does_not_list_batch_directories(spark, frame, tmp_path):
    for batch_id in range(3000):
        (tmp_path / f"batch={batch_id}").mkdir()
        (tmp_path / f"batch={batch_id}/_COMMITTED").touch()
    AppendOnlyTable(spark, str(tmp_path), TABLE_SCHEMA).append(frame(("a", MONDAY, 1)))
    history = HistoryTable(
        spark, str(tmp_path), "value", TABLE_SCHEMA, fills_when_empty=True
    )
    with mock.patch.object(files, "matching", wraps=files.matching) as listing_spy:
        assert_same_rows(
            history.append(frame(("old", MONDAY, 1), ("new", MONDAY, 2))),
            [("new", MONDAY, 2)],
        )
        assert history.newest_batch() == 3001
    assert all(
        call.args[2].startswith("merged/") for call in listing_spy.call_args_list
    )


def test_compaction_preserves_rows_and_deletes_only_own_batch_directories(
    spark, frame, tmp_path
):
    rows = [("a", MONDAY, 1), ("a", MONDAY, 1), (None, None, 2), ("later", TUESDAY, 3)]
    AppendOnlyTable(spark, str(tmp_path), TABLE_SCHEMA).append(frame(rows[0]))
    table = AppendOnlyTable(spark, str(tmp_path), TABLE_SCHEMA)
    for row in rows[1:3]:
        table.append(frame(row))
    with stopping_before_marker("compacted"):
        table.compact(remove_own=True)
    assert_same_rows(table.read(), rows[:3])

    assert (
        table.compact(remove_own=True)
        == [f"{tmp_path}/batch=0"]
        == list(map(str, tmp_path.glob("batch=*")))
    )
    assert len(table.read().inputFiles()) == 1 and table.compact() == []
    compacted_mtimes = get_data_file_mtimes(tmp_path / "merged")
    table.append(frame(rows[2]), batch=2)
    table.append(frame(rows[3]))
    table.compact()
    assert_same_rows(table.read(), rows)
    assert (
        table.batches() == [0, 1, 2, 3]
        and compacted_mtimes.items() < get_data_file_mtimes(tmp_path / "merged").items()
    )


def test_uncommitted_append_is_ignored_and_overwritten(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), TABLE_SCHEMA)
    table.append(frame(("a", MONDAY, 1)))
    with stopping_before_marker("batch=1"):
        table.append(frame(("lost", MONDAY, 2)))
    assert_same_rows(table.read(), [("a", MONDAY, 1)])
    table.append(frame(("b", MONDAY, 3)))
    assert_same_rows(table.read(), [("a", MONDAY, 1), ("b", MONDAY, 3)])


def test_append_is_idempotent_per_batch_id(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), TABLE_SCHEMA)
    for value in (1, 2):
        assert_same_rows(
            table.append(frame(("a", MONDAY, value)), batch=7), [("a", MONDAY, 1)]
        )
    assert table.batches() == [7]


def test_appends_match_columns_by_name(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), TABLE_SCHEMA)
    table.append(frame(("a", MONDAY, 1)).select("value", "key"))
    assert_same_rows(table.read(), [("a", None, 1)])
    with pytest.raises(ValueError, match="no such columns"):
        table.append(frame().selectExpr("string(value) AS value"))


def test_append_to_full_refresh_table_raises(spark, frame, tmp_path):
    replace_table(frame(("a", MONDAY, 1)), str(tmp_path / "table"))
    with pytest.raises(ValueError, match="plain table"):
        AppendOnlyTable(spark, str(tmp_path / "table")).append(frame())


def test_history_appends_only_rows_strictly_above_high_watermark(
    spark, frame, tmp_path
):
    history = HistoryTable(spark, str(tmp_path), "value")
    for values in ([None, 1, 5], [5, 4, None], [], [6, 6, 2], [6]):
        history.append(frame(*[("a", MONDAY, value) for value in values]))
    assert_same_rows(history.read().select("value"), [(None,), (1,), (5,), (6,), (6,)])


@pytest.mark.parametrize("fills", [False, True])
def test_empty_history_accepts_rows_only_with_fills_when_empty(
    spark, frame, tmp_path, fills
):
    history = HistoryTable(spark, str(tmp_path), "value", fills_when_empty=fills)
    history.append(frame())
    history.append(frame(("a", MONDAY, 1)))
    assert history.read().count() == int(fills)


def test_upsert_rewrites_only_affected_partitions(spark, frame, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path / "table"), TABLE_SCHEMA, "day")
    table.upsert(
        frame(("a", MONDAY, 1), ("b", TUESDAY, 2), (None, TUESDAY, 3)), ["key"]
    )
    monday_mtimes = get_data_file_mtimes(tmp_path / "table" / f"day={MONDAY}")
    table.upsert(frame((None, TUESDAY, None), ("c", TUESDAY, 4)), ["key"])
    assert_same_rows(
        table.read(),
        [("a", MONDAY, 1), ("b", TUESDAY, 2), (None, TUESDAY, None), ("c", TUESDAY, 4)],
    )
    assert (
        monday_mtimes
        and get_data_file_mtimes(tmp_path / "table" / f"day={MONDAY}") == monday_mtimes
    )


@pytest.mark.parametrize("day", ["day", None])
def test_interrupted_upsert_recovers_truncated_partition(spark, frame, tmp_path, day):
    table = CopyOnWriteTable(spark, str(tmp_path / "table"), TABLE_SCHEMA, day)
    table.upsert(frame(("a", MONDAY, 1), ("b", MONDAY, 2)), ["key"])
    with stopping_before_marker("_PENDING"):
        table.upsert(frame(("b", MONDAY, 3)), ["key"])
    frame().drop("day").write.mode("overwrite").parquet(
        f"{table.path}/day={MONDAY}" if day else table.path
    )
    table.upsert(frame(("b", MONDAY, 3)), ["key"])
    assert_same_rows(table.read(), [("a", MONDAY, 1), ("b", MONDAY, 3)])


def test_merge_on_read_replaces_whole_rows_and_recovers_from_interruption(
    spark, frame, tmp_path
):
    table = MergeOnReadTable(spark, str(tmp_path), TABLE_SCHEMA, key="key", time="day")
    table.merge(
        frame(("kept", MONDAY, 1), ("same", TUESDAY, None), ("twice", TUESDAY, 1))
    )
    initial_mtimes = get_data_file_mtimes(tmp_path)
    batch_df = frame(
        ("same", TUESDAY, None), ("twice", TUESDAY, None), ("new", TUESDAY, 1)
    )
    with stopping_before_marker("batch=1"):
        table.merge(batch_df)
    for updates_df in (batch_df, batch_df, frame(("twice", TUESDAY, 1))):
        table.merge(updates_df)
    expected = [
        ("kept", 1, "unchanged"),
        ("same", None, "unchanged"),
        ("twice", 1, "updated"),
        ("new", 1, "inserted"),
    ]
    assert_same_rows(table.read().drop("day"), expected)
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    assert len(table.compact()) == 3
    assert_same_rows(table.read().drop("day"), expected)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_without_shared_storage_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/someone"},
        sparkContext=spark_context,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(cluster_session)
