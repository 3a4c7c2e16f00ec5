"""Tests for lake metadata, manifests and broker row appends. The corrupt files are synthetic."""

import json
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from bourselake.functions.avro import AvroDecodeError, read_container
from bourselake.plans import lake
from bourselake.sinks.tables import read_current_version
from bourselake.sources.lake_files import SNAPSHOT_NUMERIC_FIELDS, SUMMARY_COUNT_FIELDS
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    make_broker_row,
    read_rows,
    stopping_before_marker,
    write_tables,
)

AVRO_SYNC_MARKER = bytes(range(16))
DATA_FILE_KEYS = ["file_path", "file_format", "record_count", "file_size_in_bytes"]


def encode_avro_long(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def avro_bytes(data):
    return encode_avro_long(len(data)) + data


def make_avro_container(fields, blocks, codec=b"null"):
    """Build an Avro container file with the given field types from blocks of encoded records."""
    schema = {
        "type": "record",
        "name": "entry",
        "fields": [{"name": n, "type": field_type} for n, field_type in fields.items()],
    }
    metadata = b"".join(
        map(
            avro_bytes,
            [b"avro.schema", json.dumps(schema).encode(), b"avro.codec", codec],
        )
    )
    content = (
        b"Obj\x01"
        + encode_avro_long(2)
        + metadata
        + encode_avro_long(0)
        + AVRO_SYNC_MARKER
    )
    for records in blocks:
        data = b"".join(records)
        content += encode_avro_long(len(records)) + avro_bytes(
            zlib.compress(data, wbits=-15) if codec == b"deflate" else data
        )
        content += AVRO_SYNC_MARKER
    return content


def read_with_java(spark, content):
    """Read the records with Spark's bundled Java Avro library, or return None if the file is corrupt."""
    avro = spark._jvm.org.apache.avro
    try:
        reader = avro.file.DataFileReader(
            avro.file.SeekableByteArrayInput(content), avro.generic.GenericDatumReader()
        )
        records = []
        while reader.hasNext():
            records.append(json.loads(reader.next().toString()))
    except Py4JJavaError:
        return None
    return records if reader.previousSync() == len(content) else None


@pytest.mark.parametrize("codec", [b"null", b"deflate"])
def test_avro_types_round_trip(codec):
    sized_block = (
        encode_avro_long(-2)
        + encode_avro_long(2)
        + encode_avro_long(1)
        + encode_avro_long(-1)
    )
    cases = {
        "long": (
            {"type": "long", "logicalType": "timestamp-micros"},
            encode_avro_long(-(2**63)),
            -(2**63),
        ),
        "union": (
            ["null", "string"],
            encode_avro_long(1) + avro_bytes("é".encode()),
            "é",
        ),
        "flag": ("boolean", b"\x01", True),
        "float": ("float", struct.pack("<f", 1.5), 1.5),
        "double": ("double", struct.pack("<d", -0.1), -0.1),
        "array": (
            {"type": "array", "items": "int"},
            sized_block + encode_avro_long(1) + encode_avro_long(7) + b"\0",
            [1, -1, 7],
        ),
        "map": (
            {"type": "map", "values": "null"},
            encode_avro_long(1) + avro_bytes(b"k") + b"\0",
            {"k": None},
        ),
        "enum": (
            {"type": "enum", "name": "side", "namespace": "x", "symbols": ["A", "B"]},
            encode_avro_long(1),
            "B",
        ),
        "named": ("x.side", encode_avro_long(0), "A"),
        "fixed": ({"type": "fixed", "name": "pair", "size": 2}, b"ab", b"ab"),
    }
    record = b"".join(encoded for _, encoded, _ in cases.values())
    content = make_avro_container(
        {name: case[0] for name, case in cases.items()}, [[record] * 2, [record]], codec
    )
    assert (
        read_container(content) == [{name: case[2] for name, case in cases.items()}] * 3
    )


def test_avro_zero_byte_item_count_can_exceed_block_size():
    fields = {"further": {"type": "array", "items": "null"}, "status": "int"}
    records = [
        encode_avro_long(count) + encode_avro_long(0) + encode_avro_long(1)
        for count in (9, 2**60)
    ]
    assert [
        record["status"]
        for record in read_container(make_avro_container(fields, [records]))
    ] == [1, 1]
    assert (
        read_container(make_avro_container({"status": "null"}, [[b""] * 3]))
        == [{"status": None}] * 3
    )


def test_corrupt_avro_file_raises_decode_error():
    fields = {"status": "int"}
    block = [encode_avro_long(300), encode_avro_long(1)]
    valid_file = make_avro_container(fields, [block, block], b"deflate")
    block_ends = {
        len(make_avro_container(fields, [block] * count, b"deflate"))
        for count in (0, 1)
    }
    corrupt_files = [
        valid_file[:size] for size in range(len(valid_file)) if size not in block_ends
    ]
    corrupt_files += [
        valid_file + b"\0",
        valid_file[:-1] + b"x",
        make_avro_container(fields, [], b"unknown"),
        make_avro_container(fields, [[b"\0\0"]]),
    ]
    for content in corrupt_files:
        with pytest.raises(AvroDecodeError):
            read_container(content)


def make_metadata_json(
    table_uuid, last_updated_ms, current_snapshot_id, *snapshots, log=()
):
    entries = [
        {"timestamp-ms": 1, "metadata-file": path} if isinstance(path, str) else path
        for path in log
    ]
    fields = {
        "table-uuid": table_uuid,
        "last-updated-ms": last_updated_ms,
        "current-snapshot-id": current_snapshot_id,
    }
    return json.dumps({**fields, "snapshots": snapshots, "metadata-log": entries})


def make_snapshot(snapshot_id, parent_id, total, added="1", deleted=None):
    summary = {
        "operation": "append",
        "total-records": total,
        "added-records": added,
        "deleted-records": deleted,
    }
    return {
        "snapshot-id": snapshot_id,
        "parent-snapshot-id": parent_id,
        "sequence-number": snapshot_id,
        "summary": summary,
    }


METADATA_FILES = [
    make_metadata_json(
        "a", 1, 2, make_snapshot(1, None, "1"), make_snapshot(2, 1, "99")
    ),
    make_metadata_json(
        "a",
        2,
        3,
        make_snapshot(2, 1, "7"),
        make_snapshot(3, 2, "3"),
        make_snapshot(3, 2, "first wins"),
    ),
    make_metadata_json(
        "a",
        2,
        4,
        make_snapshot(2, 1, "2"),
        make_snapshot(4, 2, "1", None, deleted="1"),
        log=["0", "0", "3"],
    ),
    make_metadata_json("a", 3, 1)[:-1],
    make_metadata_json("a", "4", 1),
    make_metadata_json("a", 5.0, 1),
    make_metadata_json("a", 6, 1) + " and more",
    make_metadata_json(7, 1, 1, make_snapshot(1, None, "1")),
    f"[{make_metadata_json('a', 7, 1)}]",
    make_metadata_json(
        "",
        1,
        5,
        make_snapshot(5, 6, "1.5"),
        make_snapshot(6, 5, "2", "x"),
        make_snapshot(7, 99, "1"),
        log=[{}, None, "gone"],
    ),
    make_metadata_json(
        "b",
        1,
        -1,
        None,
        5,
        {},
        {"snapshot-id": 1, "summary": 5},
        make_snapshot(2, None, str(2**63 - 1), 1),
    ),
    make_metadata_json("b", 0, None, make_snapshot(3, 2, "0", str(2**63 - 1))),
    json.dumps(
        {
            "table-uuid": "c",
            "last-updated-ms": 1,
            "snapshots": "none",
            "metadata-log": {},
        }
    ),
    make_metadata_json("d", 1, 1, make_snapshot(1, None, "1")).replace(
        '"operation"', '"n": "x", "n": "y", "operation"'
    ),
    *[
        make_metadata_json("e", 1, 1, make_snapshot(1, None, "1")) + suffix
        for suffix in ('],"x":[1', "]", ',{"seal":null}]', ",[1")
    ],
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    manifests = [
        b"",
        make_avro_container({"status": "int"}, []),
        make_avro_container(
            {"other": "string", "status": "int"},
            [[avro_bytes(b"x") + encode_avro_long(2)]] * 2,
        ),
        make_avro_container({"status": "int"}, [[encode_avro_long(1)]] * 2)[:-3],
    ]
    tables = {
        name: [
            {"file_id": n, "file_path": str(n), "content": content}
            for n, content in enumerate(contents)
        ]
        for name, contents in {
            "lake_metadata_files": METADATA_FILES,
            "lake_manifest_files": manifests,
        }.items()
    }
    return write_tables(tmp_path_factory.mktemp("lake"), **tables)


def read_valid_metadata(source_dir):
    """Return (document, path) for each valid metadata file, oldest first."""
    valid_files = []
    for file_row in read_rows(source_dir, "lake_metadata_files"):
        try:
            document = json.loads(file_row["content"])
            if (
                type(document["table-uuid"]) is str
                and type(document["last-updated-ms"]) is int
            ):
                valid_files.append(
                    (
                        document["last-updated-ms"],
                        file_row["file_id"],
                        document,
                        file_row["file_path"],
                    )
                )
        except (ValueError, TypeError, KeyError):
            continue
    return [entry[2:] for entry in sorted(valid_files)]


def get_typed_field(record, key, expected_type):
    value = record.get(key) if isinstance(record, dict) else None
    if expected_type is int:
        return int(value) if re.fullmatch(r"[+-]?\d+", str(value)) else None
    return value if isinstance(value, expected_type) else None


def collect_commits(source_dir):
    return {
        (document["table-uuid"], snapshot["snapshot-id"]): snapshot
        for document, _ in read_valid_metadata(source_dir)
        for snapshot in reversed(get_typed_field(document, "snapshots", list) or [])
        if get_typed_field(snapshot, "snapshot-id", int) is not None
    }


def get_latest_metadata(source_dir):
    return {
        document["table-uuid"]: document
        for document, _ in read_valid_metadata(source_dir)
    }


def test_lineage_reconciles_record_totals_with_parent_snapshot(spark, source_dir):
    commits = collect_commits(source_dir)
    expected = []
    for (table_uuid, _), snapshot in commits.items():
        summary, parent_id = snapshot.get("summary"), snapshot.get("parent-snapshot-id")
        added, deleted, total, *_ = counts = [
            get_typed_field(summary, key, int) for key in SUMMARY_COUNT_FIELDS
        ]
        parent_total = (
            0
            if parent_id is None
            else get_typed_field(
                commits.get((table_uuid, parent_id), {}).get("summary"),
                "total-records",
                int,
            )
        )
        is_consistent = (
            None
            if None in (parent_total, total)
            else total == parent_total + (added or 0) - (deleted or 0)
        )
        expected.append(
            (
                table_uuid,
                *map(snapshot.get, SNAPSHOT_NUMERIC_FIELDS),
                get_typed_field(summary, "operation", str),
                *counts,
                is_consistent,
            )
        )
    assert_same_rows(lake.lake_snapshot_lineage(spark, source_dir), expected)


def test_ancestry_follows_parents_from_current_snapshot(spark, source_dir):
    unvisited = collect_commits(source_dir)
    expected = []
    for table_uuid, document in get_latest_metadata(source_dir).items():
        snapshot_id = document.get("current-snapshot-id")
        depth = 0
        while (table_uuid, snapshot_id) in unvisited:
            expected.append((table_uuid, snapshot_id, depth, True))
            snapshot_id = unvisited.pop((table_uuid, snapshot_id)).get(
                "parent-snapshot-id"
            )
            depth = depth + 1
    expected += [(*key, None, False) for key in unvisited]
    assert_same_rows(lake.lake_snapshot_ancestry(spark, source_dir), expected)


def test_metadata_log_reports_status_of_previous_files(spark, source_dir):
    status_by_path = {
        file_row["file_path"]: "unreadable"
        for file_row in read_rows(source_dir, "lake_metadata_files")
    }
    status_by_path |= {path: "readable" for _, path in read_valid_metadata(source_dir)}
    expected = []
    for table_uuid, document in get_latest_metadata(source_dir).items():
        for position, entry in enumerate(
            get_typed_field(document, "metadata-log", list) or [], start=1
        ):
            path = get_typed_field(entry, "metadata-file", str)
            expected.append(
                (
                    table_uuid,
                    position,
                    get_typed_field(entry, "timestamp-ms", int),
                    path,
                    status_by_path.get(path, "missing"),
                )
            )
    assert_same_rows(lake.lake_metadata_log(spark, source_dir), expected)


def test_manifest_entries_match_java_avro_reader(spark, source_dir, tmp_path):
    expected, unreadable = [], []
    for file_row in read_rows(source_dir, "lake_manifest_files"):
        records = read_with_java(spark, file_row["content"])
        if records is None:
            unreadable.append((file_row["file_id"],))
        for position, record in enumerate(records or [], start=1):
            entry_values = map(record.get, ["status", "snapshot_id", "sequence_number"])
            data_file_values = map(record.get("data_file", {}).get, DATA_FILE_KEYS)
            expected.append(
                (file_row["file_id"], position, *entry_values, *data_file_values)
            )
    assert_same_rows(
        lake.lake_manifest_entries(spark, source_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        read_current_version(spark, str(tmp_path / "unreadable_manifests")).select(
            "file_id"
        ),
        unreadable,
    )


def test_lake_appends_preserve_existing_files_and_are_logged(spark, tmp_path):
    rows = [
        make_broker_row("1", day, "Buy", landed=f"2026-01-0{day}")
        for day in (1, 2, 3, 4)
    ]
    output = tmp_path / "lake"
    lake.broker_lake_append(
        spark, write_tables(tmp_path / "early", broker_holding=rows[:3]), str(output)
    )
    initial_mtimes = get_data_file_mtimes(output / "broker_rows")
    full_source = write_tables(tmp_path / "later", broker_holding=rows)
    with stopping_before_marker("broker_rows_appends"):
        lake.broker_lake_append(spark, full_source, str(output))
    stored_df = lake.broker_lake_append(spark, full_source, str(output))

    assert_same_rows(
        stored_df.select("quantity", "append_no"), [(1, 1), (2, 1), (3, 2), (4, 3)]
    )
    assert initial_mtimes.items() < get_data_file_mtimes(output / "broker_rows").items()
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in initial_mtimes
    } == {"ZSTD"}
    sizes = [
        path.stat().st_size
        for path in sorted(get_data_file_mtimes(output / "broker_rows"))
    ]
    expected = [
        (n + 1, added, 1, sizes[n], n + 2, n + 1, sum(sizes[: n + 1]))
        for n, added in enumerate([2, 1, 1])
    ]
    assert_same_rows(
        lake.broker_lake_append_log(spark, full_source, str(output)), expected
    )


def test_empty_append_is_logged(spark, tmp_path):
    log_df = lake.broker_lake_append_log(
        spark, write_tables(tmp_path, broker_holding=[make_broker_row("1", 5, "Buy")])
    )
    assert_same_rows(
        log_df.select("append_no", "added_records", "total_records"),
        [(1, 0, 0), (2, 1, 1)],
    )
