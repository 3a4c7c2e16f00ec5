"""Test broker CSV loading against Python's CSV reader. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from bourselake.plans import broker_ingest
from bourselake.plans.audits import broker_csv_rejections
from bourselake.schemas import BROKER_ROW_SCHEMA
from bourselake.sinks.tables import read_current_version
from bourselake.sources import broker_csv
from bourselake.sources.csv_paths import read_csv_records
from tests.support import (
    assert_same_rows,
    finished_stages,
    parse_quantity,
    read_rows,
    settings,
    write_tables,
)

HEADER = "Broker,Quantity,Type,Symbol,Period_Range,Scraped_At"
HEADERS = [HEADER] * 4 + [
    ' BROKER,"Quantity" ,type, Symbol ,Period Range,Scraped At',
    "Symbol,Broker,Broker,Note",
]
HEADERS += [
    f"﻿{HEADER}",
    f"\n\r\n{HEADER}",
    f"{HEADER},Quantity",
    "Type,Broker,Quantity,a,b,c",
]
FIELD_TEXTS = [
    "7",
    "",
    " Buy ",
    '"a,b"',
    '"say ""hi"""',
    '"two\nlines"',
    '"cr\r\nlf"',
    '""',
    '5" disk',
    '"a"b',
    "é\\",
    "nan",
]
QUANTITIES = ["1", "-2.345", " +3 ", '"4"', "", "NaN"] * 6 + [
    "1e3",
    '"1,234"',
    "ten",
    " ",
    "1" * 17,
]


def records_of(content):
    """Return the non-empty CSV records, or None if an unclosed quote consumes the appended sentinel line."""
    csv.field_size_limit(10**7)
    *records, last_record = csv.reader(
        io.StringIO(content.removeprefix("﻿") + "\nthe end", newline="")
    )
    return (
        [record for record in records if record] if last_record == ["the end"] else None
    )


def read_strictly(content):
    """Parse a CSV file in strict mode, returning its rows or the rejection reason."""
    records = records_of(content)
    if not records:
        return broker_csv.UNCLOSED_QUOTE if records is None else []
    columns = [header.strip().lower().replace(" ", "_") for header in records[0]]
    if any(len(record) > len(columns) for record in records):
        return broker_csv.RECORD_TOO_LONG
    rows = []
    for record in records[1:]:
        padded = record + [""] * len(columns)
        broker, raw_quantity, *rest = [
            padded[columns.index(name)] or None if name in columns else ""
            for name in BROKER_ROW_SCHEMA
        ]
        if (
            raw_quantity not in (None, "", "NaN")
            and parse_quantity(raw_quantity) is None
        ):
            return broker_csv.INVALID_QUANTITY
        rows.append((broker, parse_quantity(raw_quantity), *rest))
    return rows


def read_leniently(content):
    records = records_of(content)
    if not records or len(records[0]) != 6:
        return []
    padded = [
        [field or None for field in (record + [""] * 6)[:6]]
        for record in records[1:]
        if len(record) <= 6
    ]
    return [
        (broker, parse_quantity(raw_quantity), *rest)
        for broker, raw_quantity, *rest in padded
    ]


def generate_random_csv(rng):
    lines = [rng.choice(HEADERS)]
    for _ in range(rng.randint(0, 4)):
        fields = [
            rng.choice(FIELD_TEXTS),
            rng.choice(QUANTITIES),
            *rng.choices(FIELD_TEXTS, k=5),
        ]
        lines.append(",".join(fields[: rng.choice([6] * 12 + [0, 1, 3, 7])]))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(
        ["", "\n", "\r\n\r\n"] * 5 + ['\n1,"open\n2,3']
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(4)
    long_field = '"' + 'x,""\n' * 50_000 + '"'
    contents = [
        "",
        "﻿",
        "\n",
        f"{HEADER}\n1,2,{long_field}",
        HEADER + '\n"1",2' * 20_000,
    ]
    contents += [generate_random_csv(rng) for _ in range(400)]
    csv_files = [
        {"file_id": n, "file_path": f"{n}.csv", "content": content}
        for n, content in enumerate(contents)
    ]
    return write_tables(tmp_path_factory.mktemp("csv"), broker_csv_files=csv_files)


def test_strict_load_accepts_or_rejects_entire_files(spark, source_dir, tmp_path):
    rows, rejections = [], []
    for csv_file in read_rows(source_dir, "broker_csv_files"):
        result = read_strictly(csv_file["content"])
        if isinstance(result, str):
            rejections.append((csv_file["file_id"], csv_file["file_path"], result))
        else:
            rows += [(csv_file["file_id"], *row) for row in result]
    assert_same_rows(
        broker_ingest.broker_csv_strict_load(spark, source_dir, str(tmp_path)), rows
    )
    assert_same_rows(
        read_current_version(spark, str(tmp_path / "rejected_csv_files")), rejections
    )
    assert_same_rows(broker_csv_rejections(spark, source_dir), rejections)


def test_lenient_load_skips_records_with_extra_fields_and_is_idempotent(
    spark, source_dir, tmp_path
):
    csv_files = read_rows(source_dir, "broker_csv_files")
    expected = [
        (csv_file["file_id"], *row)
        for csv_file in csv_files
        for row in read_leniently(csv_file["content"])
    ]
    for _ in range(2):
        assert_same_rows(
            broker_ingest.broker_csv_lenient_load(spark, source_dir, str(tmp_path)),
            expected,
        )


def test_load_into_existing_output_returns_only_current_input_files(spark, tmp_path):
    for file_id in (1, 2):
        csv_files = [{"file_id": file_id, "file_path": "a.csv", "content": "Broker\n7"}]
        input_dir = write_tables(tmp_path / str(file_id), broker_csv_files=csv_files)
        loaded_df = broker_ingest.broker_csv_strict_load(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_same_rows(loaded_df.select("file_id", "broker"), [(file_id, "7")])


@pytest.mark.parametrize(
    ("mode", "read"), [("strict", read_strictly), ("lenient", read_leniently)]
)
def test_load_csv_path_handles_records_across_split_boundaries(
    spark, tmp_path, mode, read
):
    rng = random.Random(6)
    input_dir = tmp_path / "saved"
    quoted_record = '\n1,2,"a\n\n' + "x,y\n" * 100 + '""\r\n","\n"'
    contents = [
        "",
        "\n" * 400 + HEADER + quoted_record * 3,
        HEADER + quoted_record + '\n1,"open',
        HEADER + quoted_record + "\n1,ten",
    ]
    contents += [generate_random_csv(rng) for _ in range(25)]
    input_dir.mkdir()
    for file_id, content in enumerate(contents):
        (input_dir / f"{file_id}.csv").write_bytes(content.encode())
    results = dict(enumerate(map(read, contents)))
    expected = [
        (file_id, *row)
        for file_id, result in results.items()
        if not isinstance(result, str)
        for row in result
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_same_rows(
            broker_ingest.load_csv_path(spark, str(input_dir), mode, str(tmp_path)),
            expected,
        )
    rejections = {
        row.file_id: row.reason
        for row in read_current_version(
            spark, f"{tmp_path}/rejected_csv_files"
        ).collect()
    }
    assert rejections.items() >= {
        (file_id, result)
        for file_id, result in results.items()
        if isinstance(result, str)
    }


def test_small_files_are_read_once_and_packed_into_few_tasks(spark, tmp_path):
    for file_id in range(1000):
        (tmp_path / f"{file_id}.csv").write_text(f"{HEADER}\n{file_id},1\n")
    with finished_stages(spark) as stages:
        records_df = read_csv_records(spark, str(tmp_path))
    assert sum(stage.inputRecords() for stage in stages) == 1000
    assert (
        max(stage.numTasks() for stage in stages)
        <= spark.sparkContext.defaultParallelism
    )
    assert_same_rows(
        records_df.selectExpr("file_id", "records[0][0]"),
        [(n, str(n)) for n in range(1000)],
    )


def test_small_large_and_compressed_files_load_together(spark, tmp_path):
    input_dir = tmp_path / "saved files"
    record = '\n7,1,"two\nlines",é'
    contents = [HEADER + record, HEADER + record * 20_000, HEADER + record * 2]
    input_dir.mkdir()
    (input_dir / "0.csv").write_bytes(contents[0].encode() + b"\xff")
    (input_dir / "1.csv").write_bytes(contents[1].encode() + b"\xff")
    (input_dir / "2.csv.gz").write_bytes(gzip.compress(contents[2].encode() + b"\xff"))
    expected = [
        (file_id, *row)
        for file_id, content in enumerate(contents)
        for row in read_strictly(content + "\ufffd")
    ]
    assert_same_rows(
        broker_ingest.load_csv_path(spark, str(input_dir), "strict", str(tmp_path)),
        expected,
    )


def test_missing_path_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        broker_ingest.load_csv_path(
            spark, f"{tmp_path}/absent.csv", "strict", str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
