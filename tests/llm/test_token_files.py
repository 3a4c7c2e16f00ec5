import os
import random
import string
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from bourselake.llm import reports
from bourselake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows, settings, tuples

MULTI_FILE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_match_full_text_tokenization(spark, tmp_path, name):
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r.,!?'-aZ7é語😀\x85\xa0  　\x1c\x00",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    fragments += [f"a{mark}" for mark in string.punctuation]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(3000)
    ] + make_edge_case_rows()
    with settings(spark, MULTI_FILE_SETTINGS):
        write_token_files(
            create_documents_df(spark, rows[::-1]),
            f"{tmp_path}/ids",
            get_tokenizer_path(name),
            end_id=9,
        )

    actual = (
        read_token_files(spark, f"{tmp_path}/ids")
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 9))
        for doc_id, text in rows
    ]
    assert_same_rows(zip(actual["doc_id"], map(tuple, actual["token_ids"])), expected)
    assert actual["start"] == [0, *accumulate(map(len, actual["token_ids"][:-1]))]
    assert actual["doc_id"] == [None, *sorted(actual["doc_id"][1:])]
    files = sorted(Path(tmp_path, "ids/tokens").glob("part-*"))
    assert len(files) == 3
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == actual["doc_id"]


def test_lookup_is_pruned_by_stripes_row_indexes_and_bloom_filters(spark, tmp_path):
    rows = [(2 * n, generate_text(n, 12)) for n in range(6000)]
    write_token_files(
        create_documents_df(spark, rows),
        f"{tmp_path}/ids",
        get_tokenizer_path(),
        stripe_bytes=1024,
        index_stride=1000,
    )
    assert (
        max(
            orc.ORCFile(file).nstripes
            for file in Path(tmp_path, "ids/tokens").glob("part-*")
        )
        > 1
    )

    def count_scanned_rows(doc_id):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            lookup_df = read_token_files(spark, f"{tmp_path}/ids").filter(
                f"doc_id = {doc_id}"
            )
            lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4500) <= 1000
    assert count_scanned_rows(4501) == 0


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, rows):
    write_token_files(
        create_documents_df(spark, rows), f"{tmp_path}/ids", get_tokenizer_path()
    )
    assert tuples(read_token_files(spark, f"{tmp_path}/ids")) == [(1, 0, 1, [0])] * len(
        rows
    )


def test_report_matches_sequential_tokenization(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    expected = []
    for row in sorted(read_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert_same_rows(reports.token_file_index(spark, tiny_dir), expected)
