"""Read CSV files of any size in place and in parallel, with support for multiline quoted fields.

Open cost dominates for small files, so each is opened once and parsed as a single value, with many files per task.

Spark splits all other files into line-aligned blocks. The first pass computes each block's final quote state for both
possible initial states (inside or outside a quoted field), then derives each block's actual initial state. The second
pass joins lines into records, leaving only the few fragments of records that span blocks to be reassembled afterwards.
"""

import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourselake import files
from bourselake.functions import csv_text
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize
from bourselake.sources.broker_csv import parse_csv_contents

_FRAGMENT_SCHEMA = "file_path string, block bigint, number bigint, text string, continued boolean, open boolean"
_FRAGMENTS_PER_BATCH = 10_000
_SMALL_FILE_BYTES = 256 << 10
# Spark assumes an open cost of 4 MB per file, so it packs only about 32 files into a split.
_SMALL_SPLITS_PER_TASK = 32
_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files in a folder, as rows of (file_id, file_path, header, records).

    A small file yields one row. Other files yield one row per record, with a single-element `records` array that is
    empty for the header row. `records` is null if a quote is unclosed. `file_id` is taken from the file name if it is
    numeric, and is otherwise a hash of the path.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV file or folder at {path}")
    pattern = files.escape_glob(path)
    max_bytes = min(_SMALL_FILE_BYTES, _get_block_bytes(spark))
    is_small = (F.col("_metadata.file_size") <= max_bytes) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    files_df = spark.read.format("binaryFile").load(pattern)
    parsed_small_df = _parse_whole_files(files_df.filter(is_small))
    if files_df.filter(~is_small).isEmpty():
        return parsed_small_df
    return parsed_small_df.unionByName(
        _parse_in_blocks(spark.read.text(pattern, lineSep="\n").filter(~is_small))
    )


def _get_block_bytes(spark: SparkSession) -> int:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)",
        spark.conf.get("spark.sql.files.maxPartitionBytes").lower(),
    ).groups()
    return int(size) * 1024 ** "bkmgtp".index(unit or "b")


def _derive_file_id() -> Column:
    numeric_id = F.regexp_extract(
        "file_path", r"/(-?[0-9]+)(?:\.[^/0-9]*)?\z", 1
    ).try_cast("bigint")
    return F.coalesce(numeric_id, F.xxhash64("file_path")).alias("file_id")


def _parse_whole_files(small_files_df: DataFrame) -> DataFrame:
    content = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    contents_df = small_files_df.select("_metadata.file_path", content)
    parallelism = contents_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, contents_df.rdd.getNumPartitions() // _SMALL_SPLITS_PER_TASK
    )
    return materialize(
        parse_csv_contents(
            contents_df.coalesce(num_partitions).select(_derive_file_id(), "*")
        )
    )


def _parse_in_blocks(text_df: DataFrame) -> DataFrame:
    line = F.make_valid_utf8("value")
    lines_df = text_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
        csv_text.has_unclosed_quote(line).alias("from_outside"),
        (
            ~line.contains('"')
            | csv_text.has_unclosed_quote(F.concat(F.lit('"'), line))
        ).alias("from_inside"),
    )
    # Safe to broadcast: at most one row per block boundary within a file, or about one per scan task.
    annotated_df = lines_df.join(
        F.broadcast(_find_blocks_starting_in_quotes(lines_df)),
        ["file_path", "block"],
        "left",
    )
    records_df = _reassemble_records(
        materialize(annotated_df.mapInArrow(_join_multiline_records, _FRAGMENT_SCHEMA))
    )

    position = F.struct("block", "number")
    first_records_df = (
        records_df.filter("number <= 1")
        .groupBy("file_path")
        .agg(F.min(F.struct(position, "text")).alias("first"))
    )
    headers_df = first_records_df.select(
        "file_path", "first.col1", csv_text.fields(F.col("first.text")).alias("header")
    )
    record_array = F.when(position == F.col("header_place"), F.array()).otherwise(
        F.array(csv_text.fields(F.col("text")))
    )
    return lookup_join(
        records_df,
        headers_df.toDF("file_path", "header_place", "header"),
        ["file_path"],
    ).select(
        _derive_file_id(),
        "file_path",
        "header",
        F.when(~F.col("open"), record_array).alias("records"),
    )


def _find_blocks_starting_in_quotes(lines_df: DataFrame) -> DataFrame:
    def ends_in_quotes(transitions: Column | str, starts_in_quotes: bool) -> Column:
        def apply_transition(state: Column, transition: Column) -> Column:
            return F.when(state, transition["from_inside"]).otherwise(
                transition["from_outside"]
            )

        return F.aggregate(transitions, F.lit(starts_in_quotes), apply_transition)

    state_changes_df = lines_df.withColumn(
        "order", F.monotonically_increasing_id()
    ).filter("from_outside OR NOT from_inside")
    line_transitions = F.sort_array(
        F.collect_list(F.struct("order", "from_outside", "from_inside"))
    ).alias("steps")
    block_transition = F.struct(
        ends_in_quotes("steps", False).alias("from_outside"),
        ends_in_quotes("steps", True).alias("from_inside"),
    )
    transitions_df = (
        state_changes_df.groupBy("file_path", "block")
        .agg(line_transitions)
        .select("file_path", "block", block_transition.alias("effect"))
    )
    blocks_df = (
        lines_df.select("file_path", "block")
        .distinct()
        .join(transitions_df, ["file_path", "block"], "left")
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_transitions_df = blocks_df.withColumn(
        "earlier", F.collect_list("effect").over(preceding_window)
    )
    return prior_transitions_df.select(
        "file_path", "block", ends_in_quotes("earlier", False).alias("begun_inside")
    ).filter("begun_inside")


def _join_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch.to_pylist())
    blocks = groupby(
        lines,
        lambda line: (line["file_path"], line["block"], bool(line["begun_inside"])),
    )
    fragments = (
        {"file_path": path, "block": block, "number": index, **fragment}
        for (path, block, starts_in_quotes), block_lines in blocks
        for index, fragment in enumerate(
            _iter_record_fragments(block_lines, starts_in_quotes)
        )
    )
    while chunk := list(islice(fragments, _FRAGMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _iter_record_fragments(lines: Iterator[dict], in_quotes: bool) -> Iterator[dict]:
    """Yield a block's record fragments, skipping empty lines.

    The first fragment may be `continued` from the previous block, and the last may end inside a quote (`open`).
    """
    buffer, is_continuation = [], in_quotes
    for line in lines:
        buffer.append(line["line"])
        in_quotes = line["from_inside" if in_quotes else "from_outside"]
        if not in_quotes:
            if text := "\n".join(buffer).removesuffix("\r"):
                yield {"text": text, "continued": is_continuation, "open": False}
            buffer, is_continuation = [], False
    if buffer:
        yield {"text": "\n".join(buffer), "continued": is_continuation, "open": True}


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    record_id = F.count_if(~F.col("continued")).over(
        Window.partitionBy("file_path").orderBy("block", "number")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "number", "text", "open"))
    ).alias("parts")
    cross_block_df = (
        fragments_df.filter("continued OR open")
        .withColumn("record", record_id)
        .groupBy("file_path", "record")
        .agg(sorted_fragments)
    )
    reassembled_df = cross_block_df.selectExpr(
        "file_path",
        "parts[0].block",
        "parts[0].number",
        r"array_join(parts.text, '\n')",
        "element_at(parts, -1).open",
    )
    return (
        fragments_df.filter("NOT (continued OR open)")
        .drop("continued")
        .union(reassembled_df)
    )
