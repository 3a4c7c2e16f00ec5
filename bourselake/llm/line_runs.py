"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeated run, so it only delimits spans of repeated lines. Identical spans are
added to the suffix array once, which keeps groups of duplicate documents out of it. Suffixes that begin with
the same run are adjacent in the array: each longest common prefix (LCP) interval lists every occurrence of one
run, and all but the earliest are duplicates.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourselake.llm.corpus import select_keyed_texts
from bourselake.llm.prefix_sums import with_prefix_sum
from bourselake.llm.suffix_array import suffix_array
from bourselake.llm.text import to_struct_array, coverage_mask, make_text_udf
from bourselake.operators.joins import lookup_join
from bourselake.operators.ranking import number_rows
from bourselake.scratch import materialize


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove every line in a run of at least `min_lines` lines that also starts at an earlier position.

    Positions are ordered by document id, then by line number. Lines are split on line feeds and compared by
    a 64-bit hash, ignoring surrounding whitespace. Blank lines neither count towards nor interrupt a run,
    and are kept or removed with the preceding line.

    Returns one row per input row: `doc_id`, `text` (the retained lines, unchanged), and `n_lines` and
    `n_removed`, which exclude blank lines. A null text is returned as an empty string. Rows with the same id and
    text are treated as one document and get the same result.
    """
    texts = select_keyed_texts(docs)
    hash_lines_udf = make_text_udf(_hash_lines, "array<bigint>")
    lines = materialize(
        texts.select(
            "doc", F.posexplode(hash_lines_udf("text")).alias("line", "line_id")
        )
    )
    duplicate_runs = _find_duplicate_runs(lines, min_lines)

    spans_by_doc = duplicate_runs.groupBy("doc").agg(
        F.collect_list(F.array("line", F.expr("line + length"))).alias("spans")
    )
    delete_lines_udf = make_text_udf(
        _delete_lines, "struct<text: string, n_lines: bigint, n_removed: bigint>"
    )
    deduplicated = texts.join(spans_by_doc, "doc", "left").select(
        "doc.doc_id", delete_lines_udf("text", "spans").alias("edited")
    )
    return deduplicated.select("doc_id", "edited.*")


def _find_duplicate_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the runs (doc, line, length) of at least `min_lines` lines that also start at an earlier position."""
    spans = materialize(_find_candidate_spans(lines, min_lines))
    first_occurrences = spans.groupBy("lines").agg(F.min("place").alias("first_place"))
    distinct_spans = number_rows(first_occurrences, [F.col("first_place")], "number")
    duplicate_spans = lookup_join(spans, distinct_spans, ["lines"]).filter(
        "place != first_place"
    )
    return duplicate_spans.selectExpr("place.*", "size(lines) AS length").unionByName(
        _find_later_occurrences(distinct_spans, min_lines)
    )


def _find_candidate_spans(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return maximal spans of non-unique `lines`, each with its start position as `place` (doc, line)."""
    repeated_line_ids = (
        lines.groupBy("line_id").count().filter("count > 1").drop("count")
    )
    island_id = F.col("line") - F.dense_rank().over(
        Window.partitionBy("doc").orderBy("line")
    )
    return (
        lookup_join(lines, repeated_line_ids, ["line_id"], "left_semi")
        .withColumn("island", island_id)
        .groupBy("doc", "island")
        .agg(
            F.min("line").alias("line"),
            F.sort_array(F.collect_set(F.struct("line", "line_id"))).alias("members"),
        )
        .filter(F.size("members") >= min_lines)
        .select(
            F.struct("doc", "line").alias("place"),
            F.col("members.line_id").alias("lines"),
        )
    )


def _find_later_occurrences(spans: DataFrame, min_lines: int) -> DataFrame:
    """Return the duplicate runs (doc, line, length) in distinct `spans`, which are numbered from earliest to latest."""
    max_length, total_length = (
        spans.select(F.size("lines").alias("size"))
        .agg(F.max("size"), F.sum("size"))
        .first()
    )
    stride = (max_length or 0) + 1
    symbols = spans.select("number", F.posexplode("lines").alias("offset", "symbol"))
    suffixes = materialize(
        suffix_array(
            symbols.selectExpr(f"number * {stride} + offset AS position", "symbol")
        )
    )

    with_start_flags = suffixes.withColumn(
        "opens", (F.col("lcp") < min_lines).cast("int")
    )
    with_start_counts = with_prefix_sum(
        with_start_flags,
        "opens",
        "rank",
        F.shiftright("rank", (total_length or 0).bit_length() // 2),
    )
    occurrences = with_start_counts.selectExpr(
        "position", "before + opens AS interval", "if(opens = 1, NULL, lcp) AS lcp"
    )
    runs = occurrences.groupBy("interval").agg(
        F.min("position").alias("earliest"), F.min("lcp").alias("length")
    )
    duplicates = lookup_join(occurrences, runs, ["interval"]).filter(
        "position > earliest"
    )
    duplicates_with_spans = duplicates.withColumn(
        "number", F.expr(f"position div {stride}")
    ).join(spans, "number")
    return duplicates_with_spans.selectExpr(
        "first_place.doc", f"first_place.line + position % {stride} AS line", "length"
    )


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist()]


def _hash_lines(texts: pa.Array) -> pa.Array:
    line_ids = [
        [xxhash.xxh3_64_intdigest(line) for line in map(bytes.strip, lines) if line]
        for lines in _split_lines(texts)
    ]
    return pa.array(line_ids, pa.list_(pa.uint64())).view(pa.list_(pa.int64()))


def _delete_lines(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    cleaned_texts, n_lines, n_removed = zip(
        *map(_delete_spans, _split_lines(texts), spans.to_pylist())
    )
    text = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    return to_struct_array(
        text=text, n_lines=np.array(n_lines), n_removed=np.array(n_removed)
    )


def _delete_spans(
    lines: list[bytes], spans: list[list[int]] | None
) -> tuple[bytes, int, int]:
    line_numbers = np.cumsum([bool(line.strip()) for line in lines])
    is_removed = coverage_mask(line_numbers[-1], *np.array(spans or [[0, 0]]).T)
    return (
        b"\n".join(compress(lines, np.append(True, ~is_removed)[line_numbers])),
        line_numbers[-1],
        is_removed.sum(),
    )
