"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the lowest hash among its word n-grams, so equal windows have equal minimisers.
Consecutive windows with the same minimiser form a run (a super-k-mer), which is shuffled to the minimiser's
bucket as one packed string. Each bucket counts windows by sorting and exact comparison: hashes only determine
partitioning, so collisions cannot cause false duplicates.

Minimisers are counted before any text is shuffled. A run whose minimiser occurs once in the corpus contains no
duplicates and is not shuffled. For skewed minimisers that are too frequent for one task, identical runs are
merged and their windows are counted by a distributed aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.corpus import select_keyed_texts
from bourselake.llm.text import (
    WordBatch,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    chunk_slices,
    coverage_mask,
    expand_group_indices,
    run_start_mask,
    make_text_udf,
    window_hashes,
)
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize

# Periodic text can keep the same minimiser indefinitely, so runs are split after this many windows.
_MAX_RUN_LENGTH = 1024
_SORTED_BYTES = 2 << 20
# A mark is a span that adds `weight` to `windows` consecutive windows starting at `first`.
# A window is a duplicate if its total weight is positive.
_SPANS_SCHEMA = (
    "doc struct<doc_id: bigint, text_hash: bigint>, first int, windows int, weight int"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    minimiser_words: int = 8,
    max_bucket_windows: int = 50_000,
) -> DataFrame:
    """Remove every word covered by a window that also occurs elsewhere, in the same or another document.

    Returns one row per input row: `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`
    and `n_removed`. Duplicates are detected on the original input, so all occurrences are removed, including the
    first, and duplicate rows match each other. Null, empty or too-short texts have no windows and lose no words.

    `max_bucket_windows` is the maximum number of windows a task sorts for one minimiser. It and `minimiser_words`
    affect only performance.
    """
    texts = select_keyed_texts(docs)
    find_runs = partial(
        _extract_minimiser_runs, window_words, min(minimiser_words, window_words)
    )
    runs_schema = (
        "array<struct<minimiser: bigint, first: int, windows: int, anchors: int>>"
    )
    runs = materialize(
        texts.select("doc", F.inline(make_text_udf(find_runs, runs_schema)("text")))
    )
    minimiser_counts = runs.groupBy("minimiser").agg(
        F.sum("anchors").alias("found"), F.sum("windows").alias("load")
    )
    repeated_minimisers = minimiser_counts.filter("found > 1").select(
        "minimiser", (F.col("load") > max_bucket_windows).alias("crowded")
    )
    candidate_runs = materialize(
        lookup_join(runs.drop("anchors"), repeated_minimisers, ["minimiser"], "inner")
    )
    regular_runs = candidate_runs.filter("NOT crowded")
    skewed_runs = candidate_runs.filter("crowded")

    buckets = (
        _with_packed_words(texts, regular_runs, window_words)
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
    )
    marks = (
        buckets.mapInArrow(partial(_count_bucket_windows, window_words), _SPANS_SCHEMA)
        .unionByName(skewed_runs.selectExpr("doc", "first", "windows", "1 AS weight"))
        .unionByName(
            _find_unique_windows(
                _with_packed_words(texts, skewed_runs, window_words), window_words
            )
        )
    )
    marks_by_doc = marks.groupBy("doc").agg(
        F.collect_set(F.struct("first", "windows", "weight")).alias("marks")
    )
    remove_words_udf = make_text_udf(
        partial(_remove_covered_words, window_words),
        "struct<text: string, n_words: bigint, n_removed: bigint>",
    )
    deduplicated_df = texts.join(marks_by_doc, "doc", "left").select(
        "doc.doc_id", remove_words_udf("text", "marks").alias("edited")
    )
    return deduplicated_df.select("doc_id", "edited.*")


def _with_packed_words(
    texts: DataFrame, runs: DataFrame, window_words: int
) -> DataFrame:
    """Return each run with its words in the string column `packed`."""
    runs_by_doc = runs.groupBy("doc").agg(
        F.collect_set(F.struct("minimiser", "first", "windows")).alias("runs")
    )
    pack_udf = make_text_udf(
        partial(_pack_runs, window_words),
        "array<struct<minimiser: bigint, first: int, packed: string>>",
    )
    return texts.join(runs_by_doc, "doc").select(
        "doc", F.inline(pack_udf("text", "runs"))
    )


def _find_unique_windows(runs: DataFrame, window_words: int) -> DataFrame:
    """Return marks with weight -1 that unflag the windows that occur exactly once.

    Only unique windows need a location, so duplicates are aggregated before each shuffle.
    """
    location = F.struct("doc", "first")
    run_counts = runs.groupBy("packed").agg(
        F.count("*").alias("copies"), F.min(location).alias("place")
    )
    run_words = run_counts.select(
        "copies", "place.*", F.split("packed", " ").alias("words")
    )
    exploded_df = run_words.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.size("words") - window_words)).alias("step"),
    )
    window_text = F.array_join(F.slice("words", F.col("step") + 1, window_words), " ")
    windows = exploded_df.select(
        window_text.alias("window"), "copies", "doc", F.expr("first + step AS first")
    )
    window_counts = windows.groupBy("window").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    return window_counts.filter("copies = 1").selectExpr(
        "place.*", "1 AS windows", "-1 AS weight"
    )


def _extract_minimiser_runs(
    window_words: int, minimiser_words: int, texts: pa.Array
) -> pa.Array:
    words = WordBatch(texts)
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    ngram_hashes = window_hashes(
        word_hashes[encoded.indices.to_numpy()], minimiser_words
    )

    doc_indices, positions = expand_group_indices(
        np.maximum(words.counts - window_words + 1, 0)
    )
    minimiser_indices = _sliding_argmin(
        ngram_hashes, window_words - minimiser_words + 1
    )[words.bounds[doc_indices] + positions]
    starts = np.flatnonzero(
        run_start_mask(ngram_hashes[minimiser_indices])
        | (positions % _MAX_RUN_LENGTH == 0)
    )
    run_bounds = np.append(starts, len(minimiser_indices))
    runs = to_struct_array(
        minimiser=ngram_hashes[minimiser_indices[starts]].view(np.int64),
        first=positions[starts].astype(np.int32),
        windows=np.diff(run_bounds).astype(np.int32),
        anchors=np.diff(
            counts_to_offsets(run_start_mask(minimiser_indices))[run_bounds]
        ).astype(np.int32),
    )
    return to_list_array(doc_indices[starts], len(texts), runs)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _pack_runs(window_words: int, texts: pa.Array, runs: pa.ListArray) -> pa.Array:
    words, (minimiser, first, num_windows) = WordBatch(texts), runs.flatten().flatten()
    doc_indices, _ = expand_group_indices(pc.list_value_length(runs).to_numpy())
    phrases = words.phrases(
        words.bounds[doc_indices] + first.to_numpy(),
        num_windows.to_numpy() + window_words - 1,
    )
    packed = pa.array(list(phrases), pa.binary()).view(pa.string())
    return to_list_array(
        doc_indices,
        len(texts),
        to_struct_array(minimiser=minimiser, first=first, packed=packed),
    )


def _count_bucket_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield marks for duplicate windows, a few complete buckets at a time. Runs must be sorted by minimiser."""
    pending = []
    for batch in batches:
        for chunk in chunk_slices(batch["packed"], _SORTED_BYTES):
            runs = pa.concat_batches([*pending, batch[chunk]])
            minimisers = runs["minimiser"].to_numpy()
            last_bucket_start = np.searchsorted(minimisers, minimisers[-1])
            yield _find_repeated_windows(runs[:last_bucket_start], window_words)
            pending = [runs[last_bucket_start:]]
    yield from (_find_repeated_windows(runs, window_words) for runs in pending)


def _find_repeated_windows(runs: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Return marks for windows that occur more than once in `runs`. Identical strings are unpacked only once."""
    encoded = runs["packed"].dictionary_encode()
    words = WordBatch(encoded.dictionary)
    string_indices, positions = expand_group_indices(words.counts - window_words + 1)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    is_duplicate = _flag_duplicate_windows(
        word_ids, words.bounds[string_indices] + positions, window_words
    )
    is_duplicate |= (np.bincount(encoded.indices.to_numpy()) > 1)[string_indices]

    starts = np.flatnonzero(run_start_mask(is_duplicate) | (positions == 0))
    lengths = np.diff(np.append(starts, len(is_duplicate)))
    span_mask = is_duplicate[starts]
    spans = to_struct_array(
        offset=positions[starts[span_mask]].astype(np.int32),
        windows=lengths[span_mask].astype(np.int32),
    )
    spans_by_run = to_list_array(
        string_indices[starts[span_mask]], len(words.counts), spans
    ).take(encoded.indices)
    run_indices, (offset, num_windows) = (
        pc.list_parent_indices(spans_by_run),
        spans_by_run.flatten().flatten(),
    )
    first = pc.add(runs["first"].take(run_indices), offset)
    weight = np.ones(len(run_indices), np.int32)
    return pa.record_batch(
        {
            "doc": runs["doc"].take(run_indices),
            "first": first,
            "windows": num_windows,
            "weight": weight,
        }
    )


def _flag_duplicate_windows(
    word_ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Flag duplicate windows of `word_ids` by sorting on their hashes, then comparing hash matches exactly."""

    def flag_duplicates(keys: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse] > 1

    is_duplicate = flag_duplicates(window_hashes(word_ids, width)[starts])
    candidates = word_ids[starts[is_duplicate, None] + np.arange(width)]
    is_duplicate[is_duplicate.copy()] = flag_duplicates(
        candidates.view(f"V{width * word_ids.itemsize}").ravel()
    )
    return is_duplicate


def _remove_covered_words(
    window_words: int, texts: pa.Array, marks: pa.ListArray
) -> pa.Array:
    words, (first, num_windows, weight) = WordBatch(texts), (
        field.to_numpy() for field in marks.flatten().flatten()
    )
    doc_indices, _ = expand_group_indices(
        pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    num_words = len(words.values)
    first = words.bounds[doc_indices] + first
    duplicate_starts = np.flatnonzero(
        coverage_mask(num_words, first, first + num_windows, weight)
    )
    keep_mask = ~coverage_mask(
        num_words, duplicate_starts, duplicate_starts + window_words
    )
    bounds = counts_to_offsets(keep_mask)[words.bounds]
    text = pc.binary_join(
        pa.ListArray.from_arrays(
            bounds.astype(np.int32), words.values.filter(keep_mask)
        ),
        " ",
    )
    return to_struct_array(
        text=text, n_words=words.counts, n_removed=words.counts - np.diff(bounds)
    )
