"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Texts are tokenized ignoring case and punctuation, and numbers, names and units are replaced with typed
placeholders (slots). Token windows of these templates are hash-joined with the benchmark's. The windows that align
a document with an item then give the value of each slot: the document is a reparameterised copy of the item if
every value maps to a single replacement throughout, and distinct names remain distinct.
Arithmetic operators between operands are literal text, like words; elsewhere they are treated as punctuation.

A size-bounded Bloom filter prunes nearly all corpus windows before the join. A benchmark that exceeds its
capacity raises the false positive rate but does not change the result.

A window shared by several items is first attributed to the lowest item id, which avoids join fan-out. Only
documents that match a template but fail the slot check are then compared with every item form. Items have the
same form if they have the same template and repeat their values in the same slots.

To count and identify leaked items, windows and forms that belong to the same items are grouped into equivalence
classes. Documents are matched to classes, and each distinct set of classes is joined to its members once.
"""

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourselake.llm.corpus import select_keyed_texts, exclude_documents
from bourselake.llm.text import (
    WordBatch,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    expand_words,
    expand_group_indices,
    run_start_mask,
    make_text_udf,
    window_hashes,
)
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize

# A token's code is a hash of its case-folded text, with the token type in the two lowest bits.
_WORD, _NUMBER, _NAME, _UNIT = range(4)
# A hyphen after a word and repeated asterisks are never treated as operators.
_TOKEN = re.compile(
    r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[%$€£¥°+−–×·/÷^=<>≤≥]|(?<![^\W\d_]{2})-|(?<!\*)\*(?!\*)"
)
# Operators are word tokens with the lowest codes. All variants of an operator share one code.
_OPERATOR_CODES = {
    symbol: n << 2
    for n, variants in enumerate("+ -−– *×· /÷ ^ = < > ≤ ≥".split(), 1)
    for symbol in variants
}
_MAX_OPERATOR_CODE = max(_OPERATOR_CODES.values())
# Valid operands other than numbers.
_OPERANDS = string.ascii_lowercase + "%$€£¥°"

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
"""
# Units of length, mass, volume, time, speed, money, ratio and temperature.
_UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    sec second seconds min minute minutes h hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros rupee rupees % percent ° degree degrees
"""
# Common English sentence starters, which are not treated as names even when capitalised.
_SENTENCE_STARTERS = """
    after all an and as at before but by calculate compute did do does each every find for from given he her
    his how if in is it let my of on she so solve suppose that the their then there these they this to we what
    when where which while who why with you
"""
_TOKEN_TYPE_BY_WORD = {
    word: token_type
    for token_type, words in (
        (_NUMBER, _NUMBER_WORDS),
        (_UNIT, _UNITS),
        (_WORD, _SENTENCE_STARTERS),
    )
    for word in words.split()
}

_WINDOWS_SCHEMA = "array<struct<key: bigint, start: bigint, tokens: array<bigint>>>"
_FILTER_BITS_PER_KEY = 512
_MAX_FILTER_BITS = 2**28


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_tokens: int = 6,
    max_filter_bits: int = _MAX_FILTER_BITS,
) -> DataFrame:
    """Return one row per alignment of a document with an item of `benchmark` (item_id, text).

    The columns are the document key `doc`, `item_id`, `shift` (the token offset in the document at which the item
    would begin), `verbatim` (at least one window matches exactly), `changed_slots` (the number of distinct
    replacements), `consistent`, and `leak` (verbatim or consistent).

    Items shorter than `window` must match in full. Items under `min_tokens`, including null and empty ones, are skipped
    unless they contain arithmetic. A window that is mostly placeholders must match verbatim. Every contaminated document
    gets a row with `leak` set, but an item may be omitted if one with a lower id has the same windows.
    """
    items = _select_distinctive_items(benchmark, min(min_tokens, window))
    index = materialize(
        _build_window_index(items, window)
        .groupBy("key")
        .agg(F.min("item").alias("item"))
    )

    candidates = materialize(
        _find_candidate_windows(docs, index, window, max_filter_bits)
    )
    alignments = materialize(
        _verify_alignments(lookup_join(candidates, index, ["key"], "inner"))
    )
    unresolved_docs = materialize(
        alignments.groupBy("doc")
        .agg(F.bool_or("leak").alias("leak"))
        .filter("NOT leak")
        .drop("leak")
    )

    fallback_hits = (
        candidates.join(unresolved_docs, "doc", "left_semi")
        .distinct()
        .join(_build_window_index(_deduplicate_by_template(items), window), "key")
    )
    return (
        alignments.join(unresolved_docs, "doc", "left_anti")
        .unionByName(_verify_alignments(fallback_hits))
        .drop("form")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, min_tokens: int = 6
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, the closest `item_id` and `reparameterised` for each input row.

    Every leaked item is counted, even if it overlaps with others. The closest item is one quoted in full, or else the
    one with the most verbatim windows, with ties broken by lowest id. It is reparameterised if it is not quoted in full
    and its slot values differ. Null, empty and short texts are not flagged.
    """
    items = materialize(_select_distinctive_items(benchmark, min(min_tokens, window)))
    windows = materialize(_build_window_index(items, window))
    index = windows.dropDuplicates(["key"])
    candidates = _find_candidate_windows(docs, index, window, _MAX_FILTER_BITS)
    passages = materialize(
        _group_into_passages(lookup_join(candidates, index, ["key"], "left_semi"))
    )
    hits = materialize(
        passages.dropDuplicates(["passage"]).select(
            F.col("passage").alias("doc"), F.inline("windows")
        )
    )

    template_matches = _verify_alignments(
        hits.join(
            _build_window_index(_deduplicate_by_template(items), window, literal=False),
            "key",
        )
    ).filter("consistent")
    closest_items = materialize(_find_closest_items(hits, template_matches, windows))
    item_windows = windows.withColumn("item_id", F.col("item.item_id"))
    alignments = _verify_alignments(
        lookup_join(
            hits.join(closest_items, "doc"), item_windows, ["key", "item_id"], "inner"
        )
    )
    slot_changes = (
        alignments.filter("leak")
        .groupBy("doc")
        .agg(F.max("changed_slots").alias("changed_slots"))
    )
    passage_matches = closest_items.join(slot_changes, "doc").withColumnRenamed(
        "doc", "passage"
    )
    doc_matches = lookup_join(
        passages.select("doc", "passage"), passage_matches, ["passage"], "inner"
    )
    return lookup_join(
        select_keyed_texts(docs).select("doc"), doc_matches, ["doc"]
    ).selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(changed_slots > 0 AND NOT whole, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, min_tokens: int = 6
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all input columns."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, benchmark, window, min_tokens).filter("leak")
    )


def _select_distinctive_items(benchmark: DataFrame, min_tokens: int) -> DataFrame:
    """Return the items (item_id, form, text) that have at least `min_tokens` tokens or contain arithmetic."""
    features_udf = make_text_udf(
        _compute_item_features, "struct<length: bigint, signs: bigint, form: bigint>"
    )
    with_features = benchmark.select(
        "item_id", "text", features_udf("text").alias("about")
    )
    is_distinctive = (F.col("about.length") >= min_tokens) | (F.col("about.signs") > 0)
    return with_features.filter(is_distinctive).select("item_id", "about.form", "text")


def _deduplicate_by_template(items: DataFrame) -> DataFrame:
    """Keep the item with the lowest id for each form."""
    return (
        items.groupBy("form")
        .agg(F.min(F.struct("item_id", "text")).alias("least"))
        .select("form", "least.*")
    )


def _build_window_index(
    items: DataFrame, window: int, literal: bool = True
) -> DataFrame:
    """Return each window's `key` and `item` (origin and tokens). Only template keys are emitted unless `literal`."""
    windows_udf = make_text_udf(
        partial(_extract_item_windows, window, literal), _WINDOWS_SCHEMA
    )
    windows = items.select(
        "item_id",
        "form",
        F.xxhash64("text").alias("text_hash"),
        F.inline(windows_udf("text")),
    )
    return windows.select(
        "key", F.struct("item_id", "form", "start", "tokens", "text_hash").alias("item")
    )


def _group_into_passages(hits: DataFrame) -> DataFrame:
    """Collect each document's `windows` with relative offsets, so identical quotations share a `passage` hash."""
    sorted_windows = F.sort_array(F.collect_set(F.struct("start", "key", "tokens")))
    doc_windows = hits.groupBy("doc").agg(
        sorted_windows.alias("windows"), F.min("start").alias("origin")
    )
    relative_windows = F.transform(
        "windows", lambda hit: hit.withField("start", hit["start"] - F.col("origin"))
    )
    return doc_windows.select("doc", relative_windows.alias("windows")).withColumn(
        "passage", F.xxhash64("windows")
    )


def _find_closest_items(
    hits: DataFrame, template_matches: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return `n_items`, the closest `item_id` and whether it is quoted in full (`whole`) per contaminated `doc`.

    An item has leaked if the document matches one of its fingerprints (`trait`): its form, or a window's literal hash.
    """

    def literal_hash(tokens_col: str) -> Column:
        return F.xxhash64(
            F.transform(tokens_col, lambda code: F.shiftright(code, 2))
        ).alias("trait")

    literal_fingerprints = windows.select(
        "item.item_id",
        "item.text_hash",
        literal_hash("item.tokens"),
        F.lit(1).alias("quotes"),
    )
    item_fingerprints = literal_fingerprints.union(
        windows.select("item.item_id", "item.text_hash", "item.form", F.lit(0))
    ).distinct()
    class_id = F.bit_xor(F.xxhash64("item_id", "text_hash")).over(
        Window.partitionBy("trait")
    )
    n_windows = F.sum("quotes").over(Window.partitionBy("item_id", "text_hash"))
    with_class = materialize(
        item_fingerprints.withColumns({"class": class_id, "n_windows": n_windows})
    )
    classes = with_class.select("trait", "class", "quotes").distinct()
    members = with_class.drop("trait", "quotes").distinct()

    doc_fingerprints = (
        hits.select("doc", literal_hash("tokens"))
        .union(template_matches.select("doc", "form"))
        .distinct()
    )
    class_matches = (
        lookup_join(doc_fingerprints, classes, ["trait"], "inner")
        .groupBy("doc", "class")
        .agg(F.sum("quotes").alias("quotes"))
    )
    doc_classes = class_matches.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("class", "quotes"))).alias("classes")
    )
    profiles = materialize(doc_classes.withColumn("profile", F.xxhash64("classes")))

    profile_items = (
        profiles.dropDuplicates(["profile"])
        .select("profile", F.inline("classes"))
        .join(members, "class")
    )
    leaks = profile_items.groupBy("profile", "item_id", "text_hash", "n_windows").agg(
        F.sum("quotes").alias("quotes")
    )
    is_full_match = F.col("quotes") == F.col("n_windows")
    sort_key = F.struct(
        ~is_full_match,
        F.when(is_full_match, 0).otherwise(-F.col("quotes")),
        F.isnull("item_id"),
        "item_id",
    )
    profile_matches = leaks.groupBy("profile").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min_by("item_id", sort_key).alias("item_id"),
        F.bool_or(is_full_match).alias("whole"),
    )
    return lookup_join(profiles.drop("classes"), profile_matches, ["profile"]).drop(
        "profile"
    )


def _find_candidate_windows(
    docs: DataFrame, index: DataFrame, window: int, max_filter_bits: int
) -> DataFrame:
    """Return the corpus windows (doc, key, start, tokens) that pass a Bloom filter of the keys in `index`."""
    n_keys, widths = index.agg(
        F.count("*"), F.collect_set(F.size("item.tokens"))
    ).first()
    n_bits = 1 << max(
        6, min(2 * n_keys * _FILTER_BITS_PER_KEY, max_filter_bits).bit_length() - 1
    )
    filter_and_cache = docs.sparkSession.sparkContext.broadcast(
        (_build_bloom_filter(index, n_bits), {})
    )
    windows_udf = make_text_udf(
        lambda texts: _extract_document_windows(
            texts, widths or [window], *filter_and_cache.value
        ),
        _WINDOWS_SCHEMA,
    )
    return select_keyed_texts(docs).select("doc", F.inline(windows_udf("text")))


def _verify_alignments(hits: DataFrame) -> DataFrame:
    """Verify the joined windows token by token, and check slot consistency across windows with the same shift."""

    def is_changed(pair: Column) -> Column:
        return F.shiftright(pair["was"], 2) != F.shiftright(pair["now"], 2)

    def token_type(code: Column) -> Column:
        return code.bitwiseAND(3)

    def is_slot(pair: Column) -> Column:
        return (token_type(pair["was"]) != _WORD) & (
            token_type(pair["was"]) == token_type(pair["now"])
        )

    def all_distinct(codes: Column) -> Column:
        return F.size(F.array_distinct(codes)) == F.size(codes)

    pairs = F.zip_with(
        "item.tokens",
        "tokens",
        lambda item_token, doc_token: F.struct(
            item_token.alias("was"), doc_token.alias("now")
        ),
    )
    shift = F.col("start") - F.col("item.start")
    paired = hits.select(
        "doc", "item.item_id", "item.form", shift.alias("shift"), pairs.alias("pairs")
    )
    alignments = (
        paired.filter(F.forall("pairs", lambda pair: is_slot(pair) | ~is_changed(pair)))
        .groupBy("doc", "item_id", "form", "shift")
        .agg(
            F.bool_or(~F.exists("pairs", is_changed)).alias("verbatim"),
            F.array_distinct(
                F.flatten(F.collect_set(F.filter("pairs", is_slot)))
            ).alias("slots"),
        )
    )
    name_slots = F.filter("slots", lambda pair: token_type(pair["was"]) == _NAME)
    is_consistent = all_distinct(F.col("slots.was")) & all_distinct(name_slots["now"])
    result_columns = {
        "changed_slots": F.size(F.filter("slots", is_changed)),
        "consistent": is_consistent,
    }
    return (
        alignments.withColumns(result_columns)
        .withColumn("leak", F.expr("verbatim OR consistent"))
        .drop("slots")
    )


def _build_bloom_filter(index: DataFrame, n_bits: int) -> np.ndarray:
    """Build a Bloom filter of `n_bits` bits packed into 64-bit cells. Each 32-bit half of a key sets one bit."""
    bits = index.selectExpr(
        f"explode(array(key & {n_bits - 1}, shiftrightunsigned(key, 32) & {n_bits - 1})) AS bit"
    )
    nonzero_cells = bits.groupBy(F.expr("bit div 64 AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    nonzero_cells = nonzero_cells.toArrow()
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint64)


def _probe_bloom_filter(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter might contain."""

    def is_set(hashes: np.ndarray) -> np.ndarray:
        bits = hashes & np.uint64(len(bitset) * 64 - 1)
        return (
            bitset.take((bits >> np.uint64(6)).view(np.int64)) >> (bits & np.uint64(63))
            & np.uint64(1)
        ) > 0

    candidates = np.flatnonzero(is_set(keys))
    return candidates[is_set(keys[candidates] >> np.uint64(32))]


def _encode_token(token: str) -> int:
    if token in _OPERATOR_CODES:
        return _OPERATOR_CODES[token]
    casefolded = token.casefold()
    default_type = (
        _NUMBER
        if token[0].isdigit()
        else _NAME if token.istitle() and len(token) > 1 else _WORD
    )
    return xxhash.xxh3_64_intdigest(casefolded.encode()) & ~3 | _TOKEN_TYPE_BY_WORD.get(
        casefolded, default_type
    )


def _encode_words(words: list[str]) -> Iterator[list[int]]:
    return ([_encode_token(token) for token in _TOKEN.findall(word)] for word in words)


def _tokenize(texts: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token codes and each text's offsets into it."""
    words = WordBatch(texts)
    encoded = expand_words(words.values, _encode_words, np.uint64, cache)
    return _drop_dangling_operators(
        encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[words.bounds]
    )


def _drop_dangling_operators(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop runs of operators that are not between two operands of the same text, such as bullets and dashes."""
    operator_idx = np.flatnonzero(codes <= _MAX_OPERATOR_CODE)
    if not len(operator_idx):
        return codes, offsets
    is_run_start = run_start_mask(operator_idx - np.arange(len(operator_idx)))
    run_idx = np.cumsum(is_run_start) - 1
    text_idx = np.searchsorted(offsets, operator_idx, "right") - 1
    left_idx = operator_idx[is_run_start][run_idx] - 1
    right_idx = left_idx + 1 + np.bincount(run_idx)[run_idx]
    adjacent_codes = codes.take([left_idx, right_idx], mode="clip")
    is_operand = (adjacent_codes & np.uint64(3) == _NUMBER) | np.isin(
        adjacent_codes, np.fromiter(map(_encode_token, _OPERANDS), np.uint64)
    )
    dangling_idx = operator_idx[
        (left_idx < offsets[text_idx])
        | (right_idx >= offsets[text_idx + 1])
        | ~is_operand.all(axis=0)
    ]
    return np.delete(codes, dangling_idx), offsets - np.searchsorted(
        dangling_idx, offsets
    )


def _compute_item_features(texts: pa.Array) -> pa.Array:
    codes, offsets = _tokenize(texts, {})
    template_hashes = np.fromiter(
        (_hash_template(codes[start:end]) for start, end in pairwise(offsets)),
        np.uint64,
    )
    operator_counts = np.diff(counts_to_offsets(codes <= _MAX_OPERATOR_CODE)[offsets])
    return to_struct_array(
        length=np.diff(offsets),
        signs=operator_counts,
        form=template_hashes.view(np.int64),
    )


def _hash_template(codes: np.ndarray) -> int:
    """Hash an item, encoding each slot as its token type and the position where its value first occurs."""
    _, first_idx, inverse = np.unique(codes, return_index=True, return_inverse=True)
    token_types = codes & np.uint64(3)
    slots = first_idx[inverse].astype(np.uint64) << np.uint64(2) | token_types
    return xxhash.xxh3_64_intdigest(
        np.where(token_types == _WORD, codes, slots).tobytes()
    )


def _hash_windows(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the template hashes and literal hashes of all windows. Only literal hashes are case-insensitive."""
    token_types = codes & np.uint64(3)
    return window_hashes(
        np.where(token_types == _WORD, codes, token_types), width
    ), window_hashes(codes >> np.uint64(2), width)


def _extract_item_windows(window: int, literal: bool, texts: pa.Array) -> pa.Array:
    codes, offsets = _tokenize(texts, {})
    widths = np.minimum(np.diff(offsets), window)
    words_before = counts_to_offsets(codes & np.uint64(3) == _WORD)
    candidates = []
    for width in {window, *widths[widths > 0].tolist()}:
        template_hashes, literal_hashes = _hash_windows(codes, width)
        starts = np.flatnonzero(
            np.repeat(widths == width, np.diff(offsets))[: len(literal_hashes)]
        )
        template_starts = starts[
            2 * (words_before[starts + width] - words_before[starts]) >= width
        ]
        candidates.append((width, template_starts, template_hashes[template_starts]))
        if literal:
            candidates.append((width, starts, literal_hashes[starts]))
    return _group_windows_by_text(codes, offsets, candidates)


def _extract_document_windows(
    texts: pa.Array, widths: Sequence[int], bloom_filter: np.ndarray, cache: dict
) -> pa.Array:
    codes, offsets = _tokenize(texts, cache)
    keys_by_width = (
        (width, keys) for width in widths for keys in _hash_windows(codes, width)
    )
    candidates = [
        (width, starts := _probe_bloom_filter(bloom_filter, keys), keys[starts])
        for width, keys in keys_by_width
    ]
    return _group_windows_by_text(codes, offsets, candidates)


def _group_windows_by_text(
    codes: np.ndarray,
    offsets: np.ndarray,
    candidates: list[tuple[int, np.ndarray, np.ndarray]],
) -> pa.Array:
    """Group `candidates` (width, starts, keys) by text, dropping windows that cross a text boundary."""
    widths = np.concatenate(
        [np.full(len(starts), width) for width, starts, _ in candidates]
    )
    starts, keys = (
        np.concatenate([entry[field] for entry in candidates]) for field in (1, 2)
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    valid_idx = np.flatnonzero(starts + widths <= offsets[text_idx + 1])
    sorted_idx = valid_idx[np.argsort(text_idx[valid_idx], kind="stable")]
    text_idx, starts, widths = (
        text_idx[sorted_idx],
        starts[sorted_idx],
        widths[sorted_idx],
    )
    window_idx, token_idx = expand_group_indices(widths)
    tokens = to_list_array(
        window_idx, len(widths), codes[starts[window_idx] + token_idx].view(np.int64)
    )
    windows = to_struct_array(
        key=keys[sorted_idx].view(np.int64),
        start=starts - offsets[text_idx],
        tokens=tokens,
    )
    return to_list_array(text_idx, len(offsets) - 1, windows)
