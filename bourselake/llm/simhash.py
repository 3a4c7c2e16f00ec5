"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their balls of half that radius intersect.
Each distinct fingerprint therefore emits all variants in its ball, equal variants are grouped, and colliding
fingerprints are verified and connected by an edge.

A variant's bucket is a linear hash of its bits, so flipping one input bit flips one bit of the bucket id. The 2,081
variants within distance two therefore fall into a few dozen buckets. A fingerprint's variants for one bucket are
shuffled as a single row and expanded after the shuffle.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.corpus import document_key, keep_first_per_component
from bourselake.llm.text import (
    WordBatch,
    expand_group_indices,
    run_start_mask,
    make_text_udf,
)
from bourselake.operators.components import connected_components, find_component_roots
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize

SHINGLE_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a bigint, with the bits set in over half of its XXH64 shingle hashes.

    A-Z are lower-cased and every occurrence of a shingle is counted. A text shorter than `shingle_words` is treated
    as a single shingle, and a text with no words has fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    variants_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, the document key `doc`, `fingerprint`, `root` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `root` is the lowest fingerprint
    and `component_id` the lowest id in the connected component. Null and empty texts are matched like any others.
    Null ids are ignored, so `component_id` is null only if every id in the component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance, variants_per_bucket)
    component_ids = members.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["root"]).select(
        "doc.doc_id", "doc", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    variants_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Keep the full row with the lowest id in each near-duplicate group, once even if that row is duplicated.

    Null ids sort last, and all texts with no words belong to the same group.
    """
    return keep_first_per_component(
        docs, _assign_components(docs, shingle_words, max_distance, variants_per_bucket)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, variants_per_bucket: int = 1_000_000
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that connect all those within `max_distance` of each other.

    Each bucket returns a spanning forest of its verified collisions, which avoids emitting all pairs of a dense
    cluster. `variants_per_bucket` bounds task memory and does not affect connectivity.
    """
    masks = _hamming_ball_masks((max_distance + 1) // 2)
    bucket_bits = max(
        1, (fingerprints.count() * len(masks) // variants_per_bucket).bit_length()
    )
    bucket_deltas = _compute_bucket_ids(masks, bucket_bits)
    masks_by_delta = {
        int(delta): masks[bucket_deltas == delta] for delta in np.unique(bucket_deltas)
    }

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _find_bucket_edges(
            bucket["fingerprint"].to_numpy(),
            bucket["move"].to_numpy(),
            masks_by_delta,
            max_distance,
        )

    xor_fold_sql = " ^ ".join(
        f"shiftrightunsigned(fingerprint, {shift})"
        for shift in range(0, 64, bucket_bits)
    )
    exploded_df = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(np.unique(bucket_deltas).astype(np.int64))).alias("move"),
    )
    bucketed_df = exploded_df.withColumn(
        "bucket", F.expr(f"({xor_fold_sql} ^ move) & {(1 << bucket_bits) - 1}")
    )
    return bucketed_df.groupBy("bucket").applyInArrow(find_edges, "a bigint, b bigint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, variants_per_bucket: int
) -> DataFrame:
    """Return each row's key `doc`, its `fingerprint` and `root`, the lowest fingerprint in its component."""
    hashed_df = materialize(
        docs.select(
            document_key().alias("doc"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = find_hamming_edges(
        materialize(hashed_df.select("fingerprint").distinct()),
        max_distance,
        variants_per_bucket,
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return materialize(
        lookup_join(hashed_df, roots, ["fingerprint"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_indices, positions = expand_group_indices(shingle_counts)
    shingles = words.phrases(words.bounds[doc_indices] + positions, widths[doc_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        "<u8",
        len(doc_indices),
    )

    # Counting the values of each byte takes 8 passes over the hashes, whereas counting bits would take 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    byte_planes = hashes.view(np.uint8).reshape(-1, 8).T
    bin_offsets = doc_indices * 256
    histograms = (
        np.bincount(bin_offsets + plane, minlength=len(texts) * 256)
        for plane in byte_planes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most `radius` bits set."""
    bit_combinations = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _compute_bucket_ids(values: np.ndarray, bucket_bits: int) -> np.ndarray:
    xor_folded = np.bitwise_xor.reduce(
        [values >> np.uint64(shift) for shift in range(0, 64, bucket_bits)]
    )
    return xor_folded & np.uint64((1 << bucket_bits) - 1)


def _find_bucket_edges(
    fingerprints: np.ndarray,
    bucket_deltas: np.ndarray,
    masks_by_delta: dict[int, np.ndarray],
    max_distance: int,
) -> pa.Table:
    unsigned = fingerprints.view(np.uint64)
    groups = [
        (np.flatnonzero(bucket_deltas == delta).astype(np.int32), masks_by_delta[delta])
        for delta in np.unique(bucket_deltas)
    ]
    variants = np.concatenate(
        [(unsigned[rows, None] ^ masks).ravel() for rows, masks in groups]
    )
    row_indices = np.concatenate(
        [np.repeat(rows, len(masks)) for rows, masks in groups]
    )

    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    collision_indices = order[~(is_run_start & np.append(is_run_start[1:], True))]
    variants = variants[collision_indices]
    row_indices = row_indices[collision_indices]

    # A fingerprint within `max_distance` of any other that shares a variant is also within `max_distance` of the
    # one nearest to that variant, so only those pairs need to be verified.
    order = np.lexsort((np.bitwise_count(variants ^ unsigned[row_indices]), variants))
    row_indices = row_indices[order].astype(np.int64)
    is_run_start = run_start_mask(variants[order])
    nearest_indices = row_indices[is_run_start][np.cumsum(is_run_start) - 1]
    left, right = np.divmod(
        np.unique(nearest_indices * len(unsigned) + row_indices), len(unsigned)
    )
    is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance

    roots = fingerprints[
        find_component_roots(len(fingerprints), left[is_match], right[is_match])
    ]
    is_non_root = roots != fingerprints
    return pa.table({"a": fingerprints[is_non_root], "b": roots[is_non_root]})
