"""Mix possibly overlapping sources to match target weights.

Documents are aggregated by the set of sources they belong to (their pattern), and a min-cost flow decides how many
words each pattern supplies to each source. A pattern's documents are then ordered by a seeded sample key (`ticket`),
and its sources take consecutive word ranges, wrapping around after each epoch. No document is therefore repeated
until all others in its pattern have been sampled, and each flow is met to within the size of one document.

Word ranges are converted to sample key ranges, so that sampling does not shuffle any text.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.corpus import pack_row, unpack_row
from bourselake.llm.flow import Pattern, Source, allocate_capped_targets, min_cost_flow
from bourselake.llm.prefix_sums import with_prefix_sum
from bourselake.scratch import materialize

MAX_PATTERNS = 100_000
_ALLOCATION_SCHEMA = pa.schema(
    {
        "pattern": pa.list_(pa.string()),
        "source": pa.string(),
        "lap": pa.int64(),
        "low": pa.int64(),
        "high": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixResult:
    """A mixing plan and its result. `draws` holds each input `row`, with one source in `drawn_for` per time sampled."""

    draws: DataFrame
    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    flows: dict[Pattern, Counter]

    @property
    def rows(self) -> DataFrame:
        """Each input row once, with an added `drawn_for` column."""
        return unpack_row(self.draws, drawn_for=F.col("drawn_for"))

    def repeated_rows(self) -> DataFrame:
        """Return the mixed corpus: each input row, with only its original columns, once per time it is sampled."""
        return unpack_row(self.draws.select("row", F.explode("drawn_for")))


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_repeats: int = 2,
    identity: Sequence[Column | str] = ("doc_id", "text"),
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixResult:
    """Allocate `share` times the corpus size across sources by `weights`, and sample documents for each.

    `sources` is an array of a row's source names, and `size` is its word or token count. No row is sampled more
    than `max_repeats` times: each target is capped at that multiple of its source's size, and the excess is
    redistributed. If sources overlap too much to meet every target, `flows` reports the actual allocation.

    Null is a valid source. A source without a weight gets no allocation, a row without sources is never sampled,
    and a null or negative size counts as 0. Rows with the same pattern and `identity` are sampled together.
    The plan is computed on the driver and broadcast, so more than `max_patterns` patterns raises a ValueError.
    """
    pattern = F.sort_array(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    ).alias("pattern")
    sample_key = F.xxhash64(F.lit(seed), *identity).alias("ticket")
    doc_sizes = docs.select(
        pattern, sample_key, F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    )
    key_sizes = materialize(
        doc_sizes.groupBy("pattern", "ticket").agg(F.sum("size").alias("size"))
    )
    pattern_totals = (
        key_sizes.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(pattern_totals) > max_patterns:
        raise ValueError(
            f"The documents have over {max_patterns} combinations of sources; raise max_patterns"
        )

    pattern_sizes = {tuple(members): n_words for members, n_words, _ in pattern_totals}
    source_sizes = Counter()
    for members, n_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(members, n_words))
    caps = {source: max_repeats * n_words for source, n_words in source_sizes.items()}
    targets = allocate_capped_targets(
        share * sum(pattern_sizes.values()), weights, caps
    )
    flows = min_cost_flow(
        pattern_sizes,
        {source: round(n_words) for source, n_words in targets.items()},
        max_repeats,
    )

    word_ranges = pa.Table.from_pylist(
        list(_allocate_word_ranges(pattern_sizes, flows)), _ALLOCATION_SCHEMA
    )
    key_ranges = _compute_sample_key_ranges(
        key_sizes,
        sum(count for *_, count in pattern_totals),
        docs.sparkSession.createDataFrame(word_ranges),
    )
    joined = docs.select(pattern, sample_key, pack_row(docs)).join(
        F.broadcast(key_ranges), "pattern", "left"
    )
    matching_ranges = F.filter(
        "ranges",
        lambda key_range: F.col("ticket").between(
            key_range["first"], key_range["last"]
        ),
    )
    draws = joined.select(
        "row",
        F.sort_array(F.coalesce(matching_ranges["source"], F.array())).alias(
            "drawn_for"
        ),
    )
    return MixResult(draws, dict(source_sizes), targets, flows)


def _allocate_word_ranges(
    sizes: Mapping[Pattern, int], flows: Mapping[Pattern, Counter]
) -> Iterator[dict]:
    """Yield the word range [low, high) of a pattern allocated to each source in each epoch (`lap`)."""
    for pattern, source_flows in flows.items():
        offset = 0
        for source, n_words in source_flows.items():
            end = offset + n_words
            while offset < end:
                epoch, low = divmod(offset, sizes[pattern])
                high = min(low + end - offset, sizes[pattern])
                yield {
                    "pattern": list(pattern),
                    "source": source,
                    "lap": epoch,
                    "low": low,
                    "high": high,
                }
                offset += high - low


def _compute_sample_key_ranges(
    key_sizes: DataFrame, n_keys: int, word_ranges: DataFrame
) -> DataFrame:
    """Return, per pattern, the first and last sample key whose middle word falls in each word range."""
    block = F.shiftright("ticket", 63 - n_keys.bit_length() // 2)
    with_offsets = with_prefix_sum(
        key_sizes.filter("size > 0"), "size", "ticket", block, ["pattern"]
    )
    midpoint = F.expr("before + size div 2")
    sampled_keys = with_offsets.join(F.broadcast(word_ranges), "pattern").filter(
        (midpoint >= F.col("low")) & (midpoint < F.col("high"))
    )
    key_ranges = sampled_keys.groupBy(*word_ranges.columns).agg(
        F.min("ticket").alias("first"), F.max("ticket").alias("last")
    )
    return materialize(
        key_ranges.groupBy("pattern").agg(
            F.collect_list(F.struct("source", "first", "last")).alias("ranges")
        )
    )
