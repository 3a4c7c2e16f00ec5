"""Distributed suffix array and longest common prefix (LCP) construction by prefix doubling.

Based on Manber and Myers, "Suffix Arrays" (1993), with the discarding technique of Dementiev et al., "Better External
Memory Suffix Array Construction" (2008): a suffix is no longer sorted once its rank is unique. A suffix's
rank is the number of suffixes known to be smaller, so breaking a tie never changes any other rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.prefix_sums import with_prefix_sum
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of the sequences in a table of bigint (`position`, `symbol`).

    A sequence is a range of consecutive positions, terminated by a gap. Returns each `position` with its suffix's
    zero-based `rank` and `lcp`, the length of its longest common prefix with the preceding suffix in rank order.
    Equal suffixes of different sequences are ranked by position.
    """
    ranks, ties_by_level = _rank_by_prefix_doubling(symbols)
    predecessors = ranks.selectExpr("rank + 1 AS rank", "position AS neighbour")
    return _with_lcp_lengths(
        ranks.join(predecessors, "rank", "left"), ties_by_level
    ).select("position", "rank", "lcp")


def _rank_by_prefix_doubling(symbols: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the final ranks and, for each level k, the ranks of suffixes tied on their first 2**k symbols."""
    num_symbols, max_position = symbols.agg(
        F.count("*"), F.coalesce(F.max("position"), F.lit(0))
    ).first()
    block_bits = (num_symbols.bit_length() + 1) // 2 + 1
    initial_ranks = symbols.selectExpr("position", "0L AS rank", "symbol AS follower")
    ranks = materialize(
        _refine_ranks(initial_ranks, F.shiftright("follower", 64 - block_bits))
    )
    block = F.shiftright("follower", max_position.bit_length() // 2)
    ties_by_level = []
    while not (tied_df := ranks.filter("tied").drop("tied")).isEmpty():
        shifted_ranks = ranks.select(
            (F.col("position") - 2 ** len(ties_by_level)).alias("position"),
            F.col("rank").alias("follower"),
        )
        # Terminate each sequence with a unique sentinel that sorts before all other symbols.
        next_rank = F.coalesce("follower", F.col("position") - max_position - 1)
        rank_pairs = materialize(
            tied_df.join(shifted_ranks, "position", "left").withColumn(
                "follower", next_rank
            )
        )
        ranks = materialize(
            _refine_ranks(rank_pairs, block)
            .unionByName(ranks.filter("NOT tied"))
            .hint("rebalance")
        )
        ties_by_level.append(tied_df)
    return ranks.drop("tied"), ties_by_level


def _refine_ranks(suffixes: DataFrame, block: Column) -> DataFrame:
    """Break ties within each rank by `follower`. Only aggregated counts are sorted, so large ties stay cheap."""
    group_sizes = suffixes.groupBy("rank", "follower").agg(F.count("*").alias("size"))
    group_offsets = with_prefix_sum(group_sizes, "size", "follower", block, ["rank"])
    joined_df = lookup_join(suffixes, group_offsets, ["rank", "follower"])
    return joined_df.selectExpr("position", "rank + before AS rank", "size > 1 AS tied")


def _with_lcp_lengths(pairs: DataFrame, ties_by_level: list[DataFrame]) -> DataFrame:
    """Add the LCP length of the suffixes at `position` and `neighbour`, stepping by decreasing powers of two."""
    pairs = pairs.withColumn("lcp", F.lit(0).cast("bigint"))
    for level in reversed(range(len(ties_by_level))):
        for side in ("position", "neighbour"):
            level_ranks = ties_by_level[level].select(
                F.col("position").alias("at"), F.col("rank").alias(f"{side}_rank")
            )
            pairs = pairs.withColumn("at", F.col(side) + F.col("lcp")).join(
                level_ranks, "at", "left"
            )
        increment_sql = f"if(position_rank = neighbour_rank, {2**level}, 0)"
        pairs = materialize(
            pairs.selectExpr(
                "position", "neighbour", "rank", f"lcp + {increment_sql} AS lcp"
            )
        )
    return pairs
