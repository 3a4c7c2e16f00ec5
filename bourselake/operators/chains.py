"""Traversal of parent chains of arbitrary length, starting from one head node per chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize


def compute_depth_from_head(links: DataFrame, heads: DataFrame) -> DataFrame:
    """Compute each node's depth, the number of parent links from the head of its chain.

    `links` has the columns (chain, node, parent), one row per node of a chain; `heads` has (chain, head).
    Returns (chain, node, steps) for every link, with null steps for nodes unreachable from the head.
    Traversal stops at a parent that is null, missing or already visited.

    Uses pointer doubling: `jump` is the ancestor `stride` links up, and all depths below `stride` are resolved.
    """
    with_head = lookup_join(links, heads, ["chain"])
    state = materialize(
        with_head.selectExpr(
            "chain", "node", "parent AS jump", "if(node = head, 0, NULL) AS steps"
        )
    )
    stride = 1
    while not state.filter(f"steps = {stride - 1}").isEmpty():
        active = state.filter("jump IS NOT NULL")
        new_depths = (
            active.filter("steps IS NOT NULL")
            .groupBy("chain", F.col("jump").alias("node"))
            .agg((F.min("steps") + stride).alias("new_steps"))
        )
        next_jumps = active.selectExpr("chain", "node AS jump", "jump AS next_jump")
        doubled = lookup_join(active, next_jumps, ["chain", "jump"]).selectExpr(
            "chain", "node", "next_jump AS jump", "steps"
        )
        joined = lookup_join(
            doubled.unionByName(state.filter("jump IS NULL")),
            new_depths,
            ["chain", "node"],
        )
        state = materialize(
            joined.selectExpr(
                "chain", "node", "jump", "coalesce(steps, new_steps) AS steps"
            )
        )
        stride *= 2
    return state.select("chain", "node", "steps")
