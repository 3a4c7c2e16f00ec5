"""Connected components of a graph with bigint nodes.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which shorten paths geometrically. After each iteration, every task also merges the edges
in its own partition, which reduces the number of iterations while preserving connectivity.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize

# Number of Arrow batches merged at a time. Bounds task memory regardless of partition size.
_BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    stars = _merge_within_partitions(oriented_edges)
    while not _has_converged(stars):
        stars = _merge_within_partitions(_small_star(materialize(_large_star(stars))))
    return stars


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it is smaller still."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS upper), struct(root AS id, 0 AS upper)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("upper").alias("roots"), F.count("*").alias("degree")
    )
    return degrees.filter("roots > 0 AND degree > 1").isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.hint("rebalance", "root").mapInArrow(
            _merge_batches, "node bigint, root bigint"
        )
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(indices, 2))]
        non_root_mask = nodes != roots
        yield pa.record_batch(
            {"node": nodes[non_root_mask], "root": roots[non_root_mask]}
        )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges as `left` and `right` index arrays."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
