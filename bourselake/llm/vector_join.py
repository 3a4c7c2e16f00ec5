"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance (the radius). Each
vector's home cell is the Voronoi cell of its nearest pivot. If a matching pair spans two cells, one vector lies
within half the radius of their boundary, so each vector is replicated to every cell that the triangle inequality
cannot rule out at that distance. A pair found in both its cells is counted only in the lower-numbered one, and
cells are joined independently.

Exact duplicates are merged first. Vectors within half the radius of a pivot form the core of its cell: they all
match each other, so a large cluster of near-duplicates is counted without pairwise comparison. The rest of a cell
is partitioned into tiles of bounded size. Each tile returns link counts and a spanning forest instead of its pairs.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.text import to_list_array
from bourselake.operators.components import connected_components, find_component_roots
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize

# Widens replication and shrinks cores so that rounding errors can neither drop nor add a pair.
_DISTANCE_TOLERANCE = 1e-6
_ROWS_PER_STEP = 512
# Maximum number of vector components per block; blocks of high-dimensional vectors have fewer rows.
_BLOCK_COMPONENTS = 2**21
# A point is in its home cell's core, elsewhere in its home cell (resident), or replicated to another cell (visitor).
_ROLES = _CORE, _RESIDENT, _VISITOR = range(3)
# The roles each role is compared with. Core pairs always match, and visitor pairs are handled in another cell.
_COMPARABLE_ROLES = [
    [_RESIDENT, _VISITOR],
    [_CORE, _RESIDENT, _VISITOR],
    [_CORE, _RESIDENT],
]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: Sequence[str] = (),
    max_pivots: int = 4096,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Link (vec_id, embedding) rows whose double-precision cosine similarity is at least `min_cosine`.

    Only vectors with the same dimension and the same values in the `within` columns are compared. Returns one
    row per input row: `vec_id`, `n_links` (the number of other directly linked rows, including duplicates) and
    `component_id` (the minimum non-null id in the connected component). A row has no links if any `within`
    column is null, or if its vector is null, empty, zero, or contains a null or non-finite value.

    `max_pivots` bounds the broadcast size and `tile_rows` bounds task memory. Neither affects the result.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    for name in within:
        is_valid &= F.isnotnull(name)
    group_key = F.struct(
        F.size("embedding"),
        *[F.col(name).alias(f"key_{n}") for n, name in enumerate(within)],
    )
    keyed = vectors.select(
        "vec_id", "embedding", F.when(is_valid, group_key).alias("space")
    )
    # Use a 128-bit digest as the join key to avoid shuffling vectors when joining results back to the input.
    keyed = keyed.withColumn(
        "digest",
        F.struct(*[F.xxhash64(F.lit(seed), "space", "embedding") for seed in (1, 2)]),
    )

    grouped = keyed.filter("space IS NOT NULL").groupBy("digest", "space", "embedding")
    points = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    points = materialize(points.withColumn("node", F.monotonically_increasing_id()))
    assignments = materialize(
        _partition_into_cells(points, math.sqrt(2 - 2 * min_cosine), max_pivots)
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    tiles = _partition_into_tiles(assignments, tile_rows).join(
        points.select("node", "embedding", "copies"), "node"
    )
    matches = tiles.groupBy("space", "cell", "low", "high").applyInArrow(
        join_tile, "node long, links long, root long"
    )
    matches = materialize(matches.unionByName(_link_core_points(assignments)))

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.select("node", "root"))
    points_with_roots = points.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = points_with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    results = lookup_join(
        points_with_roots.join(link_counts, "node", "left"), component_ids, ["root"]
    )
    return lookup_join(keyed, results, ["digest"]).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def _partition_into_cells(
    points: DataFrame, radius: float, max_pivots: int
) -> DataFrame:
    """Return (space, node, copies, cell, role, home, lower_visits) for each point's home cell and replicas.

    In a point's home-cell row, `lower_visits` lists the lower-numbered cells it is replicated to.
    All spaces share one deterministic list of pivots; how many each space uses depends on its size.
    """
    num_cells = F.least(F.ceil(F.sqrt(F.count("*")) / 4), F.lit(max_pivots))
    cell_counts = materialize(points.groupBy("space").agg(num_cells.alias("cells")))
    max_cells = cell_counts.agg(F.max("cells")).first()[0] or 0
    sample = (
        points.orderBy(F.xxhash64("embedding"))
        .select("embedding")
        .limit(max_cells)
        .toArrow()["embedding"]
    )
    candidates = [_l2_normalise(pivot.values.to_numpy()[None])[0] for pivot in sample]
    pivots = points.sparkSession.sparkContext.broadcast(
        _prune_close_pivots(candidates, radius)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                resized_pivots = np.array(
                    [np.resize(pivot, dim) for pivot in pivots.value]
                )
                for start in range(0, len(dim_batch), _ROWS_PER_STEP):
                    yield _assign_batch_to_cells(
                        dim_batch[start : start + _ROWS_PER_STEP],
                        resized_pivots,
                        radius,
                    )

    joined = lookup_join(
        points.select("space", "node", "copies", "embedding"), cell_counts, ["space"]
    )
    cell_columns = [
        "0L AS cell",
        "0 AS role",
        "0L AS home",
        "array(0L) AS lower_visits",
    ]
    return joined.mapInArrow(
        assign_cells,
        joined.selectExpr("space", "node", "copies", *cell_columns).schema.toNullable(),
    )


def _prune_close_pivots(pivots: list[np.ndarray], radius: float) -> list[np.ndarray]:
    """Drop pivots within `radius` of an earlier pivot to avoid splitting a dense cluster across many cells."""
    resized = np.array([np.resize(pivot, len(pivots[0])) for pivot in pivots])
    sq_norms = np.array([row @ row for row in resized])
    sq_dists = (
        sq_norms[:i] + sq_norms[i] - 2 * resized[:i].dot(row)
        for i, row in enumerate(resized)
    )
    return [
        pivot
        for pivot, pivot_sq_dists in zip(pivots, sq_dists)
        if (pivot_sq_dists > radius**2).all()
    ]


def _link_core_points(assignments: DataFrame) -> DataFrame:
    """Return (node, links, root) for the pairs within each cell's core."""
    core_points = assignments.filter(F.col("role") == _CORE)
    cores = core_points.groupBy("space", "cell").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return lookup_join(core_points, cores, ["space", "cell"]).selectExpr(
        "node", "rows - copies AS links", "root"
    )


def _partition_into_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell into single-role blocks and replicate them to one tile (low, high) per comparable pair."""
    counts = [F.ceil(F.count_if(F.col("role") == role) / tile_rows) for role in _ROLES]
    block_counts = materialize(
        assignments.groupBy("space", "cell").agg(F.array(*counts).alias("blocks"))
    )
    other_role = F.explode(F.get(F.lit(_COMPARABLE_ROLES), "role"))
    members = (
        lookup_join(assignments, block_counts, ["space", "cell"])
        .withColumn("met", other_role)
        .filter("blocks[met] > 0")
    )

    stride = len(_ROLES)
    block_expr = f"role + {stride} * pmod(xxhash64(node), blocks[role]) AS block"
    other_block_expr = (
        f"explode(sequence(met, met + {stride} * (blocks[met] - 1), {stride})) AS other"
    )
    paired = members.selectExpr(
        "space", "cell", "node", "home", "lower_visits", block_expr, other_block_expr
    )
    return paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Convert to doubles and scale exactly by a power of two to avoid overflow and underflow when squaring."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponent)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_dists = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def _assign_batch_to_cells(
    points: pa.RecordBatch, pivots: np.ndarray, radius: float
) -> pa.RecordBatch:
    num_cells = points["cells"].to_numpy()
    pivots = pivots[: num_cells.max()]
    cell_ids = np.arange(len(pivots))
    dists = _pairwise_distances(_l2_normalise(_to_matrix(points["embedding"])), pivots)
    home = np.where(cell_ids < num_cells[:, None], dists, np.inf).argmin(axis=1)
    home_dist = dists[np.arange(len(dists)), home][:, None]

    # The segment from a point to a match in another cell crosses the hyperplane bisecting the two pivots. If the
    # crossing is within half a radius of the point, so is the hyperplane, and by the triangle inequality the other
    # pivot is at most one radius further away than the home pivot. Otherwise the match is replicated to this cell.
    in_pivot_bound = dists - home_dist <= radius + _DISTANCE_TOLERANCE
    in_plane_bound = (
        dists**2 - home_dist**2
        <= radius * _pairwise_distances(pivots[home], pivots) + _DISTANCE_TOLERANCE
    )
    row, cell = np.nonzero(
        in_pivot_bound & in_plane_bound & (cell_ids < num_cells[:, None])
    )
    role = np.select(
        [cell != home[row], dists[row, cell] <= radius / 2 - _DISTANCE_TOLERANCE],
        [_VISITOR, _CORE],
        _RESIDENT,
    )

    is_lower_cell = cell < home[row]
    home_rows = np.flatnonzero(role != _VISITOR)
    lower_cells = to_list_array(
        home_rows[row[is_lower_cell]], len(row), cell[is_lower_cell]
    )
    point_columns = {
        name: points[name].take(row) for name in ("space", "node", "copies")
    }
    cell_columns = {
        "cell": cell,
        "role": role.astype(np.int32),
        "home": home[row],
        "lower_visits": lower_cells,
    }
    return pa.record_batch(point_columns | cell_columns)


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return (node, links, root) for each point with at least one match in the tile."""
    tile = tile.combine_chunks()
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right, is_match in _find_similar_pairs(tile, min_cosine):
        is_match &= ~(
            _is_paired_in_lower_cell(tile, left, right)
            | _is_paired_in_lower_cell(tile, right, left).T
        )
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        left_idx, right_idx = np.nonzero(is_match & (roots[left, None] != roots[right]))
        roots = find_component_roots(
            len(nodes), roots[left[left_idx]], roots[right[right_idx]]
        )[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices from the tile's two blocks and a mask of their matching pairs, in chunks of bounded size.

    A float32 prefilter prunes most rows, with a margin above its worst-case rounding error. Matches are verified in float64.
    """
    vectors = _rescale(_to_matrix(tile["embedding"]))
    sq_norms = (vectors**2).sum(axis=1)
    unit_f32 = (vectors / np.sqrt(sq_norms)[:, None]).astype(np.float32)
    prefilter_threshold = min_cosine - (vectors.shape[1] + 4) * np.finfo(np.float32).eps

    blocks = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    low, high = (
        np.split(rows, range(_ROWS_PER_STEP, len(rows), _ROWS_PER_STEP))
        for rows in blocks
    )
    is_self_join = tile["low"][0] == tile["high"][0]
    for left, right in (
        combinations_with_replacement(low, 2) if is_self_join else product(low, high)
    ):
        is_candidate = unit_f32[left] @ unit_f32[right].T >= prefilter_threshold
        left = left[is_candidate.any(axis=1)]
        right = right[is_candidate.any(axis=0)]
        if len(left):
            is_match = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
                >= min_cosine
            )
            yield left, right, (
                is_match & (left[:, None] < right) if is_self_join else is_match
            )


def _is_paired_in_lower_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also occur in a lower-numbered cell, where the left row is replicated to the right row's home."""
    lower_cells = tile["lower_visits"].take(left)
    home_cells = tile["home"].to_numpy()[right]
    is_replicated = np.zeros(
        (len(left), max(tile["cell"][0].as_py(), home_cells.max()) + 1), bool
    )
    is_replicated[
        pc.list_parent_indices(lower_cells).to_numpy(),
        pc.list_flatten(lower_cells).to_numpy(),
    ] = True
    return is_replicated[:, home_cells]
