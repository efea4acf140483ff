"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Spark builds the top of the tree: each label's vectors are partitioned into Voronoi cells around
sampled centres, and a vector probes only the cells not pruned by their covering radius or boundary.
Cells are as large as task memory allows, because when bounds prune little, a vector is replicated
to every cell. Within a cell, member and probe vectors form cover trees that are traversed in pairs.
"""

from collections.abc import Callable
from functools import partial
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from pricedesk.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    TreeLevel,
    cosine_to_distance,
    min_cover_radius,
    find_similar_node_pairs,
)
from pricedesk.llm.graph import group_roots, local_connected_components
from pricedesk.llm.tables import materialize_for_join, read_embeddings, hash_to_uniform
from pricedesk.llm.tiles import BOTH, LEFT, in_tiles, map_tiles, find_tile_boundaries
from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize, materialize_result

COSINE_THRESHOLD = 0.98

# Target vectors per cell for up to 64 dimensions, scaled down proportionally for longer vectors.
CELL_SIZE = 20_000
_CELL_DIMENSIONS = 64

# Maximum vectors per tree. Its square bounds the node pairs that a traversal holds in memory.
TREE_SIZE = 1000

# Every task that assigns vectors holds all centres for their label. Beyond this cap, cells grow.
_MAX_CENTRES = 8192
_CHUNK_SIZE = 20_000
_COSINE_BATCH_SIZE = 1 << 21
_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_CELL_ASSIGNMENT_SCHEMA = "point long, rows long, cell long, away double"
_MATCH_SCHEMA = "point long, node long, partners long, root long"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` and ``component_id`` (its component's lowest ID).

    Two rows are linked if their labels are equal and their cosine, in double precision, is at least
    ``threshold``. Links are counted and reduced to spanning stars locally, so the rows produced by
    a group of duplicates grow linearly with its size. ``cell_size`` does not affect the result.

    A row has no links if its ID, label or vector is null, or the vector is zero or has a null or
    non-finite element. Vectors of different lengths never link. Duplicate rows link with each
    other, and rows that share an ID share a connected component. Other columns are ignored, and
    empty input returns no rows.
    """
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", when(is_valid, vector).alias("embedding")
    )

    def compute_components() -> DataFrame:
        points = materialize(
            rows.where(vector.isNotNull())
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .withColumns(
                {"dimensions": size(vector), "point": monotonically_increasing_id()}
            )
        )
        matches = materialize(_search_tiles(points, threshold, cell_size))
        match_counts = look_up(
            points, matches.groupBy("point").sum("partners"), ["point"]
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce(
            "sum(partners)", lit(0)
        )
        link_counts = materialize(
            look_up(rows, match_counts, ["label", "embedding"]).select(
                "vec_id", "node", n_links.alias("n_links")
            )
        )
        edges = link_counts.select("vec_id", "node").union(
            matches.select("node", "root")
        )
        roots = materialize_for_join(
            group_roots(edges.where(col("vec_id") != col("node")))
        )
        return link_counts.join(roots.toDF("vec_id", "root"), "vec_id", "left").select(
            "vec_id", "n_links", coalesce("root", "vec_id").alias("component_id")
        )

    return materialize_result(embeddings.sparkSession, compute_components)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors per label and flag the one to keep in each cluster."""
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return cluster_embeddings(read_embeddings(spark, data_dir)).withColumn(
        "kept", is_canonical
    )


def _search_tiles(points: DataFrame, threshold: float, cell_size: int) -> DataFrame:
    """Return the match count (``partners``) and a local ``root`` per tile and linked ``point``."""
    spaces = points.groupBy(_VECTOR_SPACE_KEYS).agg(
        F.min("point").alias("space"), count("*").alias("size")
    )
    row_weight = greatest(col("dimensions") / _CELL_DIMENSIONS, lit(1)) / cell_size
    points = look_up(points, spaces, _VECTOR_SPACE_KEYS).drop("label")
    points = materialize(points.withColumn("chunks", ceil(col("size") / _CHUNK_SIZE)))
    sample_rate = least(row_weight, _MAX_CENTRES / col("size"))
    centres = points.where(
        (hash_to_uniform("point") < sample_rate) | (col("point") == col("space"))
    ).select("space", "chunks", col("point").alias("cell"), "node", "embedding")
    assignments = materialize(
        _map_with_centres(points, centres, _assign_cells, _CELL_ASSIGNMENT_SCHEMA)
    )
    points = points.join(assignments, "point")
    cell_stats = assignments.groupBy("cell").agg(
        F.max("away").alias("radius"), F.sum("rows").alias("rows")
    )
    vector_type = points.schema["embedding"].dataType.simpleString()
    routed = materialize(
        _map_with_centres(
            points,
            centres.join(cell_stats, "cell"),
            partial(_route_to_cells, threshold),
            f"{_MATCH_SCHEMA}, group long, copies long, embedding {vector_type}, side int",
        )
    )
    candidates = routed.where(isnotnull("side")).drop("partners", "root")
    tiles = in_tiles(
        candidates.withColumn("dimensions", size("embedding")), "point", row_weight
    )
    tile_matches = map_tiles(
        tiles, partial(_find_links_in_tiles, threshold), _MATCH_SCHEMA
    )
    full_cell_matches = routed.where(isnull("side"))
    cell_match_counts = (
        full_cell_matches.groupBy("group").sum("partners").toDF("cell", "partners")
    )
    inbound_counts = assignments.join(
        materialize_for_join(cell_match_counts), "cell"
    ).select("point", "partners")
    return tile_matches.union(
        full_cell_matches.select(tile_matches.columns)
    ).unionByName(inbound_counts, allowMissingColumns=True)


def _map_with_centres(
    points: DataFrame, centres: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of points, with its label's centres and their unit vectors."""

    def process_group(group_points: pa.Table, group_centres: pa.Table) -> pa.Table:
        group_centres = group_centres.sort_by("cell")
        directions = _to_unit_vectors(group_centres)
        batch_size = max(1, _COSINE_BATCH_SIZE // len(group_centres))
        batches = (
            group_points.slice(start, batch_size)
            for start in range(0, len(group_points), batch_size)
        )
        return pa.concat_tables(
            func(batch, group_centres, directions) for batch in batches
        )

    chunked = points.withColumn("chunk", pmod(xxhash64("point", "space"), "chunks"))
    replicated = centres.withColumn(
        "chunk", explode(sequence(lit(0), col("chunks") - 1))
    )
    replicated = replicated.toDF(*replicated.columns)
    keys = ["space", "chunk"]
    return (
        chunked.groupBy(keys)
        .cogroup(replicated.groupBy(keys))
        .applyInArrow(process_group, schema)
    )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = np.stack(rows["embedding"].to_numpy(zero_copy_only=False)).astype(
        np.float64
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(
    points: pa.Table, centres: pa.Table, directions: np.ndarray
) -> pa.Table:
    cosines = _to_unit_vectors(points) @ directions.T
    return pa.table(
        {
            "point": points["point"],
            "rows": points["copies"],
            "cell": centres["cell"].take(cosines.argmax(axis=1)),
            "away": cosine_to_distance(cosines.max(axis=1)),
        }
    )


def _route_to_cells(
    threshold: float, points: pa.Table, centres: pa.Table, directions: np.ndarray
) -> pa.Table:
    """Route each point to its own cell, and as a probe to later cells that bounds cannot resolve.

    A cell is pruned if its covering ball, or the hyperplane bisecting its centre and the point's
    own centre, is beyond the search radius. It matches in full if its ball is within that radius.
    """
    max_distance = cosine_to_distance(threshold)
    radii = centres["radius"].to_numpy()
    cosines = _to_unit_vectors(points) @ directions.T
    assigned_cell = np.searchsorted(
        centres["cell"].to_numpy(), points["cell"].to_numpy()
    )
    cell_order = np.sign(np.arange(len(centres)) - assigned_cell[:, None])
    margin = np.take_along_axis(cosines, assigned_cell[:, None], axis=1) - cosines
    near_boundary = (
        margin
        <= max_distance * cosine_to_distance(directions[assigned_cell] @ directions.T)
        + DISTANCE_TOLERANCE
    )
    distances = cosine_to_distance(cosines)
    is_full_match = (cell_order > 0) & (
        distances + radii <= max_distance - DISTANCE_TOLERANCE
    )
    should_probe = (
        (cell_order > 0)
        & (distances - radii <= max_distance + DISTANCE_TOLERANCE)
        & near_boundary
        & ~is_full_match
    )
    point_idx, cell_idx = np.nonzero((cell_order == 0) | should_probe)
    candidates = (
        points.select(["point", "node", "copies", "embedding"])
        .take(point_idx)
        .append_column("group", centres["cell"].take(cell_idx))
        .append_column(
            "side",
            [
                np.where(cell_idx == assigned_cell[point_idx], BOTH, LEFT).astype(
                    np.int32
                )
            ],
        )
    )
    full_cell_matches = _link_fully_matched_cells(points, centres, is_full_match)
    return pa.concat_tables([full_cell_matches, candidates], promote_options="default")


def _link_fully_matched_cells(
    points: pa.Table, centres: pa.Table, is_full_match: np.ndarray
) -> pa.Table:
    """Return the match counts to add to each point and to every member of each cell (``group``)."""
    point_idx, cell_idx = np.nonzero(is_full_match)
    vertices = [points.select(["point", "node"]), centres.select(["cell", "node"])]
    vertices = pa.concat_tables(vertices, promote_options="default")
    roots = local_connected_components(len(vertices), point_idx, len(points) + cell_idx)
    match_counts = np.concatenate(
        [
            np.bincount(point_idx, centres["rows"].to_numpy()[cell_idx], len(points)),
            np.bincount(cell_idx, points["copies"].to_numpy()[point_idx], len(centres)),
        ]
    ).astype(np.int64)
    match_columns = {
        "partners": match_counts,
        "root": vertices["node"].take(roots),
        "group": vertices["cell"],
    }
    return pa.table(
        {"point": vertices["point"], "node": vertices["node"], **match_columns}
    ).filter(match_counts > 0)


def _find_links_in_tiles(threshold: float, tiles: pa.RecordBatch) -> pa.RecordBatch:
    results = []
    for start, end in pairwise(find_tile_boundaries(tiles)):
        tile = tiles[start:end]
        match_counts, roots = _find_links_in_tile(tile, threshold)
        match_columns = {"partners": match_counts, "root": tile["node"].take(roots)}
        batch = pa.record_batch(
            {"point": tile["point"], "node": tile["node"], **match_columns}
        )
        results.append(batch.filter(match_counts > 0))
    return pa.concat_batches(results)


def _find_links_in_tile(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's count of linked rows from other points and its component's first index."""
    vectors = _to_unit_vectors(tile)
    row_counts = tile["copies"].to_numpy()
    sides = tile["side"].to_numpy()
    rows_by_side = (np.flatnonzero(sides == side) for side in np.unique(sides))
    tree_rows = [
        chunk
        for side_rows in rows_by_side
        for chunk in _bisect_rows(vectors, side_rows)
    ]
    trees = [
        CoverTree(vectors[indices], min_cover_radius(threshold))
        for indices in tree_rows
    ]
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for i, j in combinations_with_replacement(range(len(tree_rows)), 2):
        if sides[tree_rows[i][0]] == sides[tree_rows[j][0]] != BOTH:
            continue
        for left, a, right, b in find_similar_node_pairs(trees[i], trees[j], threshold):
            endpoints = [
                _MatchedNodes(tree_rows[i], left, a),
                _MatchedNodes(tree_rows[j], right, b),
            ]
            for src, dst in [endpoints] if i == j else [endpoints, endpoints[::-1]]:
                match_counts[src.rows] += src.summed_per_point(dst.totals(row_counts))
            if i == j:
                match_counts[tree_rows[i]] -= row_counts[tree_rows[i]] * endpoints[
                    0
                ].summed_per_point(a == b)
            edges = np.hstack(
                [
                    [endpoint.centres() for endpoint in endpoints],
                    *(endpoint.spokes() for endpoint in endpoints),
                ]
            )
            roots = local_connected_components(len(tile), *roots[edges])[roots]
    return match_counts, roots


def _bisect_rows(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively bisect ``rows`` on the highest-variance axis into chunks of up to ``TREE_SIZE``."""
    if len(rows) <= TREE_SIZE:
        return [rows]
    axis_values = vectors[rows, vectors[rows].var(axis=0).argmax()]
    halves = np.array_split(rows[np.argsort(axis_values)], 2)
    return [chunk for half in halves for chunk in _bisect_rows(vectors, half)]


class _MatchedNodes(NamedTuple):
    """One side of a set of matched node pairs, in a tree built over these ``rows`` of a tile."""

    rows: np.ndarray
    level: TreeLevel
    nodes: np.ndarray

    def centres(self) -> np.ndarray:
        return self.rows[self.level.centres[self.nodes]]

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        """For each pair, sum ``row_values`` over the points under this side's node."""
        return np.bincount(self.level.node_of_point, row_values[self.rows])[self.nodes]

    def summed_per_point(self, pair_values: np.ndarray) -> np.ndarray:
        """For each point, sum ``pair_values`` over the pairs that contain it on this side."""
        sums = np.bincount(self.nodes, pair_values, len(self.level.centres))
        return sums[self.level.node_of_point].astype(np.int64)

    def spokes(self) -> np.ndarray:
        """Return edges from each node's points to its centre, which is in the same component."""
        members = np.flatnonzero(np.isin(self.level.node_of_point, self.nodes))
        return self.rows[
            np.stack([members, self.level.centres[self.level.node_of_point[members]]])
        ]
