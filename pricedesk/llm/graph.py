"""Connected components for grouping duplicates from an edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricedesk.operators.components import connected_components
from pricedesk.sources.scratch import materialize_and_count

EDGES_PER_TASK = 1_000_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for nodes 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def group_roots(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component.

    ``edges`` has two id columns. Each bounded-size partition is contracted locally to star graphs.
    If there are multiple partitions, their stars are then merged with iterative joins.
    """
    edges, num_edges = materialize_and_count(edges.toDF("node", "root"))
    num_tasks = max(1, ceil(num_edges / edges_per_task))
    stars = edges.repartition(num_tasks).mapInArrow(
        _contract_to_stars, "node long, root long"
    )
    return stars if num_tasks == 1 else connected_components(stars, "node", "root")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        ids, indices = np.unique(
            np.hstack(endpoints).astype(np.int64), return_inverse=True
        )
        roots = ids[local_connected_components(len(ids), *indices.reshape(2, -1))]
        yield pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)
