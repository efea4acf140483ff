"""K-d trees over the letter-count vectors of words.

A vector has 32 axes, one per code point modulo 32, so a to z never collide. Counts are capped at
four. Collisions and capping can only reduce distances, so they cause no false negatives.

Counts are unary-encoded, which packs a vector into two 64-bit integers. Bitwise AND and OR then
give the corners of a bounding box, and the Hamming distance equals the L1 distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedesk.llm.batches import lengths_to_offsets, slice_by_size, concat_ranges

NUM_AXES = 32
MAX_LETTER_COUNT = 4

_QUERY_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 200_000


class CodePoints(NamedTuple):
    """The code points of word i are ``points[offsets[i]:offsets[i + 1]]``."""

    points: np.ndarray
    offsets: np.ndarray


def to_code_points(words: pa.Array) -> CodePoints:
    """Convert words to Unicode code points. ``words`` must not contain nulls."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    return CodePoints(points, lengths_to_offsets(pc.utf8_length(words).to_numpy()))


def letter_count_vectors(code_points: CodePoints) -> np.ndarray:
    """Encode each word's letter counts as a row of two 64-bit integers."""
    lengths = np.diff(code_points.offsets)
    bins = (
        np.repeat(np.arange(len(lengths)) * NUM_AXES, lengths)
        + code_points.points % NUM_AXES
    )
    counts = np.bincount(bins, minlength=len(lengths) * NUM_AXES)
    return (
        np.packbits(counts[:, None] > np.arange(MAX_LETTER_COUNT))
        .view(np.uint64)
        .reshape(-1, 2)
    )


def count_excess_letters(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    """Count the letters that ``vectors`` have in excess of ``other_vectors``, row by row."""
    bit_counts = np.bitwise_count(vectors & ~other_vectors)
    return bit_counts[:, 0] + bit_counts[:, 1]


class KdTree(NamedTuple):
    """Node i has the bounding box ``low[i]`` to ``high[i]`` and holds ``rows[start[i]:end[i]]``.

    Its children are ``child[i]`` and ``child[i] + 1``. For a leaf, ``child[i]`` is 0.
    """

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def build_tree(vectors: np.ndarray, leaf_size: float, tight: bool = True) -> KdTree:
    """Build a k-d tree, splitting each node on the letter and count that divide it most evenly.

    Splitting stops when a node has at most ``leaf_size`` vectors or they are all identical. With
    ``tight``, nodes get minimal bounding boxes. Otherwise boxes extend to the splitting planes, so
    that every possible vector lies in exactly one leaf.
    """
    bits = np.unpackbits(vectors.view(np.uint8), axis=1)
    rows = np.arange(len(vectors))
    plane_masks = np.packbits(np.eye(bits.shape[1], dtype=bool), axis=1).view(np.uint64)
    queue = [(0, len(rows), np.zeros(2, np.uint64), ~np.zeros(2, np.uint64))]
    nodes = []
    for start, end, low, high in queue:
        node_rows, child = rows[start:end], 0
        if tight:
            low = np.bitwise_and.reduce(vectors[node_rows])
            high = np.bitwise_or.reduce(vectors[node_rows])
        if len(node_rows) > leaf_size:
            counts_above = bits[node_rows].sum(axis=0, dtype=np.int32)
            plane = np.abs(2 * counts_above - len(node_rows)).argmin()
            if 0 < counts_above[plane] < len(node_rows):
                rows[start:end] = node_rows[
                    np.argsort(bits[node_rows, plane], kind="stable")
                ]
                child = len(queue)
                split_index = end - int(counts_above[plane])
                queue.append((start, split_index, low, high & ~plane_masks[plane]))
                queue.append((split_index, end, low | plane_masks[plane], high))
        nodes.append((low, high, child, start, end))
    return KdTree(*map(np.array, zip(*nodes, strict=True)), rows)


def find_leaves_in_range(
    tree: KdTree, queries: np.ndarray, gain: int, loss: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query row, leaf) index pairs where the leaf's bounding box is in range of the query.

    In range means reachable by adding at most ``gain`` letters and removing at most ``loss``.
    """
    query_rows = np.arange(len(queries))
    nodes = np.zeros(len(queries), np.int64)
    matches = [(query_rows[:0], nodes[:0])]
    while len(query_rows):
        query_vecs = queries.take(query_rows, 0)
        low = tree.low.take(nodes, 0)
        high = tree.high.take(nodes, 0)
        in_range = (count_excess_letters(low, query_vecs) <= gain) & (
            count_excess_letters(query_vecs, high) <= loss
        )
        children = tree.child[nodes]
        leaf_mask = in_range & (children == 0)
        inner_mask = in_range & (children > 0)
        matches.append((query_rows[leaf_mask], nodes[leaf_mask]))
        query_rows = np.tile(query_rows[inner_mask], 2)
        nodes = np.append(children[inner_mask], children[inner_mask] + 1)
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def range_search(
    tree: KdTree, vectors: np.ndarray, queries: np.ndarray, gain: int, loss: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query row, vector row) pairs for all indexed ``vectors`` in range."""
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_rows, leaves = find_leaves_in_range(
            tree, queries[offset:][:_QUERY_BATCH_SIZE], gain, loss
        )
        starts = tree.start[leaves]
        sizes = tree.end[leaves] - tree.start[leaves]
        for chunk in slice_by_size(sizes, _PAIR_BATCH_SIZE):
            query_rows = np.repeat(batch_rows[chunk] + offset, sizes[chunk])
            candidate_rows = tree.rows[concat_ranges(starts[chunk], sizes[chunk])]
            query_vecs = queries.take(query_rows, 0)
            candidates = vectors.take(candidate_rows, 0)
            in_range = (count_excess_letters(candidates, query_vecs) <= gain) & (
                count_excess_letters(query_vecs, candidates) <= loss
            )
            yield query_rows[in_range], candidate_rows[in_range]
