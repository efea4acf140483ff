"""Cover trees over unit vectors, and a dual-tree traversal that finds all similar pairs.

Based on Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). Trees are array-backed and traversed level by level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pricedesk.llm.batches import concat_ranges

# Safety margin on distance bounds, far above the rounding error of a distance.
DISTANCE_TOLERANCE = 1e-6

_CENTRE_BATCH_SIZE = 64
_MAX_VALUES_PER_BATCH = 1 << 21


class TreeLevel(NamedTuple):
    """One level of a cover tree. Sibling nodes have consecutive indices."""

    node_of_point: np.ndarray
    centres: np.ndarray
    parents: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def min_cover_radius(threshold: float) -> float:
    """Return the radius below which extra levels barely help a search at this cosine threshold."""
    return max(float(cosine_to_distance(threshold)) / 8, 1e-3)


class CoverTree:
    """A cover tree whose radius starts at 2, covering all unit vectors, and halves at each level.

    A centre remains a centre on all lower levels, every point is within the radius of its centre,
    and siblings are further apart than that. Below the ``finest`` radius every point is a leaf.
    """

    def __init__(self, vectors: np.ndarray, finest: float):
        self.vectors = vectors
        self.levels: list[TreeLevel] = []
        point_centres = point_parents = np.zeros(len(vectors), np.int64)
        radius = 2.0
        while radius >= finest:
            point_centres = self._covering(point_centres, radius)
            self.levels.append(self._level(point_centres, point_parents))
            point_parents = self.levels[-1].node_of_point
            radius = radius / 2
        self.levels.append(self._level(np.arange(len(vectors)), point_parents))

    def _distances_to(self, point_centres: np.ndarray) -> np.ndarray:
        return cosine_to_distance(
            np.einsum("ij,ij->i", self.vectors, self.vectors[point_centres])
        )

    def _covering(self, parent_centres: np.ndarray, radius: float) -> np.ndarray:
        """Assign each point a centre, adding siblings for points too far from the parent centre."""
        point_centres = parent_centres.copy()
        uncovered = np.flatnonzero(
            self._distances_to(parent_centres) > radius + DISTANCE_TOLERANCE
        )
        while len(uncovered):
            candidates = uncovered[:_CENTRE_BATCH_SIZE]
            covers = (
                self.vectors[candidates] @ self.vectors[uncovered].T
                >= 1 - radius**2 / 2
            )
            covers &= parent_centres[candidates, None] == parent_centres[uncovered]
            np.fill_diagonal(covers, True)
            is_unassigned = np.ones(len(uncovered), bool)
            for i, centre in enumerate(candidates):
                if is_unassigned[i]:
                    point_centres[uncovered[is_unassigned & covers[i]]] = centre
                    is_unassigned &= ~covers[i]
            uncovered = uncovered[is_unassigned]
        return point_centres

    def _level(self, point_centres: np.ndarray, point_parents: np.ndarray) -> TreeLevel:
        num_points = len(point_centres)
        node_keys, node_of_point, sizes = np.unique(
            point_parents * num_points + point_centres,
            return_inverse=True,
            return_counts=True,
        )
        radii = np.zeros(len(node_keys))
        np.maximum.at(radii, node_of_point, self._distances_to(point_centres))
        return TreeLevel(
            node_of_point, node_keys % num_points, node_keys // num_points, radii, sizes
        )


def find_similar_node_pairs(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> Iterator[tuple[TreeLevel, np.ndarray, TreeLevel, np.ndarray]]:
    """Yield, per level, node pairs whose point pairs all have a cosine of at least ``threshold``.

    Every matching point pair belongs to exactly one node pair. Nodes whose centres are too far
    apart for their covering radii are pruned, and nodes close enough are accepted in full. Two
    single points are compared directly by cosine. Both trees must have the same finest radius.
    """
    max_distance = cosine_to_distance(threshold)
    a = b = np.zeros(1, np.int64)
    for left, right in zip(left_tree.levels, right_tree.levels, strict=True):
        a, b, cosines = _expand_child_pairs(
            left_tree,
            left,
            a,
            right_tree,
            right,
            b,
            max_distance + 2 * DISTANCE_TOLERANCE,
        )
        distances = cosine_to_distance(cosines)
        radii = left.radii[a] + right.radii[b]
        candidates = np.flatnonzero(
            distances - radii <= max_distance + DISTANCE_TOLERANCE
        )
        a, b = a[candidates], b[candidates]
        is_point_pair = (left.sizes[a] == 1) & (right.sizes[b] == 1)
        is_full_match = (
            distances[candidates] + radii[candidates]
            <= max_distance - DISTANCE_TOLERANCE
        )
        accepted = np.where(
            is_point_pair, cosines[candidates] >= threshold, is_full_match
        )
        if accepted.any():
            yield left, a[accepted], right, b[accepted]
        a = a[~is_point_pair & ~accepted]
        b = b[~is_point_pair & ~accepted]
        if not len(a):
            return


def _expand_child_pairs(
    left_tree: CoverTree,
    left: TreeLevel,
    a: np.ndarray,
    right_tree: CoverTree,
    right: TreeLevel,
    b: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the child pairs of the node pairs ``a`` and ``b``, and their centres' cosines.

    If the pairs are dense, a single matrix product prunes those beyond ``max_distance``.
    """
    left_vectors = left_tree.vectors[left.centres]
    right_vectors = right_tree.vectors[right.centres]
    left_fanout = np.bincount(left.parents)
    right_fanout = np.bincount(right.parents)
    if 16 * left_fanout[a] @ right_fanout[b] < len(left_vectors) * len(right_vectors):
        a, b = _expand_to_children(left, a, b)
        b, a = _expand_to_children(right, b, a)
        return a, b, _compute_pair_cosines(left_vectors, a, right_vectors, b)
    is_active_pair = np.zeros((len(left_fanout), len(right_fanout)), bool)
    is_active_pair[a, b] = True
    # Two balls intersect if cosine + (r + s)^2 / 2 >= 1. Three extra dimensions let the matrix
    # product compute that sum.
    r, s = left.radii + max_distance, right.radii
    left_augmented = np.column_stack([left_vectors, r, r**2 / 2, np.ones(len(r))])
    right_augmented = np.column_stack([right_vectors, s, np.ones(len(s)), s**2 / 2])
    a, b = np.divmod(
        np.flatnonzero(left_augmented @ right_augmented.T >= 1), len(right_vectors)
    )
    mask = is_active_pair[left.parents[a], right.parents[b]]
    return (
        a[mask],
        b[mask],
        _compute_pair_cosines(left_vectors, a[mask], right_vectors, b[mask]),
    )


def _expand_to_children(
    level: TreeLevel, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each parent node with its children, repeating its paired node for each child."""
    counts = np.bincount(level.parents)
    offsets = np.cumsum(counts) - counts
    return concat_ranges(offsets[nodes], counts[nodes]), np.repeat(
        paired_nodes, counts[nodes]
    )


def _compute_pair_cosines(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute cosines with one matrix product if the pairs are dense, otherwise pair by pair."""
    if len(a) * 16 > len(left) * len(right):
        return (left @ right.T)[a, b]
    batches = np.array_split(
        np.arange(len(a)), 1 + len(a) * left.shape[1] // _MAX_VALUES_PER_BATCH
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", left[a[batch]], right[b[batch]]) for batch in batches]
    )
