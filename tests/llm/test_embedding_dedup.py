import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pricedesk.llm.cover_tree import CoverTree, find_similar_node_pairs
from pricedesk.llm.embedding_dedup import embedding_duplicates, cluster_embeddings
from pricedesk.llm.tiles import in_tiles
from tests.llm.corpus import run_reference_sql, connected_components
from tests.support.compare import assert_tables_equal, sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int"
X = [1.0, 0.0, 0.0, 0.0]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(dimensions: int, count: int) -> np.ndarray:
    """Generate a mix of exact duplicates, tight and loose clusters, and outliers."""
    rng = np.random.default_rng(dimensions)
    centres = l2_normalize(rng.normal(size=(6, dimensions)))[rng.integers(0, 6, count)]
    noise_scale = rng.choice([0, 0.01, 0.1, 0.15, 0.2, 5], (count, 1))
    return (
        centres + noise_scale * l2_normalize(rng.normal(size=(count, dimensions)))
    ).astype(np.float32)


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = CoverTree(
        l2_normalize(make_clustered_vectors(4, 500).astype(float)), finest=0.02
    )
    for depth, (parent_level, level) in enumerate(pairwise(tree.levels[:-1])):
        radius = 0.5**depth
        assert set(parent_level.centres) <= set(level.centres)
        assert level.radii.max() <= radius + 1e-5
        assert (level.parents[level.node_of_point] == parent_level.node_of_point).all()
        centres = tree.vectors[level.centres]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (
            distances[np.triu(level.parents[:, None] == level.parents, 1)]
            > radius - 1e-5
        ).all()
    assert (tree.levels[-1].sizes == 1).all()


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_covers_each_similar_pair_exactly_once(dimensions):
    x, y = np.split(
        l2_normalize(make_clustered_vectors(dimensions, 700).astype(float)), [300]
    )
    coverage = np.zeros((300, 400), int)
    num_node_pairs = 0
    for left, a, right, b in find_similar_node_pairs(
        CoverTree(x, 0.025), CoverTree(y, 0.025), 0.98
    ):
        accepted = np.zeros((len(left.centres), len(right.centres)), int)
        accepted[a, b] = 1
        coverage += accepted[np.ix_(left.node_of_point, right.node_of_point)]
        num_node_pairs += len(a)
    assert (coverage == (x @ y.T >= 0.98)).all()
    assert num_node_pairs < coverage.sum()


@pytest.mark.parametrize(
    ("dimensions", "cell_size"), [(3, 25), (48, 40), (48, 1000), (200, 300)]
)
def test_clusters_match_brute_force(spark, monkeypatch, dimensions, cell_size):
    monkeypatch.setattr("pricedesk.llm.embedding_dedup.TREE_SIZE", 30)
    vectors = make_clustered_vectors(dimensions, 900)
    labels = np.random.default_rng(0).choice([0, 0, 0, 1, 2], len(vectors))
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    actual = cluster_embeddings(
        spark.createDataFrame(rows, SCHEMA), cell_size=cell_size
    )
    assert sorted_rows(actual) == [
        (n, adjacency[n].sum() - 1, component_ids[n]) for n in range(len(vectors))
    ]


def test_tight_cluster_is_linked_without_replicating_vectors_across_cells(
    spark, monkeypatch
):
    vectors = 1 + np.random.default_rng(1).normal(0, 1e-3, (2000, 8))
    tiled_row_counts = []

    def spy_in_tiles(members, *args):
        tiled_row_counts.append(members.count())
        return in_tiles(members, *args)

    monkeypatch.setattr("pricedesk.llm.embedding_dedup.in_tiles", spy_in_tiles)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = cluster_embeddings(spark.createDataFrame(rows, SCHEMA), cell_size=50)
    assert sorted_rows(actual) == [(n, 1999, 0) for n in range(2000)]
    assert tiled_row_counts == [2000]


def test_cosine_threshold_is_inclusive_and_exact(spark):
    def count_links(threshold: float, vectors: list[list[float]]) -> list[int]:
        rows = [
            (2 * n + k, v, n)
            for n, vector in enumerate(vectors)
            for k, v in enumerate([X, vector])
        ]
        df = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
        return [
            count for _, count, _ in sorted_rows(cluster_embeddings(df, threshold))
        ][::2]

    boundary_vectors = [
        [cos, math.sqrt(1 - cos**2), 0.0, 0.0] for cos in (0.98 + 1e-12, 0.98 - 1e-12)
    ]
    assert count_links(0.98, boundary_vectors) == [1, 0]
    assert count_links(0.5, [[1.0, 1.0, 1.0, 1.0], [1.0 - 1e-12, 1.0, 1.0, 1.0]]) == [
        1,
        0,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [3e38, 0.0], 0),
        (2, [3e38, 0.0], 0),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0, 0.0], 0),
        (6, [1.0, 0.0, 0.01], 0),
        (None, [1.0, 0.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows += [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 10)]
    conflicting_cols = {
        name: lit("mine") for name in ("node", "point", "copies", "root", "n_links")
    }
    actual = cluster_embeddings(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_cols)
    )
    assert sorted_rows(actual) == [
        (None, 0, None),
        *[(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 5)],
        *[(n, 0, n) for n in range(10, 22)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_duplicates_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "embeddings", "embedding_duplicates")
    assert_tables_equal(embedding_duplicates(spark, sample_dir).toArrow(), expected)
