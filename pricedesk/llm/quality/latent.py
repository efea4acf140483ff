"""Latent semantic analysis: dimensionality reduction of TF-IDF vectors by truncated SVD."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.llm.quality.terms import (
    NUM_FEATURES,
    iter_term_counts,
    normalize_rows,
    apply_tfidf,
)

LATENT_DIMENSIONS = 64

_OVERSAMPLING_DIMENSIONS = 16
_POWER_ITERATIONS = 3


class LatentSpace(NamedTuple):
    """Per-term IDF weights (``rarity``) and the leading singular vectors (columns of ``axes``)."""

    rarity: np.ndarray
    axes: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or as zeros if it is orthogonal to the fitted space."""
        blocks = [
            apply_tfidf(counts, self.rarity) @ self.axes
            for counts in iter_term_counts(texts)
        ]
        return normalize_rows(np.vstack([self.axes[:0], *blocks]))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all of ``docs``."""

    def count_documents(counts: np.ndarray) -> np.ndarray:
        return np.append(np.count_nonzero(counts, axis=0), len(counts))[:, None]

    *doc_frequencies, num_docs = _sum_over_blocks(
        docs, count_documents, (NUM_FEATURES + 1, 1)
    ).ravel()
    return 1 + np.log((1 + num_docs) / (1 + np.array(doc_frequencies)))


def fit_latent_space(
    docs: DataFrame, idf: np.ndarray, dimensions: int = LATENT_DIMENSIONS
) -> LatentSpace:
    """Fit a truncated SVD of the texts' TF-IDF vectors using subspace iteration.

    Each iteration makes one pass over ``docs`` and returns a fixed-size matrix. The result has
    fewer than ``dimensions`` axes if the TF-IDF matrix has a lower rank.
    """
    projection = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(projection).Q
        projection = _multiply_by_gram_matrix(docs, idf, basis)
    axes, singular_values, _ = np.linalg.svd(projection, full_matrices=False)
    rank = np.count_nonzero(singular_values > 1e-9 * singular_values[0])
    return LatentSpace(idf, np.ascontiguousarray(axes[:, : min(dimensions, rank)]))


def _multiply_by_gram_matrix(
    docs: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_block(counts: np.ndarray) -> np.ndarray:
        vectors = apply_tfidf(counts, idf)
        return vectors.T @ (vectors @ basis)

    return _sum_over_blocks(docs, multiply_block, basis.shape)


def _sum_over_blocks(
    docs: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of term counts, collecting only the total to the driver."""
    column_names = [f"c{column}" for column in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for counts in iter_term_counts(batch["text"]):
                total += block_fn(counts)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["row", *column_names]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in column_names)])
    sums = (
        docs.select("text")
        .mapInArrow(sum_partition, schema)
        .groupBy("row")
        .agg(*map(F.sum, column_names))
    )
    rows, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    matrix = np.zeros(shape)
    matrix[rows] = np.column_stack(columns)
    return matrix
