"""k-nearest-neighbour quality classifier using brute-force cosine similarity search."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from pricedesk.llm.batches import from_binary, limit_arrow_batches, to_binary
from pricedesk.llm.labels import held_out, read_training_labels, get_unanimous_labels
from pricedesk.llm.quality.latent import (
    LATENT_DIMENSIONS,
    LatentSpace,
    fit_latent_space,
    compute_idf,
)
from pricedesk.llm.tables import materialize_for_join, read_documents, sample
from pricedesk.sources.scratch import materialize, materialize_and_count, scratch_scope

MAX_SAMPLE_ROWS = 20_000
NUM_NEIGHBOURS = 5
QUALITY_THRESHOLD = 0.3

# Similarities within this tolerance are tied, so rounding errors never decide between duplicates.
TIE_TOLERANCE = 1e-9

_PRODUCTS_AT_ONCE = 1 << 20


class QualityModel(NamedTuple):
    """A latent space, the training vectors (rows of ``voters``) and their labels (``good``)."""

    space: LatentSpace
    voters: np.ndarray
    good: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = MAX_SAMPLE_ROWS,
    dimensions: int = LATENT_DIMENSIONS,
) -> QualityModel:
    """Fit a model on ``docs`` and the ``labels`` (``doc_id``, ``quality``) for a subset of them.

    IDF weights are computed over all documents. The latent axes and training vectors come from at
    most ``sample_rows`` labelled documents, so the model holds at most ``sample_rows`` + 4,096
    vectors of size ``dimensions``.

    Null labels, conflicting labels and labels with no matching document are ignored. Rows are
    deduplicated by ``doc_id``, keeping the lexicographically greatest text.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_scope(docs.sparkSession):
        valid_labels = get_unanimous_labels(labels, "quality").join(
            texts, "doc_id", "left_semi"
        )
        sampled_labels = materialize_for_join(
            sample(*materialize_and_count(valid_labels), sample_rows)
        )
        examples = materialize(
            texts.join(sampled_labels, "doc_id")
            .groupBy(sampled_labels.columns)
            .agg(F.max("text").alias("text"))
        )
        space = fit_latent_space(examples, compute_idf(texts), dimensions)
        vector_size = space.axes.shape[1]

        @arrow_udf("binary")
        def embed_text(text: pa.Array) -> pa.Array:
            return to_binary(
                space.vectors(text).ravel(), np.arange(len(text) + 1) * vector_size
            )

        train_table = examples.select(
            "doc_id", "quality", embed_text("text").alias("vector")
        ).toArrow()
    train_table = train_table.sort_by("doc_id")
    train_vectors = from_binary(train_table["vector"].combine_chunks(), np.float64)[0]
    return QualityModel(
        space,
        train_vectors.reshape(len(train_table), vector_size),
        train_table["quality"].to_numpy(),
    )


def predict_knn(
    vectors: np.ndarray, train_vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's nearest neighbours.

    Training vectors tied with the k-th neighbour are included, and those with non-positive
    similarity are excluded. A vector with no neighbours falls back to the overall mean label, or
    to 0.5 if the training set is empty.
    """
    if not len(train_vectors):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(train_vectors) - neighbours, 0)
    batch_size = max(_PRODUCTS_AT_ONCE // len(train_vectors), 1)
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ train_vectors.T
        thresholds = np.maximum(
            np.partition(similarities, kth)[:, [kth]] - TIE_TOLERANCE, TIE_TOLERANCE
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(train_vectors)
        )
        weights = similarities[rows, neighbour_indices]
        positive_weight = np.bincount(
            rows, weights * labels[neighbour_indices], len(similarities)
        )
        total_weight = np.bincount(rows, weights, len(similarities))
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores


def with_quality_score(
    docs: DataFrame, model: QualityModel, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Add a ``score`` column in [0, 1], computed by ``predict_knn`` from each row's text alone.

    Texts are never truncated, and null texts are treated as empty. Identical texts get identical
    scores, and duplicate rows are kept. An existing ``score`` column is overwritten; other columns
    are preserved. Empty input produces no rows.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (*model.space, model.voters, model.good)
    )

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        *space_fields, train_vectors, labels = broadcast_model.value
        return pa.array(
            predict_knn(
                LatentSpace(*space_fields).vectors(texts),
                train_vectors,
                labels,
                neighbours,
            )
        )

    return docs.withColumn("score", score_quality("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = with_quality_score(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
