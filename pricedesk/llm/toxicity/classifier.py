"""Train a linear toxicity classifier on the label model's probabilistic labels and apply it."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pricedesk.llm.batches import (
    from_binary,
    rechunk_batches,
    limit_arrow_batches,
    iter_text_slices,
    to_binary,
)
from pricedesk.llm.labels import held_out, read_training_labels, get_unanimous_labels
from pricedesk.llm.tables import (
    broadcast_if_small,
    materialize_for_join,
    read_documents,
    sample,
)
from pricedesk.llm.toxicity.cues import count_cues
from pricedesk.llm.toxicity.label_model import (
    LabelModel,
    VoteCounts,
    fit_label_model,
    sigmoid,
)
from pricedesk.llm.toxicity.mining import mine_stems
from pricedesk.llm.toxicity.voters import (
    VOTES_TOXIC,
    count_abusive_words,
    pack_votes,
    unpack_votes,
    votes,
)
from pricedesk.sources.scratch import materialize_and_count, scratch_scope

MAX_SAMPLE_ROWS = 40_000
TOXICITY_THRESHOLD = 0.5

_L2_PENALTY = 1.0
_NEWTON_ITERATIONS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """The mined stems, fitted label model and classifier weights."""

    stems: list[str]
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty text."""
        stems, weights = self.stems, self.weights

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            cue_counts = (
                count_cues(texts[chunk], stems) for chunk in iter_text_slices(texts)
            )
            return pa.array(
                np.hstack(
                    [[], *(sigmoid(_build_features(c) @ weights) for c in cue_counts)]
                )
            )

        return toxicity(text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_sample_rows: int = MAX_SAMPLE_ROWS
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, with ``labels`` (``doc_id``, ``toxic``) for a subset.

    Stems are mined from at most ``max_sample_rows`` labelled documents. The labelling functions
    are then applied to every document, and the label model is fitted to the vote pattern counts,
    using known labels where available. Finally, a logistic regression on cue counts is trained on
    the posterior labels of at most ``max_sample_rows`` documents, labelled or not.

    Null, conflicting and unmatched labels are ignored. Without labels, only the built-in lexicons
    and patterns are used. Other columns are ignored. Texts are never truncated, duplicate rows
    each contribute votes, and an empty input produces a model that classifies nothing as toxic.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_scope(docs.sparkSession):
        valid_labels, label_count = materialize_and_count(
            get_unanimous_labels(labels, "toxic")
        )
        stems = mine_stems(
            texts.join(
                materialize_for_join(
                    sample(valid_labels, label_count, max_sample_rows)
                ),
                "doc_id",
            )
        )
        doc_votes, doc_count = materialize_and_count(
            texts.mapInArrow(
                partial(_apply_labelling_functions, stems),
                "doc_id long, votes long, cues binary",
            ).join(broadcast_if_small(valid_labels, label_count), "doc_id", "left")
        )
        # Safe to collect: the number of vote combinations is bounded regardless of corpus size.
        patterns = doc_votes.groupBy("votes", "toxic").count().toArrow()
        training_sample = sample(doc_votes, doc_count, max_sample_rows).toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    vote_counts = VoteCounts(
        unpack_votes(patterns["votes"].to_numpy()),
        patterns["count"].to_numpy(),
        _known(patterns),
    )
    label_model = fit_label_model(vote_counts, np.array(list(VOTES_TOXIC.values())))
    known_labels = _known(training_sample)
    posteriors = label_model.posterior(
        unpack_votes(training_sample["votes"].to_numpy())
    )
    num_cues = count_cues(pa.array([""]), stems).shape[1]
    cue_counts = from_binary(training_sample["cues"].combine_chunks(), np.int32)[
        0
    ].reshape(-1, num_cues)
    targets = np.where(np.isnan(known_labels), posteriors, known_labels)
    return ToxicityModel(
        stems, label_model, fit_logistic(_build_features(cue_counts), targets)
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a toxicity model on ``docs`` and return the rows that score below ``threshold``.

    A score equal to the threshold counts as toxic. Identical texts get identical scores, so
    duplicate rows are either all kept or all dropped.
    """
    return docs.where(fit_toxicity_model(docs, labels).score() < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    score = fit_toxicity_model(docs, read_training_labels(spark, data_dir)).score()
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression to probabilistic targets using Newton's method.

    The first feature is the intercept. Its weight is regularised towards -1, so a text with no
    evidence is classified as clean.
    """
    prior = -np.eye(1, features.shape[1]).ravel()
    weights = prior.copy()
    for _ in range(_NEWTON_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + _L2_PENALTY * (weights - prior)
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _build_features(cue_counts: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log cue counts, abusive word count flags and abuse density."""
    word_counts = cue_counts[:, 0]
    abuse_counts = count_abusive_words(cue_counts)
    density = np.log1p(1000 * abuse_counts / np.maximum(word_counts, 100))
    return np.column_stack(
        [
            np.ones(len(cue_counts)),
            np.log1p(cue_counts[:, 1:]),
            abuse_counts > 0,
            abuse_counts > 1,
            density,
        ]
    )


def _known(table: pa.Table) -> np.ndarray:
    return table["toxic"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _apply_labelling_functions(
    stems: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        cue_counts = count_cues(batch["text"], stems)
        encoded_cues = to_binary(
            cue_counts.ravel(), np.arange(len(batch) + 1) * cue_counts.shape[1]
        )
        packed_votes = pack_votes(votes(cue_counts))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "votes": packed_votes, "cues": encoded_cues}
        )
