"""Test the quality classifier against a reference k-NN, a full SVD and held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricedesk.llm.quality import classifier
from pricedesk.llm.quality.classifier import (
    fit_quality_model,
    quality_scores,
    predict_knn,
    with_quality_score,
)
from pricedesk.llm.quality.latent import fit_latent_space, compute_idf
from pricedesk.llm.quality.terms import iter_term_counts, normalize_rows, apply_tfidf
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from tests.support.compare import sorted_rows
from tests.support.tables import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic text with one of four quality defects."""
    tokens = words(rng, rng.randrange(20, 90))
    return rng.choice(
        [
            " > ".join(tokens),
            " ".join(f"{word}{rng.randrange(999)}_x" for word in tokens),
            " ".join(tokens).upper(),
            " ".join(tokens[:3] * len(tokens)),
        ]
    )


def make_labeled_corpus(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 100 + count)]
    texts = [
        random_text(rng, rng.randrange(20, 90)) if label else make_low_quality_text(rng)
        for _, label in labels
    ]
    return [
        (doc_id, text) for (doc_id, _), text in zip(labels, texts, strict=True)
    ], labels


def term_count_matrix(texts) -> np.ndarray:
    return np.vstack(list(iter_term_counts(pa.array(texts, pa.string()))))


def reference_knn_score(vector, train_vectors, labels, k: int) -> float:
    cosines = [
        sum(a * b for a, b in zip(vector, train_vector, strict=True))
        for train_vector in train_vectors
    ]
    cutoff = sorted(cosines, reverse=True)[:k][-1]
    nearest = [
        (c, y)
        for c, y in zip(cosines, labels, strict=True)
        if c >= cutoff - 1e-9 and c >= 1e-9
    ]
    return (
        sum(c * y for c, y in nearest) / sum(c for c, _ in nearest)
        if nearest
        else np.mean(labels)
    )


def test_batched_knn_matches_reference(monkeypatch):
    monkeypatch.setattr(classifier, "_PRODUCTS_AT_ONCE", 700)
    rng = np.random.default_rng(0)
    # Use few distinct directions so that most queries have a tie at the k-th neighbour.
    train_vectors, vectors = (
        normalize_rows(rng.integers(-1, 2, (num_rows, 3)) * 1.0)
        for num_rows in (100, 60)
    )
    labels = rng.random(100) < 0.6
    for k in (1, 7, 500):
        expected = [
            reference_knn_score(vector, train_vectors, labels, k) for vector in vectors
        ]
        assert predict_knn(vectors, train_vectors, labels, k) == pytest.approx(expected)


def test_term_counts_are_independent_of_batching():
    texts = [text for _, text in make_labeled_corpus(300)[0]] + [
        row[1] for row in edge_case_rows()
    ]
    assert np.array_equal(
        term_count_matrix(texts),
        np.vstack([term_count_matrix([text]) for text in texts]),
    )
    assert term_count_matrix(["one two one"]).sum() == 3 * 4 + 1
    assert np.array_equal(term_count_matrix([None]), term_count_matrix([""]))


def test_latent_space_matches_full_svd(spark):
    rows = make_labeled_corpus(200)[0]
    docs = make_documents_df(spark, rows).repartition(3)
    counts = term_count_matrix([text for _, text in rows])
    idf = compute_idf(docs)
    assert idf == pytest.approx(1 + np.log(201 / (1 + (counts > 0).sum(axis=0))))
    vectors = apply_tfidf(counts, idf)
    axes = fit_latent_space(docs, idf, 8).axes
    optimal_energy = (np.linalg.svd(vectors, compute_uv=False)[:8] ** 2).sum()
    assert ((vectors @ axes) ** 2).sum() == pytest.approx(optimal_energy, rel=0.01)


def test_scores_match_reference_knn_and_classify_unlabeled_documents(
    spark, as_at_scale
):
    as_at_scale()
    rows, labels = make_labeled_corpus(600)
    docs = make_documents_df(spark, rows).repartition(4)
    model = fit_quality_model(
        docs, make_df(spark, labels[:400], LABELS_SCHEMA), sample_rows=250
    )
    assert model.voters.shape == (250, 64)
    scores = [
        score
        for _, score in sorted_rows(with_quality_score(docs, model), "doc_id", "score")
    ]
    vectors = model.space.vectors(pa.array([text for _, text in rows[-20:]]))
    expected = [
        reference_knn_score(vector, model.voters, model.good, 5) for vector in vectors
    ]
    assert scores[-20:] == pytest.approx(expected)
    assert [int(score >= 0.3) for score in scores[400:]] == [
        label for _, label in labels[400:]
    ]


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(spark, edge_case_rows())
    labels = [
        (1, 0),
        (4, None),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (7, 1),
        (8, 1),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert model.good.tolist() == [False, True, True, True]
    scored_df = with_quality_score(docs, model)
    assert scored_df.columns == docs.columns
    scores = sorted_rows(scored_df, "text", "score")
    assert len(scores) == len(edge_case_rows())
    assert all(score == bool(text and text.strip()) for text, score in scores)


def test_handles_empty_labels_or_documents(spark):
    docs = make_documents_df(spark, edge_case_rows())
    empty_df = make_documents_df(spark, [])
    no_labels_model = fit_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    assert set(sorted_rows(with_quality_score(docs, no_labels_model), "score")) == {
        (0.5,)
    }
    model = fit_quality_model(empty_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert with_quality_score(empty_df, model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    results = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(results) == len(read_sample_rows(sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in results.items()
    )
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            results[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
