"""Test the toxicity classifier. All abusive text here is synthetic test data."""

import math
import random
import re
import zlib
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pytest

from pricedesk.llm.toxicity.classifier import (
    ToxicityModel,
    drop_toxic,
    fit_logistic,
    fit_toxicity_model,
    toxicity_scores,
)
from pricedesk.llm.toxicity.cues import (
    LEXICONS,
    NUM_MINED_COLUMNS,
    PATTERNS,
    count_cues,
)
from pricedesk.llm.toxicity.label_model import VoteCounts, fit_label_model, sigmoid
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from tests.support.compare import sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(rng: random.Random, toxic_words: list[str]) -> str:
    tokens = words(rng, rng.randint(20, 150)) + toxic_words
    rng.shuffle(tokens)
    return " ".join(tokens)


def test_cue_counts_ignore_case_and_punctuation():
    texts = pa.array(["skipped", "¡IDIOTA! Shut up,moron-moron. zorgé zor", None])[1:]
    counts, null_text_counts = count_cues(texts, ["zor", "zor ", "zorg "])
    names = ["words", *LEXICONS, *PATTERNS, "stem", "word", "other word"]
    actual = {name: count for name, count in zip(names, counts, strict=True) if count}
    assert actual == {
        "words": 7,
        "spanish": 1,
        "stupidity": 2,
        "dismissal": 1,
        "stem": 2,
        "word": 1,
    }
    assert not null_text_counts.any()


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.3
    vote_probs = np.where(
        y_true[:, None], [0.9, 0.7, 0.6, 0.8, 0.7], [0.05, 0.1, 0.02, 0.05, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    vote_counts = VoteCounts(patterns, counts, np.full(len(counts), np.nan))
    model = fit_label_model(vote_counts, np.ones(6, bool))
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.02
    )
    assert model.shares[1] == pytest.approx(0.3, abs=0.01)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(1) > 3) == y_true
    ).mean()


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.column_stack(
        [np.ones(20_000), np.random.default_rng(2).normal(size=(20_000, 2))]
    )
    weights = [-2.0, 5.0, 0.5]
    assert fit_logistic(features, sigmoid(features @ weights)) == pytest.approx(
        weights, abs=0.05
    )


def test_learns_toxic_stems_in_unknown_language_from_labels(spark):
    rng = random.Random(3)

    def make_text(is_toxic: bool) -> str:
        return make_toxic_text(
            rng, [rng.choice(["grr", "pfx"]) + w for w in words(rng, 3 * is_toxic)]
        )

    duplicate_text = make_text(True)
    rows = [(n, make_text(n % 8 == 0)) for n in range(800)] + [
        (8 * n, duplicate_text) for n in range(100, 400)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if not 400 <= n < 800]
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        600,
    )
    assert sorted(model.stems) == ["grr", "pfx"]
    flagged_df = make_documents_df(spark, rows[400:800]).where(model.score() >= 0.5)
    assert sorted_rows(flagged_df, "doc_id") == [(n,) for n in range(400, 800, 8)]


def reference_score(model: ToxicityModel, text: str) -> float:
    """Compute the expected toxicity score by counting each cue separately."""
    tokens = re.sub(f"[{re.escape(punctuation)}]", " ", text.lower()).split()
    lexicon_hits = [
        sum(word in lexicon.split() for word in tokens) for lexicon in LEXICONS.values()
    ]
    pattern_hits = [len(re.findall(pattern, text)) for pattern in PATTERNS.values()]
    stem_hits = [
        sum(f"{word} ".startswith(stem) for word in tokens) for stem in model.stems
    ]
    mined_hits = [
        sum(stem_hits[i::NUM_MINED_COLUMNS])
        for i in range(len(stem_hits))[:NUM_MINED_COLUMNS]
    ]
    toxic_hits = sum(lexicon_hits + stem_hits)
    density = math.log1p(1000 * toxic_hits / max(len(tokens), 100))
    features = [
        1,
        *map(math.log1p, lexicon_hits + pattern_hits + mined_hits),
        toxic_hits > 0,
        toxic_hits > 1,
        density,
    ]
    return 1 / (1 + math.exp(-np.dot(features, model.weights)))


def test_learns_hundreds_of_unrelated_words_and_matches_reference_scores(spark):
    rng = random.Random(5)
    toxic_words = [f"q{a}{b}rrg" for a in ascii_lowercase for b in ascii_lowercase][
        :300
    ]
    rows = [
        (n, make_toxic_text(rng, [toxic_words[n // 3 % 300]] * 2 * (n % 3 == 0)))
        for n in range(5400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(4500)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents_df(spark, rows), labels)
    assert all(f"{word} ".startswith(tuple(model.stems)) for word in toxic_words)
    held_out_df = make_documents_df(spark, rows[4500:]).select(
        "doc_id", "text", model.score().alias("score")
    )
    for doc_id, text, score in held_out_df.collect():
        assert score == pytest.approx(reference_score(model, text))
        assert (score >= 0.5) == (doc_id % 3 == 0)


def test_lexicons_filter_without_usable_labels_and_keep_edge_case_rows(spark):
    rng = random.Random(4)
    insults = ["idiot", "Loser!", "scum", "disgusting", "shut up", "bastard"]
    toxic_rows = [
        (n, make_toxic_text(rng, rng.sample(insults, 3))) for n in range(1000, 1040)
    ]
    docs = make_documents_df(
        spark,
        [
            *edge_case_rows(),
            *((n, random_text(rng, 60)) for n in range(100, 400)),
            *toxic_rows,
        ],
    )
    labels = spark.createDataFrame(
        [(None, 1), (1, None), (4, 0), (4, 1), (99, 1)], LABELS_SCHEMA
    )
    filtered_df = drop_toxic(docs, labels)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df) == sorted_rows(
        docs.where("doc_id < 1000 OR doc_id IS NULL")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_toxic(
            make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(sample_dir, "labels")
    }
    scores = sorted(toxicity_scores(spark, sample_dir).collect())
    held_out = {
        row.doc_id for row in scores if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert all(
        row.held_out == (row.doc_id in held_out) and 0 <= row.score <= 1
        for row in scores
    )
    eval_ids = held_out & true_labels.keys()
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in scores
        if row.doc_id in eval_ids
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.8

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == scores
