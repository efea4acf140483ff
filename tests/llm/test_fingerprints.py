import math
import random
import struct
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
import xxhash

from pricedesk.llm.fingerprints import fingerprints, estimate_similarity
from tests.llm.corpus import make_documents_df, edge_case_rows, uses_python_udf, words
from tests.support.compare import sorted_rows


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    min_counts = (left_counts & right_counts).values()
    max_counts = (left_counts | right_counts).values()
    return sum(map(math.sqrt, min_counts)) / sum(map(math.sqrt, max_counts))


def fingerprint_similarities(spark, pairs: list[tuple]) -> list[float]:
    left, right = (
        fingerprints(make_documents_df(spark, enumerate(texts)))
        for texts in zip(*pairs, strict=True)
    )
    joined = left.join(right.toDF("doc_id", "other"), "doc_id").orderBy("doc_id")
    return [
        row[0]
        for row in joined.select(estimate_similarity("fingerprint", "other")).collect()
    ]


@pytest.mark.parametrize(
    ("terms", "shared", "most_repeats"),
    [(200, 120, 1), (30, 30, 40), (3, 2, 100), (1, 1, 50)],
)
def test_collision_rate_approximates_weighted_jaccard(
    spark, terms, shared, most_repeats
):
    rng = random.Random(terms)

    def make_text(vocabulary: list[str]) -> str:
        return " ".join(
            word for word in vocabulary for _ in range(rng.randint(1, most_repeats))
        )

    vocabularies = [words(rng, 2 * terms - shared) for _ in range(150)]
    pairs = [
        (make_text(vocab[:terms]), make_text(vocab[-terms:])) for vocab in vocabularies
    ]
    estimates = fingerprint_similarities(spark, pairs)
    errors = [
        estimate - generalised_jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert abs(mean(errors)) < 0.016
    assert mean(error**2 for error in errors) < 1.3 * 0.25 / 64


def plain_samples(text: str) -> list[tuple[str, int]]:
    """Compute reference weighted MinHash ``(term, step)`` samples by evaluating every term."""

    def draw_candidate(term: str, count: int, sample: int) -> tuple[float, str, int]:
        seed = xxhash.xxh64_intdigest(term.encode(), 42) ^ sample
        digest = xxhash.xxh64_intdigest(struct.pack("<Q", seed), 42)
        bit_fields = [(0, 28), (28, 12), (40, 12), (52, 12)]
        u1, u2, u3, u4 = (
            ((digest >> offset) % 2**bits + 0.5) / 2**bits
            for offset, bits in bit_fields
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u2) / r
        step = math.floor(math.log(math.sqrt(count)) / r + beta)
        return c / math.exp(r * (step - beta + 1)), term, step

    term_counts = Counter(text.split()).items()
    return [
        min(draw_candidate(*item, sample) for item in term_counts)[1:]
        for sample in range(64)
    ]


@pytest.mark.parametrize("reach", [9.0, 3.0, 0.001])
def test_collisions_match_reference_regardless_of_pruning_threshold(
    spark, monkeypatch, reach
):
    monkeypatch.setattr("pricedesk.llm.fingerprints._REACH", reach)
    rng = random.Random(7)
    vocabulary = words(rng, 30)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(20)
    ]
    actual = [
        digits
        for _, digits in sorted_rows(
            fingerprints(make_documents_df(spark, enumerate(texts)))
        )
    ]
    reference = list(map(plain_samples, texts))
    for i, j in combinations(range(len(texts)), 2):
        for sample in range(64):
            digits = slice(4 * sample, 4 * sample + 4)
            is_collision = actual[i][digits] == actual[j][digits]
            assert is_collision == (reference[i][sample] == reference[j][sample])


def test_ignores_case_whitespace_and_word_order(spark):
    pairs = [
        ("Ça va  bien\n", "bien ça VA"),
        (None, " "),
        ("", "word"),
        ("one", "other"),
    ]
    assert fingerprint_similarities(spark, pairs) == [1.0, 1.0, 0.0, 0.0]


def test_edge_case_rows_get_one_fingerprint_per_id_and_text(spark):
    actual = fingerprints(make_documents_df(spark, edge_case_rows()))
    rows = actual.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in set(edge_case_rows())
    )
    assert {len(row.fingerprint) for row in rows} == {256}
    assert not uses_python_udf(actual)


def test_supports_conflicting_key_names_and_empty_input(spark):
    keys = ["content", "words"]
    assert fingerprints(make_documents_df(spark, [(1, "a")]), keys, 4).first()[:2] == (
        "mine",
        "mine",
    )
    assert fingerprints(make_documents_df(spark, [])).collect() == []
