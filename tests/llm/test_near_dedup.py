import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pricedesk.llm.near_dedup import (
    SimilarityConfig,
    document_duplicates,
    drop_near_duplicates,
    find_near_duplicates,
)
from pricedesk.llm.set_sketch import JointLikelihood, merge, compute_set_sketches
from tests.llm.corpus import (
    run_reference_sql,
    make_documents_df,
    connected_components,
    edge_case_rows,
    random_text,
    replace_random_words,
    split,
    words,
)
from tests.support.compare import assert_tables_equal, sorted_rows


def shingles(text: str | None) -> set[tuple]:
    tokens = [word.encode().lower() for word in split(text)]
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_near_dedup(rows: list[tuple]) -> Counter:
    sets = [(row[0], shingles(row[1])) for row in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in sets
        if shingle_set and doc_id is not None
    ]
    pairs = combinations(candidates, 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]
    component_ids = connected_components(
        (doc_id for doc_id, _ in sets if doc_id is not None), edges
    )
    return Counter(
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in sets
    )


def make_near_duplicate_texts() -> list[str]:
    """Build duplicates, edited variants, a transitive chain, shared boilerplate and threshold cases."""
    rng = random.Random(1)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    chain_words = words(rng, 400)
    texts = [original] * 20 + [original.upper().replace("É", "é").replace("Ü", "ü")]
    texts += [
        replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 10)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(6, 40))}" for _ in range(120)
    ]
    for _ in range(15):
        at_threshold, below_threshold = words(rng, 44), words(rng, 45)
        texts += [
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[:34],
                below_threshold,
                below_threshold[:34],
            )
        ]
    texts += ["a b", "A\tb", "a b c", "b a", "é", "É"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowded", [False, True])
def test_duplicate_groups_match_brute_force(spark, as_at_scale, crowded):
    config = SimilarityConfig(block_documents=12) if crowded else SimilarityConfig()
    if crowded:
        as_at_scale()
    texts = make_near_duplicate_texts()
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        (None, texts[0]),
        (100, None),
        (8, texts[1]),
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), config)
    assert Counter(
        sorted_rows(result_df, "doc_id", "n_shingles", "component_id")
    ) == brute_force_near_dedup(rows)


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(random.Random(2), 50)
    originals = [*edge_case_rows(), (20, text, "a")]
    docs = make_documents_df(
        spark, [*originals, (21, text + " more", "b"), (22, text, "c")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(sorted_rows(deduped_df, "doc_id", "text", "source")) == Counter(
        set(originals)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_duplicates_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "documents", "document_duplicates")
    assert_tables_equal(document_duplicates(spark, sample_dir).toArrow(), expected)


def sketches_of(sets: np.ndarray) -> np.ndarray:
    return compute_set_sketches(
        sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1], 240
    )


@pytest.mark.parametrize("size", [2, 40, 5000])
def test_merged_sketches_equal_sketch_of_union(size):
    sets = np.random.default_rng(size).integers(0, 2**64, (20, size), np.uint64)
    subsets = sets[:, : size // 2], sets[:, size // 3 :]
    assert (merge(*map(sketches_of, subsets)) == sketches_of(sets)).all()


def test_joint_estimate_is_unbiased_and_prunes_only_pairs_far_below_threshold():
    sets = np.random.default_rng(3).integers(0, 2**64, (400, 100), np.uint64)
    sizes = np.full(400, 90), np.full(400, 85)
    joint = JointLikelihood(
        sketches_of(sets[:, :90]), sketches_of(sets[:, 15:]), *sizes
    )
    assert joint.estimate().mean() == pytest.approx(0.75, abs=0.005)
    assert joint.estimate().std() < 0.031
    assert joint.may_reach(0.75, 5).all() and not joint.may_reach(0.95, 5).any()
