"""Test spelling groups against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations, product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pricedesk.llm.spelling import neighbours
from pricedesk.llm.spelling.kd_tree import (
    build_tree,
    letter_count_vectors,
    find_leaves_in_range,
    to_code_points,
    range_search,
)
from pricedesk.llm.spelling.variants import group_spellings, extract_words
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support.compare import sorted_rows
from tests.support.tables import make_df


def reference_tokenize(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall("[a-zÀ-ÿ]+", lowered)


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(map(str.__ne__, left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_spelling_groups(
    occurrences, min_length: int = 7, min_count: int = 2
) -> list[tuple]:
    counts = {
        w: c
        for w, c in Counter(occurrences).items()
        if len(w) >= min_length and c >= min_count
    }
    variants = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_variant = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in variants.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_variant.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(variants[w]),
            counts.get(corrections.get(w)),
        )
        for w in counts
    )


def make_words_df(spark, occurrences):
    conflicting_cols = {
        name: lit("mine") for name in ("n", "form", "root", "group", "side", "best")
    }
    return make_df(spark, [(word,) for word in occurrences], "word string").withColumns(
        conflicting_cols
    )


def random_words(seed: int, count: int, letters: str, lengths: range) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(count)}
    )


def test_range_search_matches_brute_force_and_prunes_leaves():
    words = random_words(0, 700, "abcdefghijkl", range(4, 5))
    vectors = letter_count_vectors(to_code_points(pa.array(words)))
    counts = list(map(Counter, words))
    tree = build_tree(vectors, 4)
    actual = np.hstack(
        [np.stack(pair) for pair in range_search(tree, vectors, vectors, 1, 1)]
    )
    pairs = product(range(len(words)), repeat=2)
    expected = [(i, j) for i, j in pairs if (counts[i] - counts[j]).total() <= 1]
    assert sorted(map(tuple, actual.T.tolist())) == expected
    assert len(find_leaves_in_range(tree, vectors, 1, 1)[0]) < 0.2 * len(words) * sum(
        tree.child == 0
    )


def test_every_word_maps_to_exactly_one_cell():
    sample_words, query_words = (
        random_words(seed, 300, "abcdeé", range(1, 20)) for seed in (1, 2)
    )
    tree = build_tree(
        letter_count_vectors(to_code_points(pa.array(sample_words))), 5, tight=False
    )
    rows, _ = find_leaves_in_range(
        tree, letter_count_vectors(to_code_points(pa.array(query_words))), 0, 0
    )
    assert sorted(rows) == list(range(len(query_words)))


@pytest.mark.parametrize("cell_words", [10_000, 12])
def test_spelling_groups_match_brute_force(spark, as_at_scale, monkeypatch, cell_words):
    as_at_scale()
    monkeypatch.setattr(neighbours, "SAMPLE_WORDS", 500)
    # The letters "a" and "á" map to the same dimension, and runs of "a" exceed the letter count cap.
    words = random_words(3, 1500, "aaabcá😀", range(1, 9))
    rng = random.Random(4)
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 2, 2, 3, 20, 20, 200]))
    ]
    actual = sorted_rows(
        group_spellings(make_words_df(spark, occurrences), 1, cell_words=cell_words)
    )
    assert actual == reference_spelling_groups(occurrences, 1)
    assert any(form not in (None, root) for _, form, root, *_ in actual)


def test_unsplittable_anagram_cells_are_tiled(spark):
    words = [
        "".join(letters) for size in (5, 6) for letters in permutations("abcdef", size)
    ]
    result_df = group_spellings(make_words_df(spark, words), 1, 1, cell_words=15)
    assert sorted_rows(result_df) == reference_spelling_groups(words, 1, 1)


def test_ties_thresholds_and_chains(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaaaé": 20,
        "aaaaabb": 200,
        "aaaaabbb": 2000,
    }
    counts |= {
        "aaaabbb": 20_000,
        "zzzzzzz": 2,
        "zzzzzzy": 19,
        "zzzzzzx": 1,
        "zzzzzz": 99,
    }
    actual = sorted_rows(
        group_spellings(make_words_df(spark, [None, None, *Counter(counts).elements()]))
    )
    assert actual == reference_spelling_groups(counts)
    assert actual[0] == ("aaaaaaa", "aaaaaab", "aaaabbb", 2, 2, 20)
    assert actual[-1] == ("zzzzzzz", None, "zzzzzzz", 2, 1, None)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 20_000
    rows = [
        *edge_case_rows(),
        (9, f"{long_word} {long_word}c " * 2),
        (10, "ÉCLAIRS×2 Éclairs×3 éclairs_éclairs"),
    ]
    tokens = [token for row in rows for token in reference_tokenize(row[1])]
    actual = sorted_rows(group_spellings(extract_words(make_documents_df(spark, rows))))
    assert actual == reference_spelling_groups(tokens)
    assert {"Éclairs×", "éclairs", long_word} <= {row[0] for row in actual}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        group_spellings(extract_words(make_documents_df(spark, rows))).collect() == []
    )
