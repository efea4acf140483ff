"""Test collocation mining against a pure-Python reference. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from pricedesk.llm.collocations import borders, counting, mining
from pricedesk.llm.collocations.mining import (
    top_n_per_language,
    find_collocations,
    top_collocations,
)
from pricedesk.llm.collocations.streams import with_neighbour_counts
from pricedesk.sources.scratch import materialize
from tests.llm.corpus import (
    run_reference_sql,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support.compare import assert_tables_equal, sorted_rows
from tests.support.effort import get_executed_plan
from tests.support.tables import make_df

COUNTS_SCHEMA = "lang string, words array<string>, count long"


def make_multilingual_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text, lang)`` rows, with extra conflicting column names."""
    conflicting_cols = {
        name: lit("mine") for name in ("head", "window", "count", "phrase", "left")
    }
    return (
        make_documents_df(spark, rows)
        .withColumnRenamed("source", "lang")
        .withColumns(conflicting_cols)
    )


def reference_ngram_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        lowercased = (text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(
    rows, min_count: int, max_words: int = 5, subsumption_pct: int = 100
) -> list:
    counts = reference_ngram_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= subsumption_pct * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [1000 * count * total // (left * right) for left, right in splits]
        results.append(
            (
                lang,
                " ".join(words),
                count,
                *splits[scores.index(min(scores))],
                total,
                min(scores),
            )
        )
    return sorted(results)


def make_skewed_corpus(seed: int, num_docs: int) -> list[tuple]:
    """Generate documents with a small vocabulary and a frequently repeated passage.

    Some words are prefixes of others or contain characters that sort before a space.
    """
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "ab",
        "a\x01",
        "a!",
        "É",
        "é",
        "😀",
        "\uffff",
        "b\x00",
        "x\xa0y",
        "new york",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\r\n", " ;: "]
    boilerplate = "all rights in this made up text are reserved "
    return [
        (
            doc_id,
            boilerplate * (doc_id % 3 == 0)
            + "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(80))
            ),
            rng.choice(["en", "en", "en", "en gb", "", "%2+", "und", None]),
        )
        for doc_id in range(num_docs)
    ]


@pytest.mark.parametrize("settings", [(3, 5, 100), (1, 2, 100), (10, 4, 30)])
def test_matches_reference_implementation(spark, settings):
    rows = make_skewed_corpus(1, 300)
    actual = sorted_rows(
        find_collocations(make_multilingual_df(spark, rows), *settings)
    )
    assert actual == reference_collocations(rows, *settings)
    assert len(actual) > 100


def test_counts_are_correct_across_partition_and_batch_boundaries(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 1)
    configure(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = make_skewed_corpus(2, 120)
    actual = find_collocations(make_multilingual_df(spark, rows).repartition(5), 12)
    assert sorted_rows(actual) == reference_collocations(rows, 12)


@pytest.mark.parametrize(("texts", "words"), [(6000, 1), (300, 20), (1, 6000)])
def test_range_partitions_scale_with_corpus_and_stay_balanced_under_skew(
    spark, monkeypatch, texts, words
):
    rng = random.Random(texts)
    rows = [
        " ".join(f"The {random_text(rng, 2)}" for _ in range(words))
        for _ in range(texts)
    ]
    monkeypatch.setattr(borders, "RANGE_CHARS", sum(map(len, rows)) // 20)
    docs = make_documents_df(spark, enumerate(rows)).withColumn("lang", lit("en"))
    partitions = (
        counting.build_sorted_windows(docs, 5)
        .groupBy(spark_partition_id().alias("range"))
        .agg(
            F.min("window").alias("low"),
            F.max("window").alias("high"),
            F.sum("count").alias("n"),
        )
        .orderBy("range")
        .collect()
    )
    assert len(partitions) >= 20
    assert all(
        previous.high < current.low for previous, current in pairwise(partitions)
    )
    assert max(p.n for p in partitions) < 3 * sum(p.n for p in partitions) / len(
        partitions
    )


def test_handles_edge_case_rows_and_overlapping_ngrams(spark):
    rows = [*edge_case_rows(), (9, "ha " * 50_000, "web")]
    actual = sorted_rows(find_collocations(make_multilingual_df(spark, rows), 2))
    assert actual == reference_collocations(rows, 2)
    assert ("web", "ha ha ha ha ha", 49_996) in [row[:3] for row in actual]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, "..", "en")]]
)
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        top_n_per_language(
            find_collocations(make_multilingual_df(spark, rows), 1)
        ).collect()
        == []
    )


def test_breaks_ties_by_frequency_then_byte_order(spark):
    rows = [
        ("en", "😀", 5, 7),
        ("en", "\uffff", 5, 7),
        ("en", "z", 6, 7),
        ("en", "a", 9, 6),
    ]
    rows.append(("de", "b", 1, 1))
    phrases = make_df(spark, rows, "lang string, phrase string, a long, score long")
    ranked = sorted_rows(top_n_per_language(phrases, 3), "lang", "rank", "phrase")
    assert ranked == [
        ("de", 1, "b"),
        ("en", 1, "z"),
        ("en", 2, "\uffff"),
        ("en", 3, "😀"),
    ]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total = 3 * 10**14
    left = 10**13 + 1
    right = 10**13 - 1
    count = 10**12 - 1
    counts = [
        ("en", [], total),
        ("en", ["x"], left),
        ("en", ["y"], right),
        ("en", ["x", "y"], count),
    ]
    monkeypatch.setattr(
        mining, "phrase_counts", lambda *_: make_df(spark, counts, COUNTS_SCHEMA)
    )
    expected = (
        "en",
        "x y",
        count,
        left,
        right,
        total,
        1000 * count * total // (left * right),
    )
    assert sorted_rows(find_collocations(make_multilingual_df(spark, []))) == [expected]


def test_neighbour_counts_avoid_hash_join_hash_aggregate_and_broadcast(spark):
    counts = materialize(
        make_df(spark, [("en", [], 2), ("en", ["x"], 2)], COUNTS_SCHEMA)
    )
    plan = get_executed_plan(with_neighbour_counts(counts, 5))
    assert (
        "HashJoin" not in plan
        and "HashAggregate" not in plan
        and "Broadcast" not in plan
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "documents", "top_collocations")
    assert expected.num_rows > 10
    assert_tables_equal(top_collocations(spark, sample_dir).toArrow(), expected)
