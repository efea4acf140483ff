import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, when

from pricedesk.llm.mixing import mix_sources, plan_mix, prose_quality, source_mix
from pricedesk.llm.tables import tokenize_words
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    split,
)


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of all words by weight, capping each source at 2x and redistributing the excess."""
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split(text))) for doc_id, text, _ in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        sampled_words = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_words - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_sources_meet_targets_with_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Zebra", "apple", "émile", "", "😀", "￮", None]
    rows = [
        (n, random_text(rng, rng.randint(1, 400)), rng.choice(sources))
        for n in range(100, 700)
    ]
    rows += [
        *edge_case_rows(),
        (900, " ", "silent"),
        *[(901, "same old row", "echo")] * 200,
    ]
    assert_meets_targets(plan_mix(make_documents_df(spark, rows)).collect(), rows)


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.copies * row.size for row in plan)
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_sample_rows(sample_dir)
    ]
    assert_meets_targets(plan, rows)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, [*edge_case_rows(), *[(9, "one row many times", "echo")] * 9]
    )
    options = {"weights": {"books": 50.0, "echo": 0.09, None: 1.0}, "budget": 1.0}
    planned = Counter()
    for row in plan_mix(docs.repartition(5), **options).collect():
        planned[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs, **options)
    assert mixed_df.columns == docs.columns
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == +planned
    assert 9 < planned[9, "echo"] < 18 and planned[7, "web"] == 0


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = make_documents_df(spark, [(n, "word", "only") for n in range(20_000)])
    quality = when(col("doc_id") % 2 == 0, 0.9).otherwise(0.3)
    sampled = plan_mix(docs, budget=0.05, quality=quality).where("copies = 1").collect()
    assert len(sampled) == 1000
    assert sum(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(745, abs=45)


def test_prose_scores_higher_than_repetitive_or_symbol_heavy_text(spark):
    text = random_text(random.Random(2), 80)
    docs = make_documents_df(
        spark, enumerate([text, "buy " * 80, text.replace(" ", " | ")])
    )
    scores_df = docs.select(prose_quality(col("text"), tokenize_words("text")))
    prose_score, repetitive_score, symbol_score = (
        row[0] for row in scores_df.collect()
    )
    assert prose_score > 0.9 and repetitive_score < 0.1 and symbol_score < 0.2


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents_df(spark, []), weights=[1, -1])


def test_selection_matches_sequential_scan_by_sampling_key(spark):
    rng = random.Random(6)
    rows = [
        (n, random_text(rng, rng.randint(1, 50)), rng.choice("aabcd"))
        for n in range(400)
    ]
    plan = plan_mix(
        make_documents_df(spark, rows), quality=(col("doc_id") % 5 + 1) / 5, seed=3
    ).collect()

    def sampling_key(row) -> float:
        state = 42
        for fmt, value in zip(("<q", "<q", "<i"), (*row.row_key, 3), strict=True):
            state = xxhash.xxh64_intdigest(struct.pack(fmt, value), state)
        return -math.log(((state >> 12) + 0.5) / 2**52) / ((row.doc_id % 5 + 1) / 5)

    cumulative_size = Counter()
    for row in sorted(plan, key=sampling_key):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_size[row.source] + row.size / 2 <= remainder
        )
        cumulative_size[row.source] += row.size
