"""Test generic operators against brute force, with thresholds low enough to cover every code path."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, desc, floor, greatest, lit

from pricedesk.operators.baskets import find_frequent_pairs
from pricedesk.operators.components import connected_components
from pricedesk.operators.containment import join_containing
from pricedesk.operators.hierarchy import flatten
from pricedesk.operators.joins import join_date_ranges
from pricedesk.operators.matching import greedy_matching
from pricedesk.operators.neighbours import with_nearest_values
from pricedesk.operators.similarity import find_similar_sets
from pricedesk.operators.totals import (
    BLOCK_COLUMN,
    compute_exact_medians,
    split_into_ordered_blocks,
    with_group_sums,
    with_running_sums,
)
from tests.support.compare import sorted_rows
from tests.support.effort import plans_written
from tests.support.tables import make_df


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("split", [False, True])
def test_group_sums_treat_null_as_a_key(spark, split):
    df = make_df(
        spark, [(None, 1), (None, 2), ("a", None), ("b", 5)], "key string, value int"
    )
    result_df = with_group_sums(df, ["key"], {"total": "value"}, split)
    assert sorted_rows(result_df) == [
        (None, 1, 3),
        (None, 2, 3),
        ("a", None, None),
        ("b", 5, 5),
    ]


def test_running_sums_carry_over_when_ties_span_block_boundaries(spark, configure, rng):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (rng.choice("ab"), rng.choice([1, 1, 1, -2, 7]), row_id)
        for row_id in range(400)
    ]
    order_by = [desc("value"), "id"]
    blocks_df = split_into_ordered_blocks(
        make_df(spark, rows, "key string, value int, id int"), ["key"], order_by
    )
    assert blocks_df.select(BLOCK_COLUMN).distinct().count() == 8
    expected = []
    for key in "ab":
        ranked = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        sums = list(accumulate(row[1] for row in ranked))
        expected += [
            (row[2], running_sum, sums[-1])
            for row, running_sum in zip(ranked, sums, strict=True)
        ]
    result_df = with_running_sums(blocks_df, ["key"], order_by, {"sum": "value"})
    assert sorted_rows(result_df, "id", "sum", "sum_total") == sorted(expected)


def test_medians_of_odd_and_even_counts(spark, rng):
    groups = {
        key: rng.choices([0.5, 1.0, 1.001, 3.0, 900.0], k=key % 9 + 1)
        for key in range(90)
    }
    rows = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram_df = make_df(spark, rows, "key int, value double, n long")
    medians_df = compute_exact_medians(histogram_df, ["key"], "value", "n")
    assert sorted_rows(medians_df) == [
        (key, statistics.median(v), len(v)) for key, v in groups.items()
    ]


@pytest.mark.parametrize("split_by", [None, "block"])
def test_nearest_values_skip_nulls_and_all_null_blocks(spark, rng, split_by):
    values = [n if rng.random() < 0.15 else None for n in range(120)]
    rows = [
        ("k", position // 4, position, value) for position, value in enumerate(values)
    ]
    df = make_df(spark, rows, "key string, block int, position int, value int")
    result_df = with_nearest_values(df, ["key"], ["position"], "value", split_by)

    def get_first_non_null(candidates):
        return next((value for value in candidates if value is not None), None)

    expected = [
        (
            n,
            get_first_non_null(reversed(values[:n])),
            get_first_non_null(values[n + 1 :]),
        )
        for n in range(120)
    ]
    assert (
        sorted_rows(result_df, "position", "previous_value", "next_value") == expected
    )


def test_date_range_join_matches_each_day_in_range_once(spark, rng):
    days = [date(1969, 11, 1) + timedelta(offset) for offset in range(150)]
    ranges = [("k", rng.choice(days), rng.choice(days)) for _ in range(30)]
    joined_df = join_date_ranges(
        make_df(
            spark,
            [(key, day) for key in ("k", None) for day in days],
            "key string, day date",
        ),
        make_df(spark, ranges, "key string, first date, last date"),
        ["key"],
        "day",
        ("first", "last"),
    )
    expected = [
        ("k", day, start, end)
        for day in days
        for _, start, end in ranges
        if start <= day <= end
    ]
    assert sorted_rows(joined_df) == sorted(expected)


@pytest.mark.parametrize("direct_limit", [0, 20, 1000])
def test_substring_join_matches_brute_force_on_both_code_paths(
    spark, rng, direct_limit
):
    def make_random_string(max_length: int) -> str:
        return "".join(rng.choices("AB Ñ", k=rng.randint(1, max_length)))

    def make_skewed_key() -> int:
        return rng.choice([0, 0, rng.randrange(1, 10)])

    terms = [(make_skewed_key(), make_random_string(6)) for _ in range(120)] + [
        (0, "A" * 1100 + "END")
    ]
    texts = [(make_skewed_key(), make_random_string(25)) for _ in range(60)] + [
        (0, ""),
        (0, None),
        (0, "A" * 1200 + "END"),
    ]
    texts.append((0, "xyz" * 100_000 + "B ÑAB"))
    joined_df = join_containing(
        make_df(spark, terms, "key int, term string"),
        make_df(spark, texts, "key int, text string"),
        ["key"],
        "term",
        "text",
        direct_limit,
    )
    expected = [
        (term_key, term, text)
        for term_key, term in terms
        for text_key, text in texts
        if text_key == term_key and term in (text or "")
    ]
    assert sorted_rows(joined_df, "key", "term", "text") == sorted(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark, rng):
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1100, leaf) for leaf in range(1000, 1100)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components_df = connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    non_root_nodes = [*range(1, 200), *range(1001, 1101), 2001, 2002]
    assert sorted_rows(components_df) == [
        (node, node // 1000 * 1000) for node in non_root_nodes
    ]


@pytest.mark.parametrize(("chain_length", "walk_length"), [(150, 1000), (150, 100)])
def test_greedy_matching_resolves_chain_of_conflicting_candidates(
    spark, rng, chain_length, walk_length
):
    pairs = [(f"s{rng.randrange(6)}", f"p{rng.randrange(6)}") for _ in range(9)]
    chain = [
        (f"c{n:03d}", f"c{n + offset:03d}")
        for n in range(chain_length)
        for offset in (0, 1)
    ]
    scores = {pair: rng.choice([0.5, 0.9]) for pair in pairs} | dict.fromkeys(
        chain, 0.7
    )
    candidates = [(*pair, score) for pair, score in scores.items()]
    expected = []
    for left, right, score in sorted(candidates, key=lambda pair: (-pair[2], pair)):
        if all(left != matched[0] and right != matched[1] for matched in expected):
            expected.append((left, right, score))
    candidates_df = make_df(
        spark, candidates, "left string, right string, score double"
    )
    with plans_written() as plans:
        matches_df = greedy_matching(candidates_df, walk_length)
    assert sum("MapInArrow" in plan for plan in plans) == math.ceil(
        len(chain) / walk_length
    )
    assert sorted_rows(matches_df, "left", "right", "score") == sorted(expected)


def test_flatten_handles_deep_wide_and_cyclic_hierarchies(spark):
    edges = [(f"deep{level}", f"deep{level + 1}", 1.0) for level in range(100)]
    edges += [("top", "wide", 0.5), ("top", "leaf", 1.0)]
    edges += [
        edge
        for n in range(20)
        for edge in (("wide", f"w{n}", 2.0), (f"w{n}", "leaf", 3.0))
    ]
    edges += [
        (f"ring{a}", f"ring{b}", 9.0) for a in range(3) for b in range(3) if a != b
    ]
    edges += [("outer", "ring0", 1.0), ("outer", "leaf", 1.0), ("self", "self", 1.0)]
    leaves_df, unresolved_df = flatten(
        make_df(spark, edges, "parent string, child string, units double")
    )
    assert [row[0] for row in sorted_rows(unresolved_df)] == [
        "outer",
        "ring0",
        "ring1",
        "ring2",
        "self",
    ]
    resolved = {row[0]: row[1:] for row in sorted_rows(leaves_df)}
    assert len(resolved) == 122
    assert resolved["deep0"] == ("deep100", 1.0, 1, 100)
    assert resolved["top"] == ("leaf", 61.0, 21, 3)


@pytest.mark.parametrize(
    ("threshold", "short_limit"),
    [(Fraction(7, 10), 10), (Fraction(7, 10), 4), (Fraction(1, 2), 6)],
)
def test_similar_sets_are_exactly_those_meeting_jaccard_threshold(
    spark, rng, threshold, short_limit
):
    left, right = (
        [
            sorted(rng.sample("ABCDEFGHIJKLMNO"[: size + 2], size))
            for size in [*range(1, 14)] * 5
        ]
        for _ in range(2)
    )
    input_dfs = (
        make_df(spark, list(zip(sets)), "words array<string>") for sets in (left, right)
    )
    expected = {
        (tuple(a), tuple(b), float(jaccard))
        for a in left
        for b in right
        if (jaccard := Fraction(len({*a} & {*b}), len({*a, *b}))) >= threshold
    }
    actual = sorted_rows(find_similar_sets(*input_dfs, threshold, short_limit))
    assert [(tuple(a), tuple(b), jaccard) for a, b, jaccard in actual] == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "large", "sliced"), [(1, 3, 500), (5, 2, 4), (5, 9, 7)]
)
def test_frequent_pair_counts_are_exact_for_large_baskets(
    spark, rng, min_baskets, large, sliced
):
    baskets = [rng.sample(range(15), rng.randint(1, 9)) for _ in range(40)]
    baskets += [rng.sample(range(60), 50) for _ in range(6)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    df = make_df(spark, basket_items, "basket long, item int")
    pairs_df = find_frequent_pairs(df, min_baskets, large, sliced)
    assert sorted_rows(
        pairs_df, "item_a", "item_b", "pair_baskets", "a_baskets", "b_baskets"
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_frequent_pairs_avoid_pair_explosion_on_many_large_baskets(spark):
    """Enumerating all item pairs in 200 baskets of 10,000 items would produce ten billion pairs."""
    item_id = floor(col("id") / 4)
    replica_id = col("id") % 4
    large_baskets_df = spark.range(2_000_000).select(
        floor(item_id / 10_000) * 4 + replica_id, item_id
    )
    small_baskets_df = spark.range(500_000).select(1000 + greatest("id", lit(1)), "id")
    pairs_df = find_frequent_pairs(
        large_baskets_df.union(small_baskets_df).toDF("basket", "item"), 5
    )
    assert sorted_rows(pairs_df, "item_a", "item_b", "pair_baskets") == [(0, 1, 5)]
