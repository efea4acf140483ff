"""Exact similarity join of word sets, without an all-pairs comparison."""

import json
import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_get,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize

# Sets of up to this many words are matched by their subsets, a few hundred at most per set.
SHORT_SET_MAX_WORDS = 10


def find_similar_sets(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    max_short_size: int = SHORT_SET_MAX_WORDS,
) -> DataFrame:
    """Return all ``left_words``, ``right_words`` pairs with Jaccard ``overlap`` >= ``threshold``.

    Both inputs must have non-empty, sorted arrays of distinct ``words``. Sets are deduplicated
    and represented by an ID during candidate generation. Two short sets are joined on a whole
    subset of the required intersection size, so common words produce no false positives. Pairs
    with a longer set are joined on one of their rarest words (prefix filtering).
    """
    left = _with_set_ids(left)
    right = _with_set_ids(right)
    candidates = _find_candidates_by_subsets(
        left, right, threshold, max_short_size
    ).unionByName(
        _find_candidates_by_rare_words(left, right, threshold, max_short_size)
    )
    intersection_size = F.size(array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    return (
        candidates.distinct()
        .join(left.toDF("left_words", "left_id"), "left_id")
        .join(right.toDF("right_words", "right_id"), "right_id")
        .where(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "left_words",
            "right_words",
            (intersection_size / union_size).alias("overlap"),
        )
    )


def _with_set_ids(sets: DataFrame) -> DataFrame:
    distinct_sets = sets.select("words").distinct()
    return materialize(distinct_sets.withColumn("id", monotonically_increasing_id()))


def _join_candidates(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    # Spark underestimates exploded row counts. The merge hint prevents a broadcast.
    return (
        left.withColumnRenamed("id", "left_id")
        .join(right.withColumnRenamed("id", "right_id").hint("merge"), on)
        .select("left_id", "right_id")
    )


def _subset_choices(threshold: Fraction, max_short_size: int) -> Column:
    """Build an array, indexed by set size, of feasible partner sizes and shared-word bitmasks."""
    sizes = range(1, max_short_size + 1)
    choices = [
        [
            {"partner_size": partner_size, "mask": sum(1 << index for index in indices)}
            for partner_size in sizes
            if (
                min_shared := math.ceil(
                    threshold / (1 + threshold) * (size + partner_size)
                )
            )
            <= partner_size
            for indices in combinations(range(size), min_shared)
        ]
        for size in sizes
    ]
    choices_json = lit(json.dumps(choices))
    return from_json(choices_json, "array<array<struct<partner_size: int, mask: int>>>")


def _find_candidates_by_subsets(
    left: DataFrame, right: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    size = F.size("words")
    partner_size = col("partner_size")
    choices = try_element_at(_subset_choices(threshold, max_short_size), size)
    subset = F.filter("words", lambda _, index: bit_get("mask", index) == 1)

    def build_signatures(sets: DataFrame, *sizes: Column) -> DataFrame:
        exploded = sets.select("id", "words", inline(choices))
        return exploded.select("id", xxhash64(*sizes, subset).alias("signature"))

    return _join_candidates(
        build_signatures(left, size, partner_size),
        build_signatures(right, partner_size, size),
        ["signature"],
    )


def _find_candidates_by_rare_words(
    left: DataFrame, right: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    size = col("size")
    min_partner_size = math.ceil(threshold * (max_short_size + 1))
    left, right = (
        sets.withColumn("size", F.size("words"))
        .where(size >= min_partner_size)
        .select("id", size, explode("words").alias("word"))
        for sets in (left, right)
    )
    word_counts = left.unionByName(right).groupBy("word").count()
    max_unmatched = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )

    def select_rarest_words(words: DataFrame) -> DataFrame:
        return (
            look_up(words, word_counts, ["word"])
            .groupBy("id", size)
            .agg(sort_array(collect_list(struct("count", "word"))).alias("ranked"))
            .select(
                "id",
                size,
                explode(F.slice("ranked.word", 1, max_unmatched + 1)).alias("word"),
            )
        )

    # The subset join covers pairs of short sets, so short left sets join only to long right sets.
    is_long = size > max_short_size
    allowed_left_flags = array_distinct(array(lit(True), ~is_long))
    return _join_candidates(
        select_rarest_words(left).withColumn("left_is_long", is_long),
        select_rarest_words(right).withColumn(
            "left_is_long", explode(allowed_left_flags)
        ),
        ["word", "left_is_long"],
    )
