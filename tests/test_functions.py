import math
import random
import re
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, desc

from pricedesk.functions.dates import seconds_between, time_bucket
from pricedesk.functions.money import (
    divide_and_round,
    divide_to_cents,
    multiply_to_cents,
)
from pricedesk.functions.sketches import distinct_estimate, distinct_sketch
from pricedesk.functions.text import normalize_url, clean_text, word_set


def evaluate(spark, expression, schema, rows) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def round_exactly(value: Fraction, places: int) -> Fraction:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value >= 0 else -magnitude, 10**places)


@pytest.mark.parametrize("places", [2, 4])
def test_divide_and_round_matches_exact_rounding_at_and_near_ties(spark, places):
    rng, rows = random.Random(0), []
    for _ in range(1000):
        divisor = Decimal(rng.randrange(1, 10**9) * rng.choice([1, -1])).scaleb(-6)
        tie = Decimal(10 * rng.randrange(-(10**6), 10**6) + 5).scaleb(-places - 1)
        rows += [
            (tie * divisor + Decimal(offset).scaleb(-12), divisor)
            for offset in (-1, 0, 1)
        ]
    quotient = divide_and_round(col("n"), col("d"), places)
    results = evaluate(spark, quotient, "n decimal(38,12), d decimal(28,6)", rows)
    assert results == [
        round_exactly(Fraction(n) / Fraction(d), places) for n, d in rows
    ]


def test_division_by_zero_or_null_returns_null(spark):
    quotient = divide_to_cents(col("n"), col("d"))
    rows = [(1, 0), (1, None), (None, 1)]
    assert evaluate(spark, quotient, "n int, d int", rows) == [None, None, None]


def test_multiply_to_cents_rounds_down_just_below_half_cent(spark):
    rows = [(Decimal("0.01"), Decimal(units)) for units in ("0.499999", "0.5", "-0.5")]
    amount = multiply_to_cents(col("price"), col("units"))
    results = evaluate(spark, amount, "price decimal(28,2), units decimal(28,6)", rows)
    assert results == [0, Decimal("0.01"), Decimal("-0.01")]


def test_clean_text_normalizes_case_accents_and_punctuation(spark):
    cases = {
        " Piña 1.5l!": "PINA 15L",
        '  Plátano-ñ "x"! ': 'PLATANON "X"',
        "piña": "PINA",
        "! leche !": " LECHE ",
        "\tstraße🍌": "STRAE",
        "": "",
        None: None,
    }
    cleaned = evaluate(
        spark, clean_text("text"), "text string", [(text,) for text in cases]
    )
    assert cleaned == list(cases.values())


def test_clean_text_matches_nfd_normalization_for_all_characters(spark):
    characters = [chr(code_point) for code_point in range(33, sys.maxunicode + 1)]
    text = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    )
    expected = re.sub('[^A-Za-z0-9 "]', "", unicodedata.normalize("NFD", text)).upper()
    assert evaluate(spark, clean_text("text"), "text string", [(text,)]) == [expected]


def test_word_set_ignores_order_case_and_duplicates(spark):
    rows = [("pan  LECHE Pán",), ("!",)]
    assert evaluate(spark, word_set("text"), "text string", rows) == [
        ["LECHE", "PAN"],
        [],
    ]


def test_normalize_url_trims_spaces_before_stripping_trailing_slashes(spark):
    rows = [(" /a/b// ",), ("a /",)]
    assert evaluate(spark, normalize_url("link"), "link string", rows) == ["/a/b", "a "]


def test_timestamp_ntz_arithmetic_ignores_dst_transitions(spark):
    rows = [(datetime(2022, 4, 3, 1, 59), datetime(2022, 4, 3, 2, 30, 0, 999999))]
    start, end = col("a"), col("b")
    deltas = array(
        seconds_between(start, end), time_bucket(end, 30) - time_bucket(start, 30)
    )
    assert evaluate(spark, deltas, "a timestamp_ntz, b timestamp_ntz", rows) == [
        [31 * 60, 2]
    ]


def test_high_cardinality_distinct_estimate_ignores_order_duplicates_and_partitioning(
    spark,
):
    ids_df = spark.range(0, 100_000, numPartitions=1)
    input_dfs = [
        ids_df,
        ids_df.orderBy(desc("id")),
        ids_df.union(ids_df).repartition(7),
    ]
    estimate_expr = distinct_estimate(distinct_sketch("id"))
    estimates = {df.agg(estimate_expr).first()[0] for df in input_dfs}
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(100_000, rel=0.03)
