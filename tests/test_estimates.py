"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from pricedesk.plans.sales.estimates import (
    QUANTILES,
    approx_rolling_leader_reach,
    approx_unit_price_quantiles,
)
from pricedesk.plans.search.estimates import (
    approx_frequent_terms,
    approx_term_sessions,
    find_frequent_terms,
)
from pricedesk.specs import build_spec_sql
from tests.support.compare import run_sql

LINES_SUBQUERY = f"({build_spec_sql('counted_lines')})"
SEARCHES_SUBQUERY = f"({build_spec_sql('parsed_events')} WHERE event_name = 'search' AND search_term IS NOT NULL)"


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length: int) -> dict[tuple, tuple]:
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def query_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_sessions_per_term(spark, data_dir):
    query = f"""
        SELECT search_term, min(event_date), max(event_date), count(DISTINCT session_id)
        FROM {SEARCHES_SUBQUERY} WHERE session_id IS NOT NULL GROUP BY ALL"""
    expected = {
        row[:3]: (approx_count(row[3]),) for row in query_exact_rows(data_dir, query)
    }
    assert index_by_key(approx_term_sessions(spark, data_dir).collect(), 3) == expected


def test_leader_reach(spark, data_dir):
    query = f"""
        WITH used AS (SELECT sku, date_trunc('week', order_day)::DATE AS week, leader_id
                      FROM {LINES_SUBQUERY} WHERE quantity > 0 AND leader_id IS NOT NULL)
        SELECT sku, week, count(*), count(DISTINCT leader_id),
               (SELECT count(DISTINCT leader_id) FROM used o
                WHERE o.sku = u.sku AND o.week BETWEEN u.week - 21 AND u.week)
        FROM used u GROUP BY sku, week"""
    expected = {
        row[:3]: (approx_count(row[3]), approx_count(row[4]))
        for row in query_exact_rows(data_dir, query)
    }
    assert (
        index_by_key(approx_rolling_leader_reach(spark, data_dir).collect(), 3)
        == expected
    )


def test_unit_price_quantiles(spark, data_dir):
    query = f"""
        SELECT m.category, order_month, count(*),
               list_sort(list(round((net_value / quantity)::DECIMAL(38, 10), 2)))
        FROM {LINES_SUBQUERY} LEFT JOIN product_master m USING (sku)
        WHERE quantity > 0 AND net_value > 0 GROUP BY ALL"""
    prices_by_group = index_by_key(query_exact_rows(data_dir, query), 3)
    estimates = index_by_key(approx_unit_price_quantiles(spark, data_dir).collect(), 3)
    assert estimates.keys() == prices_by_group.keys()
    for key, (prices,) in prices_by_group.items():
        for quantile, estimate in zip(QUANTILES.values(), estimates[key], strict=True):
            assert estimate in prices
            assert bisect_left(prices, estimate) / len(prices) <= quantile + 0.005
            assert bisect_right(prices, estimate) / len(prices) >= quantile - 0.005


def assert_frequent_term_estimates(
    estimates: list, exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {row[0] for row in estimates} >= {
        term for term, n in exact_counts.items() if n >= 0.005 * total
    }
    for term, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[term] >= 0.004 * total
        assert abs(estimate - exact_counts[term]) <= 0.001 * total


def test_frequent_terms(spark, data_dir):
    exact_counts = dict(
        query_exact_rows(
            data_dir,
            f"SELECT search_term, count(*) FROM {SEARCHES_SUBQUERY} GROUP BY ALL",
        )
    )
    assert_frequent_term_estimates(
        approx_frequent_terms(spark, data_dir).collect(), exact_counts
    )


def test_frequent_terms_with_long_tail_exceeding_sketch_size(spark):
    row_id = col("id")
    term = when(row_id % 2 == 0, row_id).otherwise(-floor(sqrt(row_id % 22_500)))
    searches_df = spark.range(0, 400_000, 1, 5).select(
        term.cast("string").alias("search_term")
    )
    exact_counts = dict(
        searches_df.groupBy("search_term").count().toPandas().to_numpy()
    )
    estimates = find_frequent_terms(searches_df).collect()
    assert len(estimates) > 30
    assert_frequent_term_estimates(estimates, exact_counts)
