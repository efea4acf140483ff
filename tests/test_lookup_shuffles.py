"""Tests for shuffle volume when lookup tables are too large to broadcast."""

from datetime import date, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pricedesk import Settings, Sources
from pricedesk.catalog import JOBS
from pricedesk.operators.partitions import repartition_unless_skewed
from pricedesk.plans.competitors.matrix import build_merged_matrix
from pricedesk.plans.report.build import build_full_report
from tests.support.compare import sorted_rows
from tests.support.effort import plans_written, count_shuffled_rows
from tests.support.tables import (
    make_pack_component,
    make_cost_change,
    make_curated_link,
    make_order_line,
    make_promotion,
    make_scrape,
)

DAYS = [date(2022, 1, 1) + timedelta(n) for n in range(100)]
SKUS = [f"s{n}" for n in range(10)]
ROW_COUNT = len(DAYS) * len(SKUS)


@pytest.fixture(autouse=True)
def nothing_looks_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def make_stock_row(sku: str | None, day: date | None, **columns) -> dict:
    return {"sku": sku, "calendar_date": day, "facility": "LIMA", **columns}


def shuffle_schemas_with_column(df: DataFrame, column: str) -> list[str]:
    """Return the schemas of the shuffle exchanges that include ``column``."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    schemas = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            schemas.append(node.schema().catalogString())
    return schemas


def test_report_shuffles_scrapes_once(spark, folder_with):
    data_dir = folder_with(
        order_lines=[make_order_line("a", DAYS[-1], 1, 5)],
        curated_links=[make_curated_link("a", "page0")],
        competitor_scrapes=[
            make_scrape(f"page{n}", DAYS[-1], 6) for n in range(ROW_COUNT)
        ],
    )
    report_df = build_full_report(Sources.from_folder(spark, data_dir), Settings())
    assert count_shuffled_rows(report_df) < 1.1 * ROW_COUNT
    assert [row.a_current_price for row in report_df.collect()] == [6]


@pytest.mark.parametrize("by_page", [False, True])
def test_links_differing_by_trailing_slashes_are_distinct_join_keys(
    spark, folder_with, by_page
):
    links = ["piña", "piña/", "piña//", "/", "", None]
    data_dir = folder_with(
        curated_links=[
            make_curated_link(f"s{n}", link) for n, link in enumerate(links)
        ],
        competitor_scrapes=[
            make_scrape(link, DAYS[0], n) for n, link in enumerate(links)
        ]
        * 2,
    )
    matrix_df = build_merged_matrix(
        Sources.from_folder(spark, data_dir), Settings(), by_page
    )
    expected = [*((f"s{n}", n) for n in range(5)), ("s5", None)]
    assert sorted_rows(matrix_df, "sku", "a_current_price") == expected


def test_hot_key_is_not_shuffled_to_single_partition(spark):
    def get_max_partition_size(df: DataFrame) -> int:
        sizes_df = (
            repartition_unless_skewed(df, "key", 20)
            .groupBy(spark_partition_id())
            .count()
        )
        return max(row["count"] for row in sizes_df.collect())

    with mock.patch("pricedesk.operators.partitions.ROWS_PER_TASK", 50):
        assert (
            get_max_partition_size(spark.range(ROW_COUNT, numPartitions=1).toDF("key"))
            <= 100
        )
        assert (
            get_max_partition_size(
                spark.range(ROW_COUNT, numPartitions=10).selectExpr("id % 2 key")
            )
            <= 100
        )


def test_promotions_are_shuffled_once_even_for_pack_component_lines(spark, folder_with):
    component_lines = [
        make_order_line(sku, DAYS[-1], 1, 5, item_pack_sku="box") for sku in SKUS
    ]
    promotions = [make_promotion(sku, day, 6) for sku in SKUS for day in DAYS]
    data_dir = folder_with(
        order_lines=[*component_lines, make_order_line("s0", DAYS[-1], 1, 5)],
        promo_calendar=[
            *promotions,
            make_promotion("box", DAYS[-1], 60, campaign="Boxes"),
        ],
    )
    campaigns_df = JOBS["campaign_performance"](spark, data_dir)
    assert count_shuffled_rows(campaigns_df) < 1.2 * ROW_COUNT
    sku_counts = {row.campaign: row.sku_count for row in campaigns_df.collect()}
    assert sku_counts == {"Boxes": len(SKUS), "Sale": 1}


def test_sums_are_shuffled_by_sku_as_narrow_decimals_without_precision_loss(
    spark, folder_with
):
    max_amount = Decimal("9" * 16 + ".99")
    lines = [make_order_line("a", DAYS[0], 1000, max_amount) for _ in range(2)] + [
        make_order_line("b", DAYS[0], 1, 5)
    ]
    sales_df = JOBS["daily_sku_sales"](spark, folder_with(order_lines=lines))
    (schema,) = shuffle_schemas_with_column(sales_df, "_single")
    assert "decimal(28" not in schema and "order_month" not in schema
    assert {row.sku: row.revenue for row in sales_df.collect()} == {
        "a": 2 * max_amount,
        "b": 5,
    }


def test_cost_changes_are_shuffled_once(spark, folder_with):
    data_dir = folder_with(
        order_lines=[make_order_line("s0", DAYS[n], 1, 500) for n in (90, 97)],
        cost_changes=[
            make_cost_change(sku, day, n) for sku in SKUS for n, day in enumerate(DAYS)
        ],
    )
    inflation_df = JOBS["weekly_price_cost_inflation"](spark, data_dir)
    assert count_shuffled_rows(inflation_df) < 1.1 * ROW_COUNT
    assert {row.metric: row.effect for row in inflation_df.collect()} == {
        "cost": 7,
        "price": 0,
    }


def test_pack_allocation_uses_narrow_decimals_in_both_shuffles(spark, folder_with):
    prices = {"a": 3, "b": 9, "duo": 8}
    data_dir = folder_with(
        order_lines=[
            make_order_line(sku, day, 1, price)
            for sku, price in prices.items()
            for day in DAYS[:2]
        ],
        pack_components=[
            make_pack_component("duo", "a"),
            make_pack_component("duo", "b"),
        ],
    )
    allocated_df = JOBS["pack_revenue_allocation"](spark, data_dir)
    first_schema, second_schema = shuffle_schemas_with_column(
        allocated_df, "month_avg_price"
    )
    assert "decimal(28" not in first_schema + second_schema
    allocations = sorted(
        (row.sku, row.allocated_revenue)
        for row in allocated_df.collect()
        if row.is_pack
    )
    assert allocations == [("a", 2), ("a", 2), ("b", 6), ("b", 6)]


@pytest.mark.parametrize("job", ["allocation_reconciliation"])
def test_only_required_measures_are_aggregated_and_materialized(
    spark, folder_with, job
):
    with plans_written() as plans:
        JOBS[job](spark, folder_with(order_lines=[make_order_line("a", DAYS[0], 1, 5)]))
    (plan,) = [plan for plan in plans if "partial_sum(quantity" in plan]
    assert plan.count("partial_sum(") == 2
