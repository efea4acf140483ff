"""Tests for sales shuffle sizes when lookup tables exceed the auto-broadcast threshold."""

import re
from datetime import date, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, crc32, when

from pricedesk import Settings, Sources
from pricedesk.catalog import JOBS
from pricedesk.operators.partitions import sort_in_ranges
from pricedesk.plans.sales.daily import build_daily_sales
from tests.support.compare import assert_tables_equal, sorted_rows
from tests.support.effort import get_executed_plan, plans_written, count_shuffled_rows
from tests.support.tables import (
    make_pack_component,
    make_df,
    make_order_line,
    make_promotion,
    write_sources,
)

DAY = date(2022, 1, 1)
LINE_COUNT = 1000


@pytest.fixture(autouse=True)
def nothing_looks_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def make_product(
    sku: str, category: str | None = "Dairy", description: str | None = "Milk"
) -> dict:
    return {"sku": sku, "category": category, "description": description}


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory) -> str:
    """Write sales of one master SKU to many leaders, each with a distinct synthetic description."""
    lines = [
        make_order_line("a", DAY, 1, 5, leader_id=n, description=f"milk {n}")
        for n in range(LINE_COUNT)
    ]
    return write_sources(
        tmp_path_factory.mktemp("busy_day"),
        order_lines=lines,
        product_master=[make_product("a")],
        pack_components=[make_pack_component("six", "a")],
        leader_tiers=[{"leader_id": 1, "calendar_month": DAY, "tier": "mayorista"}],
    )


@pytest.mark.parametrize(
    "job",
    [
        "report_publish_gate",
        "price_comparison_report",
        "cart_price_quotes",
        "report_sku_lookup",
        "campaign_performance",
        "daily_sku_sales",
        "weekly_price_cost_inflation",
        "pack_revenue_allocation",
        "allocation_reconciliation",
        "market_price_position",
    ],
)
def test_order_lines_are_aggregated_before_first_shuffle(spark, busy_day, job):
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        if any("order_lines.parquet" in file for file in writer._df.inputFiles()):
            shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    with (
        mock.patch.object(DataFrameWriter, "parquet", measure_and_write),
        mock.patch(
            "pricedesk.plans.report.publish.run_id", return_value=f"busy_day_{job}"
        ),
    ):
        JOBS[job](spark, busy_day)
    assert 0 < sum(shuffled_row_counts) < LINE_COUNT / 20


def test_missing_master_attributes_fall_back_to_order_line_values(spark, folder_with):
    sold_skus = ("whole", "half", "unknown", "full pack", "mixed pack")
    data_dir = folder_with(
        order_lines=[
            make_order_line(sku, DAY, 1, 5, category="Shop", description=sku)
            for sku in sold_skus
        ],
        product_master=[
            make_product("whole"),
            make_product("half", None),
            make_product("mixed pack"),
        ],
        pack_components=[
            make_pack_component("full pack", "whole"),
            make_pack_component("mixed pack", "whole"),
            make_pack_component("mixed pack", "unknown"),
        ],
    )
    sales = JOBS["daily_sku_sales"](spark, data_dir)
    assert sorted_rows(sales, "sold_sku", "sku", "category", "description") == [
        ("full pack", "whole", "Dairy", "Milk"),
        ("half", "half", "Shop", "Milk"),
        ("mixed pack", "unknown", "Shop", "mixed pack"),
        ("mixed pack", "whole", "Dairy", "Milk"),
        ("unknown", "unknown", "Shop", "unknown"),
        ("whole", "whole", "Dairy", "Milk"),
    ]


def test_shuffle_and_broadcast_joins_return_same_sales_with_duplicate_keys(
    spark, messy_dir
):
    sources = Sources.from_folder(spark, messy_dir)
    master = sources.product_master
    tiers = sources.leader_tiers
    master_with_nulls = master.withColumn(
        "category", when(crc32("sku") % 2 == 0, col("category"))
    )
    sources = sources.replace(
        product_master=master.union(master_with_nulls), leader_tiers=tiers.union(tiers)
    )
    with mock.patch(
        "pricedesk.operators.joins.MOST_BROADCAST_ROWS", 0
    ), plans_written() as plans:
        shuffle_join_df = build_daily_sales(sources, Settings()).rows
    assert "Broadcast" not in "".join([*plans, get_executed_plan(shuffle_join_df)])
    assert_tables_equal(
        build_daily_sales(sources, Settings()).rows.toArrow(), shuffle_join_df.toArrow()
    )


def test_pack_lookup_shuffles_only_pack_promotions(spark, folder_with):
    promotions = [
        make_promotion(f"s{n % 20}", DAY + timedelta(n // 20), 6)
        for n in range(LINE_COUNT)
    ]
    data_dir = folder_with(
        order_lines=[
            make_order_line("s0", DAY, 1, 5),
            make_order_line("six", DAY, 1, 25),
        ],
        pack_components=[make_pack_component("six", "s0", 6)],
        promo_calendar=[*promotions, make_promotion("six", DAY, 30)],
    )
    sales = JOBS["daily_sku_sales"](spark, data_dir)
    assert count_shuffled_rows(sales) < 2.1 * LINE_COUNT
    assert sorted_rows(sales, "sold_sku", "regular_price") == [("s0", 6), ("six", 30)]


def test_report_is_not_built_when_source_validation_fails(spark, folder_with, tmp_path):
    data_dir = folder_with(
        order_lines=[make_order_line("a", DAY, 1, 5)],
        product_master=[make_product("a")] * 2,
    )
    with plans_written() as plans:
        violations = JOBS["report_publish_gate"](
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert sorted_rows(violations, "source_table", "key_1", "copies") == [
        ("product_master", "a", 2)
    ]
    assert len(plans) == 1


def test_range_sort_shuffles_narrow_decimals_without_precision_loss(spark):
    amounts = [
        None,
        "0.00",
        "-1.25",
        "9" * 16 + ".99",
        "1" + "0" * 16,
        "-" + "9" * 26 + ".99",
    ]
    expected = [(n, amount and Decimal(amount)) for n, amount in enumerate(amounts)]
    df = make_df(spark, expected[::-1], "n int, amount decimal(28,2)")
    sorted_df = sort_in_ranges(df, ["n"])
    assert sorted_df.schema == df.schema
    assert list(map(tuple, sorted_df.collect())) == expected
    plan_node = sorted_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert "decimal(28" not in plan_node.schema().catalogString()


def test_competitor_price_grouping_and_ranking_share_one_shuffle(spark, busy_day):
    plan = get_executed_plan(JOBS["market_price_position"](spark, busy_day))
    assert len(re.findall(r"hashpartitioning\(sku#\d+, order_day", plan)) == 2
