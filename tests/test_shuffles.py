"""Tests for shuffle counts and shuffle file cleanup with auto-broadcast joins disabled."""

import re
import time
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from pricedesk import Settings, Sources
from pricedesk.catalog import JOBS
from pricedesk.loads.order_lines import classify_lines
from pricedesk.operators.partitions import (
    ROWS_PER_TASK,
    sort_in_ranges,
    choose_num_partitions,
)
from pricedesk.plans.sales.allocation import allocate_pack_amounts
from pricedesk.plans.sales.daily import build_daily_sales
from pricedesk.specs import build_spec_sql
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.effort import get_executed_plan, plans_written, count_shuffled_rows
from tests.support.tables import (
    make_pack_component,
    make_cost_change,
    make_order_line,
    make_promotion,
    write_sources,
)

DAYS = [date(2022, 1, 1) + timedelta(n) for n in range(50)]
SKUS = [f"s{n}" for n in range(20)]
LINE_COUNT = len(DAYS) * len(SKUS)


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "2",
        }
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    """Write sources with one order line per SKU per day, plus a single pack sale."""
    lines = [make_order_line(sku, day, 1, 5) for sku in SKUS for day in DAYS]
    sale_defaults = {"store_id": 1, "quantity": 1}
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        order_lines=[*lines, make_order_line("duo", DAYS[0], 1, 9)],
        pack_components=[
            make_pack_component("duo", "s0"),
            make_pack_component("duo", "s1"),
        ],
        promo_calendar=[make_promotion("s0", DAYS[30], 6)],
        cost_changes=[make_cost_change("s0", DAYS[0], 3)],
        store_sales=[
            {**sale_defaults, "sku": "s0", "sale_day": day} for day in DAYS[28:31]
        ],
    )


@pytest.mark.parametrize(
    ("job", "times"),
    [
        ("daily_sku_sales", 1),
        ("pack_revenue_allocation", 1),
        ("enriched_order_lines", 2),
        ("campaign_performance", 1),
        ("weekly_price_cost_inflation", 1),
        ("competitor_comparison", 1),
        ("implausible_competitor_prices", 1),
        ("allocation_reconciliation", 3),
        ("market_price_position", 2),
    ],
)
def test_lookup_joins_and_windows_share_sales_shuffle(spark, shop_dir, job, times):
    assert count_shuffled_rows(JOBS[job](spark, shop_dir)) < (times + 0.2) * LINE_COUNT


@pytest.mark.parametrize(
    "job",
    [
        "price_comparison_report",
        "price_comparison_report_legacy",
        "report_publish_gate",
        "cart_price_quotes",
        "report_sku_lookup",
        "price_comparison_report_basic",
    ],
)
def test_report_is_written_without_extra_shuffle(spark, shop_dir, tmp_path, job):
    with plans_written() as plans:
        JOBS[job](spark, shop_dir, output_dir=str(tmp_path))
    (plan,) = [plan for plan in plans if "plain_price" in plan]
    post_window_plan = plan[: plan.index("Window")]
    assert "Exchange" not in post_window_plan
    assert not re.search(r"hashpartitioning\(sku#\d+, (customer_cluster|order_)", plan)


def test_lookups_by_product_and_by_day_match_with_duplicate_keys(spark, messy_dir):
    sources = Sources.from_folder(spark, messy_dir)
    source_names = ("product_master", "pack_components", "supply_stock")
    duplicated = {
        name: getattr(sources, name).union(getattr(sources, name))
        for name in source_names
    }
    by_product, by_day = (
        build_daily_sales(sources.replace(**duplicated), Settings(), by_day=by_day)
        for by_day in (False, True)
    )
    assert by_product.by_product and not by_day.by_product
    assert_tables_equal(
        allocate_pack_amounts(by_product).toArrow(),
        allocate_pack_amounts(by_day).toArrow(),
    )


def test_partition_count_scales_with_row_count_and_output_stays_sorted(spark):
    assert [
        choose_num_partitions(spark, row_count)
        for row_count in (0, 1000 * ROWS_PER_TASK)
    ] == [2, 1000]
    with mock.patch("pricedesk.operators.partitions.ROWS_PER_TASK", 10):
        sorted_df = sort_in_ranges(
            spark.range(100).select((-col("id")).alias("n")), ["n"]
        )
    assert sorted_df.rdd.getNumPartitions() == 10
    assert [row.n for row in sorted_df.collect()] == list(range(-99, 1))


def test_step_tracing_cleans_up_shuffle_files(spark, shop_dir, configure):
    configure({"spark.sql.adaptive.enabled": "true"})
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    JOBS["report_steps_in_sql"](spark, shop_dir, statement="SELECT 1")
    initial_files = list_shuffle_files()
    with mock.patch("pricedesk.plans.report.steps.register_steps"):
        JOBS["report_steps_in_sql"](spark, shop_dir)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(list_shuffle_files() - initial_files) == 0


def test_enrichment_of_skewed_skus_matches_sql_spec(spark, messy_dir):
    with mock.patch("pricedesk.plans.sales.enrichment.ROWS_PER_TASK", 20):
        lines = JOBS["enriched_order_lines"](spark, messy_dir)
    assert_tables_equal(
        lines.toArrow(), run_sql(messy_dir, build_spec_sql("enriched_order_lines"))
    )


def test_promo_spells_are_exploded_into_days_after_spell_level_joins(spark, shop_dir):
    plan = get_executed_plan(JOBS["store_campaign_net_uplift"](spark, shop_dir))
    assert plan[: plan.index("Generate explode(sequence")].count("Exchange") <= 5


def test_full_rows_are_shuffled_only_for_duplicate_line_ids(
    spark, folder_with, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    lines = [make_order_line("a", DAYS[0], 1, 5) for _ in range(LINE_COUNT)]
    null_id_line = {**lines[2], "line_id": None}
    lines += [lines[0], {**lines[1], "quantity": 2}, null_id_line, null_id_line]
    classified_df = classify_lines(
        Sources.from_folder(spark, folder_with(order_lines=lines))
    )
    assert count_shuffled_rows(classified_df) == 4
    assert sorted(row.copies for row in classified_df.collect()) == [1] * LINE_COUNT + [
        2,
        2,
    ]
