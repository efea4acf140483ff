"""Report tests with manually calculated expected values. Each case uses its own SKUs."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from pricedesk.plans.report.build import LegacyQuirks, report_columns
from pricedesk.plans.report.performance import compute_margins
from pricedesk.plans.report.publish import (
    open_report,
    price_comparison_report,
    price_comparison_report_basic,
    report_sku_lookup,
)
from pricedesk.settings import Settings
from tests.support.compare import simplified_rows
from tests.support.effort import plans_written
from tests.support.tables import (
    make_article,
    make_pack_component,
    make_cost_change,
    make_curated_link,
    make_event,
    make_order_line,
    make_promotion,
    make_scrape,
    write_sources,
)

DAY = "2022-01-10"
BARCODE = 7_751_234_567_890
SETTINGS = Settings(run_date=date(2022, 7, 2))
LOOKBACK_DAYS = [
    "2022-01-01",
    "2022-01-20",
    "2022-02-20",
    "2022-03-01",
    "2022-03-31",
    "2022-07-01",
]

CASES = {
    "order_lines": [
        make_order_line("coupon", DAY, 2, 20, net_value=18, coupon="MAY-1"),
        make_order_line("coupon", DAY, 1, 10, net_value=9),
        make_order_line("coupon", DAY, 5, 50, order_status="CANCEL"),
        make_order_line("coupon", DAY, 1, 10, coupon="XMAY-1", facility=None),
        make_order_line("a", DAY, 1, 10),
        make_order_line("b", DAY, 1, 10),
        make_order_line("combo", DAY, 1, 30),
        make_order_line("combo of strangers", DAY, 1, 30),
        *(
            make_order_line("promo", f"2022-01-0{n}", 1, amount)
            for n, amount in enumerate([10, 8, 8, 11, 9], 1)
        ),
        *(
            make_order_line("history", day, 1, amount)
            for amount, day in enumerate(LOOKBACK_DAYS, 5)
        ),
        make_order_line("warm", "2021-12-20", 1, 4),
        make_order_line("warm", "2022-01-01", 2, 10, description="Warm"),
        *(make_order_line("gate", f"2022-01-0{n}", 1, 10) for n in range(1, 5)),
        *(
            make_order_line("index", f"2022-01-0{n}", 1, amount)
            for n, amount in enumerate([9, 9, 10, 7], 1)
        ),
        make_order_line("quirks", DAY, 2, 20, net_value=16),
        make_order_line("barcode", DAY, 1, BARCODE),
        make_order_line("c", DAY, 1, 10),
        make_order_line("combo with barcode", DAY, 1, BARCODE + 10),
    ],
    "pack_components": [
        make_pack_component("combo", "a", 1),
        make_pack_component("combo", "b", 2),
        make_pack_component("combo with barcode", "barcode"),
        make_pack_component("combo with barcode", "c"),
        make_pack_component("combo of strangers", "x"),
        make_pack_component("combo of strangers", "y"),
    ],
    "cost_changes": [
        make_cost_change("a", DAY, 6),
        make_cost_change("b", DAY, 3),
        make_cost_change("combo", DAY, 10),
    ],
    "promo_calendar": [
        make_promotion("combo", DAY, 40),
        make_promotion("combo with barcode", DAY, 2 * BARCODE + 20),
        *(make_promotion("promo", f"2022-01-0{n}", 12) for n in (2, 3, 5)),
        *(make_promotion("index", f"2022-01-0{n}", 10) for n in range(1, 5)),
        make_promotion("quirks", f"{DAY} 08:00", "12.50"),
        make_promotion("quirks", f"{DAY} 17:00", 11, campaign="Later"),
    ],
    "curated_links": [
        *(make_curated_link(sku, sku) for sku in ("gate", "index", "quirks")),
        make_curated_link("quirks", "quirks/", "B"),
    ],
    "competitor_scrapes": [
        *(
            make_scrape("gate", f"2022-01-0{n}", price)
            for n, price in enumerate([5, 4.99, 20, 20.01], 1)
        ),
        *(
            make_scrape("index", f"2022-01-0{n}", price, 10)
            for n, price in enumerate([8, 10, 8, 8], 1)
        ),
        make_scrape("quirks", DAY, 10, card=8),
        make_scrape("quirks", DAY, 10, card=9, site="B"),
    ],
    "logistics_skus": [make_article("a", "Arroz"), make_article("b", "Batido")],
    "app_events": [
        *(
            make_event("search", n, "2022-07-01", term)
            for n, term in enumerate(["arr", "arr", "bat"])
        ),
        *(
            make_event("add_to_cart", n, "2022-07-01", items=[(sku, "", "1")])
            for n, sku in enumerate("aab")
        ),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("cases"), **CASES)


@pytest.fixture(scope="module")
def output_dir(spark, data_dir, tmp_path_factory) -> str:
    report_dir = str(tmp_path_factory.mktemp("published"))
    price_comparison_report(spark, data_dir, SETTINGS, report_dir)
    return report_dir


@pytest.fixture(scope="module")
def sold(spark, output_dir):
    """Return a function that selects report columns for a sold SKU, sorted by day and component."""
    report = open_report(spark, output_dir)

    def select_rows(sold_sku: str, *columns: str) -> list[tuple]:
        rows = simplified_rows(
            report.where(col("sold_sku") == sold_sku), "order_day", "sku", *columns
        )
        return [row[2:] for row in rows]

    return select_rows


def test_only_eligible_coupons_reduce_revenue(sold):
    assert sold("coupon", "units", "revenue", "unit_price") == [(4, 38, 9.5)]


def test_combo_is_allocated_by_component_reference_price_and_cost(sold):
    columns = (
        "units",
        "allocated_revenue",
        "allocated_cost",
        "list_revenue",
        "discount",
    )
    assert sold("combo", *columns) == [(1, 10, 5, 13.33, 3.33), (2, 20, 5, 26.67, 3.33)]


def test_barcode_entered_as_amount_keeps_full_precision(sold):
    assert sold("barcode", "allocated_revenue", "list_revenue") == [(BARCODE, BARCODE)]
    allocations = sold(
        "combo with barcode", "allocated_revenue", "list_revenue", "discount"
    )
    assert allocations == [(BARCODE, 2 * BARCODE, BARCODE), (10, 20, 10)]


def test_components_without_standalone_sales_get_zero_revenue_share(sold):
    assert sold("combo of strangers", "revenue_share", "allocated_revenue") == [
        (0, 0),
        (0, 0),
    ]


def test_simulated_revenue_is_uncapped_and_simulated_price_is_capped(sold):
    simulated = sold("promo", "simulated_list_revenue", "simulated_list_price")
    assert simulated == [(11, 10), (10, 10), (10, 10), (10, 10), (11, 11)]


def test_lookbacks_respect_month_ends_and_horizon(sold):
    previous_prices = sold("history", "prev_week_price", "prev_month_price")
    assert previous_prices == [
        (None, None),
        (5, None),
        (6, 6),
        (7, 6),
        (8, 7),
        (None, None),
    ]


def test_warm_up_days_are_used_in_lookbacks_but_not_reported(sold):
    columns = ("prev_week_price_valued", "sku_label", "month_number", "week_number")
    assert sold("warm", *columns) == [(8, "Warm (warm)", 1, 52)]


def test_competitor_prices_are_plausible_within_factor_of_two(sold):
    assert sold("gate", "a_current_price") == [(5,), (None,), (20,), (None,)]


def test_discount_indices(sold):
    assert sold("index", "a_current_index") == [(0.5,), (None,), (1,), (-0.5,)]


def test_product_crossing_demand_cutoff_is_not_flagged_most_searched(sold):
    assert sold("combo", "most_searched", "estimated_searches") == [(1, 2), (0, None)]


@pytest.mark.parametrize(
    ("quirks", "expected"),
    [
        (LegacyQuirks(b_card_from_a=True, whole_offer_prices=True), (8, 13, 3, 6)),
        (
            LegacyQuirks(b_card_from_a=True, discounts_from_net_price=True),
            (8, 12.5, 4.5, 9),
        ),
    ],
)
def test_legacy_quirks_toggle_independently_without_affecting_main_report(
    spark, data_dir, output_dir, quirks, expected
):
    columns = ("b_card_price", "regular_price", "discount", "discount_valued")
    legacy_report = price_comparison_report(
        spark, data_dir, SETTINGS, output_dir, quirks
    )
    assert simplified_rows(legacy_report.where("sku = 'quirks'"), *columns) == [
        expected
    ]
    main_report = open_report(spark, output_dir)
    assert simplified_rows(main_report.where("sku = 'quirks'"), *columns) == [
        (9, 12.5, 2.5, 5)
    ]


def test_view_has_all_columns_and_is_sorted_by_day_and_sku(spark, output_dir):
    open_report(spark, output_dir)
    view = spark.sql("SELECT * FROM price_comparison_report")
    assert view.columns == report_columns(SETTINGS)
    keys = [(row.order_day, row.sku) for row in view.collect()]
    assert keys == sorted(keys)


def test_sku_lookup_requires_only_published_report(spark, output_dir):
    def look_up_sku(sku: str) -> list[tuple]:
        result_df = report_sku_lookup(
            spark, "no such folder", output_dir=output_dir, sku=sku
        )
        return simplified_rows(result_df, "sold_sku", "allocated_revenue")

    assert look_up_sku("b") == [("b", 10), ("combo", 20)]
    assert look_up_sku(" b") == []


def test_sku_lookup_reuses_report_published_for_same_data(spark, data_dir):
    price_comparison_report(spark, data_dir, SETTINGS)
    with plans_written() as plans:
        result_df = report_sku_lookup(spark, data_dir, SETTINGS, sku="b")
    assert plans == [] and result_df.count() == 2
    assert not any(data_dir in file for file in result_df.inputFiles())


def test_basic_report_keeps_implausible_prices_and_omits_costs(spark, data_dir):
    basic_report = price_comparison_report_basic(spark, data_dir, SETTINGS)
    assert not [
        name for name in basic_report.columns if "cost" in name or "searched" in name
    ]
    competitor_prices = simplified_rows(
        basic_report.where("sku = 'gate'"), "a_current_price"
    )
    assert competitor_prices == [(4.99,), (5,), (20,), (20.01,)]


def test_computes_margins_from_published_report(spark, output_dir):
    january_margins = compute_margins(open_report(spark, output_dir)).where(
        "month(order_month) = 1"
    )
    assert simplified_rows(january_margins, "detail_level", "margin") == [
        (level, 31) for level in range(4)
    ]
