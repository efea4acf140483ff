"""Boundary-value tests for audit and summary jobs, with manually calculated expected results."""

from datetime import date, timedelta

from pricedesk.catalog import JOBS
from pricedesk.settings import Facility, Settings
from tests.support.compare import simplified_rows
from tests.support.tables import (
    make_cost_change,
    make_curated_link,
    make_order_line,
    make_promotion,
    make_scrape,
)


def test_zero_costs_are_flagged_regardless_of_history_length(spark, folder_with):
    cost_histories = {
        "dip": [5, 0, 5],
        "free": [0],
        "slip": [5, 50],
        "triple": [5, 15, 5],
    }
    data_dir = folder_with(
        cost_changes=[
            make_cost_change(sku, f"2022-0{month}-01", cost)
            for sku, costs in cost_histories.items()
            for month, cost in enumerate(costs, 1)
        ],
        order_lines=[
            make_order_line(sku, "2022-02-10", 100, 1) for sku in cost_histories
        ],
    )
    suspect_costs_df = JOBS["suspect_costs"](spark, data_dir)
    assert simplified_rows(
        suspect_costs_df, "sku", "sku_cost", "usual_cost", "quantity", "misstated_cost"
    ) == [
        ("dip", 0, 5, 100, -500),
        ("free", 0, None, 100, None),
        ("slip", 50, 5, 100, 4500),
    ]


def test_detects_overstated_regular_price_from_single_selling_day(spark, folder_with):
    cases = {
        "28 days before": ("2022-01-04", "2022-02-01", "10.51"),
        "29 days before": ("2022-01-03", "2022-02-01", 20),
        "five percent": ("2022-01-31", "2022-02-01", "10.50"),
        "early": ("2021-11-02", "2021-11-28", 20),
    }
    data_dir = folder_with(
        order_lines=[
            make_order_line(sku, order_day, 1, 10)
            for sku, (order_day, _, _) in cases.items()
        ],
        promo_calendar=[
            make_promotion(sku, day, price) for sku, (_, day, price) in cases.items()
        ],
    )
    overstated_df = JOBS["overstated_regular_prices"](spark, data_dir)
    assert simplified_rows(overstated_df, "sku", "selling_days", "full_baseline") == [
        ("28 days before", 1, True),
        ("early", 1, False),
    ]


def test_price_response_requires_five_percent_change_within_fourteen_days(
    spark, folder_with
):
    cases = {
        "in time": ("10.50", "2022-01-24", "21.00"),
        "late": ("10.50", "2022-01-25", "21.00"),
        "timid": ("10.50", "2022-01-10", "20.99"),
        "no move": ("10.49", "2022-01-10", "21.00"),
    }
    data_dir = folder_with(
        curated_links=[make_curated_link(sku, sku) for sku in cases],
        competitor_scrapes=[make_scrape(sku, "2022-01-09", 10) for sku in cases]
        + [
            make_scrape(sku, "2022-01-10", competitor_price)
            for sku, (competitor_price, _, _) in cases.items()
        ],
        order_lines=[make_order_line(sku, "2022-01-09", 1, 20) for sku in cases]
        + [
            make_order_line(sku, day, 1, price)
            for sku, (_, day, price) in cases.items()
        ],
    )
    responses_df = JOBS["competitor_price_response"](spark, data_dir)
    assert simplified_rows(
        responses_df, "sku", "direction", "own_price_after", "lag_days"
    ) == [
        ("in time", "up", 21, 14),
        ("late", "up", None, None),
        ("timid", "up", None, None),
    ]


def test_pass_through_compares_fourteen_days_before_and_after_cost_change(
    spark, folder_with
):
    price_by_day = {"01-17": 99, "01-18": 10, "02-01": 10, "02-14": 15, "02-15": 99}
    data_dir = folder_with(
        cost_changes=[
            make_cost_change("a", "2022-01-01", 4),
            make_cost_change("a", "2022-02-01", 6),
        ],
        order_lines=[
            make_order_line("a", f"2022-{day}", 1, price)
            for day, price in price_by_day.items()
        ],
    )
    pass_through_df = JOBS["cost_pass_through"](spark, data_dir)
    assert simplified_rows(pass_through_df) == [
        ("a", "2022-02-01", 4, 6, 10, 12.5, 0.5)
    ]


def test_uplift_baseline_excludes_days_of_filtered_out_promo_periods(
    spark, folder_with
):
    promo_days = [date(2021, 11, 10) + timedelta(n) for n in range(8)] + [
        date(2021, 11, 29)
    ]
    quantity_by_day = {"11-01": 10, "11-12": 99, "11-29": 3}
    data_dir = folder_with(
        promo_calendar=[
            make_promotion("a", day)
            for day in [*promo_days, "2022-05-01", "2022-05-02"]
        ],
        order_lines=[
            make_order_line("a", f"2021-{day}", quantity, 1)
            for day, quantity in quantity_by_day.items()
        ],
    )
    uplift_df = JOBS["promo_uplift"](spark, data_dir)
    assert simplified_rows(uplift_df) == [
        ("a", "2021-11-29", "2021-11-29", 1, 3, 20, 10, 6)
    ]


def test_product_at_abc_threshold_stays_in_higher_class(spark, folder_with):
    revenue_by_sku = {"b": 40, "a": 40, "c": 15, "d": 5}
    data_dir = folder_with(
        order_lines=[
            make_order_line(sku, "2022-01-10", 1, revenue)
            for sku, revenue in revenue_by_sku.items()
        ],
        supply_stock=[
            {
                "sku": sku,
                "facility": "LIMA",
                "calendar_date": f"2022-01-0{day}",
                "abc_class": abc_class,
            }
            for sku, day, abc_class in [("a", 1, "A"), ("a", 2, None), ("c", 1, "C")]
        ],
    )
    review_df = JOBS["abc_class_review"](spark, data_dir)
    assert simplified_rows(
        review_df, "revenue_rank", "sku", "computed_class", "stock_class"
    ) == [
        (1, "a", "A", None),
        (2, "b", "A", None),
        (3, "c", "B", "C"),
        (4, "d", "C", None),
    ]


def test_margin_bridge_decomposes_margin_change(spark, folder_with):
    sales = [("a", 1, 10, 100), ("a", 2, 20, 240), ("b", 1, 10, 50), ("b", 2, 10, 50)]
    sales += [("gone", 1, 1, 9), ("new", 2, 1, 6)]
    data_dir = folder_with(
        order_lines=[
            make_order_line(sku, f"2022-0{month}-10", quantity, revenue)
            for sku, month, quantity, revenue in sales
        ],
        cost_changes=[
            make_cost_change(sku, "2022-01-01", 4) for sku in ("a", "b", "gone", "new")
        ]
        + [make_cost_change("a", "2022-02-01", 5)],
    )
    bridge_df = JOBS["margin_bridge"](spark, data_dir)
    assert {dtype for _, dtype in bridge_df.dtypes[2:]} == {"decimal(28,2)"}
    assert simplified_rows(bridge_df) == [
        ("2022-02-01", None, 75, 152, 40, -20, 35, 25, -3),
        ("2022-03-01", None, 152, 0, 0, 0, 0, 0, -152),
    ]


def test_costs_and_promotion_codes_are_scoped_by_facility(spark, folder_with):
    day = "2022-01-10"
    data_dir = folder_with(
        order_lines=[
            make_order_line("a", day, quantity, revenue, facility=facility)
            for facility, quantity, revenue in [
                ("CUSCO", 3, 30),
                (None, 1, 10),
                ("PUNO", 2, 25),
            ]
        ]
        + [make_order_line("a", day, 9, 9)],
        cost_changes=[make_cost_change("a", day, 6, facility="CUSCO")],
        promo_calendar=[
            make_promotion("a", day, state_code=state) for state in ("CU", "P")
        ],
    )
    facilities = Facility("CUSCO", "C", "CU", 1), Facility("PUNO", "P", "PU", 2)
    settings = Settings(facilities=facilities, home_facility="CUSCO")
    assert simplified_rows(JOBS["facility_price_gap"](spark, data_dir, settings)) == [
        ("CUSCO", "a", "2022-01-01", 4, 40, 3, 16, 10, 1),
        ("PUNO", "a", "2022-01-01", 2, 25, 0, None, 12.5, 1.25),
    ]
