"""Tests that additional competitors and countries can be configured through settings alone."""

from dataclasses import replace

import pytest

from pricedesk.cli import parse_command
from pricedesk.plans.competitors.position import market_price_position
from pricedesk.plans.report.competition import compute_price_index
from pricedesk.plans.report.publish import price_comparison_report
from pricedesk.settings import COMPETITORS, Competitor, Facility, Settings
from tests.support.compare import simplified_rows
from tests.support.tables import (
    make_curated_link,
    make_order_line,
    make_match,
    make_promotion,
    make_scrape,
)

DAY = "2022-01-05"
BRAZIL_SETTINGS = Settings(
    country="BR",
    facilities=(Facility("SAO", "SP", "SP", 1),),
    home_facility="SAO",
    competitors=(*COMPETITORS, Competitor("C", "rival-c")),
)


@pytest.fixture
def data_dir(folder_with) -> str:
    sales = [
        make_order_line(sku, DAY, 2, 20, country="BR", facility="SAO")
        for sku in ("linked", "matched")
    ]
    prices = {"A": 11, "B": 10, "C": 8, "D": 8, "E": 4.99}
    return folder_with(
        order_lines=[*sales, make_order_line("peruvian", DAY, 1, 1)],
        promo_calendar=[
            make_promotion("matched", DAY, 11, country="BR", state_code="SP")
        ],
        product_master=[{"sku": "matched", "sku_status": "ACTIVO"}],
        curated_links=[
            make_curated_link("linked", site + "/" * (site == "B"), site)
            for site in prices
        ],
        name_matches=[make_match("matched", "rival-c/1", description="X")],
        competitor_scrapes=[
            *(
                make_scrape(site, DAY, price, site=site)
                for site, price in prices.items()
            ),
            make_scrape("rival-c/1", DAY, 10, 12, site="C"),
        ],
    )


def test_report_includes_third_competitor_in_another_country(spark, data_dir):
    settings = replace(BRAZIL_SETTINGS, price_kinds=("regular", "current"))
    report_df = price_comparison_report(spark, data_dir, settings)
    assert not [name for name in report_df.columns if "card" in name]
    assert simplified_rows(
        report_df, "sku", "b_current_price", "c_current_valued", "c_current_index"
    ) == [
        ("linked", 10, 16, None),
        ("matched", None, 20, 0.5),
    ]
    price_index_df = compute_price_index(report_df, settings).where(
        "price_kind = 'current'"
    )
    assert simplified_rows(price_index_df, "competitor", "sku_count") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]


def test_price_rank_uses_plausible_prices_from_all_or_selected_sites(spark, data_dir):
    all_sites_df = market_price_position(spark, data_dir, BRAZIL_SETTINGS).drop(
        "order_day"
    )
    assert simplified_rows(all_sites_df) == [
        ("linked", "current", 10, 4, 8, 11, "C", 3),
        ("matched", "current", 10, 1, 10, 10, "C", 1),
        ("matched", "regular", 10, 1, 12, 12, "C", 1),
    ]
    current_price_settings = replace(BRAZIL_SETTINGS, price_kinds=("current",))
    selected_sites_df = market_price_position(
        spark, data_dir, current_price_settings, sites=("A", "D")
    ).drop("order_day")
    assert simplified_rows(selected_sites_df) == [
        ("linked", "current", 10, 2, 8, 11, "D", 2)
    ]


def test_cli_parses_market_settings():
    command = (
        "market_price_position --data-dir x --run-date 2022-05-01 --country BR --sites A,D "
        "--facilities SAO:SP:SP:1 --home-facility SAO --competitors A:rival-a,B::/,C:rival-c"
    )
    assert parse_command(command.split()).arguments == {
        "settings": BRAZIL_SETTINGS,
        "sites": ("A", "D"),
    }
