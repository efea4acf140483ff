"""Example-based tests for the business rules that produce the report's inputs."""

from decimal import Decimal

import pytest

from pricedesk.plans.competitors.matches import best_name_match, one_to_one_matches
from pricedesk.plans.competitors.matrix import curated_price_matrix
from pricedesk.plans.costs.validity import cost_validity_intervals
from pricedesk.plans.products.nested_packs import (
    cyclic_packs_table,
    nested_pack_costs,
    nested_pack_explosion,
)
from pricedesk.plans.promotions.spells import promo_spells
from pricedesk.plans.sales.lines import order_lines_preview
from pricedesk.plans.search.demand import (
    select_top_products,
    search_demand_estimates,
    top_searched_products,
)
from pricedesk.plans.search.events import (
    cart_add_lines,
    final_app_searches,
    latest_app_searches,
)
from pricedesk.settings import Settings
from pricedesk.sources.reader import read_source
from tests.support.compare import simplified_rows, sorted_rows
from tests.support.tables import (
    make_article,
    make_pack_component,
    make_cost_change,
    make_curated_link,
    make_event,
    make_match,
    make_promotion,
    make_scrape,
)

NOON = "2022-04-10 12:00"


def test_preview_returns_ten_unmodified_order_lines(spark, messy_dir):
    preview = order_lines_preview(spark, messy_dir).collect()
    assert len(preview) == 10
    assert set(preview) <= set(read_source(spark, messy_dir, "order_lines").collect())


def test_highest_same_day_cost_applies_and_others_get_empty_intervals(
    spark, folder_with
):
    changes = [
        make_cost_change("a", "2021-06-01", 4),
        make_cost_change("a", "2021-08-01 08:00", 6),
    ]
    changes += [make_cost_change("a", "2021-08-01 17:00", 5)] * 2
    intervals = cost_validity_intervals(spark, folder_with(cost_changes=changes))
    assert simplified_rows(intervals, "sku_cost", "valid_from", "valid_to") == [
        (4, "2021-01-01", "2021-07-31"),
        (5, "2021-08-01", "2021-07-31"),
        (5, "2021-08-01", "2021-07-31"),
        (6, "2021-08-01", "2022-05-01"),
    ]


def test_promo_spell_spans_campaign_changes_but_ends_at_gaps(spark, folder_with):
    campaigns = {1: "X", 2: "Y", 3: None, 4: "Y"}
    promotions = [
        make_promotion("a", f"2022-01-0{day}", campaign=name)
        for day, name in campaigns.items()
    ]
    assert simplified_rows(
        promo_spells(spark, folder_with(promo_calendar=promotions))
    ) == [
        ("a", "2022-01-01", "2022-01-02", 2, "X", 2, None),
        ("a", "2022-01-04", "2022-01-04", 1, "Y", 1, 1),
    ]


def test_curated_links_to_site_b_require_trailing_slash(spark, folder_with):
    data_dir = folder_with(
        curated_links=[
            make_curated_link("1", "u1"),
            make_curated_link("1", "u2/", "B"),
            make_curated_link("2", "u2", "B"),
        ],
        competitor_scrapes=[
            make_scrape("u1", "2022-01-01", 9, 10, 8),
            make_scrape("u2", "2022-01-01", 10, 11, site="B"),
        ],
    )
    assert simplified_rows(
        curated_price_matrix(spark, data_dir).drop("description")
    ) == [
        ("1", "2022-01-01", 10, 9, 8, 11, 10, None),
        ("2", None, None, None, None, None, None, None),
    ]


def test_best_match_selects_longest_competitor_name_for_non_pack_products(
    spark, folder_with
):
    names = ["ARROZ", "ARROZ PACK", "SALSA DOYPACK", "YAPA X", "A+B", "DOYPACK + X"]
    data_dir = folder_with(
        product_master=[{"sku": name, "sku_status": "ACTIVO"} for name in names],
        name_matches=[
            make_match(
                name, link, description=name, competitor_description=competitor_name
            )
            for name in [*names, "NOT IN THE MASTER"]
            for link, competitor_name in (
                ("same", name),
                ("longer", name + " 1KG"),
                ("nameless", None),
            )
        ],
    )
    best_matches = sorted_rows(
        best_name_match(spark, data_dir), "sku", "product_link", "length_diff"
    )
    assert best_matches == [("ARROZ", "longer", -4), ("SALSA DOYPACK", "longer", -4)]
    closest_matches = best_name_match(spark, data_dir, closest_length=True)
    assert sorted_rows(closest_matches, "product_link") == [("same",), ("same",)]


def test_one_to_one_matches_equal_greedy_assignment_by_score(spark, messy_dir):
    candidates = [
        (row.site, row.sku, row.product_link, row.similarity_score)
        for row in read_source(spark, messy_dir, "name_matches").collect()
        if row.sku and row.product_link and 0.5 <= (row.similarity_score or 0) <= 1
    ]
    accepted = []
    for site, sku, link, score in sorted(candidates, key=lambda row: (-row[3], row)):
        if not any(
            site == match[0] and (sku == match[1] or link == match[2])
            for match in accepted
        ):
            accepted.append((site, sku, link, score))
    assert sorted_rows(one_to_one_matches(spark, messy_dir)) == sorted(accepted)


def test_cyclic_packs_are_not_exploded_but_still_use_registered_costs(
    spark, folder_with, tmp_path
):
    packs = [("box", "six", 2), ("six", "can", 6), ("odd", "free", None)]
    packs += [("p", "q", 3), ("q", "p", 1)]
    data_dir = folder_with(
        pack_components=[make_pack_component(*row) for row in packs],
        cost_changes=[
            make_cost_change("can", "2022-01-01", "0.5"),
            make_cost_change("q", "2022-01-01", 2),
        ],
    )
    assert sorted_rows(nested_pack_explosion(spark, data_dir, str(tmp_path))) == [
        ("box", "can", 12, 1, 2),
        ("odd", "free", 1, 1, 1),
        ("six", "can", 6, 1, 1),
    ]
    assert sorted_rows(cyclic_packs_table(spark, str(tmp_path)).read()) == [
        ("p",),
        ("q",),
    ]
    assert sorted_rows(nested_pack_costs(spark, data_dir)) == [
        ("box", "components", 6, 2),
        ("odd", "unresolved", None, None),
        ("p", "components", 6, 1),
        ("q", "own", 2, 0),
        ("six", "components", 3, 1),
    ]


def test_numeric_and_string_session_ids_match_and_malformed_json_is_ignored(
    spark, folder_with
):
    # The truncated, overlong and single-quoted payloads are synthetic test data.
    valid_json = '{"session_id":1,"search_term":"pan","more":{"a":[1]}}'
    malformed = [valid_json[:length] for length in range(len(valid_json))]
    malformed += [
        valid_json + " x",
        valid_json + "}",
        valid_json * 2,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    events = [
        make_event("search", 17, NOON, "Piña"),
        make_event("search", "17", "2022-04-10 13:00", "PINA"),
    ]
    events += [
        make_event("search", None, NOON, event_params=payload) for payload in malformed
    ]
    searches = latest_app_searches(spark, folder_with(app_events=events))
    assert simplified_rows(searches) == [("17", "PINA", "2022-04-10 13:00:00", 2)]


def test_json_object_with_surrounding_text_is_rejected(spark, folder_with):
    valid_json = '{"session_id":1,"search_term":"pan"}'
    malformed = [
        valid_json + suffix
        for suffix in (',"x":1', "}", "]", ",1", '],"x":[1', ',"seal":0}', valid_json)
    ]
    malformed.append(f'1],"params":{valid_json},"seal":0}}')
    payloads = [*malformed, f" {valid_json.replace('pan', 'sal')}\n"]
    events = [
        make_event("search", 1, NOON, event_params=payload) for payload in payloads
    ]
    searches = latest_app_searches(spark, folder_with(app_events=events))
    assert sorted_rows(searches, "search_term") == [("SAL",)]


def test_refined_searches_are_dropped_regardless_of_time_gap(spark, folder_with):
    sessions = {1: ["LE", "LECHE", "PAN"], 2: ["LECHE ENTERA", "LECHE"]}
    events = [
        make_event("search", session, f"2022-04-1{index}", term)
        for session, terms in sessions.items()
        for index, term in enumerate(terms)
    ]
    searches = final_app_searches(spark, folder_with(app_events=events))
    actual = sorted_rows(searches, "session_id", "search_term")
    assert actual == [("1", "LECHE"), ("1", "PAN"), ("2", "LECHE")]


def test_unparsable_cart_quantities_become_null_without_dropping_rows(
    spark, folder_with
):
    quantities = [" 1", "1.0", "-1", "1,5", "", "1e2", "1" * 16]
    items = [
        (f" {index} ", "piña ", raw_quantity)
        for index, raw_quantity in enumerate(quantities)
    ]
    cart_event = make_event("add_to_cart", 1, NOON, items=[None, *items])
    data_dir = folder_with(app_events=[cart_event])
    lines = sorted_rows(cart_add_lines(spark, data_dir), "sku", "item_name", "quantity")
    assert lines[:2] == [(None, None, None), ("0", "PIÑA", 1)]
    assert [quantity for _, _, quantity in lines[2:]] == [1, -1, None, None, None, None]


@pytest.fixture
def one_search(folder_with) -> str:
    return folder_with(
        logistics_skus=[
            make_article("a", "Leche"),
            make_article("b", "Pan de leche"),
            make_article("c", "Té"),
        ],
        promo_calendar=[make_promotion("b", NOON)],
        app_events=[
            make_event("search", 1, NOON, "leche"),
            make_event(
                "add_to_cart",
                1,
                NOON,
                items=[("a", "", "3"), ("b", "", "1"), ("c", "", "9")],
            ),
        ],
    )


def test_search_term_matches_are_allocated_by_cart_quantity(spark, one_search):
    estimates = search_demand_estimates(spark, one_search)
    shares = simplified_rows(estimates, "sku", "quantity_share", "estimated_searches")
    assert shares == [("a", 0.75, 1.5), ("b", 0.25, 0.5)]


@pytest.mark.parametrize(
    ("cut", "promo_filter", "expected"), [("0.7", "ALL", []), ("1", "Yes", [("b", 1)])]
)
def test_demand_cutoff_and_promo_filter_are_configurable(
    spark, one_search, cut, promo_filter, expected
):
    top_products = top_searched_products(
        spark, one_search, Settings(demand_cut=Decimal(cut)), promo_filter
    )
    assert sorted_rows(top_products, "sku", "cumulative_share") == expected


@pytest.mark.parametrize(("exact_shares", "kept"), [(False, 25_000), (True, 20_000)])
def test_only_exact_shares_reach_cutoff_in_large_assortment(spark, exact_shares, kept):
    estimates = spark.range(25_000).selectExpr(
        "'all' AS scope",
        "string(id) AS sku",
        "'name' AS product",
        "1.00 AS estimated_searches",
    )
    top_products = select_top_products(
        estimates, ["scope"], Settings(exact_shares=exact_shares)
    )
    assert top_products.count() == kept


def test_rejects_unknown_promo_filter(spark, one_search):
    with pytest.raises(ValueError, match="promotion filters"):
        top_searched_products(spark, one_search, promo_filter="yes")
