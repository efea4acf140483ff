"""Every job with a SQL specification must return exactly the specified result."""

from configparser import ConfigParser
from pathlib import Path

import pytest

from pricedesk.catalog import JOBS

COLUMNS = ConfigParser()
COLUMNS.read(Path(__file__).with_name("result_columns.ini"))


@pytest.mark.parametrize(
    "name",
    [
        "price_comparison_report",
        "combo_candidates",
        "nested_pack_explosion",
        "product_identity_groups",
        "one_to_one_matches",
        "approx_frequent_terms",
        "cost_history_merge",
        "daily_source_archive",
        "event_payload_catalog",
        "cart_price_quotes",
        "key_product_price_watch",
        "stream_undercut_alerts",
        "stream_app_visits",
        "weekly_demand_forecast",
        "match_classifier",
        "sku_pricing_segments",
    ],
)
def test_data_dependent_jobs_handle_empty_sources(spark, folder_with, name):
    assert JOBS[name](spark, folder_with()).collect() == []
