"""Tests for batch key lookups: data skipping and price quotes."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from pricedesk.loads.cost_history import history_table
from pricedesk.plans.report.publish import get_or_build_report
from pricedesk.plans.report.quotes import with_quotes
from pricedesk.settings import Settings
from pricedesk.sources import key_filters
from pricedesk.streaming.prices import board_table
from pricedesk.streaming.visits import visit_table
from tests.support.compare import simplified_rows
from tests.support.effort import count_scanned_files, count_scanned_rows, corrupt_files
from tests.support.tables import (
    make_curated_link,
    make_df,
    make_order_line,
    make_scrape,
)

ROW_GROUP_ROWS = 100


@pytest.fixture
def filled(spark, configure, monkeypatch, tmp_path):
    """Factory returning a table of sequential keys and a builder for evenly spaced key batches."""
    monkeypatch.setattr(key_filters, "ROW_GROUP_ROWS", ROW_GROUP_ROWS)

    def populate_table(open_table, num_rows: int):
        table = open_table(spark, f"{tmp_path}/{num_rows}")
        key_col = col("id").cast("string").alias(table.sort_by[0])
        configure({"spark.sql.adaptive.enabled": "true"})
        table.replace(spark.range(num_rows).select(key_col))
        configure({"spark.sql.adaptive.enabled": "false"})
        return table, lambda num_keys: spark.range(
            0, num_rows // num_keys * num_keys, num_rows // num_keys
        ).select(key_col)

    return populate_table


def test_lookup_of_5000_keys_scans_one_row_group_per_key_regardless_of_table_size(
    filled,
):
    for num_rows in (1_000_000, 2_500_000):
        table, make_batch = filled(visit_table, num_rows)
        lookup_df = table.around(make_batch(5000))
        assert count_scanned_rows(lookup_df) <= 5000 * ROW_GROUP_ROWS * 1.1
        assert lookup_df.join(make_batch(5000), "session_id").count() == 5000


@pytest.mark.parametrize("open_table", [history_table, board_table, visit_table])
def test_scanned_rows_scale_with_batch_size(filled, open_table):
    table, make_batch = filled(open_table, 200_000)
    assert count_scanned_files(table.around(make_batch(1))) == 1
    for num_keys in (1, 50, 500, 501):
        assert (
            num_keys
            <= count_scanned_rows(table.around(make_batch(num_keys)))
            <= (num_keys + 1) * ROW_GROUP_ROWS
        )
    assert table.around(make_batch(200_000)).count() == 200_000
    assert table.around(make_batch(1).limit(0)).count() == 0


def test_quote_uses_latest_retail_price_within_a_week_and_prunes_month_partitions(
    spark, folder_with, tmp_path
):
    data_dir = folder_with(
        order_lines=[
            make_order_line("a", "2022-01-28", 1, 10),
            make_order_line("a", "2022-01-30", 1, 12, description="dear"),
            make_order_line("a", "2022-01-30", 1, 11),
            make_order_line("a", "2022-02-01", 1, 0),
            make_order_line("a", "2022-02-02", 1, 5, leader_id=1),
            make_order_line("a", "2022-04-01", 1, 99),
        ],
        leader_tiers=[
            {"leader_id": 1, "calendar_month": "2022-02-01", "tier": "mayorista"}
        ],
        curated_links=[make_curated_link("a", "page")],
        competitor_scrapes=[make_scrape("page", "2022-01-28", 9)],
    )
    report = get_or_build_report(spark, data_dir, Settings(), str(tmp_path))
    assert corrupt_files(tmp_path.rglob("part=2022-04-01/*.parquet"))
    days = [
        date(2022, 1, 27),
        date(2022, 1, 29),
        date(2022, 2, 6),
        date(2022, 2, 7),
        None,
    ]
    quote_requests = [("a", day) for day in days] + [(None, days[1]), ("b", days[1])]
    quotes_df = with_quotes(
        make_df(spark, quote_requests, "sku string, quote_day date"), report, Settings()
    )
    assert simplified_rows(
        quotes_df, "sku", "quote_day", "own_price", "a_current_price"
    ) == [
        (None, "2022-01-29", None, None),
        ("a", None, None, None),
        ("a", "2022-01-27", None, None),
        ("a", "2022-01-29", 10, 9),
        ("a", "2022-02-06", 11, None),
        ("a", "2022-02-07", None, None),
        ("b", "2022-01-29", None, None),
    ]
