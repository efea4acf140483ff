"""Tests that bucketed stock and competitor price tables join correctly without being shuffled."""

from collections.abc import Iterator

import pytest
from pricedesk.plans.competitors.product_days import (
    key_product_price_watch,
    load_product_days,
)
from tests.support.compare import simplified_rows
from tests.support.tables import make_curated_link, append_source_file, make_scrape


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def iter_shuffle_free_join_tables(node, feeds_join: bool = False) -> Iterator[str]:
    """Yield the catalog tables whose scans feed a join with no exchange in between."""
    node_name = node.nodeName()
    children = node.children()
    if feeds_join and node_name.startswith("Scan parquet spark_catalog"):
        yield node_name.rpartition(".")[2].rpartition("_")[0]
    feeds_join = node_name.endswith("Join") or (
        feeds_join and "Exchange" not in node_name
    )
    for i in range(children.size()):
        yield from iter_shuffle_free_join_tables(children.apply(i), feeds_join)


def shuffle_free_join_tables(df) -> list[str]:
    return sorted(
        iter_shuffle_free_join_tables(
            df._jdf.queryExecution().executedPlan().initialPlan()
        )
    )


def test_bucketed_tables_survive_catalog_drop_and_refresh_on_source_change(
    spark, folder_with, tmp_path
):
    stock_row = {"sku": "a", "facility": "LIMA", "nbo": "NBO"}
    data_dir = folder_with(
        supply_stock=[
            {**stock_row, "calendar_date": f"2022-01-0{day}"} for day in (1, 2, 5)
        ],
        curated_links=[make_curated_link("a", "page")],
        competitor_scrapes=[make_scrape("page", "2022-01-01", 9)],
    )
    price_watch_df = key_product_price_watch(spark, data_dir, bucket_dir=str(tmp_path))
    expected = [("a", "A", 3, 1, "2022-01-01", 4), ("a", "B", 3, 0, None, None)]
    assert simplified_rows(price_watch_df) == expected

    for table_dir in tmp_path.glob("product_days/*_*"):
        spark.sql(f"DROP TABLE {table_dir.name}")
    price_watch_df = key_product_price_watch(spark, data_dir, bucket_dir=str(tmp_path))
    assert shuffle_free_join_tables(price_watch_df) == ["price_matrix", "supply_stock"]
    assert simplified_rows(price_watch_df) == expected

    append_source_file(
        data_dir, "competitor_scrapes", [make_scrape("page", "2022-01-05", 9)]
    )
    price_watch_df = key_product_price_watch(spark, data_dir, bucket_dir=str(tmp_path))
    assert simplified_rows(price_watch_df)[0] == ("a", "A", 3, 2, "2022-01-05", 0)
