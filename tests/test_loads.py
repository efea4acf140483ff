"""Tests for incremental loads under out-of-order delivery, replays and interruptions."""

from pricedesk.loads import order_lines, scrapes
from pricedesk.loads.cost_history import cost_history_merge
from tests.support.compare import simplified_rows, sorted_rows
from tests.support.tables import make_cost_change, make_order_line, make_scrape


def test_ingest_deduplicates_order_lines_and_is_idempotent(
    spark, folder_with, tmp_path
):
    valid = make_order_line("a", "2022-01-01", 1, 5)
    unknown = make_order_line("b", "2022-01-01", 1, 5)
    lines = [
        valid,
        valid,
        valid,
        unknown,
        unknown,
        make_order_line("a", "2022-02-01", 0, None),
    ]
    data_dir = folder_with(order_lines=lines, product_master=[{"sku": "a"}])
    output_dir = str(tmp_path)
    for _ in range(2):
        order_lines.order_lines_ingest(spark, data_dir, output_dir)
        clean_df = order_lines.clean_table(spark, output_dir).read()
        assert sorted_rows(clean_df, "line_id") == [(valid["line_id"],)]
        quarantined_df = order_lines.quarantine_table(spark, output_dir).read()
        assert sorted_rows(quarantined_df, "sku", "outcome") == [
            ("a", "missing_field"),
            ("a", "repeat"),
            ("a", "repeat"),
            ("b", "repeat"),
            ("b", "unknown_sku"),
        ]


def test_upsert_keeps_correction_over_stale_invalid_and_replayed_records(
    spark, folder_with, tmp_path
):
    day, output_dir = "2022-01-03", str(tmp_path)
    original_scrapes = [
        make_scrape("p", day, 90, 100),
        make_scrape("p", "2022-03-01", 7),
    ]
    original_dir = folder_with(competitor_scrapes=original_scrapes)
    correction_dir = folder_with(
        competitor_scrapes=[
            make_scrape("p", day, 9, scraped_at="2022-01-09"),
            make_scrape("p", day, 0, scraped_at="2022-01-20"),
        ]
    )
    for batch_dir in (correction_dir, original_dir, correction_dir):
        prices_df = scrapes.competitor_scrapes_upsert(spark, batch_dir, output_dir)
    stored_rows = simplified_rows(
        prices_df, "effective_day", "current_price", "regular_price"
    )
    assert stored_rows == [(day, 9, None), ("2022-03-01", 7, None)]
    assert sorted_rows(
        scrapes.quarantine_table(spark, output_dir).read(), "current_price"
    ) == [(0,)]


def test_backdated_costs_split_and_remove_versions(spark, folder_with, tmp_path):
    def merge_changes(*records: dict) -> list[tuple]:
        history_df = cost_history_merge(
            spark, folder_with(cost_changes=list(records)), str(tmp_path)
        )
        return simplified_rows(
            history_df, "version_number", "valid_from", "valid_to", "sku_cost"
        )

    single_version = [(1, "2022-01-01", None, 5)]
    assert (
        merge_changes(
            make_cost_change("a", "2022-01-01", 5),
            make_cost_change("a", "2022-01-20", 5),
        )
        == single_version
    )
    assert merge_changes(make_cost_change("a", "2022-01-10", 4)) == [
        (1, "2022-01-01", "2022-01-09", 5),
        (2, "2022-01-10", "2022-01-19", 4),
        (3, "2022-01-20", None, 5),
    ]
    assert merge_changes(make_cost_change("a", "2022-01-10", 5)) == single_version
    assert merge_changes(make_cost_change("a", "2022-01-10", 4)) == single_version
