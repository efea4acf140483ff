"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from pricedesk.catalog import JOBS
from pricedesk.specs import build_spec_sql
from pricedesk.streaming.runner import TriggerConfig
from pricedesk.streaming.searches import stream_search_cart_attribution
from pricedesk.streaming.visits import stream_app_visits
from tests.support.compare import (
    assert_tables_equal,
    simplified_rows,
    sorted_rows,
    run_sql,
)
from tests.support.effort import rows_written
from tests.support.failures import stop_after_batch, stop_before_commit
from tests.support.messy import generate_dirty_tables
from tests.support.tables import (
    make_cost_change,
    make_curated_link,
    append_source_file,
    make_event,
    make_order_line,
    make_scrape,
)

# (streaming job, source table, number of tables committed per micro-batch)
STREAMS = [
    ("stream_daily_revenue", "order_lines", 1),
    ("stream_undercut_alerts", "order_lines", 1),
    ("stream_latest_competitor_price", "competitor_scrapes", 1),
    ("stream_app_events_ingest", "app_events", 4),
    ("stream_trending_search_terms", "app_events", 2),
    ("stream_search_cart_attribution", "app_events", 2),
    ("stream_app_visits", "app_events", 2),
]


@pytest.mark.parametrize(("name", "source", "commits"), STREAMS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, folder_with, tmp_path, name, source, commits
):
    tables = generate_dirty_tables(seed=2)
    first_batch, second_batch, third_batch = (
        tables[source][start::3] for start in range(3)
    )
    data_dir = folder_with(**{**tables, source: first_batch})

    def run_stream():
        return JOBS[name](
            spark,
            data_dir,
            output_dir=str(tmp_path),
            pace=TriggerConfig(files_per_batch=1),
        )

    # Fail the second batch before its last table commit, and the third after that commit
    # but before Spark records the batch in its checkpoint.
    append_source_file(data_dir, source, second_batch)
    with stop_before_commit(2 * commits), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    append_source_file(data_dir, source, third_batch)
    with stop_after_batch(2), pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    assert_tables_equal(run_stream().toArrow(), run_sql(data_dir, build_spec_sql(name)))


def test_late_event_merges_two_visits_across_week_boundary(
    spark, folder_with, tmp_path
):
    timestamps = ["2022-04-03 23:30", "2022-04-04 00:30", "2022-04-04 01:00:00.000001"]
    data_dir = folder_with(
        app_events=[make_event("view_item", 1, ts) for ts in timestamps]
    )
    assert stream_app_visits(spark, data_dir, str(tmp_path)).count() == 3
    append_source_file(
        data_dir, "app_events", [make_event("search", 1, "2022-04-04 00:00")]
    )
    visits = stream_app_visits(spark, data_dir, str(tmp_path))
    assert simplified_rows(visits, "visit_start", "event_count", "search_count") == [
        ("2022-04-03 23:30:00", 3, 1),
        ("2022-04-04 01:00:00.000001", 1, 0),
    ]


def test_long_lived_session_writes_only_affected_visits(spark, folder_with, tmp_path):
    timestamps = [
        f"2022-04-{day:02d} {hour:02d}:00" for day in range(1, 11) for hour in range(24)
    ]
    data_dir = folder_with(
        app_events=[make_event("view_item", 1, ts) for ts in timestamps]
    )
    stream_app_visits(spark, data_dir, str(tmp_path))
    # These events extend a visit, move a visit's start, merge two visits, and start a new one.
    late_timestamps = [
        "2022-04-02 08:10",
        "2022-04-04 07:50",
        "2022-04-06 08:30",
        "2022-04-20 08:00",
    ]
    append_source_file(
        data_dir, "app_events", [make_event("search", 1, ts) for ts in late_timestamps]
    )
    with rows_written(tmp_path / "app_visits" / "visits") as row_counts:
        visits = stream_app_visits(spark, data_dir, str(tmp_path))
    tombstone_count = 2
    assert row_counts.total() == len(late_timestamps) + tombstone_count
    assert_tables_equal(
        visits.toArrow(), run_sql(data_dir, build_spec_sql("stream_app_visits"))
    )


def test_superseded_visits_stay_deleted_after_compaction(
    spark, folder_with, tmp_path, monkeypatch
):
    monkeypatch.setattr("pricedesk.sources.stored_table.FOLDERS_PER_LEVEL", 2)
    data_dir = folder_with(app_events=[make_event("view_item", 1, "2022-04-04 12:50")])
    for minute in (40, 30, 20, 10):
        stream_app_visits(spark, data_dir, str(tmp_path))
        append_source_file(
            data_dir,
            "app_events",
            [make_event("view_item", 1, f"2022-04-04 12:{minute}")],
        )
    visits = stream_app_visits(spark, data_dir, str(tmp_path))
    assert simplified_rows(visits, "visit_start", "event_count") == [
        ("2022-04-04 12:10:00", 5)
    ]


def test_cart_add_is_attributed_to_late_search_after_restart(
    spark, folder_with, tmp_path
):
    cart_events = [
        make_event(
            "add_to_cart", 1, "2022-04-04 00:20", items=[(" 7 ", "Piña dulce", "1")]
        ),
        make_event(
            "add_to_cart", 1, "2022-04-04 00:20:00.5", items=[("8", "Piña", "1")]
        ),
    ]
    data_dir = folder_with(app_events=cart_events)
    assert stream_search_cart_attribution(spark, data_dir, str(tmp_path)).isEmpty()
    append_source_file(
        data_dir, "app_events", [make_event("search", 1, "2022-04-03 23:50", "pina")]
    )
    attributions = stream_search_cart_attribution(spark, data_dir, str(tmp_path))
    assert sorted_rows(attributions, "sku", "delay_seconds") == [("7", 1800)]


LATE_TIMESTAMP = "2022-04-05 12:10"
LATE_ROWS = {
    "order_lines": make_order_line("sku 3", LATE_TIMESTAMP, 1, 15),
    "competitor_scrapes": make_scrape("page 3", LATE_TIMESTAMP, 11),
    "cost_changes": make_cost_change("sku 3", LATE_TIMESTAMP, 2),
    "app_events": make_event("search", 3, LATE_TIMESTAMP, "term 3"),
}


@pytest.mark.parametrize(
    ("name", "source"),
    [*(stream[:2] for stream in STREAMS), ("cost_history_merge", "cost_changes")],
)
def test_single_late_row_causes_minimal_write_amplification(
    spark, folder_with, tmp_path, name, source
):
    id_timestamp_pairs = [
        (n, f"2022-04-0{day} 12:20") for n in range(40) for day in (5, 6)
    ]
    data_dir = folder_with(
        order_lines=[
            make_order_line(f"sku {n}", ts, 1, 15) for n, ts in id_timestamp_pairs
        ],
        curated_links=[
            make_curated_link(f"sku {n}", f"page {n}") for n, _ in id_timestamp_pairs
        ],
        competitor_scrapes=[
            make_scrape(f"page {n}", ts, 10) for n, ts in id_timestamp_pairs
        ],
        cost_changes=[
            make_cost_change(f"sku {n}", ts, 1) for n, ts in id_timestamp_pairs
        ],
        app_events=[
            make_event(event_type, n, ts, f"term {n}", [("sku", f"term {n}", "1")])
            for n, ts in id_timestamp_pairs
            for event_type in ("search", "add_to_cart")
        ],
    )
    JOBS[name](spark, data_dir, output_dir=str(tmp_path))
    append_source_file(data_dir, source, [LATE_ROWS[source]])
    if name == "cost_history_merge":
        data_dir = folder_with(cost_changes=[LATE_ROWS[source]])
    with rows_written(tmp_path) as row_counts:
        JOBS[name](spark, data_dir, output_dir=str(tmp_path))
    assert 1 <= row_counts.total() <= 3
