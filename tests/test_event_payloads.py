"""Tests for semi-structured event payloads. The malformed payloads are synthetic."""

import pytest
from pyspark.sql.functions import col

from pricedesk.catalog import JOBS
from pricedesk.loads.events import (
    event_payload_catalog,
    load_events,
    read_stored_events,
)
from pricedesk.sources.reader import register_source_overrides
from pricedesk.specs import build_spec_sql
from tests.support.compare import assert_tables_equal, sorted_rows, run_sql
from tests.support.effort import get_executed_plan
from tests.support.tables import append_source_file, make_event

NOON = "2022-04-10 12:00"


@pytest.fixture(scope="module")
def variant_events(spark, messy_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("payloads"))
    load_events(spark, messy_dir, output_dir)
    return read_stored_events(spark, output_dir)


@pytest.mark.parametrize(
    ("job", "params_type"),
    [
        ("top_searched_products", "variant"),
        ("cart_add_lines", "variant"),
        (
            "latest_app_searches",
            "struct<session_id: string, search_term: string, other: int>",
        ),
        ("latest_app_searches", "map<string, string>"),
    ],
)
def test_search_results_match_for_parsed_and_json_string_payloads(
    spark, messy_dir, variant_events, job, params_type
):
    # Stored events are deduplicated, so join to the source IDs to restore the duplicates.
    source_ids_df = spark.read.parquet(f"{messy_dir}/app_events.parquet").select(
        "event_id"
    )
    events_df = variant_events.withColumn(
        "event_params", col("event_params").cast(params_type)
    )
    result_df = JOBS[job](
        spark,
        register_source_overrides(
            spark, messy_dir, app_events=events_df.join(source_ids_df, "event_id")
        ),
    )
    assert "from_json" not in get_executed_plan(result_df)
    assert_tables_equal(result_df.toArrow(), run_sql(messy_dir, build_spec_sql(job)))


def test_streaming_job_reads_variant_events(spark, messy_dir, variant_events, tmp_path):
    variant_events.write.partitionBy("event_date").parquet(
        f"{tmp_path}/app_events.parquet"
    )
    visits_df = JOBS["stream_app_visits"](spark, str(tmp_path))
    assert_tables_equal(
        visits_df.toArrow(), run_sql(messy_dir, build_spec_sql("stream_app_visits"))
    )


def test_catalog_counts_field_types_and_invalid_payloads_without_duplicates(
    spark, folder_with, tmp_path
):
    valid_payload = '{"session_id": 17, "a.b": {"c": 1}, "": [1], "yes": true, "no": null, "x": 1e999}'
    invalid_payloads = [
        "",
        "{",
        "null",
        "17",
        '"text"',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    payloads = [
        valid_payload,
        ' {"session\\u005fid" : "17"}\n',
        "{}",
        None,
        *invalid_payloads,
    ]
    events = [
        make_event("view", None, NOON, event_params=payload) for payload in payloads
    ]
    cart_event = make_event(
        "view", 17, NOON, items=[("a", None, "1"), None], event_params="{}"
    )
    data_dir = folder_with(app_events=events + events[:3])
    load_events(spark, data_dir, str(tmp_path))
    append_source_file(data_dir, "app_events", [*events, cart_event])
    catalog_df = event_payload_catalog(spark, data_dir, str(tmp_path))
    assert sorted_rows(
        catalog_df, "origin", "member", "value_type", "occurrences", "session_count"
    ) == [
        ("items", "item_id", "null", 1, 0),
        ("items", "item_id", "string", 1, 0),
        ("items", "item_name", "null", 2, 0),
        ("items", "quantity", "null", 1, 0),
        ("items", "quantity", "string", 1, 0),
        ("params", None, "invalid", len(invalid_payloads), 0),
        ("params", None, "missing", 1, 0),
        ("params", "", "array", 1, 1),
        ("params", "a.b", "object", 1, 1),
        ("params", "no", "null", 1, 1),
        ("params", "session_id", "number", 1, 1),
        ("params", "session_id", "string", 1, 1),
        ("params", "x", "number", 1, 1),
        ("params", "yes", "boolean", 1, 1),
    ]
    stored_df = read_stored_events(spark, str(tmp_path))
    assert {("event_params", "variant"), ("cart_items", "variant")} <= set(
        stored_df.dtypes
    )
    invalid_rows = sorted_rows(
        stored_df.where("invalid_params IS NOT NULL"), "invalid_params"
    )
    assert invalid_rows == [(payload,) for payload in sorted(invalid_payloads)]
