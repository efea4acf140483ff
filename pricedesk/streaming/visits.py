"""Streaming sessionization that splits app sessions into visits by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from pricedesk.functions.dates import time_bucket
from pricedesk.plans.search.events import is_event, session_events
from pricedesk.sources.key_filters import hash_bucket
from pricedesk.sources.keyed_table import KeyedTable
from pricedesk.sources.reader import stream_source
from pricedesk.sources.scratch import materialize, get_scratch_dir, scratch_scope
from pricedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_new_events,
    event_log,
    run_stream,
)

# A visit ends when the gap between consecutive events exceeds this threshold.
INACTIVITY_GAP_MINUTES = 30

_INACTIVITY_GAP = timedelta(minutes=INACTIVITY_GAP_MINUTES)
_KEY_COLUMNS = ["session_id", "visit_start"]
_COUNT_COLUMNS = ("event_count", "search_count", "cart_count")
_EVENTS_SCHEMA = "event_id bigint, event_ts timestamp_ntz"
_VISITS_SCHEMA = """
    session_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint,
    search_count bigint, cart_count bigint
"""


def visit_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the visits table, keyed by session id and visit start time."""
    path = f"{output_dir}/app_visits/visits"
    return KeyedTable(
        spark, path, _KEY_COLUMNS, _VISITS_SCHEMA, hash_bucket("session_id")
    )


def aggregate_partial_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into partial visits by session and time bucket.

    Buckets are as wide as the inactivity gap, so none can span two visits. This reduces even the
    busiest session to a few dozen rows per day before sorting.
    """
    return (
        events.groupBy(
            "session_id",
            time_bucket(col("event_ts"), INACTIVITY_GAP_MINUTES).alias("slot"),
        )
        .agg(
            F.min("event_ts").alias("visit_start"),
            F.max("event_ts").alias("visit_end"),
            count("*").alias("event_count"),
            count_if(is_event("search")).alias("search_count"),
            count_if(is_event("add_to_cart")).alias("cart_count"),
        )
        .drop("slot")
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge a session's partial and stored visits that are within the inactivity gap of each other."""
    window = Window.partitionBy("session_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "after_silence", col("visit_start") > previous_end + _INACTIVITY_GAP
        )
        .withColumn("visit", count_if("after_silence").over(window))
        .groupBy("session_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("visit")
    )


def upsert_visits(
    visits: KeyedTable, partial_visits: DataFrame, change_id: str | None = None
) -> None:
    """Upsert only the visits that ``partial_visits`` create, extend or merge.

    The session's other visits are not rewritten, so the cost of a batch does not grow for
    long-lived sessions, such as a kiosk session that lasts for years.
    """
    if not visits.partitions():
        visits.upsert(merge_visits(partial_visits), change_id)
        return
    with scratch_scope(visits.spark):
        new_visits = materialize(merge_visits(partial_visits))
        merge_bounds = new_visits.select(
            col("session_id").alias("session"),
            (col("visit_start") - _INACTIVITY_GAP).alias("since"),
            (col("visit_end") + _INACTIVITY_GAP).alias("until"),
        )
        overlaps = expr(
            "session_id = session AND visit_end >= since AND visit_start <= until"
        )
        affected_visits = materialize(
            visits.around(new_visits).join(merge_bounds, overlaps, "left_semi")
        )
        merged_visits = merge_visits(new_visits.unionByName(affected_visits))
        stale_keys = affected_visits.select(_KEY_COLUMNS).join(
            merged_visits, _KEY_COLUMNS, "left_anti"
        )
        visits.upsert(merged_visits, change_id, cleared=stale_keys)


def stream_app_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Split sessions into visits using a 30-minute inactivity gap; late events may merge visits."""
    output_dir = output_dir or get_scratch_dir(spark)
    base_dir = f"{output_dir}/app_visits"
    visits = visit_table(spark, output_dir)
    processed_events = event_log(spark, f"{base_dir}/events", _EVENTS_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        def update_visits(events: DataFrame) -> None:
            upsert_visits(visits, aggregate_partial_visits(events), batch_id)

        apply_new_events(batch, batch_id, processed_events, visits, update_visits)

    source_stream = stream_source(spark, data_dir, "app_events", pace.files_per_batch)
    events = session_events(source_stream).select(
        "event_id", "event_ts", "event_name", "session_id"
    )
    run_stream(events, apply_batch, base_dir, pace)
    return visits.read()
