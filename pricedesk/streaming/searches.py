"""Streaming jobs for trending app search terms and search-to-cart attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    trim,
    when,
    window,
)

from pricedesk.functions.dates import seconds_between, time_bucket, week_start
from pricedesk.functions.text import clean_text
from pricedesk.operators.containment import join_containing
from pricedesk.plans.search.events import (
    is_event,
    is_app_event,
    search_events,
    session_events,
)
from pricedesk.sources.keyed_table import KeyedTable
from pricedesk.sources.reader import stream_source
from pricedesk.sources.scratch import get_scratch_dir
from pricedesk.sources.stored_table import StoredTable
from pricedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_new_events,
    event_log,
    run_stream,
)

# Duration and slide interval of the sliding windows used to count searches.
TREND_WINDOW_DURATION = "6 hours"
TREND_SLIDE_DURATION = "3 hours"
MIN_TRENDING_SEARCHES = 2

# Maximum delay between a search and an add-to-cart event attributed to it.
ATTRIBUTION_WINDOW_MINUTES = 30

_SEARCHES_SCHEMA = "event_id bigint, event_ts timestamp_ntz, search_term string"
_TERM_COUNTS_SCHEMA = """
    period_start timestamp_ntz, search_term string, period_end timestamp_ntz,
    search_count bigint, last_search_ts timestamp_ntz
"""
_ACTIVITY_SCHEMA = f"{_SEARCHES_SCHEMA}, session_id string, items array<struct<sku: string, name: string>>"
_ATTRIBUTIONS_SCHEMA = """
    search_event_id bigint, cart_event_id bigint, sku string, session_id string,
    search_term string, delay_seconds bigint, searched_at timestamp_ntz
"""


def explode_trend_windows(searches: DataFrame) -> DataFrame:
    """Expand each search into one row per sliding window that contains it, with a count of 1."""
    return searches.select(
        "*", window("event_ts", TREND_WINDOW_DURATION, TREND_SLIDE_DURATION)
    ).select(
        col("window.start").alias("period_start"),
        "search_term",
        col("window.end").alias("period_end"),
        lit(1).alias("search_count"),
        col("event_ts").alias("last_search_ts"),
    )


def add_up_counts(counts: DataFrame) -> DataFrame:
    """Sum new and stored counts per window and search term."""
    return counts.groupBy("period_start", "search_term", "period_end").agg(
        F.sum("search_count").alias("search_count"),
        F.max("last_search_ts").alias("last_search_ts"),
    )


def search_and_cart_events(events: DataFrame) -> DataFrame:
    """Return app searches with their term and add-to-cart events with their cleaned ``items``."""

    def clean_item(item: Column) -> Column:
        sku = trim(item["item_id"])
        name = clean_text(item["item_name"])
        return struct(sku.alias("sku"), name.alias("name"))

    is_search = is_event("search")
    is_cart_add = is_event("add_to_cart")
    return session_events(
        events.where(is_app_event() & (is_search | is_cart_add))
    ).select(
        "event_id",
        "event_ts",
        when(is_search, col("search_term")).alias("search_term"),
        "session_id",
        when(is_cart_add, transform("cart_items", clean_item)).alias("items"),
    )


def attribute_carts(events: DataFrame) -> DataFrame:
    """Join searches to matching cart items in the attribution window, where either event ``is_new``.

    Each search is joined to cart events in its own time bucket and the next, rather than the whole
    session. New searches join to all of those cart events; stored searches join only to new ones.
    """
    event = struct("event_id", "event_ts")
    is_new = col("is_new")
    searches = events.where(isnotnull("search_term")).select(
        "session_id",
        explode(array(_attribution_slot(), _attribution_slot() + 1)).alias("slot"),
        is_new.alias("new_search"),
        "search_term",
        event.alias("search"),
    )
    cart_items = events.select(
        "session_id",
        _attribution_slot().alias("slot"),
        inline("items"),
        event.alias("cart"),
        is_new,
    ).withColumn("new_search", explode(array_distinct(array(lit(True), ~is_new))))
    join_keys = ["session_id", "slot", "new_search"]
    searched_at = col("search.event_ts")
    added_at = col("cart.event_ts")
    return (
        join_containing(searches, cart_items, join_keys, "search_term", "name")
        .where(
            added_at.between(
                searched_at, searched_at + timedelta(minutes=ATTRIBUTION_WINDOW_MINUTES)
            )
        )
        .where(isnotnull("sku"))
        .select(
            col("search.event_id").alias("search_event_id"),
            col("cart.event_id").alias("cart_event_id"),
            "sku",
            "session_id",
            "search_term",
            seconds_between(searched_at, added_at).alias("delay_seconds"),
            searched_at.alias("searched_at"),
        )
        .distinct()
    )


def _attribution_slot() -> Column:
    return time_bucket(col("event_ts"), ATTRIBUTION_WINDOW_MINUTES)


def _with_adjacent_stored_events(
    new_events: DataFrame, processed_events: StoredTable
) -> DataFrame:
    """Union new events with their sessions' stored events in the same or an adjacent time bucket."""
    flagged_events = new_events.withColumn("is_new", lit(True))
    if not processed_events.partitions():
        return flagged_events
    ts = col("event_ts")
    max_delay = timedelta(minutes=ATTRIBUTION_WINDOW_MINUTES)
    expanded = new_events.withColumn(
        "event_ts", explode(array(ts - max_delay, ts, ts + max_delay))
    )
    partitions, min_ts, max_ts = expanded.agg(
        collect_set(processed_events.partition),
        F.min(ts).cast("string"),
        F.max(ts).cast("string"),
    ).first()
    in_range = ts.between(
        lit(min_ts).cast("timestamp_ntz"), lit(max_ts).cast("timestamp_ntz")
    )
    buckets = expanded.select(
        "session_id", _attribution_slot().alias("slot")
    ).distinct()
    stored = (
        processed_events.read(partitions)
        .where(in_range)
        .withColumn("slot", _attribution_slot())
    )
    adjacent_events = stored.join(buckets, buckets.columns, "left_semi").drop("slot")
    return flagged_events.unionByName(adjacent_events.withColumn("is_new", lit(False)))


def stream_trending_search_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally count app search terms over six-hour sliding windows to detect spikes."""
    base_dir = f"{output_dir or get_scratch_dir(spark)}/trending_terms"
    processed_events = event_log(spark, f"{base_dir}/searches", _SEARCHES_SCHEMA)
    keys = ["search_term", "period_start"]
    counts = KeyedTable(
        spark,
        f"{base_dir}/counts",
        keys,
        _TERM_COUNTS_SCHEMA,
        week_start("period_start"),
    )

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        def update_counts(searches: DataFrame) -> None:
            counts.merge(explode_trend_windows(searches), add_up_counts, batch_id)

        apply_new_events(batch, batch_id, processed_events, counts, update_counts)

    source_stream = stream_source(spark, data_dir, "app_events", pace.files_per_batch)
    searches = search_events(source_stream.where(is_app_event())).select(
        *processed_events.schema.names
    )
    run_stream(searches, apply_batch, base_dir, pace)
    return counts.read().where(col("search_count") >= MIN_TRENDING_SEARCHES)


def stream_search_cart_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Attribute cart additions to matching searches from the session's preceding 30 minutes."""
    base_dir = f"{output_dir or get_scratch_dir(spark)}/search_attribution"
    processed_events = event_log(spark, f"{base_dir}/activity", _ACTIVITY_SCHEMA)
    target = StoredTable(
        spark, f"{base_dir}/links", _ATTRIBUTIONS_SCHEMA, week_start("searched_at")
    )

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        def append_attributions(events: DataFrame) -> None:
            target.append(
                attribute_carts(_with_adjacent_stored_events(events, processed_events)),
                batch_id,
            )

        apply_new_events(batch, batch_id, processed_events, target, append_attributions)

    source_stream = stream_source(spark, data_dir, "app_events", pace.files_per_batch)
    run_stream(search_and_cart_events(source_stream), apply_batch, base_dir, pace)
    return target.read().drop("searched_at")
