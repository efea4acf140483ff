"""Streaming ingestion that routes raw app events to one table per event type."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, isnull, lit, when
from pyspark.sql.types import StructType

from pricedesk.concurrency import run_concurrently
from pricedesk.plans.search.events import is_event, with_event_params
from pricedesk.sources.reader import stream_source
from pricedesk.sources.schemas import SCHEMAS
from pricedesk.sources.scratch import materialize, get_scratch_dir
from pricedesk.sources.stored_table import StoredTable
from pricedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    event_log,
    run_stream,
)

# Maps each output table to the routes written to it.
ROUTES = {
    "search": ("search",),
    "cart": ("cart",),
    "other": ("other",),
    "quarantine": ("no_session", "no_term", "no_items"),
}


def event_table(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Return a table from ``ROUTES``, holding full events plus session, search term and route."""
    derived_fields = StructType.fromDDL(
        "session_id string, search_term string, route string"
    )
    schema = StructType([*SCHEMAS["app_events"], *derived_fields])
    return event_log(spark, f"{output_dir}/events/{name}", schema, "event_date")


def route_events(events: DataFrame) -> DataFrame:
    """Add the ``session_id``, ``search_term`` and ``route`` columns."""
    has_items = coalesce(array_size("cart_items"), lit(0)) > 0
    route = (
        when(isnull("session_id"), "no_session")
        .when(
            is_event("search"),
            when(isnull("search_term"), "no_term").otherwise("search"),
        )
        .when(is_event("add_to_cart"), when(has_items, "cart").otherwise("no_items"))
        .otherwise("other")
    )
    return with_event_params(events).withColumn("route", route)


def stream_app_events_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate app events into search, cart and other tables, and quarantine invalid ones."""
    output_dir = output_dir or get_scratch_dir(spark)
    tables = {name: event_table(spark, output_dir, name) for name in ROUTES}

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        events = materialize(route_events(batch.distinct()))

        def append_new_events(name: str) -> None:
            routed_events = events.where(col("route").isin(*ROUTES[name]))
            tables[name].append(tables[name].unseen(routed_events), batch_id)

        run_concurrently(spark, *(partial(append_new_events, name) for name in ROUTES))

    source_stream = stream_source(spark, data_dir, "app_events", pace.files_per_batch)
    run_stream(source_stream, apply_batch, f"{output_dir}/events", pace)
    item_count = coalesce(F.sum(array_size("cart_items")), lit(0))
    return (
        reduce(DataFrame.union, (table.read() for table in tables.values()))
        .groupBy("event_date", "route")
        .agg(count("*").alias("event_count"), item_count.alias("item_count"))
    )
