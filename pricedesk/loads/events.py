"""Store app events with VARIANT payloads and build a catalog of the payload fields.

The JSON is parsed once at load time, and no field is lost to a fixed schema. The search jobs read
stored events the same way as raw events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    to_variant_object,
    variant_get,
    when,
)

from pricedesk.functions.json_text import parse_object, value_kind
from pricedesk.sources.arrivals import bookmarks_of, find_arrivals
from pricedesk.sources.reader import cast_to_source_schema
from pricedesk.sources.schemas import SCHEMAS
from pricedesk.sources.scratch import get_scratch_dir
from pricedesk.sources.stored_table import StoredTable

ITEM_FIELDS = SCHEMAS["app_events"]["cart_items"].dataType.elementType.names


def event_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of deduplicated events, with the schema from ``with_variant_payloads``."""
    path = f"{output_dir}/event_payloads"
    return StoredTable(
        spark, path, partition_by=col("event_date"), sort_by=["event_id"]
    )


def read_stored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored events as the ``app_events`` source.

    The result can be used with ``register_source_overrides`` or ``Sources.replace``.
    """
    return event_table(spark, output_dir).read_by_day("event_date")


def with_variant_payloads(events: DataFrame) -> DataFrame:
    """Convert event parameters and cart items to VARIANT.

    Parameter text that is not a JSON object is kept in ``invalid_params``.
    """
    parsed = events.withColumn("parsed", parse_object(col("event_params")))
    payloads = {
        "event_params": col("parsed"),
        "cart_items": to_variant_object("cart_items"),
        "invalid_params": when(isnull("parsed"), col("event_params")),
    }
    return parsed.withColumns(payloads).drop("parsed")


def load_events(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Store the events that have arrived since the last load. Safe to interrupt and rerun."""
    table = event_table(spark, output_dir)
    bookmarks = table.store.manifest().notes.get("bookmarks", {})
    arrivals = find_arrivals(spark, data_dir, ["app_events"], bookmarks)
    if (incoming_events := arrivals["app_events"].new) is None:
        return
    with table.store.transaction() as manifest:
        manifest.notes["bookmarks"] = bookmarks_of(arrivals)
        new_events = table.unseen(
            cast_to_source_schema("app_events", incoming_events)
        ).dropDuplicates(["event_id"])
        table.append(with_variant_payloads(new_events))


def build_payload_catalog(events: DataFrame) -> DataFrame:
    """Return occurrences, session count and date range per field and type in stored events."""
    session_id = variant_get("event_params", "$.session_id", "string")
    events = events.withColumn("session_id", session_id)
    return (
        _parameter_occurrences(events)
        .union(_item_occurrences(events))
        .groupBy("event_name", "origin", "member", "value_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("session_id").alias("session_count"),
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
    )


def _parameter_occurrences(events: DataFrame) -> DataFrame:
    fields = events.sparkSession.tvf.variant_explode_outer(col("event_params").outer())
    value_type = (
        when(isnotnull("invalid_params"), "invalid")
        .when(isnull("event_params"), "missing")
        .when(isnotnull("key"), value_kind(col("value")))
    )
    occurrences = _select_occurrences(
        events.lateralJoin(fields), "params", col("key"), value_type
    )
    return occurrences.where(isnotnull("value_type"))


def _item_occurrences(events: DataFrame) -> DataFrame:
    items = events.sparkSession.tvf.variant_explode(col("cart_items").outer())
    values = (variant_get("value", f"$.{name}", "variant") for name in ITEM_FIELDS)
    value_types = map_from_arrays(lit(ITEM_FIELDS), array(*map(value_kind, values)))
    fields = events.lateralJoin(items).select(
        "*", explode(value_types).alias("name", "kind")
    )
    return _select_occurrences(fields, "items", col("name"), col("kind"))


def _select_occurrences(
    df: DataFrame, origin: str, field_name: Column, value_type: Column
) -> DataFrame:
    field_columns = (
        lit(origin).alias("origin"),
        field_name.alias("member"),
        value_type.alias("value_type"),
    )
    return df.select("event_name", "event_date", "session_id", *field_columns)


def event_payload_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store new app events as VARIANT and catalog fields and types to find data quality issues."""
    output_dir = output_dir or get_scratch_dir(spark)
    load_events(spark, data_dir, output_dir)
    return build_payload_catalog(read_stored_events(spark, output_dir))
