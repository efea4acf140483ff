"""Parsing and cleaning of raw app events into searches and cart lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    transform,
    trim,
    upper,
    variant_get,
    when,
)

from pricedesk.functions.dates import time_bucket
from pricedesk.functions.json_text import parse_fields
from pricedesk.functions.text import clean_text
from pricedesk.operators.neighbours import with_nearest_values
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import read_source

APP_PLATFORMS = ("IOS", "ANDROID")

SEARCH_COLUMNS = ["session_id", "search_term", "event_ts", "facility_id"]

_EVENT_PARAM_KEYS = ("session_id", "search_term")
_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,3})?\z"


def is_event(name: str) -> Column:
    """Return a predicate that matches events with the given name."""
    return col("event_name") == name


def is_app_event() -> Column:
    """Return a predicate that matches events from the mobile apps."""
    return col("platform").isin(*APP_PLATFORMS)


def platform_group() -> Column:
    """Return the platform, mapping the mobile platforms to ``'APP'``."""
    return when(is_app_event(), "APP").otherwise(col("platform"))


def with_event_params(events: DataFrame) -> DataFrame:
    """Add ``session_id`` and the normalised ``search_term`` from ``event_params``.

    ``event_params`` may be a JSON string or a VARIANT. Missing or malformed values become null,
    as do terms that are empty after normalisation.
    """
    params = col("event_params")
    if dict(events.dtypes)["event_params"] == "variant":
        field_exprs = (
            variant_get(params, f"$.{name}", "string").alias(name)
            for name in _EVENT_PARAM_KEYS
        )
        parsed_params = struct(*field_exprs)
    else:
        parsed_params = parse_fields(params, *_EVENT_PARAM_KEYS)

    def normalise_params(fields: Column) -> Column:
        return struct(
            fields["session_id"].alias("session_id"),
            clean_text(fields["search_term"]).alias("search_term"),
        )

    # Use a generator so the columns are evaluated once. Plain expressions would be inlined into
    # every downstream filter, repeating the parsing and normalisation for each event.
    parsed_events = events.select(
        "*", inline(transform(array(parsed_params), normalise_params))
    )
    return parsed_events.withColumn("search_term", nullif("search_term", lit("")))


def search_events(events: DataFrame) -> DataFrame:
    """Return search events with a non-empty normalised term, with or without a session ID."""
    return with_event_params(events.where(is_event("search"))).where(
        isnotnull("search_term")
    )


def session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``session_id``."""
    return with_event_params(events).where(isnotnull("session_id"))


def filter_to_search_window(events: DataFrame, settings: Settings) -> DataFrame:
    """Filter events to the date range used to measure search demand."""
    return events.where(col("event_date").between(*settings.search_window))


def _serving_facility(settings: Settings) -> Column:
    ids_by_region = {
        facility.app_region: facility.app_id for facility in settings.facilities
    }
    default_id = lit(ids_by_region.pop(None, settings.home.app_id))
    region_exprs = (
        when(col("geo_region") == region, app_id)
        for region, app_id in ids_by_region.items()
    )
    return coalesce(*region_exprs, default_id)


def app_searches(events: DataFrame, settings: Settings) -> DataFrame:
    """Return in-market app searches that have a session ID, adding the serving ``facility_id``."""
    is_in_market = (col("geo_country") == settings.app_country) & isnotnull(
        "geo_region"
    )
    searches = search_events(events.where(is_app_event() & is_in_market)).where(
        isnotnull("session_id")
    )
    return searches.withColumn("facility_id", _serving_facility(settings))


def _recency_sort_key() -> Column:
    """Return a sort key whose maximum is the latest search, breaking ties by lowest facility ID."""
    return struct("event_ts", (-col("facility_id")).alias("minus_facility_id"))


def latest_searches_per_day(searches: DataFrame) -> DataFrame:
    """Keep the latest ``app_searches`` row per day, session, platform and term.

    This retains every row that ``deduplicate_searches`` could select for any date range.
    """
    keys = ["event_date", "session_id", "platform", "search_term"]
    latest = (
        searches.groupBy(keys)
        .agg(F.max(_recency_sort_key()).alias("latest"))
        .select(*keys, "latest.*")
    )
    return latest.withColumn("facility_id", -col("minus_facility_id")).drop(
        "minus_facility_id"
    )


def deduplicate_searches(searches: DataFrame) -> DataFrame:
    """Keep the latest ``app_searches`` row per session, platform and term."""
    latest_per_platform = [
        F.max(when(col("platform") == name, _recency_sort_key()))
        for name in APP_PLATFORMS
    ]
    return (
        searches.groupBy("session_id", "search_term")
        .agg(array_distinct(array(*latest_per_platform)).alias("per_platform"))
        .select("session_id", "search_term", inline("per_platform"))
        .where(isnotnull("event_ts"))
        .withColumn("facility_id", -col("minus_facility_id"))
        .select(*SEARCH_COLUMNS)
    )


def latest_searches(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest app search per session, platform and term within the search window."""
    return deduplicate_searches(
        app_searches(filter_to_search_window(events, settings), settings)
    )


def with_next_in_session(searches: DataFrame, value_col: str) -> DataFrame:
    """Add ``next_<value_col>``, the next non-null value among the session's later searches.

    Sessions are sorted in hourly buckets to limit skew, as many users share a fallback session ID.
    """
    return with_nearest_values(
        searches.withColumn("hour", time_bucket(col("event_ts"), 60)),
        ["session_id"],
        ["event_ts", "search_term", "facility_id"],
        value_col,
        split_by="hour",
    ).drop("hour", f"previous_{value_col}")


def flag_refined_searches(searches: DataFrame) -> DataFrame:
    """Add ``refined``, true if the session's next term contains or is contained in this one."""
    term = col("search_term")
    next_term = col("next_search_term")
    is_refined = next_term.isNotNull() & (
        term.contains(next_term) | next_term.contains(term)
    )
    searches_with_next = with_next_in_session(searches, "search_term")
    return searches_with_next.withColumn("refined", is_refined).drop("next_search_term")


def drop_refined_searches(searches: DataFrame) -> DataFrame:
    """Drop searches that were refined by the next search in the session."""
    return (
        flag_refined_searches(searches).where(~col("refined")).select(*SEARCH_COLUMNS)
    )


def final_searches(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the deduplicated searches in the search window, excluding refined searches."""
    return drop_refined_searches(latest_searches(events, settings))


def cart_additions(events: DataFrame) -> DataFrame:
    """Explode non-web add-to-cart events into one row per item."""
    cart_events = events.where(is_event("add_to_cart") & (col("platform") != "WEB"))
    quantity = trim("quantity")
    return (
        with_event_params(cart_events)
        .select("*", inline("cart_items"))
        .select(
            "event_date",
            "event_id",
            "session_id",
            platform_group().alias("platform"),
            "event_ts",
            trim("item_id").alias("sku"),
            upper(trim("item_name")).alias("item_name"),
            when(quantity.rlike(_NUMBER_PATTERN), quantity)
            .cast("decimal(18,3)")
            .alias("quantity"),
        )
    )


def cart_lines(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``cart_additions`` within the search window."""
    return cart_additions(filter_to_search_window(events, settings)).drop("event_date")


def latest_app_searches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the search window's latest normalised app search per session, platform and term."""
    return latest_searches(read_source(spark, data_dir, "app_events"), settings)


def final_app_searches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest app searches, excluding those refined by the session's next search."""
    return final_searches(read_source(spark, data_dir, "app_events"), settings)


def cart_add_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the non-web add-to-cart events in the search window as one typed row per item."""
    return cart_lines(read_source(spark, data_dir, "app_events"), settings)
