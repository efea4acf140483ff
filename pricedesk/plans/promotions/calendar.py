"""Deduplicate the two promotion calendars to one entry per product, state and day.

``tracking`` is maintained manually and takes precedence; ``offers`` is the shop's own history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    to_date,
    upper,
    when,
)

from pricedesk.functions.money import PRICE_TYPE
from pricedesk.operators.partitions import repartition_unless_skewed
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import read_source

FEEDS = ("tracking", "offers")

# Matches placeholder SKUs in the manually maintained calendar.
PLACEHOLDER_SKU_PATTERN = "(?i)nuevo|crear"


def filter_valid_entries(promo_calendar: DataFrame, settings: Settings) -> DataFrame:
    """Keep the configured country's valid entries, add ``promo_day`` and uppercase the state."""
    feed, state = col("feed"), col("state_code")
    tracked_states = [facility.tracking_state for facility in settings.facilities]
    is_valid_tracking = state.isin(tracked_states) & ~col("sku").rlike(
        PLACEHOLDER_SKU_PATTERN
    )
    return promo_calendar.where(
        (col("country") == settings.country)
        & (isnotnull("sku") & isnotnull("effective_at") & state.isNotNull())
        & ((feed == "offers") | ((feed == "tracking") & is_valid_tracking))
    ).withColumns({"promo_day": to_date("effective_at"), "state_code": upper(state)})


def _sortable_entry() -> Column:
    """Return a struct that orders entries by effective time, then campaign and price, nulls last."""
    return struct(
        "effective_at",
        isnull("campaign"),
        "campaign",
        isnull("regular_price"),
        "regular_price",
    )


def _pivot_feeds(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and pivot each feed's first entry into a column named after the feed."""
    return entries.groupBy(*keys).agg(
        *(
            F.min(when(col("feed") == feed, _sortable_entry())).alias(feed)
            for feed in FEEDS
        )
    )


def get_first_entries(promo_calendar: DataFrame, settings: Settings) -> DataFrame:
    """Return the campaign and price of the earliest entry per feed, day, state and product."""
    keys = ["feed", "promo_day", "state_code", "sku"]
    return (
        filter_valid_entries(promo_calendar, settings)
        .groupBy(*keys)
        .agg(F.min(_sortable_entry()).alias("first"))
        .select(*keys, "first.campaign", "first.regular_price")
    )


def resolve_effective_promotions(
    promo_calendar: DataFrame,
    settings: Settings,
    whole_offer_prices: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the effective campaign and regular price per day and product at the home facility.

    Each value comes from ``tracking``, falling back to ``offers``. ``whole_offer_prices`` rounds
    the ``offers`` prices to whole amounts. Set ``num_partitions`` to avoid a shuffle when joining
    the result to a DataFrame partitioned by ``sku`` into that many partitions.
    """
    home = settings.home
    home_state = when(col("feed") == "tracking", home.tracking_state).otherwise(
        home.offers_state
    )
    entries = filter_valid_entries(promo_calendar, settings).where(
        col("state_code") == home_state
    )
    if num_partitions:
        entries = repartition_unless_skewed(entries, "sku", num_partitions)
    offer_price = col("offers.regular_price")
    if whole_offer_prices:
        offer_price = F.round(offer_price).cast(PRICE_TYPE)
    return _pivot_feeds(entries, "sku", "promo_day").select(
        "sku",
        "promo_day",
        coalesce("tracking.campaign", "offers.campaign").alias("campaign"),
        coalesce("tracking.regular_price", offer_price).alias("regular_price"),
    )


def get_promoted_days(promo_calendar: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows of ``resolve_effective_promotions`` with a non-null campaign."""
    return resolve_effective_promotions(promo_calendar, settings).where(
        isnotnull("campaign")
    )


def find_feed_conflicts(promo_calendar: DataFrame, settings: Settings) -> DataFrame:
    """Compare the feeds' first entries per day, state and product, and return the mismatches."""
    state = col("state_code")
    is_tracking = col("feed") == "tracking"
    mapped_states = (
        when(is_tracking & (state == facility.tracking_state), facility.offers_state)
        for facility in settings.facilities
    )
    normalized_state = coalesce(*mapped_states, state).alias("state_code")
    tracking = col("tracking")
    offers = col("offers")
    conflict_kind = (
        when(offers.isNull(), "tracking_only")
        .when(tracking.isNull(), "offers_only")
        .when(~tracking["campaign"].eqNullSafe(offers["campaign"]), "campaign")
        .when(~tracking["regular_price"].eqNullSafe(offers["regular_price"]), "price")
    )
    return (
        filter_valid_entries(promo_calendar, settings)
        .transform(_pivot_feeds, "promo_day", normalized_state, "sku")
        .select(
            "promo_day",
            "state_code",
            "sku",
            conflict_kind.alias("conflict_kind"),
            *(col(f"{feed}.campaign").alias(f"{feed}_campaign") for feed in FEEDS),
            *(col(f"{feed}.regular_price").alias(f"{feed}_price") for feed in FEEDS),
        )
        .where(isnotnull("conflict_kind"))
    )


def daily_promotions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate each promotion calendar to its earliest entry per day, product and state."""
    return get_first_entries(read_source(spark, data_dir, "promo_calendar"), settings)


def promo_feed_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return entries that are missing from one promotion calendar or differ between the two."""
    return find_feed_conflicts(read_source(spark, data_dir, "promo_calendar"), settings)
