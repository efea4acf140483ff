"""Health checks for the manually curated competitor links."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit, when

from pricedesk.functions.text import normalize_url
from pricedesk.operators.joins import look_up
from pricedesk.plans.competitors.matches import filter_complete_pairs
from pricedesk.plans.competitors.matrix import to_curated_link_format
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

# A link is fresh if its latest price is at most this many days old on the run date.
FRESH_DAYS = 7


def classify_links(
    curated_links: DataFrame, scrapes: DataFrame, settings: Settings
) -> DataFrame:
    """Classify each link as fresh, stale, mistyped or dead.

    A mistyped link has no prices, but its normalized URL matches a scraped page.
    """
    link = col("product_link")
    page = normalize_url("product_link").alias("page")
    priced_day = when(col("current_price") > 0, col("effective_day"))
    scrape_stats = (
        scrapes.where(col("site").isin(settings.competitor_codes))
        .groupBy(to_curated_link_format(link, settings).alias("product_link"))
        .agg(
            count_distinct(priced_day).alias("days"),
            F.max(priced_day).alias("last_priced_day"),
        )
    )
    known_pages = scrapes.select(page, lit(True).alias("known"))
    links = filter_complete_pairs(curated_links).select("sku", link, page)
    state = (
        when(
            col("last_priced_day") >= settings.run_date - timedelta(FRESH_DAYS), "fresh"
        )
        .when(isnotnull("days"), "stale")
        .when(col("known"), "mistyped")
        .otherwise("dead")
    )
    links_with_stats = look_up(links.distinct(), scrape_stats, ["product_link"])
    return look_up(links_with_stats, known_pages.distinct(), ["page"]).select(
        "sku",
        link,
        coalesce("days", lit(0)).alias("priced_days"),
        "last_priced_day",
        state.alias("link_state"),
    )


def curated_link_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which curated links still return prices and which are stale, mistyped or dead."""
    sources = Sources.from_folder(spark, data_dir)
    return classify_links(sources.curated_links, sources.competitor_scrapes, settings)
