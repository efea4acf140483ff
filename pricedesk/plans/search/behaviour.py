"""Search performance metrics: unmet terms, the search-to-checkout funnel and term completions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from pricedesk.functions.money import ratio
from pricedesk.operators.containment import find_terms
from pricedesk.operators.joins import look_up
from pricedesk.operators.ranking import top_n_per_group
from pricedesk.plans.search.demand import match_searches, get_product_names
from pricedesk.plans.search.events import (
    SEARCH_COLUMNS,
    final_searches,
    is_event,
    latest_searches,
    flag_refined_searches,
    platform_group,
    session_events,
    with_next_in_session,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source
from pricedesk.sources.scratch import materialize

MIN_UNMET_SEARCHES = 3
COMPLETIONS_PER_TERM = 3


def find_unmet_terms(sources: Sources, settings: Settings) -> DataFrame:
    """Find terms that often have no matching cart addition, and count their catalog matches."""
    searches = materialize(final_searches(sources.app_events, settings))
    matched_searches = match_searches(searches, sources, settings).select(
        *SEARCH_COLUMNS, lit(1).alias("met")
    )
    is_unmet = isnull("met")
    unmet_terms = materialize(
        searches.join(matched_searches.distinct(), SEARCH_COLUMNS, "left")
        .groupBy("search_term")
        .agg(
            count("*").alias("search_count"),
            count_if(is_unmet).alias("unmet_count"),
            count_distinct(when(is_unmet, col("session_id"))).alias("unmet_sessions"),
        )
        .where(col("unmet_count") >= MIN_UNMET_SEARCHES)
        .withColumn("unmet_rate", ratio(col("unmet_count"), col("search_count")))
    )
    product_names = materialize(get_product_names(sources.logistics_skus, settings))
    catalog_counts = (
        find_terms(unmet_terms, product_names, [], "search_term", "product")
        .groupBy("search_term")
        .agg(count_distinct("sku").alias("catalog_skus"))
    )
    return unmet_terms.join(catalog_counts, "search_term", "left").fillna(
        {"catalog_skus": 0}
    )


def build_search_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each funnel step (search, cart, checkout) by start date and platform.

    Each step needs only a min or max timestamp, so session events are never sorted or collected.
    """
    event_ts = col("event_ts")
    sessions = materialize(
        session_events(events)
        .groupBy("session_id")
        .agg(
            F.min(
                struct(event_ts, "event_id", platform_group().alias("platform"))
            ).alias("first"),
            F.min(when(is_event("search"), event_ts)).alias("first_search"),
            F.max(when(is_event("begin_checkout"), event_ts)).alias("last_checkout"),
        )
    )
    first_cart_adds = (
        session_events(events.where(is_event("add_to_cart")))
        .transform(look_up, sessions, ["session_id"])
        .where(event_ts > col("first_search"))
        .groupBy("session_id")
        .agg(F.min(event_ts).alias("first_cart"))
    )
    return (
        sessions.join(first_cart_adds, "session_id", "left")
        .groupBy(to_date("first.event_ts").alias("session_day"), "first.platform")
        .agg(
            count("*").alias("session_count"),
            count("first_search").alias("searched"),
            count("first_cart").alias("carted"),
            count_if(col("last_checkout") > col("first_cart")).alias("checked_out"),
        )
    )


def find_term_completions(searches: DataFrame) -> DataFrame:
    """For each refined term, rank the final terms that most often end its refinement chain."""
    term = col("search_term")
    is_refined = col("refined")
    flagged_searches = materialize(flag_refined_searches(searches)).withColumn(
        "kept_term", when(~is_refined, term)
    )
    completion_counts = (
        with_next_in_session(flagged_searches, "kept_term")
        .withColumnRenamed("next_kept_term", "final_term")
        .where(is_refined & (term != col("final_term")))
        .groupBy(term.alias("typed_term"), "final_term")
        .agg(count("*").alias("search_count"))
    )
    term_totals = completion_counts.groupBy("typed_term").agg(
        F.sum("search_count").alias("typed_count")
    )
    order_by = [desc("search_count"), "final_term"]
    return (
        top_n_per_group(
            completion_counts,
            ["typed_term"],
            order_by,
            COMPLETIONS_PER_TERM,
            "term_rank",
        )
        .join(term_totals, "typed_term")
        .withColumn("term_share", ratio(col("search_count"), col("typed_count")))
        .select("typed_term", "final_term", "search_count", "term_share", "term_rank")
    )


def unmet_search_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return terms that fail to convert to cart additions (products missing or not chosen)."""
    return find_unmet_terms(Sources.from_folder(spark, data_dir), settings)


def search_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily session funnel from search to cart to checkout, by platform."""
    return build_search_funnel(read_source(spark, data_dir, "app_events"))


def search_term_completions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top three suggested completions for each term that users refined."""
    return find_term_completions(
        latest_searches(read_source(spark, data_dir, "app_events"), settings)
    )
