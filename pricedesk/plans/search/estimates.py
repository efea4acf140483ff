"""Approximate search statistics using sketches, computed in one scan of the full event history."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from pricedesk.functions.sketches import distinct_estimate, distinct_sketch
from pricedesk.plans.search.events import search_events
from pricedesk.sources.reader import read_source

# A frequent-items sketch of this size has a count error below 0.05% of all searches, so a 0.45%
# threshold keeps every term with a share of at least 0.5% and none with a share below 0.4%.
MAX_TRACKED_TERMS = 8000
MIN_FREQUENT_SHARE = 0.0045

# Sketches are pre-merged in this many groups so that no task receives one from every partition.
_NUM_MERGE_GROUPS = 256


def estimate_term_sessions(searches: DataFrame) -> DataFrame:
    """Return each term's first and last search date and approximate distinct session count."""
    return (
        searches.where(isnotnull("session_id"))
        .groupBy("search_term")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            distinct_estimate(distinct_sketch("session_id")).alias("session_estimate"),
        )
    )


def find_frequent_terms(searches: DataFrame) -> DataFrame:
    """Find frequent search terms using a top-k sketch, which avoids shuffling the long tail."""
    max_tracked = lit(MAX_TRACKED_TERMS)
    k = lit(math.ceil(2 / MIN_FREQUENT_SHARE))
    sketch = call_function("approx_top_k_accumulate", "search_term", max_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_terms = call_function("approx_top_k_estimate", "sketch", k)
    # The final merge groups by a constant because a global merge fails on empty input.
    return (
        searches.withColumn("merge_group", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("searches"))
        .groupBy(lit("all").alias("scope"))
        .agg(merged_sketch.alias("sketch"), F.sum("searches").alias("total_searches"))
        .select(inline(top_terms), "total_searches")
        .toDF("search_term", "count_estimate", "total_searches")
        .where(col("count_estimate") >= col("total_searches") * MIN_FREQUENT_SHARE)
    )


def approx_term_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct sessions per search term."""
    return estimate_term_sessions(
        search_events(read_source(spark, data_dir, "app_events"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that account for at least 0.5% of all searches, with approximate counts."""
    return find_frequent_terms(
        search_events(read_source(spark, data_dir, "app_events"))
    )
