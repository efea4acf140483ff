"""Upsert scrape batches into a competitor price table with one reading per page and day."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.dates import week_start
from pricedesk.plans.competitors.pages import PAGE_KEY
from pricedesk.sources.keyed_table import KeyedTable
from pricedesk.sources.reader import read_source
from pricedesk.sources.schemas import SCHEMAS, validate_schema
from pricedesk.sources.scratch import get_scratch_dir

# Sort key for deduplicating a day's readings: the highest is kept, and nulls sort lowest.
READING_COLUMNS = ["scraped_at", "current_price", "regular_price", "card_price"]

_UPSERT_KEY = ["product_link", "site", "effective_day"]
_PRICES_SCHEMA = """
    site string, product_link string, effective_day date, scraped_at timestamp_ntz,
    regular_price decimal(18,2), current_price decimal(18,2), card_price decimal(18,2)
"""


def price_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the latest valid reading per page and day."""
    path = f"{output_dir}/competitor_prices"
    return KeyedTable(
        spark, path, _UPSERT_KEY, _PRICES_SCHEMA, week_start("effective_day")
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of distinct readings without a positive current price."""
    path = f"{output_dir}/quarantined_scrapes"
    return KeyedTable(
        spark,
        path,
        _UPSERT_KEY,
        SCHEMAS["competitor_scrapes"],
        week_start("effective_day"),
    )


def has_valid_price() -> Column:
    """Return whether ``current_price`` is non-null and positive."""
    return coalesce(col("current_price") > 0, lit(False))


def winning_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per page and day, breaking ties by highest price.

    Taking the maximum makes the result independent of row order and duplicates.
    """
    group_keys = [*PAGE_KEY, "effective_day"]
    latest = readings.groupBy(*group_keys).agg(
        F.max(struct(*READING_COLUMNS)).alias("reading")
    )
    return latest.select(*group_keys, "reading.*")


def upsert_scrapes(scrapes: DataFrame, output_dir: str) -> None:
    """Upsert a batch of scrapes, writing only the affected pages and days. Idempotent."""
    spark = scrapes.sparkSession
    validate_schema("competitor_scrapes", scrapes.schema)
    prices = price_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)
    run_concurrently(
        spark,
        partial(prices.merge, scrapes.where(has_valid_price()), winning_readings),
        partial(
            quarantine.merge,
            scrapes.where(~has_valid_price()),
            lambda df: df.distinct(),
        ),
    )


def competitor_scrapes_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch of scrapes in ``data_dir``; corrections replace earlier readings."""
    output_dir = output_dir or get_scratch_dir(spark)
    upsert_scrapes(read_source(spark, data_dir, "competitor_scrapes"), output_dir)
    return price_table(spark, output_dir).read()
