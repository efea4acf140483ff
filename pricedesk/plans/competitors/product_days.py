"""Stock and competitor price tables, bucketed identically by product and day.

Both have a row for most products on every day, so they are too large to broadcast, and every report
joins them to sales on that key. Bucketing shuffles them once at write time instead of in each job.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, when

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.dates import in_date_range
from pricedesk.plans.competitors.matrix import competitor_column, build_merged_matrix
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.arrivals import run_id
from pricedesk.sources.bucketed_table import BucketedTable
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import get_scratch_dir
from pricedesk.sources.store import VersionedStore

_INPUT_SOURCES = (
    "supply_stock competitor_scrapes curated_links name_matches product_master pack_components"
).split()


class ProductDays(NamedTuple):
    """The ``supply_stock`` source and the merged price matrix, read from bucketed tables."""

    stock: DataFrame
    matrix: DataFrame


def load_product_days(
    spark: SparkSession, data_dir: str, settings: Settings, bucket_dir: str
) -> ProductDays:
    """Load the bucketed tables in ``bucket_dir``, rebuilding them first if their inputs changed.

    The bucket count is the writing session's ``spark.sql.shuffle.partitions``.
    """
    store = VersionedStore(spark, f"{bucket_dir}/product_days")
    stock = BucketedTable(store, "supply_stock")
    matrix = BucketedTable(store, "price_matrix")
    current_run_id = run_id(
        spark, data_dir, _INPUT_SOURCES, settings.competitors, settings.price_kinds
    )
    if store.manifest().change_id != current_run_id:
        sources = Sources.from_folder(spark, data_dir)
        prices = build_merged_matrix(sources, settings)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with store.transaction(current_run_id):
            run_concurrently(
                spark,
                partial(
                    stock.replace,
                    sources.supply_stock,
                    ["sku", "calendar_date"],
                    num_buckets,
                ),
                partial(matrix.replace, prices, ["sku", "effective_day"], num_buckets),
            )
    with store.snapshot():
        return ProductDays(stock.read(), matrix.read())


def compute_key_product_coverage(
    stock: DataFrame, matrix: DataFrame, settings: Settings
) -> DataFrame:
    """Count the key-assortment days with a known current price, per product and competitor."""
    day = col("calendar_date")
    codes = settings.competitor_codes
    price_cols = [
        col(competitor_column(code, "current", "price")).alias(code) for code in codes
    ]
    priced_day = when(col("price") > 0, day)
    daily_prices = matrix.withColumnRenamed("effective_day", "calendar_date")
    return (
        stock.where((col("facility") == settings.home_facility) & isnotnull("nbo"))
        .where(
            in_date_range("calendar_date", settings.report_start, settings.input_end)
        )
        .join(daily_prices, ["sku", "calendar_date"], "left")
        .unpivot(["sku", day], price_cols, "competitor", "price")
        .groupBy("sku", "competitor")
        .agg(
            count("*").alias("key_days"),
            count(priced_day).alias("priced_days"),
            F.max(priced_day).alias("last_priced_day"),
            datediff(F.max(day), F.max(priced_day)).alias("days_blind"),
        )
    )


def key_product_price_watch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    bucket_dir: str | None = None,
) -> DataFrame:
    """Report competitor price coverage for the key assortment, including products without sales."""
    tables = load_product_days(
        spark, data_dir, settings, bucket_dir or get_scratch_dir(spark)
    )
    return compute_key_product_coverage(*tables, settings)
