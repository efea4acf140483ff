"""Summaries comparing the report's prices with competitor prices.

Each summary also accepts the published report as input. Each job builds only the part of the
report that its summary needs.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.dates import month_start, week_start
from pricedesk.functions.money import (
    PRICE_TYPE,
    UNITS_FACTOR_TYPE,
    cents,
    ratio,
    sum_or_zero,
)
from pricedesk.operators.joins import look_up
from pricedesk.plans.competitors.comparison import with_competitor_prices
from pricedesk.plans.competitors.matrix import (
    competitor_column,
    competitor_columns,
    build_merged_matrix,
)
from pricedesk.plans.report.build import build_report_allocation
from pricedesk.plans.search.demand import searches_per_sku
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources


def compared_sales(sources: Sources, settings: Settings) -> DataFrame:
    """Build the report rows with sales and competitor columns, but no costs."""
    sales = build_report_allocation(sources.without_costs(), settings)
    return with_competitor_prices(
        sales, build_merged_matrix(sources, settings), settings
    )


def compute_price_index(
    report: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Index our revenue against the same units at competitor prices; above 100 means we charge more."""
    comparisons = [
        struct(
            lit(competitor).alias("competitor"),
            lit(kind).alias("price_kind"),
            col(competitor_column(competitor, kind, "valued")).alias("at_their_price"),
        )
        for competitor in settings.competitor_codes
        for kind in settings.price_kinds
    ]
    return (
        report.where((col("units") > 0) & isnotnull("allocated_revenue"))
        .select("*", inline(array(*comparisons)))
        .where(isnotnull("at_their_price"))
        .withColumn("week_start", week_start("order_day"))
        .groupBy("week_start", "category", "competitor", "price_kind")
        .agg(
            count_distinct("sku").alias("sku_count"),
            sum_or_zero("allocated_revenue").alias("own_revenue"),
            sum_or_zero("at_their_price").alias("competitor_revenue"),
        )
        .withColumn(
            "price_index", 100 * ratio(col("own_revenue"), col("competitor_revenue"))
        )
    )


def compute_competitor_coverage(
    report: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the products and revenue with a current price from at least one competitor.

    ``both_revenue`` is the revenue with a current price from every competitor.
    """
    price_columns = competitor_columns("price", settings, ["current"])
    price_count = sum(isnotnull(column).cast("int") for column in price_columns)
    is_covered = price_count > 0
    revenue = col("allocated_revenue")
    return (
        report.groupBy(
            month_start("order_day").alias("order_month"), "is_nbo", "abc_class"
        )
        .agg(
            count_distinct("sku").alias("sku_count"),
            count_distinct(when(is_covered, col("sku"))).alias("covered_skus"),
            sum_or_zero(revenue).alias("revenue"),
            sum_or_zero(when(is_covered, revenue)).alias("covered_revenue"),
            sum_or_zero(when(price_count == len(price_columns), revenue)).alias(
                "both_revenue"
            ),
        )
        .withColumn("coverage", ratio(col("covered_revenue"), col("revenue")))
    )


def find_overpriced_products(report: DataFrame, settings: Settings) -> DataFrame:
    """Find the most searched products sold above the lowest competitor price in the search window."""
    price_columns = competitor_columns("price", settings, ["current"])
    min_competitor_price = least(*price_columns)
    day = col("order_day")
    price_gap = when(
        col("unit_price") > min_competitor_price,
        col("unit_price") - min_competitor_price,
    )
    return (
        report.where(
            isnotnull("estimated_searches") & day.between(*settings.search_window)
        )
        .where((col("units") > 0) & min_competitor_price.isNotNull())
        .withColumn("gap", price_gap.cast(PRICE_TYPE))
        .groupBy("sku", "estimated_searches")
        .agg(
            count_distinct(day).alias("compared_days"),
            count_distinct(when(isnotnull("gap"), day)).alias("dearer_days"),
            cents(F.max("gap")).alias("largest_gap"),
            cents(F.sum(col("gap") * col("units").cast(UNITS_FACTOR_TYPE))).alias(
                "excess_revenue"
            ),
        )
        .where(col("dearer_days") > 0)
    )


def weekly_price_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a weekly sales-weighted price index against each competitor, by category."""
    return compute_price_index(
        compared_sales(Sources.from_folder(spark, data_dir), settings), settings
    )


def competitor_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly coverage of our assortment and revenue by usable competitor prices."""
    return compute_competitor_coverage(
        compared_sales(Sources.from_folder(spark, data_dir), settings), settings
    )


def overpriced_top_searched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return price gaps for the most searched products sold above the lowest competitor price."""
    sources = Sources.from_folder(spark, data_dir)
    window_settings = replace(
        settings, report_start=max(settings.report_start, settings.search_window[0])
    )
    sales, searches = run_concurrently(
        spark,
        partial(compared_sales, sources, window_settings),
        partial(searches_per_sku, sources, settings),
    )
    return find_overpriced_products(look_up(sales, searches, ["sku"]), settings)
