"""Approximate sales statistics using sketches, whose size is independent of the row count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
)

from pricedesk.functions.dates import week_start
from pricedesk.functions.money import divide_to_cents
from pricedesk.functions.sketches import distinct_estimate, distinct_sketch
from pricedesk.plans.sales.lines import counted_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

REACH_WEEKS = 4


def estimate_unit_price_quantiles(
    lines: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Estimate quantiles of the order lines' net unit price per category and month."""
    unit_price = divide_to_cents(col("net_value"), col("quantity"))
    quantiles = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lines.where((col("quantity") > 0) & (col("net_value") > 0))
        .select("sku", "order_month", unit_price.alias("price"))
        .join(product_master, "sku", "left")
        .groupBy("category", "order_month")
        .agg(
            count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_leader_reach(lines: DataFrame) -> DataFrame:
    """Estimate weekly and rolling distinct leader counts per product and week.

    The input is scanned once; the rolling count is computed by merging the weekly HLL sketches.
    """
    rolling_window = (
        Window.partitionBy("sku")
        .orderBy(unix_date(col("week_start")))
        .rangeBetween(-7 * (REACH_WEEKS - 1), 0)
    )
    return (
        lines.where(isnotnull("leader_id") & (col("quantity") > 0))
        .groupBy("sku", week_start("order_day").alias("week_start"))
        .agg(count("*").alias("line_count"), distinct_sketch("leader_id").alias("week"))
        .withColumn("recent", hll_union_agg("week").over(rolling_window))
        .select(
            "sku",
            "week_start",
            "line_count",
            distinct_estimate(col("week")).alias("week_leaders"),
            distinct_estimate(col("recent")).alias("rolling_leaders"),
        )
    )


def approx_unit_price_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate monthly net unit price quantiles per category, for setting price tiers."""
    sources = Sources.from_folder(spark, data_dir)
    lines = counted_lines(sources.order_lines, settings)
    return estimate_unit_price_quantiles(lines, sources.product_master)


def approx_rolling_leader_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate weekly and rolling four-week distinct leader counts per product."""
    return estimate_leader_reach(
        counted_lines(read_source(spark, data_dir, "order_lines"), settings)
    )
