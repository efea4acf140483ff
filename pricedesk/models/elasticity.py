"""Estimate the price elasticity of each product's daily demand."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_intercept, regr_r2, regr_slope

from pricedesk.functions.money import divide_to_cents
from pricedesk.plans.sales.lines import filter_shelf_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import read_source

# Minimum days with sales and minimum max/min price ratio required to fit a product's regression.
MIN_DAYS = 10
MIN_PRICE_SPREAD = Decimal("1.05")


def aggregate_daily_demand(
    lines: DataFrame, group_keys: Sequence[str] = ("sku",)
) -> DataFrame:
    """Aggregate daily ``demand`` and average ``price`` by ``group_keys``, keeping positive prices."""
    demand = F.sum("quantity")
    return (
        lines.groupBy(*group_keys, "order_day")
        .agg(
            demand.alias("demand"),
            divide_to_cents(F.sum("gross_value"), demand).alias("price"),
        )
        .where(col("price") > 0)
    )


def fit_elasticities(daily_demand: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log demand on log price per product in one aggregation."""
    y, x = log("demand"), log("price")
    has_variation = (F.max("demand") > F.min("demand")) & (
        F.max("price") >= F.min("price") * MIN_PRICE_SPREAD
    )
    return (
        daily_demand.groupBy("sku")
        .agg(
            count("*").alias("day_count"),
            regr_slope(y, x).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            regr_r2(y, x).alias("r_squared"),
            has_variation.alias("varies"),
        )
        .where((col("day_count") >= MIN_DAYS) & col("varies"))
        .drop("varies")
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each product's percent change in daily demand for a one percent change in price."""
    lines = filter_shelf_lines(read_source(spark, data_dir, "order_lines"), settings)
    return fit_elasticities(aggregate_daily_demand(lines))
