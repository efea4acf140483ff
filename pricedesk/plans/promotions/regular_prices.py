"""Validate the regular prices advertised in promotions against the prices actually charged."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pricedesk.functions.money import cents, ratio
from pricedesk.operators.joins import join_date_ranges
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.promotions.spells import BASELINE_DAYS, build_spells
from pricedesk.plans.sales.lines import filter_shelf_lines, compute_shelf_prices
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

# Fraction by which a declared price may exceed the highest price charged.
TOLERANCE = Decimal("0.05")


def find_overstated_prices(
    lines: DataFrame, promoted_days: DataFrame, settings: Settings
) -> DataFrame:
    """Find promotion spells whose initial regular price exceeds every unpromoted baseline price.

    ``selling_days`` is the sample size, and ``full_baseline`` flags whether the input covers the
    entire baseline window before the spell. ``promoted_days`` is read multiple times.
    """
    start_day = col("start_day")
    declared_prices = promoted_days.select(
        "sku",
        col("promo_day").alias("start_day"),
        col("regular_price").alias("declared_price"),
    )
    baseline_windows = (
        build_spells(promoted_days)
        .join(declared_prices, ["sku", "start_day"])
        .withColumns({"first": start_day - BASELINE_DAYS, "last": start_day - 1})
    )
    unpromoted_prices = compute_shelf_prices(lines).join(
        promoted_days.withColumnRenamed("promo_day", "order_day"),
        ["sku", "order_day"],
        "left_anti",
    )
    declared = col("declared_price")
    charged = col("highest_charged")
    return (
        join_date_ranges(
            unpromoted_prices, baseline_windows, ["sku"], "order_day", ("first", "last")
        )
        .groupBy(
            "sku",
            start_day,
            "end_day",
            col("first_campaign").alias("campaign"),
            declared,
        )
        .agg(
            cents(F.max("price")).alias("highest_charged"),
            count("*").alias("selling_days"),
        )
        .where(declared > charged * (1 + TOLERANCE))
        .withColumn("overstatement", ratio(declared - charged, charged))
        .withColumn("full_baseline", start_day - BASELINE_DAYS >= settings.input_start)
    )


def overstated_regular_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return promotions that inflate their discount with a regular price above recent prices."""
    sources = Sources.from_folder(spark, data_dir)
    promoted_days = materialize(get_promoted_days(sources.promo_calendar, settings))
    return find_overstated_prices(
        filter_shelf_lines(sources.order_lines, settings), promoted_days, settings
    )
