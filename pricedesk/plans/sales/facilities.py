"""Product sales and price comparisons across distribution centres."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from pricedesk.functions.money import (
    COST_TYPE,
    QUANTITY_TYPE,
    cents,
    ratio,
    sum_or_zero,
)
from pricedesk.plans.costs.validity import line_cost, with_unit_costs
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.sales.lines import filter_market_lines, is_price_observation
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize


def summarise_facility_months(sources: Sources, settings: Settings) -> DataFrame:
    """Compute volume, promoted volume, margin and price index per facility, product and month.

    The price index is relative to the home facility. Each facility has its own costs and
    promotions. Lines with a null facility default to the home facility but never count as promoted.
    """
    facility = col("facility")
    facility_names = [f.name for f in settings.facilities]
    daily_sales = materialize(
        filter_market_lines(sources.order_lines, settings)
        .where(
            is_price_observation() & (facility.isNull() | facility.isin(facility_names))
        )
        .groupBy(
            coalesce(facility, lit(settings.home_facility)).alias("facility"),
            col("sku").alias("sold_sku"),
            "order_day",
            "order_month",
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            cents(F.sum("gross_value")).alias("gross_value"),
            F.sum(when(facility.isNotNull(), col("quantity"))).alias("placed_quantity"),
        )
    )
    monthly_sales = reduce(
        DataFrame.union,
        (
            _summarise_home_months(
                daily_sales, sources, replace(settings, home_facility=name)
            )
            for name in facility_names
        ),
    )
    unit_price = col("unit_price")
    home_price = F.max(when(facility == settings.home_facility, unit_price))
    return monthly_sales.withColumn(
        "price_index",
        unit_price / home_price.over(Window.partitionBy("sku", "order_month")),
    )


def _summarise_home_months(
    daily_sales: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    promo_days = get_promoted_days(sources.promo_calendar, settings).withColumnsRenamed(
        {"sku": "sold_sku", "promo_day": "order_day"}
    )
    promo_units = when(isnotnull("campaign"), col("placed_quantity"))
    return (
        daily_sales.where(col("facility") == settings.home_facility)
        .transform(with_unit_costs, sources.cost_changes, settings)
        .join(promo_days, ["sold_sku", "order_day"], "left")
        .groupBy("facility", col("sold_sku").alias("sku"), "order_month")
        .agg(
            F.sum("quantity").cast(QUANTITY_TYPE).alias("units"),
            cents(F.sum("gross_value")).alias("gross_revenue"),
            sum_or_zero(promo_units, QUANTITY_TYPE).alias("promo_units"),
            F.sum(col("gross_value") - line_cost()).cast(COST_TYPE).alias("margin"),
        )
        .withColumn("unit_price", ratio(col("gross_revenue"), col("units")))
    )


def facility_price_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's monthly price, promoted volume and margin per distribution centre."""
    return summarise_facility_months(Sources.from_folder(spark, data_dir), settings)
