"""Margin bridge: decompose each category's month-over-month margin change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, explode, lit, when

from pricedesk.functions.dates import month_start
from pricedesk.functions.money import UNITS_TYPE, cents, prorate, sum_or_zero
from pricedesk.plans.report.build import build_report_allocation
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

_ITEM_KEY = ["category", "sku", "customer_cluster"]
_MEASURES = ("units", "revenue", "cost")


def build_margin_bridge(report: DataFrame, settings: Settings) -> DataFrame:
    """Decompose each category's margin change between consecutive complete months.

    An item is a product in a customer cluster. For items sold in both months, the previous month's
    revenue and cost are rescaled to the current units to isolate the price and cost effects, and
    the change in their total units gives the volume effect. Items sold in only one of the months
    make up the assortment effect. The residual is the mix effect.
    """
    units, revenue, cost = map(col, _MEASURES)
    prev_units, prev_revenue, prev_cost = (
        col(f"previous_{name}") for name in _MEASURES
    )
    is_continuing = units.isNotNull() & prev_units.isNotNull()
    margin = revenue - cost
    prev_margin = prev_revenue - prev_cost

    def sum_continuing(value: Column) -> Column:
        return F.sum(when(is_continuing, value))

    units_delta = sum_continuing(units) - sum_continuing(prev_units)
    volume_effect = prorate(
        cents(sum_continuing(prev_margin)), 2, units_delta, sum_continuing(prev_units)
    )
    effects = {
        "price_effect": sum_or_zero(
            revenue - prorate(prev_revenue, 2, units, prev_units)
        ),
        "cost_effect": sum_or_zero(prorate(prev_cost, 2, units, prev_units) - cost),
        "volume_effect": cents(coalesce(volume_effect, lit(0))),
        "assortment_effect": sum_or_zero(
            when(~is_continuing, coalesce(margin, -prev_margin))
        ),
    }
    mix_effect = cents(col("margin") - col("previous_margin") - sum(map(col, effects)))
    *leading_effects, assortment_effect = effects
    base_columns = ["order_month", "category", "previous_margin", "margin"]
    return (
        _with_previous_month(report, settings)
        .groupBy("order_month", "category")
        .agg(
            sum_or_zero(prev_margin).alias("previous_margin"),
            sum_or_zero(margin).alias("margin"),
            *(effect.alias(name) for name, effect in effects.items()),
        )
        .select(
            *base_columns,
            *leading_effects,
            mix_effect.alias("mix_effect"),
            assortment_effect,
        )
    )


def _with_previous_month(report: DataFrame, settings: Settings) -> DataFrame:
    """Return each item's current and previous month sales with known costs. Units are in millionths."""
    month = col("order_month")
    month_lag = col("age")
    monthly_sales = (
        report.where(col("units") > 0)
        .dropna(subset=["allocated_revenue", "allocated_cost"])
        .groupBy(*_ITEM_KEY, month_start("order_day").alias("order_month"))
        .agg(
            (F.sum("units").cast(UNITS_TYPE) * 10**6)
            .cast("decimal(28,0)")
            .alias("units"),
            cents(F.sum("allocated_revenue")).alias("revenue"),
            cents(F.sum("allocated_cost")).alias("cost"),
        )
    )
    is_comparable = (add_months(month, -1) >= settings.report_start) & (
        add_months(month, 1) <= settings.run_date
    )
    return (
        monthly_sales.withColumn("age", explode(lit([0, 1])))
        .withColumn("order_month", add_months(month, month_lag))
        .where(is_comparable)
        .groupBy(*_ITEM_KEY, month)
        .agg(
            *(F.max(when(month_lag == 0, col(name))).alias(name) for name in _MEASURES),
            *(
                F.max(when(month_lag == 1, col(name))).alias(f"previous_{name}")
                for name in _MEASURES
            ),
        )
    )


def margin_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each category's monthly margin change into price, cost, volume, mix and assortment."""
    return build_margin_bridge(
        build_report_allocation(Sources.from_folder(spark, data_dir), settings),
        settings,
    )
