"""Forecast weekly demand per product from its sales level and the promotion calendar.

A week's expected quantity is ``level * (unpromoted days + lift * promoted days)``. The level is
a recency-weighted daily rate. The lift is estimated per product and shrunk towards the pooled lift
when promotion history is sparse. All products are fitted at once using aggregations.
The forecast is the weekly median, so forecasts for slow sellers sum to less than their total sales.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from pricedesk.functions.money import QUANTITY_TYPE, sum_or_zero
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.promotions.spells import build_product_days
from pricedesk.plans.sales.lines import counted_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

HORIZON_WEEKS = 4

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 56

# Prior weight of the pooled lift, in units of a product's baseline demand on promoted days.
LIFT_PRIOR_UNITS = 50.0

_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def estimate_days_on_offer(
    days_since_first_sale: Column, selling_days: Column
) -> Column:
    """Estimate days on offer, assuming the time to first sale equals the mean gap between sales."""
    return days_since_first_sale + days_since_first_sale / selling_days - 1


def _summarise_sales_history(product_days: DataFrame, first_week: date) -> DataFrame:
    """Aggregate weighted history and weekly actuals for each product sold before ``first_week``."""
    age = datediff(lit(first_week), "day") - 1
    quantity = col("quantity")
    is_promoted = col("promoted")
    weight = when(age >= 0, F.pow(lit(_DECAY), age)).otherwise(0.0)
    promo_weight = when(is_promoted, weight).otherwise(0.0)

    def summarise_week(week_offset: int) -> Column:
        week_start = first_week + timedelta(weeks=week_offset)
        in_week = col("day").between(week_start, week_start + timedelta(6))
        return struct(
            lit(week_start).alias("week_start"),
            sum_or_zero(when(in_week, quantity), QUANTITY_TYPE).alias(
                "actual_quantity"
            ),
            count_if(in_week & is_promoted).alias("promoted_days"),
        )

    return (
        product_days.groupBy("sku")
        .agg(
            F.max(when(quantity > 0, age)).alias("first_sale_age"),
            count_if((quantity > 0) & (age >= 0)).alias("selling_days"),
            F.sum(weight * quantity).alias("sold"),
            F.sum(weight * quantity * quantity).alias("sold_squared"),
            F.sum(promo_weight * quantity).alias("promo_sold"),
            F.sum(promo_weight).alias("promo_days"),
            summarise_week(-1)["actual_quantity"].alias("naive_quantity"),
            array(*map(summarise_week, range(HORIZON_WEEKS))).alias("weeks"),
        )
        .where(col("first_sale_age") >= 0)
    )


def forecast_weeks(
    lines: DataFrame, promoted_days: DataFrame, first_week: date
) -> DataFrame:
    """Forecast weekly demand starting at ``first_week``, training only on earlier order lines.

    Later lines only populate ``actual_quantity``. ``naive_quantity`` repeats the last known week.
    """
    product_days = build_product_days(lines.where(col("quantity") > 0), promoted_days)
    history = materialize(_summarise_sales_history(product_days, first_week))

    sold = col("sold")
    promo_sold = col("promo_sold")
    promo_days = col("promo_days")
    days_on_offer = estimate_days_on_offer(
        col("first_sale_age") + 1, col("selling_days")
    )
    weighted_days = (1 - F.pow(lit(_DECAY), days_on_offer)) / (1 - _DECAY)
    unpromoted_sold = sold - promo_sold
    unpromoted_days = greatest(weighted_days - promo_days, lit(0.0))
    # The Mantel-Haenszel ratio compares promoted with unpromoted days within each product only.
    total_days = unpromoted_days + promo_days
    pooled_lift = (F.sum(promo_sold * unpromoted_days / total_days) + 1) / (
        F.sum(unpromoted_sold * promo_days / total_days) + 1
    )

    def estimate_level(lift: Column) -> Column:
        return sold / (unpromoted_days + lift * promo_days)

    common_lift = col("common_lift")
    lift = col("lift")
    mean = col("mean")
    product_lift = (promo_sold + LIFT_PRIOR_UNITS * common_lift) / (
        estimate_level(common_lift) * promo_days + LIFT_PRIOR_UNITS
    )
    # The median minimizes absolute error. For lumpy demand it is below the mean by about
    # a third of the variance-to-mean ratio, as in a gamma distribution.
    fitted_squared = F.pow(estimate_level(lift), 2) * (
        unpromoted_days + lift * lift * promo_days
    )
    dispersion = greatest((col("sold_squared") - fitted_squared) / sold, lit(0.0))
    median = greatest(mean - dispersion / 3, lit(0.0))
    return (
        history.withColumn("common_lift", history.agg(pooled_lift).scalar())
        .withColumn("lift", product_lift)
        .select("*", inline("weeks"))
        .withColumn(
            "mean", estimate_level(lift) * (7 + (lift - 1) * col("promoted_days"))
        )
        .withColumn("forecast_quantity", F.round(median, 3))
        .select(
            "sku",
            "week_start",
            "actual_quantity",
            "naive_quantity",
            "forecast_quantity",
        )
    )


def weekly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first_week: date | None = None,
) -> DataFrame:
    """Forecast each product's weekly quantity over a four-week horizon, alongside actual sales.

    By default this backtests the last four full weeks up to the run date. Pass the
    coming Monday as ``first_week`` to forecast future weeks.
    """
    if first_week is None:
        tomorrow = settings.run_date + timedelta(1)
        first_week = tomorrow - timedelta(days=tomorrow.weekday(), weeks=HORIZON_WEEKS)
    sources = Sources.from_folder(spark, data_dir)
    lines = counted_lines(sources.order_lines, settings)
    return forecast_weeks(
        lines, get_promoted_days(sources.promo_calendar, settings), first_week
    )
