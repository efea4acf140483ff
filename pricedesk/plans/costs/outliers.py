"""Detect likely data entry errors in cost records and measure their impact on reported margins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    get,
    inline,
    sort_array,
    struct,
    when,
)

from pricedesk.functions.money import (
    QUANTITY_TYPE,
    QUANTITY_FACTOR_TYPE,
    cents,
    sum_or_zero,
)
from pricedesk.operators.joins import join_date_ranges
from pricedesk.plans.costs.validity import build_cost_periods
from pricedesk.plans.sales.lines import counted_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

# Beyond this factor from the median cost, a misplaced decimal point is likelier than a real change.
OUTLIER_FACTOR = 3


def find_outlier_periods(periods: DataFrame) -> DataFrame:
    """Find periods whose cost is non-positive or far from the product's ``usual_cost``.

    ``usual_cost`` is the lower median of the product's positive costs, or null if there are none.
    A product has at most one period per day, so its costs are safe to collect into an array.
    """
    cost = col("sku_cost")
    median = col("usual_cost")
    num_costs = array_size("costs")
    sorted_costs = sort_array(collect_list(when(cost > 0, cost))).alias("costs")
    return (
        periods.groupBy("sku")
        .agg(
            sorted_costs,
            collect_list(struct("valid_from", "valid_to", cost)).alias("periods"),
        )
        .withColumn("usual_cost", get("costs", ((num_costs - 1) / 2).cast("int")))
        .select("sku", inline("periods"), median)
        .where(
            (cost <= 0)
            | (cost > median * OUTLIER_FACTOR)
            | (cost * OUTLIER_FACTOR < median)
        )
    )


def with_misstated_cost(outliers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each period's quantity sold and its total cost misstatement relative to ``usual_cost``."""
    daily_sales = lines.groupBy("sku", "order_day").agg(
        F.sum("quantity").alias("quantity")
    )
    period_sales = join_date_ranges(
        daily_sales, outliers, ["sku"], "order_day", ("valid_from", "valid_to")
    )
    cost_diff = (col("sku_cost") - col("usual_cost")).cast("decimal(18,4)")
    return (
        outliers.unionByName(period_sales, allowMissingColumns=True)
        .groupBy(*outliers.columns)
        .agg(sum_or_zero("quantity", QUANTITY_TYPE).alias("quantity"))
        .withColumn(
            "misstated_cost",
            cents(cost_diff * col("quantity").cast(QUANTITY_FACTOR_TYPE)),
        )
    )


def suspect_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report effective costs that are non-positive or over 3x off the median, and their impact."""
    sources = Sources.from_folder(spark, data_dir)
    outliers = materialize(
        find_outlier_periods(build_cost_periods(sources.cost_changes, settings))
    )
    return with_misstated_cost(outliers, counted_lines(sources.order_lines, settings))
