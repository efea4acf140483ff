"""Margin analysis: below-cost sales and cost pass-through to selling prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, when

from pricedesk.functions.money import COST_TYPE, divide_to_cents, ratio
from pricedesk.operators.joins import join_date_ranges
from pricedesk.operators.ranking import top_n_per_group
from pricedesk.plans.costs.validity import build_cost_periods, build_costed_lines
from pricedesk.plans.sales.lines import filter_shelf_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

LOSS_MAKERS_PER_MONTH = 20

# Length of the price comparison periods before and after a cost change.
PASS_THROUGH_DAYS = 14


def find_loss_makers(
    costed_lines: DataFrame, top_n: int = LOSS_MAKERS_PER_MONTH
) -> DataFrame:
    """Return each month's ``top_n`` products by loss. Profitable lines do not offset losses."""
    loss = col("line_cost") - col("net_value")
    losses = (
        costed_lines.where((col("quantity") > 0) & (loss > 0))
        .groupBy("order_month", "sku")
        .agg(
            count("*").alias("loss_lines"),
            F.sum("quantity").alias("loss_quantity"),
            F.sum(loss).cast(COST_TYPE).alias("loss"),
        )
    )
    top_losses = top_n_per_group(
        losses, ["order_month"], [desc("loss"), "sku"], top_n, "loss_rank"
    )
    return top_losses.select(
        "order_month", "sku", "loss_rank", "loss_lines", "loss_quantity", "loss"
    )


def compute_cost_pass_through(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Divide the relative selling price change by the relative cost change, for each cost change."""
    day = col("change_day")
    old_cost = col("old_cost")
    new_cost = col("new_cost")
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    changes = (
        periods.select(
            "sku",
            col("valid_from").alias("change_day"),
            lag("sku_cost").over(sku_window).alias("old_cost"),
            col("sku_cost").alias("new_cost"),
        )
        .where((old_cost > 0) & (new_cost > 0) & (old_cost != new_cost))
        .withColumns(
            {"first": day - PASS_THROUGH_DAYS, "last": day + (PASS_THROUGH_DAYS - 1)}
        )
    )
    daily_sales = lines.groupBy("sku", "order_day").agg(
        F.sum("gross_value").alias("paid"), F.sum("quantity").alias("quantity")
    )

    def compute_avg_price(in_period: Column) -> Column:
        paid, quantity = (
            F.sum(when(in_period, col(name))) for name in ("paid", "quantity")
        )
        return divide_to_cents(paid, quantity)

    before = col("price_before")
    after = col("price_after")
    return (
        join_date_ranges(daily_sales, changes, ["sku"], "order_day", ("first", "last"))
        .groupBy("sku", day, old_cost, new_cost)
        .agg(
            compute_avg_price(col("order_day") < day).alias("price_before"),
            compute_avg_price(col("order_day") >= day).alias("price_after"),
        )
        .where((before > 0) & (after > 0))
        .withColumn(
            "pass_through",
            ratio(after - before, before) / ratio(new_cost - old_cost, old_cost),
        )
    )


def top_loss_makers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the 20 products per month with the largest losses on lines sold below cost."""
    return find_loss_makers(
        build_costed_lines(Sources.from_folder(spark, data_dir), settings)
    )


def cost_pass_through(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much of each cost change passed through to our selling price within two weeks."""
    sources = Sources.from_folder(spark, data_dir)
    lines = filter_shelf_lines(sources.order_lines, settings)
    return compute_cost_pass_through(
        lines, build_cost_periods(sources.cost_changes, settings)
    )
