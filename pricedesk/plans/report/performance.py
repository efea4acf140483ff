"""Performance summaries of the report: margins, inflation, ABC classes and campaigns.

Each summary also accepts the published report as input, except the campaign summary, which needs
the exactly rounded simulated revenue. Each job builds only the part of the report it needs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from pricedesk.functions.dates import month_start, week_start
from pricedesk.functions.money import UNITS_TYPE, cents, ratio, sum_or_zero
from pricedesk.operators.totals import split_into_ordered_blocks, with_running_sums
from pricedesk.plans.report.build import drop_warm_up_days, build_report_allocation
from pricedesk.plans.sales.history import sales_with_history
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

HIERARCHY = ("category", "product_family", "brand")

# Inclusive upper bounds on the cumulative revenue share for classes A and B.
CLASS_A_SHARE = Decimal("0.8")
CLASS_B_SHARE = Decimal("0.95")


def compute_margins(report: DataFrame) -> DataFrame:
    """Compute monthly margins at every hierarchy level from the rows with a known cost."""
    revenue = col("allocated_revenue")
    cost = col("allocated_cost")
    amounts = {
        "revenue": revenue,
        "costed_revenue": when(cost.isNotNull(), revenue),
        "total_cost": when(revenue.isNotNull(), cost),
    }
    # Pre-aggregate by product so the grouping sets do not replicate every daily row.
    product_totals = report.groupBy(
        month_start("order_day").alias("order_month"), *HIERARCHY, "sku"
    ).agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    grouping_sets = [
        ["order_month", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    return (
        product_totals.groupingSets(grouping_sets, "order_month", *HIERARCHY)
        .agg(
            (len(HIERARCHY) - bit_count(grouping_id())).alias("detail_level"),
            count_distinct("sku").alias("sku_count"),
            *(sum_or_zero(name).alias(name) for name in amounts),
        )
        .select("detail_level", "order_month", *HIERARCHY, "sku_count", *amounts)
        .withColumn("margin", cents(col("costed_revenue") - col("total_cost")))
        .withColumn("margin_rate", ratio(col("margin"), col("costed_revenue")))
    )


def compute_inflation(report: DataFrame) -> DataFrame:
    """Compare weekly amounts with the same units at prior-week and prior-month prices and costs."""
    comparisons = [
        struct(
            lit(metric).alias("metric"),
            lit(horizon).alias("horizon"),
            col(amount_column).alias("current"),
            col(f"prev_{horizon}_{metric}_valued").alias("earlier"),
        )
        for metric, amount_column in (
            ("price", "allocated_revenue"),
            ("cost", "allocated_cost"),
        )
        for horizon in ("week", "month")
    ]
    return (
        report.where(col("units") > 0)
        .select("*", inline(array(*comparisons)))
        .where(isnotnull("current") & isnotnull("earlier"))
        .groupBy(
            week_start("order_day").alias("week_start"), "category", "metric", "horizon"
        )
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("current").alias("current_amount"),
            sum_or_zero("earlier").alias("earlier_amount"),
        )
        .withColumn("effect", cents(col("current_amount") - col("earlier_amount")))
        .withColumn("inflation_rate", ratio(col("effect"), col("earlier_amount")))
    )


def assign_abc_classes(
    report: DataFrame, supply_stock: DataFrame, facility: str
) -> DataFrame:
    """Classify products by their cumulative share of unpromoted revenue at a facility."""
    revenue = col("regular_revenue")
    order_by = [desc("regular_revenue"), "sku"]
    product_revenue = (
        report.where(col("in_promo") == 0)
        .groupBy(lit(facility).alias("facility"), "sku")
        .agg(sum_or_zero("allocated_revenue").alias("regular_revenue"))
        .where(revenue > 0)
    )
    ranked = with_running_sums(
        split_into_ordered_blocks(product_revenue, ["facility"], order_by),
        ["facility"],
        order_by,
        {"revenue_rank": lit(1), "cumulative": revenue},
    )
    latest_stock_classes = (
        supply_stock.where(col("facility") == facility)
        .groupBy("sku")
        .agg(max_by("abc_class", "calendar_date").alias("stock_class"))
    )
    cumulative = cents(col("cumulative"))
    total = cents(col("cumulative_total"))
    abc_class = (
        when(cumulative <= total * CLASS_A_SHARE, "A")
        .when(cumulative <= total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.join(latest_stock_classes, "sku", "left").select(
        "sku",
        revenue,
        "revenue_rank",
        ratio(cumulative, total).alias("cumulative_share"),
        abc_class.alias("computed_class"),
        "stock_class",
    )


def summarise_campaigns(report: DataFrame) -> DataFrame:
    """Aggregate dates, products, units, revenue, margin and discounts per campaign and cluster."""
    revenue = col("allocated_revenue")
    return (
        report.where(col("in_promo") == 1)
        .groupBy("campaign", "customer_cluster")
        .agg(
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
            count_distinct("sku").alias("sku_count"),
            F.sum("units").cast(UNITS_TYPE).alias("units"),
            cents(F.sum(revenue)).alias("revenue"),
            cents(F.sum("discount_valued")).alias("declared_discount"),
            cents(F.sum(col("simulated_revenue_in_cents") - revenue)).alias(
                "simulated_discount"
            ),
            cents(F.sum(revenue - col("allocated_cost"))).alias("margin"),
        )
    )


def margin_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly revenue, cost and margin with subtotals by category, family and brand."""
    return compute_margins(
        build_report_allocation(Sources.from_folder(spark, data_dir), settings)
    )


def weekly_price_cost_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute weekly like-for-like price and cost inflation by category."""
    sales = sales_with_history(
        Sources.from_folder(spark, data_dir), settings, gross_and_net=False
    )
    return compute_inflation(drop_warm_up_days(sales, settings))


def abc_class_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute ABC classes from unpromoted revenue and join the supply team's latest classes."""
    sources = Sources.from_folder(spark, data_dir).without_costs()
    report = build_report_allocation(sources, settings)
    return assign_abc_classes(report, sources.supply_stock, settings.home_facility)


def campaign_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each campaign's results, with discounts against declared and simulated list prices."""
    sales = sales_with_history(
        Sources.from_folder(spark, data_dir), settings, gross_and_net=False
    )
    return summarise_campaigns(drop_warm_up_days(sales, settings))
