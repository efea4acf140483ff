"""Customer analytics: coupon usage, wholesale prices and transitions between customer clusters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    when,
)

from pricedesk.functions.money import (
    QUANTITY_TYPE,
    cents,
    divide_to_cents,
    ratio,
    sum_or_zero,
)
from pricedesk.plans.sales.lines import (
    RETAIL,
    WHOLESALE,
    counted_lines,
    net_coupon_family,
    reported_revenue,
    filter_shelf_lines,
    with_customer_cluster,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source


def summarise_coupons(lines: DataFrame) -> DataFrame:
    """Aggregate usage and amounts per month and coupon family, for lines with gross and net values."""
    without_coupon = coalesce("coupon", lit("")) == ""
    family = coalesce(
        net_coupon_family(), when(without_coupon, "none").otherwise("other")
    )
    return (
        lines.where(isnotnull("gross_value") & isnotnull("net_value"))
        .groupBy("order_month", family.alias("coupon_family"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("leader_id").alias("leader_count"),
            F.sum("gross_value").alias("gross_revenue"),
            F.sum("net_value").alias("net_revenue"),
            cents(F.sum("gross_value") - F.sum("net_value")).alias("coupon_spend"),
            F.sum(reported_revenue()).alias("reported_revenue"),
        )
    )


def compare_cluster_prices(lines: DataFrame, leader_tiers: DataFrame) -> DataFrame:
    """Compare wholesale and retail units and average net prices per product and month."""
    aggregates, prices = [], {}
    for prefix, cluster in (("wholesale", WHOLESALE), ("retail", RETAIL)):
        in_cluster = col("customer_cluster") == cluster
        units = sum_or_zero(when(in_cluster, col("quantity")), QUANTITY_TYPE)
        net_revenue = F.sum(when(in_cluster, col("net_value")))
        aggregates += [
            units.alias(f"{prefix}_units"),
            net_revenue.alias(f"{prefix}_paid"),
        ]
        prices[f"{prefix}_price"] = divide_to_cents(
            col(f"{prefix}_paid"), col(f"{prefix}_units")
        )
    return (
        with_customer_cluster(lines, leader_tiers)
        .groupBy("sku", "order_month")
        .agg(*aggregates)
        .withColumns(prices)
        .withColumn("price_ratio", ratio(col("wholesale_price"), col("retail_price")))
        .drop("wholesale_paid", "retail_paid")
    )


def count_cluster_transitions(lines: DataFrame, leader_tiers: DataFrame) -> DataFrame:
    """Count active leaders per month by their cluster in that month and the previous month."""
    active_leaders = (
        lines.where(isnotnull("leader_id"))
        .groupBy("leader_id", "order_month")
        .agg(F.sum("net_value").alias("net_value"))
    )
    leader_window = Window.partitionBy("leader_id").orderBy("order_month")
    was_active = lag("order_month").over(leader_window) == add_months("order_month", -1)
    from_cluster = when(
        was_active, lag("customer_cluster").over(leader_window)
    ).otherwise("inactive")
    return (
        with_customer_cluster(active_leaders, leader_tiers)
        .withColumn("from_cluster", from_cluster)
        .groupBy(
            "order_month", "from_cluster", col("customer_cluster").alias("to_cluster")
        )
        .agg(
            count("*").alias("leader_count"),
            sum_or_zero("net_value").alias("net_revenue"),
        )
    )


def coupon_revenue_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly spend per coupon family and its effect on reported revenue."""
    return summarise_coupons(
        counted_lines(read_source(spark, data_dir, "order_lines"), settings)
    )


def wholesale_price_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the prices paid by wholesale and retail customers per product and month."""
    sources = Sources.from_folder(spark, data_dir)
    lines = filter_shelf_lines(sources.order_lines, settings, paid="net_value")
    return compare_cluster_prices(lines, sources.leader_tiers)


def leader_cluster_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly leader transitions between wholesale and retail, with the associated revenue."""
    sources = Sources.from_folder(spark, data_dir)
    return count_cluster_transitions(
        counted_lines(sources.order_lines, settings), sources.leader_tiers
    )
