"""Data quality audit of unmatched rows in the report's lookup joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from pricedesk.operators.joins import look_up
from pricedesk.plans.costs.validity import with_unit_costs
from pricedesk.plans.sales.lines import offered_sku, build_sold_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources


def count_source_gaps(sources: Sources, settings: Settings) -> DataFrame:
    """Count in-scope order lines per month, in total and by type of missing or ambiguous data."""
    tiers = sources.leader_tiers.withColumnRenamed("calendar_month", "order_month")
    line_counts = (
        build_sold_lines(sources.order_lines, settings)
        .join(tiers, ["leader_id", "order_month"], "left")
        .groupBy("order_month", "order_day", "sold_sku", "item_pack_sku", "facility")
        .agg(count("*").alias("lines"), count_if(col("tier").isNull()).alias("no_tier"))
    )
    match_flag = lit(True)
    master_skus = sources.product_master.select("sku", match_flag.alias("in_master"))
    stock_keys = sources.supply_stock.where(
        col("facility") == settings.home_facility
    ).select(
        "sku",
        col("calendar_date").alias("order_day"),
        "facility",
        match_flag.alias("in_stock"),
    )
    pack_sizes = (
        sources.pack_components.groupBy("pack_sku").count().toDF("offered_sku", "parts")
    )
    from_mixed_pack = isnotnull("item_pack_sku") & (col("parts") > 1)

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return (
        with_unit_costs(line_counts, sources.cost_changes, settings)
        .withColumns({"sku": col("sold_sku"), "offered_sku": offered_sku()})
        .join(master_skus, "sku", "left")
        .join(stock_keys, ["sku", "order_day", "facility"], "left")
        .transform(look_up, pack_sizes, ["offered_sku"])
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_where(isnull("in_master")).alias("no_master"),
            F.sum("no_tier").alias("no_tier"),
            count_lines_where(isnull("in_stock")).alias("no_stock"),
            count_lines_where(isnull("sku_cost")).alias("no_cost"),
            count_lines_where(isnull("facility")).alias("no_facility"),
            count_lines_where(from_mixed_pack).alias("ambiguous_pack"),
        )
    )


def source_gap_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly counts of lines silently missing a master row, tier, stock, cost or facility."""
    return count_source_gaps(Sources.from_folder(spark, data_dir), settings)
