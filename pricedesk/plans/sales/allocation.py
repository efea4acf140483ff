"""Allocation of combo revenue and cost to components, and the resulting prices.

Shares and list prices are not rounded in intermediate steps. They are kept as exact fractions, with
a numerator (``*_part``) and a denominator (``*_whole``), so each derived amount is divided and
rounded only once.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from pricedesk.functions.money import (
    PRICE_TYPE,
    cents,
    divide_and_round,
    divide_to_cents,
    prorate,
    ratio,
    sum_or_zero,
    multiply_to_cents,
)
from pricedesk.operators.partitions import dealt_compactly
from pricedesk.operators.totals import with_group_sums
from pricedesk.plans.sales.daily import SALES_KEY, DailySales, build_daily_sales
from pricedesk.plans.sales.lines import build_sold_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

# Maximum difference per day and sold product attributable to rounding the component amounts.
RECONCILIATION_TOLERANCE = Decimal("0.05")

_WEIGHT_TYPE = "decimal(28,5)"


def allocate_pack_amounts(
    sales: DailySales, discounts_from_net_price: bool = False
) -> DataFrame:
    """Add shares, allocated amounts, unit price and cost, list price and discount.

    Each combo component starts with the combo's full amounts and is allocated a share weighted by
    its monthly average value relative to all rows of that sale. ``discounts_from_net_price``
    measures discounts against the net price before allocation instead of the allocated unit price.
    Existing partitioning by product is preserved.
    """
    units = col("units")
    sales_with_shares = _with_shares(sales)
    allocated = sales_with_shares.withColumns(
        {
            "revenue_share": ratio(col("price_part"), col("price_whole")),
            "cost_share": ratio(col("cost_part"), col("cost_whole")),
            "allocated_revenue": _allocated_amount("revenue", 2, "price"),
            "allocated_cost": _allocated_amount("total_cost", 7, "cost"),
        }
    ).withColumns(
        {
            "unit_price": divide_to_cents(col("allocated_revenue"), units),
            "unit_cost": divide_to_cents(col("allocated_cost"), units),
        }
    )
    return _with_list_price_and_discount(allocated, discounts_from_net_price)


def _with_pack_totals(sales: DailySales, sums: dict[str, Column]) -> DataFrame:
    """Add totals per pack, day and customer cluster to each component row."""
    sale_key = ["sold_sku", "order_day", "customer_cluster"]
    sold_as_pack = col("sold_as_pack")
    if not sales.by_product:
        return with_group_sums(sales.rows, sale_key, sums, split=False)
    # Only pack sales span multiple products, so only they are shuffled by pack and back by SKU.
    # A union preserves the partitioning shared by its inputs.
    non_pack_totals = with_group_sums(
        sales.rows.where(~sold_as_pack), ["sku", *sale_key], sums, split=False
    )
    # Partition by pack and month so repeated strings compress well at any partition count.
    pack_rows = dealt_compactly(
        sales.rows.where(sold_as_pack), sales.tasks, "sold_sku", "order_month"
    )
    pack_totals = with_group_sums(
        pack_rows, ["order_month", *sale_key], sums, split=False
    )
    return non_pack_totals.unionByName(dealt_compactly(pack_totals, sales.tasks, "sku"))


def _with_shares(sales: DailySales) -> DataFrame:
    pack_qty = col("pack_qty")
    weights = {
        basis: col(f"month_avg_{basis}") * pack_qty for basis in ("price", "cost")
    }
    weights_to_sum = {
        f"{basis}_whole": weight.cast(_WEIGHT_TYPE) for basis, weight in weights.items()
    }
    sales_with_totals = _with_pack_totals(sales, weights_to_sum)
    fractions = {}
    for basis, weight in weights.items():
        denominator = col(f"{basis}_whole")
        not_combo = col("is_combo") != 1
        numerator = when(not_combo, 1).when(denominator == 0, 0).otherwise(weight)
        fractions[f"{basis}_part"] = numerator.cast(_WEIGHT_TYPE)
        fractions[f"{basis}_whole"] = when(not_combo | (denominator == 0), 1).otherwise(
            denominator
        )
    return sales_with_totals.withColumns(fractions)


def _allocated_amount(amount_column: str, decimals: int, basis: str) -> Column:
    prorated = prorate(
        col(amount_column), decimals, col(f"{basis}_part"), col(f"{basis}_whole")
    )
    return when(col("is_combo") == 1, prorated).otherwise(cents(col(amount_column)))


def _with_list_price_and_discount(
    allocated: DataFrame, from_net_price: bool
) -> DataFrame:
    regular_price = col("regular_price")
    pack_qty = col("pack_qty")
    units = col("units")
    not_in_promo = col("in_promo") == 0
    not_combo = col("is_combo") != 1
    # List price = regular price * share / pack_qty. A combo's share includes pack_qty, so it cancels.
    list_numerator = (
        when(not_in_promo, col("unit_price"))
        .when(pack_qty == 0, 0)
        .when(not_combo, regular_price)
        .when(col("price_part") == 0, regular_price * 0)
        .otherwise(regular_price * col("month_avg_price"))
    )
    list_denominator = (
        when(not_in_promo | (pack_qty == 0), 1)
        .when(not_combo, pack_qty)
        .otherwise(col("price_whole"))
    )
    numerator = col("list_part")
    denominator = col("list_whole")
    paid_price = col("net_unit_price" if from_net_price else "unit_price").cast(
        PRICE_TYPE
    )
    discount_per_unit = (
        regular_price - paid_price if from_net_price else col("discount")
    )
    # Multiply by 10 so price * weight has scale 6, which Spark preserves at any decimal precision.
    scaled_discount_numerator = (
        numerator * 10 - (paid_price * 10).cast("decimal(19,1)") * denominator
    )
    discount = cents(
        divide_and_round(scaled_discount_numerator, denominator * 10, 2, decimals=6)
    )
    non_promo_revenue = multiply_to_cents(col("unit_price"), units)
    list_revenue = prorate(units, 6, numerator, denominator)
    return (
        allocated.withColumns(
            {"list_part": list_numerator, "list_whole": list_denominator}
        )
        .withColumns(
            {
                "list_price": ratio(numerator, denominator),
                "list_revenue": when(not_in_promo, non_promo_revenue).otherwise(
                    list_revenue
                ),
                "discount": when(
                    denominator == 1, cents(numerator - paid_price)
                ).otherwise(discount),
            }
        )
        .withColumn("discount_valued", multiply_to_cents(discount_per_unit, units))
        .drop(
            "price_part",
            "price_whole",
            "cost_part",
            "cost_whole",
            "list_part",
            "list_whole",
        )
    )


def build_allocated_sales(
    sources: Sources, settings: Settings, gross_and_net: bool = True
) -> DataFrame:
    """Build daily sales and add the columns from ``allocate_pack_amounts``."""
    return allocate_pack_amounts(
        build_daily_sales(sources, settings, gross_and_net=gross_and_net)
    )


def pack_revenue_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily sales with combo amounts allocated to components, and the resulting unit prices."""
    measures = (
        "units revenue_share cost_share allocated_revenue allocated_cost unit_price unit_cost "
        "list_price list_revenue discount discount_valued"
    ).split()
    sales = build_allocated_sales(
        Sources.from_folder(spark, data_dir), settings, gross_and_net=False
    )
    return sales.select(*SALES_KEY, *measures)


def allocation_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days and sold products whose allocated and booked revenue differ beyond tolerance."""
    sources = Sources.from_folder(spark, data_dir).without_costs()
    booked_revenue = (
        build_sold_lines(sources.order_lines, settings)
        .groupBy("order_day", "sold_sku")
        .agg(sum_or_zero("revenue").alias("booked_revenue"))
    )
    return (
        build_allocated_sales(sources, settings, gross_and_net=False)
        .groupBy("order_day", "sold_sku")
        .agg(
            count_distinct("sku").alias("component_count"),
            sum_or_zero("allocated_revenue").alias("allocated_revenue"),
        )
        .join(booked_revenue, ["order_day", "sold_sku"])
        .select(
            "order_day",
            "sold_sku",
            "component_count",
            "booked_revenue",
            "allocated_revenue",
        )
        .withColumn(
            "difference", cents(col("allocated_revenue") - col("booked_revenue"))
        )
        .where(F.abs("difference") > RECONCILIATION_TOLERANCE)
    )
