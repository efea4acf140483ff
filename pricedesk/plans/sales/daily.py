"""Daily sales: the grain at which the report and its upstream steps are computed."""

from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricedesk.functions.dates import month_start
from pricedesk.functions.money import (
    AMOUNT_TYPE,
    COST_TYPE,
    UNITS_TYPE,
    cents,
    divide_to_cents,
)
from pricedesk.operators.joins import look_up
from pricedesk.operators.partitions import choose_num_partitions
from pricedesk.operators.totals import with_group_sums
from pricedesk.plans.sales.enrichment import (
    SALES_SOURCES,
    VARIANT,
    enrich_by_product,
    prune_sources,
    is_non_pack_line,
    spans_many_days,
    with_cost_and_promotion,
    with_folded_stock,
    with_pack_flag,
    with_product_attributes,
    with_stock,
    with_units,
    blank_unused_shop_texts,
)
from pricedesk.plans.sales.lines import (
    build_sold_lines,
    with_customer_cluster_broadcast,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import is_defining_views, materialize

# Composite key of daily sales. Also the sort key, so column order matters.
SALES_KEY = (
    "order_day sku customer_cluster sold_sku campaign pack_qty is_pack is_combo in_promo "
    "regular_price is_nbo abc_class category description"
).split()

# The implied price as a fraction of the net unit price.
IMPLIED_PRICE_FACTOR = Decimal("0.92")


class DailySales(NamedTuple):
    """Daily sales with skew and partitioning metadata for downstream steps.

    Attributes:
        rows: One row per ``SALES_KEY`` with its totals, unit prices and monthly averages.
        split: Whether any product has too many rows to process its history in one task.
        tasks: The partition count if ``rows`` is partitioned by ``sku``, which lets downstream
            steps avoid a shuffle. Otherwise ``None``.
    """

    rows: DataFrame
    split: bool
    tasks: int | None = None

    @property
    def by_product(self) -> bool:
        """Whether ``rows`` is partitioned by ``sku``."""
        return self.tasks is not None


def build_daily_sales(
    sources: Sources,
    settings: Settings,
    whole_offer_prices: bool = False,
    by_day: bool = False,
    gross_and_net: bool = True,
) -> DailySales:
    """Aggregate enriched order lines by day.

    Lines are read once and pre-aggregated before the lookup joins, which reduces even a hot SKU to
    a few rows per day. Packs and attributes are resolved once per variant and joined back once.

    The aggregates and all lookup tables are then co-partitioned by product. Each lookup shuffles on
    its own join key instead if a product's history may be too large for one partition, or if
    ``by_day`` is set, which is intended for stock bucketed by product and day.

    The aggregates are materialized, so Spark cannot prune unused columns. Set ``gross_and_net`` to
    false to omit revenue before and after coupons, along with the net and implied prices.
    """
    sources.require(*SALES_SOURCES)
    extra_measures = (
        {"gross_value": "gross_revenue", "net_value": "net_revenue"}
        if gross_and_net
        else {}
    )
    lines = _aggregate_lines(sources, settings, extra_measures)
    aggregated = materialize(with_pack_flag(lines, sources.pack_components))
    variants = materialize(
        with_product_attributes(aggregated.select(*VARIANT).distinct(), sources)
    )

    def enrich_and_expand(df: DataFrame, lookups: Sources) -> DataFrame:
        joined = with_cost_and_promotion(df, lookups, settings, whole_offer_prices)
        return look_up(joined, variants, VARIANT)

    has_skew = _has_variant_skew(variants, settings)
    split = False
    num_partitions = None
    if has_skew or by_day or spans_many_days(settings):
        expanded = enrich_and_expand(aggregated, sources)
    else:
        # Views do not materialize the aggregates, so count the input lines to avoid a shuffle.
        rows_to_count = (
            build_sold_lines(sources.order_lines, settings)
            if is_defining_views()
            else aggregated
        )
        num_partitions = choose_num_partitions(sources.spark, rows_to_count.count())
        non_pack_lines = aggregated.where(is_non_pack_line())
        pack_lines = aggregated.where(~is_non_pack_line())
        pack_lines = enrich_and_expand(pack_lines, prune_sources(pack_lines, sources))
        expanded = enrich_by_product(
            non_pack_lines,
            pack_lines,
            num_partitions,
            sources,
            settings,
            whole_offer_prices,
        )
    add_stock = with_folded_stock if num_partitions else with_stock
    enriched = add_stock(with_units(expanded), sources.supply_stock, settings)
    if has_skew:
        # Product master attributes override the shop's, which may deduplicate most variants.
        split = _has_variant_skew(
            variants.drop("shop_category", "shop_description").distinct(), settings
        )
    elif not num_partitions:
        # Few rows are left to merge, so one shuffle can serve both the sum and the averages.
        enriched = enriched.repartition("sku", "order_month")
    attributes = ("order_month", "product_family", "brand", "sold_as_pack")
    sales = enriched.groupBy(*SALES_KEY, *attributes).agg(
        F.sum("units").cast(UNITS_TYPE).alias("units"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"),
        F.sum("line_cost").cast(COST_TYPE).alias("total_cost"),
        *(
            F.sum(column).cast(AMOUNT_TYPE).alias(alias)
            for column, alias in extra_measures.items()
        ),
    )
    sales_with_averages = _with_month_averages(
        materialize(sales) if split else sales, split
    )
    return DailySales(
        _with_net_prices(sales_with_averages) if gross_and_net else sales_with_averages,
        split,
        num_partitions,
    )


def _with_net_prices(sales: DataFrame) -> DataFrame:
    priced = sales.withColumn(
        "net_unit_price", divide_to_cents(col("net_revenue"), col("units"))
    )
    return priced.withColumn(
        "implied_price", cents(col("net_unit_price") * IMPLIED_PRICE_FACTOR)
    )


def _aggregate_lines(
    sources: Sources, settings: Settings, extra_measures: Iterable[str]
) -> DataFrame:
    measures = ("quantity", "revenue", *extra_measures)
    lines = blank_unused_shop_texts(
        build_sold_lines(sources.order_lines, settings), sources
    )
    return (
        with_customer_cluster_broadcast(lines, sources.leader_tiers)
        .groupBy(*VARIANT, "order_day", "facility", "customer_cluster")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("order_month", month_start("order_day"))
    )


def _has_variant_skew(variants: DataFrame, settings: Settings) -> bool:
    """Return whether any product has too many variants, including those of packs containing it.

    Regardless of sales volume, a variant adds at most four rows per product and day: one per cluster,
    with and without a facility. The variant count therefore bounds the size of a product's task.
    """
    counts = variants.groupBy("sku").count()
    return not counts.where(col("count") > settings.max_variants_per_window).isEmpty()


def _with_month_averages(sales: DataFrame, split: bool) -> DataFrame:
    """Add each product's monthly average non-pack price and cost, used to weight combo allocation."""
    non_pack_measures = {
        f"month_{name}": when(col("is_pack") == 0, col(name)).otherwise(0)
        for name in ("revenue", "total_cost", "units")
    }
    units = col("month_units")

    def average_per_unit(amount_column: str) -> Column:
        return when(units == 0, 0).otherwise(divide_to_cents(col(amount_column), units))

    averages = {
        "month_avg_price": average_per_unit("month_revenue"),
        "month_avg_cost": average_per_unit("month_total_cost"),
    }
    sales_with_totals = with_group_sums(
        sales, ["sku", "order_month"], non_pack_measures, split
    )
    return sales_with_totals.withColumns(averages).drop(*non_pack_measures)


def daily_sku_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily units, revenue and cost per product, sold pack and customer cluster."""
    measures = (
        "units revenue total_cost gross_revenue net_revenue net_unit_price implied_price "
        "month_avg_price month_avg_cost"
    ).split()
    sales = build_daily_sales(Sources.from_folder(spark, data_dir), settings).rows
    return sales.select(*SALES_KEY, "product_family", "brand", *measures)
