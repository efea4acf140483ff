"""Pack expansion and enrichment of order lines with product, promotion, stock and cost data.

Every lookup is unique on its join key, so only pack expansion adds rows. The steps use only
additive measures, so they work on both individual and pre-aggregated lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from pricedesk.functions.dates import month_start, in_date_range
from pricedesk.functions.money import AMOUNT_TYPE, QUANTITY_FACTOR_TYPE, UNITS_TYPE
from pricedesk.operators.day_sets import to_day_sets, has_duplicates, in_day_set
from pricedesk.operators.joins import look_up, can_broadcast
from pricedesk.operators.partitions import (
    ROWS_PER_TASK,
    dealt_compactly,
    overwrite_from,
    same_day_condition,
    choose_num_partitions,
)
from pricedesk.plans.costs.validity import (
    build_cost_periods,
    line_cost,
    with_unit_costs,
)
from pricedesk.plans.promotions.calendar import resolve_effective_promotions
from pricedesk.plans.sales.lines import (
    offered_sku,
    build_sold_lines,
    with_customer_cluster,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, empty_table
from pricedesk.sources.scratch import is_defining_views, materialize

# Default campaign for sales outside any promotion.
NO_CAMPAIGN = "sin_promo"

SALES_SOURCES = (
    "order_lines pack_components product_master leader_tiers promo_calendar supply_stock "
    "cost_changes"
).split()

# A variant is a distinct combination of the line columns that ``with_product_attributes`` reads.
VARIANT = ["sold_sku", "item_pack_sku", "shop_category", "shop_description"]

# Above this many input days, lookups shuffle by day instead of scanning each product's history.
MAX_COPARTITIONED_DAYS = 1100

_EXPANDED_COLUMNS = (
    "line_id order_day sold_sku sku is_pack is_combo pack_qty units revenue gross_value net_value"
).split()
_LOOKUP_COLUMNS = (
    "category description product_family brand customer_cluster in_promo campaign regular_price "
    "is_nbo abc_class line_cost"
).split()


def expand_packs(lines: DataFrame, pack_components: DataFrame) -> DataFrame:
    """Expand each sold pack into one row per component ``sku``, each with the line's full amounts.

    A line booked as part of a pack (``item_pack_sku``) is already a component: it inherits the
    parent pack's maximum quantity and combo flag as attributes, but its ``units_each`` stays 1.
    """
    components = pack_components.withColumnRenamed("pack_sku", "sold_sku")
    parent_packs = pack_components.groupBy(col("pack_sku").alias("offered_sku")).agg(
        F.max("qty").alias("booking_qty"), F.max("is_combo").alias("booking_is_combo")
    )
    has_parent_pack = isnotnull("item_pack_sku")

    def resolve_pack_attribute(name: str, default: int) -> Column:
        return coalesce(
            name, when(has_parent_pack, col(f"booking_{name}")), lit(default)
        )

    return (
        look_up(
            lines.withColumn("offered_sku", offered_sku()),
            parent_packs,
            ["offered_sku"],
        )
        .join(components, "sold_sku", "left")
        .select(
            *lines.columns,
            coalesce("component_sku", "sold_sku").alias("sku"),
            (isnotnull("component_sku") | has_parent_pack).cast("int").alias("is_pack"),
            resolve_pack_attribute("is_combo", 0).alias("is_combo"),
            resolve_pack_attribute("qty", 1).alias("pack_qty"),
            coalesce("qty", lit(1)).alias("units_each"),
        )
    )


def with_product_attributes(lines: DataFrame, sources: Sources) -> DataFrame:
    """Expand packs and add product master attributes, falling back to the shop's values if null."""
    expanded = expand_packs(lines, sources.pack_components)
    return look_up(expanded, sources.product_master, ["sku"]).withColumns(
        {name: coalesce(name, f"shop_{name}") for name in ("category", "description")}
    )


def _get_fully_described_skus(sources: Sources) -> DataFrame:
    """Return each ``sold_sku`` whose products all have a category and description in the master."""
    is_complete = every(isnotnull("category") & isnotnull("description")).alias(
        "complete"
    )
    complete_skus = (
        sources.product_master.groupBy("sku")
        .agg(is_complete)
        .where("complete")
        .select("sku")
    )
    packs = sources.pack_components.select(
        "pack_sku", col("component_sku").alias("sku")
    )
    incomplete_packs = packs.join(complete_skus, "sku", "left_anti").select("pack_sku")
    return (
        complete_skus.union(packs.select("pack_sku"))
        .subtract(incomplete_packs)
        .toDF("sold_sku")
    )


def blank_unused_shop_texts(lines: DataFrame, sources: Sources) -> DataFrame:
    """Null out the shop's text columns where ``with_product_attributes`` needs no fallback.

    These columns make up most of the row size. They are kept if the lookup would require a shuffle.
    """
    described_skus = _get_fully_described_skus(sources).withColumn(
        "_described", lit(True)
    )
    if not can_broadcast(described_skus):
        return lines
    text_columns = ("shop_category", "shop_description")
    return (
        lines.join(broadcast(described_skus), "sold_sku", "left")
        .withColumns(
            {name: when(isnull("_described"), col(name)) for name in text_columns}
        )
        .drop("_described")
    )


def with_units(expanded: DataFrame) -> DataFrame:
    """Add the component's ``units`` and cast ``revenue`` to ``AMOUNT_TYPE``."""
    units = col("quantity").cast(QUANTITY_FACTOR_TYPE) * col("units_each")
    revenue = col("revenue")
    return expanded.withColumns(
        {"units": units.cast(UNITS_TYPE), "revenue": revenue.cast(AMOUNT_TYPE)}
    )


def _get_promotions(
    sources: Sources,
    settings: Settings,
    whole_offer_prices: bool,
    num_partitions: int | None = None,
) -> DataFrame:
    calendar = sources.promo_calendar.where(
        in_date_range("effective_at", *settings.input_days)
    )
    return resolve_effective_promotions(
        calendar, settings, whole_offer_prices, num_partitions
    )


def with_cost_and_promotion(
    lines: DataFrame,
    sources: Sources,
    settings: Settings,
    whole_offer_prices: bool = False,
) -> DataFrame:
    """Add the cost and promotion in effect for the sold item on the order day."""
    promotions = (
        _get_promotions(sources, settings, whole_offer_prices)
        .withColumnsRenamed({"sku": "offered_sku", "promo_day": "order_day"})
        .withColumn("facility", lit(settings.home_facility))
    )
    return (
        with_unit_costs(lines, sources.cost_changes, settings)
        .withColumns({"line_cost": line_cost(), "offered_sku": offered_sku()})
        .transform(look_up, promotions, ["offered_sku", "order_day", "facility"])
        .withColumn("in_promo", isnotnull("campaign").cast("int"))
        .fillna({"campaign": NO_CAMPAIGN})
    )


def prune_sources(lines: DataFrame, sources: Sources) -> Sources:
    """Filter costs and promotions to the SKUs in ``lines``, if those SKUs can be broadcast."""
    skus = lines.select(
        explode(array("sold_sku", "item_pack_sku")).alias("sku")
    ).distinct()
    if not can_broadcast(skus):
        return sources

    def filter_to_line_skus(table: DataFrame, sku: Column) -> DataFrame:
        join_keys = lines.select(sku.alias("sku")).distinct()
        return table.join(broadcast(join_keys), "sku", "left_semi")

    return sources.replace(
        cost_changes=filter_to_line_skus(sources.cost_changes, col("sold_sku")),
        promo_calendar=filter_to_line_skus(sources.promo_calendar, offered_sku()),
    )


def with_pack_flag(lines: DataFrame, pack_components: DataFrame) -> DataFrame:
    """Add the ``sold_as_pack`` flag, which is true when ``sold_sku`` has components."""
    packs = pack_components.selectExpr(
        "pack_sku AS sold_sku", "true AS sold_as_pack"
    ).distinct()
    if can_broadcast(packs):
        packs = broadcast(packs)
    return lines.join(packs, "sold_sku", "left").fillna({"sold_as_pack": False})


def is_non_pack_line() -> Column:
    """Return a predicate for non-pack lines, whose lookups all join on the same SKU.

    Requires the column added by ``with_pack_flag``.
    """
    # Spark cannot split this predicate, so filters on it and its negation share upstream work.
    exclusion_marker = when(col("sold_as_pack") | isnull("sold_sku"), "")
    return isnull(coalesce("item_pack_sku", exclusion_marker))


def spans_many_days(settings: Settings) -> bool:
    """Return whether the input date range is too long to scan a product's history for each row."""
    last_day = settings.input_end or settings.run_date
    return (last_day - settings.input_start).days > MAX_COPARTITIONED_DAYS


def enrich_by_product(
    non_pack_lines: DataFrame,
    enriched_lines: DataFrame,
    num_partitions: int,
    sources: Sources,
    settings: Settings,
    whole_offer_prices: bool = False,
) -> DataFrame:
    """Add product, cost and promotion data to ``non_pack_lines`` with a single shuffle.

    Equivalent to ``with_product_attributes`` and ``with_cost_and_promotion`` for lines matching
    ``is_non_pack_line``. The result is partitioned by ``sku`` into ``num_partitions`` partitions
    and includes ``enriched_lines``, which have already been through both steps.
    """
    defaults = {
        "sku": col("sold_sku"),
        "category": col("shop_category"),
        "description": col("shop_description"),
        "campaign": lit(NO_CAMPAIGN),
        **dict.fromkeys(("is_pack", "is_combo", "in_promo"), lit(0)),
        **dict.fromkeys(("pack_qty", "units_each"), lit(1)),
    }
    is_non_pack = col("_single")
    costs = build_cost_periods(sources.cost_changes, settings, num_partitions).where(
        col("valid_to") >= settings.input_start
    )
    in_cost_period = col("order_day").between(col("valid_from"), col("valid_to"))
    promotions = _get_promotions(
        sources, settings, whole_offer_prices, num_partitions
    ).withColumn("in_promo", isnotnull("campaign").cast("int"))
    is_home_facility = col("facility") == settings.home_facility
    promotion_applies = is_home_facility & same_day_condition(
        "order_day", "promo_day", in_place=True
    )
    return (
        non_pack_lines.withColumns({**defaults, "_single": lit(True)})
        .unionByName(enriched_lines, allowMissingColumns=True)
        .transform(dealt_compactly, num_partitions, "sku")
        # Recomputing the month is cheaper than shuffling it.
        .withColumn("order_month", month_start("order_day"))
        .transform(overwrite_from, sources.product_master, "sku", is_non_pack)
        .transform(overwrite_from, costs, "sku", is_non_pack & in_cost_period)
        .transform(overwrite_from, promotions, "sku", is_non_pack & promotion_applies)
        .withColumn("line_cost", line_cost())
        .drop("_single", "offered_sku")
    )


def _get_home_stock(supply_stock: DataFrame, settings: Settings) -> DataFrame:
    is_home_facility = col("facility") == settings.home_facility
    return supply_stock.where(
        is_home_facility & in_date_range("calendar_date", *settings.input_days)
    ).select(
        col("sku").alias("stock_sku"),
        "calendar_date",
        isnotnull("nbo").cast("int").alias("is_nbo"),
        "abc_class",
    )


def with_stock(
    expanded: DataFrame,
    supply_stock: DataFrame,
    settings: Settings,
    in_place: bool = False,
) -> DataFrame:
    """Add the component's key-assortment flag and ABC class for the order day.

    The join key is only product and day, since stock may be bucketed by those columns.
    With ``in_place``, rows already partitioned by ``sku`` are not shuffled.
    """
    is_home_facility = col("facility") == settings.home_facility
    stock = _get_home_stock(supply_stock, settings)
    join_condition = (
        expr("sku = stock_sku")
        & same_day_condition("order_day", "calendar_date", in_place)
        & is_home_facility
    )
    joined = expanded.join(stock, join_condition, "left").drop(
        "stock_sku", "calendar_date"
    )
    return joined.fillna({"is_nbo": 0})


def with_folded_stock(
    expanded: DataFrame, supply_stock: DataFrame, settings: Settings
) -> DataFrame:
    """Add stock attributes, compacting each product's days with equal attributes into day sets.

    Equivalent to ``with_stock`` with ``in_place``. Day sets cannot represent duplicates, so this
    falls back to a per-day join if stock has duplicate rows. It also falls back when defining
    views, whose sources may gain duplicates later.
    """
    stock_day_sets = materialize(
        to_day_sets(_get_home_stock(supply_stock, settings), "calendar_date")
    )
    if is_defining_views() or has_duplicates(stock_day_sets):
        return with_stock(expanded, supply_stock, settings, in_place=True)
    is_home_facility = col("facility") == settings.home_facility
    join_condition = (
        expr("sku = stock_sku") & in_day_set("order_day") & is_home_facility
    )
    joined = expanded.join(stock_day_sets, join_condition, "left")
    return joined.select(*expanded.columns, "is_nbo", "abc_class").fillna({"is_nbo": 0})


def build_enriched_lines(sources: Sources, settings: Settings) -> DataFrame:
    """Expand packs and join all lookups for every in-scope order line.

    Most lines are shuffled once, by product. Lines for packs and for hot SKUs too large for one
    task are shuffled once per lookup, which distributes them by day to avoid skew.
    """

    def join_lookups(df: DataFrame) -> DataFrame:
        expanded = with_product_attributes(
            with_cost_and_promotion(df, sources, settings), sources
        )
        return with_stock(expanded, sources.supply_stock, settings).drop("offered_sku")

    sources.require(*SALES_SOURCES)
    sold_lines = build_sold_lines(sources.order_lines, settings)
    lines = with_customer_cluster(sold_lines, sources.leader_tiers)
    if spans_many_days(settings):
        return with_units(join_lookups(lines))

    # Safe to collect: each hot SKU exceeds ROWS_PER_TASK, so there are fewer hot SKUs than tasks.
    hot_skus = (
        sold_lines.groupBy("sold_sku")
        .count()
        .where(col("count") > ROWS_PER_TASK)
        .dropna()
    )
    is_hot_sku = col("sold_sku").isin([row.sold_sku for row in hot_skus.collect()])
    flagged_lines = with_pack_flag(lines, sources.pack_components)
    can_copartition = is_non_pack_line() & ~is_hot_sku
    pack_or_hot_lines = join_lookups(flagged_lines.where(~can_copartition))
    num_partitions = choose_num_partitions(sources.spark, sold_lines.count())
    empty_df = empty_table(
        sources.spark, pack_or_hot_lines.drop("is_nbo", "abc_class").schema
    )
    copartitioned = enrich_by_product(
        flagged_lines.where(can_copartition),
        empty_df,
        num_partitions,
        sources,
        settings,
    )
    lines_with_stock = with_stock(
        copartitioned, sources.supply_stock, settings, in_place=True
    )
    return with_units(lines_with_stock.unionByName(pack_or_hot_lines)).drop(
        "sold_as_pack"
    )


def pack_expanded_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return in-scope order lines with packs expanded into components and the coupon rule applied."""
    sources = Sources.from_folder(spark, data_dir)
    expanded = expand_packs(
        build_sold_lines(sources.order_lines, settings), sources.pack_components
    )
    return with_units(expanded).select(*_EXPANDED_COLUMNS)


def enriched_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return expanded order lines with product, customer cluster, promotion, stock and cost data."""
    lines = build_enriched_lines(Sources.from_folder(spark, data_dir), settings)
    return lines.select(*_EXPANDED_COLUMNS, *_LOOKUP_COLUMNS)
