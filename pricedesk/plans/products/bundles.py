"""Customer savings on existing packs, and market basket analysis to propose new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from pricedesk.functions.money import cents, divide_to_cents
from pricedesk.operators.baskets import find_frequent_pairs
from pricedesk.operators.joins import look_up
from pricedesk.plans.sales.lines import counted_lines, filter_shelf_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

MIN_SHARED_BASKETS = 5


def compute_pack_savings(lines: DataFrame, pack_components: DataFrame) -> DataFrame:
    """Compare each pack's monthly price with the total for its components bought separately."""
    prices = lines.groupBy("sku", "order_month").agg(
        divide_to_cents(F.sum("gross_value"), F.sum("quantity"))
    )
    pack_prices = prices.toDF("pack_sku", "order_month", "pack_price")
    priced_packs = pack_components.join(pack_prices, "pack_sku")
    component_prices = prices.toDF("component_sku", "order_month", "price")
    component_total = cents(F.sum(col("price") * coalesce("qty", lit(1))))
    return (
        look_up(priced_packs, component_prices, ["component_sku", "order_month"])
        .groupBy("pack_sku", "order_month", "pack_price")
        .agg(
            count("*").alias("component_count"),
            count("price").alias("priced_components"),
            when(count("price") == count("*"), component_total).alias("separate_price"),
        )
        .withColumn("saving", cents(col("separate_price") - col("pack_price")))
    )


def propose_combos(
    lines: DataFrame, pack_components: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find frequent pairs of individual products not already in the same pack, with their lift."""
    packs = pack_components.groupBy("pack_sku").count().toDF("item", "components")
    basket_items = materialize(
        lines.where((col("quantity") > 0) & isnull("item_pack_sku"))
        .select(col("order_id").alias("basket"), col("sku").alias("item"))
        .distinct()
        .transform(look_up, packs, ["item"])
        .where(isnull("components"))
        .drop("components")
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    expected_pair_baskets = col("a_baskets") / total_baskets * col("b_baskets")
    pairs = find_frequent_pairs(basket_items, min_baskets).select(
        col("item_a").alias("sku_a"),
        col("item_b").alias("sku_b"),
        "pair_baskets",
        "a_baskets",
        "b_baskets",
        (col("pair_baskets") / expected_pair_baskets).alias("lift"),
    )
    return _exclude_pairs_sharing_pack(materialize(pairs), pack_components)


def _exclude_pairs_sharing_pack(
    pairs: DataFrame, pack_components: DataFrame
) -> DataFrame:
    """Drop pairs that share a pack, joining first on the product in fewer packs to limit fan-out."""
    components = pack_components.select("pack_sku", "component_sku")
    pack_counts = components.groupBy("component_sku").count()
    join_a_first = col("a_packs") <= col("b_packs")
    sku_a, sku_b = col("sku_a"), col("sku_b")
    same_pack_pairs = (
        pairs.transform(look_up, pack_counts.toDF("sku_a", "a_packs"), ["sku_a"])
        .transform(look_up, pack_counts.toDF("sku_b", "b_packs"), ["sku_b"])
        .where(join_a_first.isNotNull())
        .withColumn("one", when(join_a_first, sku_a).otherwise(sku_b))
        .withColumn("other", when(join_a_first, sku_b).otherwise(sku_a))
        .join(components.toDF("pack_sku", "one"), "one")
        .join(components.toDF("pack_sku", "other"), ["pack_sku", "other"], "left_semi")
    )
    return pairs.join(same_pack_pairs, ["sku_a", "sku_b"], "left_anti")


def pack_savings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare monthly pack and component prices to identify packs that offer no savings."""
    sources = Sources.from_folder(spark, data_dir)
    return compute_pack_savings(
        filter_shelf_lines(sources.order_lines, settings), sources.pack_components
    )


def combo_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose new combos from products that are often ordered together and share no pack."""
    sources = Sources.from_folder(spark, data_dir)
    return propose_combos(
        counted_lines(sources.order_lines, settings), sources.pack_components
    )
