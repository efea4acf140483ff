"""Exact frequent item pair mining over baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize

# Baskets above this size are prefix filtered. For smaller ones, pairing is cheaper than a lookup.
LARGE_BASKET_SIZE = 500

# Approximate number of items per basket slice. A task generates pairs from two slices at a time.
ITEMS_PER_SLICE = 500


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
    items_per_slice: int = ITEMS_PER_SLICE,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must have distinct, non-null ``basket`` and ``item`` rows and is read several
    times. The result has ``pair_baskets`` and the per-item counts ``a_baskets`` and ``b_baskets``.

    Counts are exact for any basket size. Infrequent items are pruned first. Each item is then
    withheld from the ``min_support - 1`` largest of its large baskets (prefix filtering). All items
    use the same basket order, so a pair loses no more co-occurrences than either item has withheld
    baskets, and every frequent pair remains a candidate. Withheld co-occurrences are added back
    for the pairs that could reach ``min_support``.
    """
    counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    counts = materialize(counts.where(col("baskets") >= min_support))
    basket_items = basket_items.join(counts, "item", "left_semi")
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    basket_items = materialize(look_up(basket_items, basket_sizes, ["basket"]))
    large_basket_items = basket_items.where(col("size") > large_basket_size)
    items = materialize(
        _with_withheld_baskets(counts, large_basket_items, min_support - 1)
    )
    prefix_items = (
        look_up(basket_items.where(col("size") > 1), items, ["item"])
        .where(~array_contains("withheld", col("basket")))
        .withColumn("missed", size("withheld"))
    )
    candidates = (
        _generate_pairs(prefix_items, items_per_slice)
        .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(
            count("*").alias("met"),
            F.max(least("a.missed", "b.missed")).alias("missed"),
        )
        .where(col("met") + col("missed") >= min_support)
    )
    return _add_withheld_counts(candidates, items, large_basket_items).where(
        col("pair_baskets") >= min_support
    )


def _with_withheld_baskets(
    items: DataFrame, basket_items: DataFrame, limit: int
) -> DataFrame:
    """Add ``withheld``, an array of each item's ``limit`` largest baskets in ``basket_items``."""
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "basket"))
    largest_baskets = (
        basket_items.withColumn("rank", rank)
        .where(col("rank") <= limit)
        .groupBy("item")
        .agg(collect_list("basket").alias("withheld"))
    )
    withheld = coalesce("withheld", array())
    return items.join(largest_baskets, "item", "left").withColumn("withheld", withheld)


def _add_withheld_counts(
    candidates: DataFrame, items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add co-occurrences in withheld baskets to each pair's partial count, ``met``."""
    membership = basket_items.select("basket", "item", lit(True))
    return (
        candidates.join(items.toDF("item_a", "a_baskets", "a_withheld"), "item_a")
        .join(items.toDF("item_b", "b_baskets", "b_withheld"), "item_b")
        .withColumn("basket", explode_outer(array_union("a_withheld", "b_withheld")))
        .join(
            membership.toDF("basket", "item_a", "has_a"), ["basket", "item_a"], "left"
        )
        .join(
            membership.toDF("basket", "item_b", "has_b"), ["basket", "item_b"], "left"
        )
        .groupBy("item_a", "item_b", "a_baskets", "b_baskets")
        .agg(
            (F.max("met") + count_if(col("has_a") & col("has_b"))).alias("pair_baskets")
        )
    )


def _generate_pairs(basket_items: DataFrame, items_per_slice: int) -> DataFrame:
    """Generate item pairs ``a`` < ``b`` per basket, slicing large baskets across tasks."""
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_id = col("slice")
    partner_id = col("partner")
    slices = (
        basket_items.withColumn("slices", ceil(col("size") / items_per_slice))
        .withColumn("slice", pmod(xxhash64("item"), col("slices")))
        .groupBy("basket", "slices", slice_id)
        .agg(collect_list(struct("item", "missed")).alias("items"))
        .withColumn("partner", explode(sequence(lit(0), col("slices") - 1)))
        .withColumn(
            "tile",
            struct(
                "basket", least(slice_id, partner_id), greatest(slice_id, partner_id)
            ),
        )
    )
    left, right = col("one"), col("other")
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
    return (
        slices.repartition(num_partitions, "tile")
        .groupBy("tile", (slice_id != partner_id).alias("two_slices"))
        .agg(
            first(when(slice_id <= partner_id, col("items")), ignorenulls=True).alias(
                "ones"
            ),
            first(when(slice_id >= partner_id, col("items")), ignorenulls=True).alias(
                "others"
            ),
        )
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .where(col("two_slices") | (left["item"] < right["item"]))
        .select(least(left, right).alias("a"), greatest(left, right).alias("b"))
    )
