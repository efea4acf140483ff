"""Explode and cost nested packs of arbitrary depth."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, isnotnull, lit, when

from pricedesk.operators.hierarchy import FlattenResult, flatten
from pricedesk.plans.costs.validity import get_current_costs
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source
from pricedesk.sources.scratch import materialize, get_scratch_dir
from pricedesk.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)


def cyclic_packs_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of packs that are part of a cycle or contain a pack that is."""
    return StoredTable(spark, f"{output_dir}/broken_packs", "pack_sku string")


def flatten_packs(pack_components: DataFrame) -> FlattenResult:
    """Return each pack's leaf products, and the cyclic packs. A null quantity defaults to 1."""
    return flatten(
        pack_components.select(
            col("pack_sku").alias("parent"),
            col("component_sku").alias("child"),
            coalesce("qty", lit(1)).alias("units"),
        )
    )


def compute_pack_costs(pack_components: DataFrame, sku_costs: DataFrame) -> DataFrame:
    """Return each pack's own cost, falling back to the sum of its component costs if all are known.

    A pack with its own cost is not expanded, which also breaks any cycle it is part of.
    """
    sku_costs = materialize(sku_costs.select("sku", "sku_cost"))
    own_pack_costs = sku_costs.toDF("pack_sku", "own_cost")
    rolled_up_costs = (
        flatten_packs(pack_components.join(own_pack_costs, "pack_sku", "left_anti"))
        .leaves.join(sku_costs, col("child") == col("sku"), "left")
        .groupBy(col("parent").alias("pack_sku"))
        .agg(
            F.sum(col("units") * col("sku_cost")).alias("built_cost"),
            F.max("depth").alias("depth"),
            every(isnotnull("sku_cost")).alias("all_costed"),
        )
        .where("all_costed")
    )
    has_own_cost = isnotnull("own_cost")
    origin = when(has_own_cost, "own").when(col("all_costed"), "components")
    return (
        pack_components.select("pack_sku")
        .distinct()
        .join(own_pack_costs, "pack_sku", "left")
        .join(rolled_up_costs, "pack_sku", "left")
        .select(
            "pack_sku",
            origin.otherwise("unresolved").alias("origin"),
            coalesce(col("own_cost").cast("double"), "built_cost").alias("pack_cost"),
            when(has_own_cost, 0)
            .otherwise(col("depth"))
            .cast("int")
            .alias("cost_depth"),
        )
    )


def nested_pack_explosion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return total units per pack and leaf product, and write cyclic packs to a side table."""
    leaves, cyclic_packs = flatten_packs(
        read_source(spark, data_dir, "pack_components")
    )
    side_output = cyclic_packs_table(spark, output_dir or get_scratch_dir(spark))
    side_output.replace(cyclic_packs.toDF("pack_sku"))
    logger.info("Broken packs are listed in %s", side_output.path)
    return leaves.select(
        col("parent").alias("pack_sku"),
        col("child").alias("leaf_sku"),
        col("units").alias("leaf_units"),
        col("paths").alias("path_count"),
        col("depth").cast("int").alias("max_depth"),
    )


def nested_pack_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each pack's current cost, rolled up from its components if it has none of its own."""
    sources = Sources.from_folder(spark, data_dir)
    return compute_pack_costs(
        sources.pack_components, get_current_costs(sources.cost_changes, settings)
    )
