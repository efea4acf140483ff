"""An SCD Type 2 cost history per facility and product that supports new and backdated records.

Each version stores every day on which its cost was registered. A backdated record may fall between
two of those days, in which case the later day starts a new version. Storing the days means a merge
needs only the existing history and the new records, never the old change log.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lead,
    sort_array,
    to_date,
)

from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.key_filters import hash_bucket
from pricedesk.sources.keyed_table import KeyedTable
from pricedesk.sources.reader import read_source
from pricedesk.sources.schemas import validate_schema
from pricedesk.sources.scratch import get_scratch_dir

_PRODUCT_KEY = ["sku", "facility"]
_VERSIONS_SCHEMA = """
    facility string, sku string, valid_from date, valid_to date, sku_cost decimal(18,4),
    version_number int, registered_days array<date>
"""


def history_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the cost history table. A product's versions at a facility are replaced together."""
    return KeyedTable(
        spark,
        f"{output_dir}/cost_history",
        _PRODUCT_KEY,
        _VERSIONS_SCHEMA,
        hash_bucket("sku"),
    )


def cost_versions(costs: DataFrame) -> DataFrame:
    """Build one version per run of ``registered_days`` with the same daily maximum cost."""
    day_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("day")
    version_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("valid_from")
    cost_changed = ~col("sku_cost").eqNullSafe(lag("sku_cost").over(day_window))
    return (
        costs.withColumn("day", explode("registered_days"))
        .groupBy(*_PRODUCT_KEY, "day")
        .agg(F.max("sku_cost").alias("sku_cost"))
        .withColumn("changed", cost_changed)
        .withColumn("version_number", count_if("changed").over(day_window).cast("int"))
        .groupBy(*_PRODUCT_KEY, "version_number", "sku_cost")
        .agg(
            F.min("day").alias("valid_from"),
            sort_array(collect_list("day")).alias("registered_days"),
        )
        .withColumn("valid_to", lead("valid_from").over(version_window) - 1)
    )


def merge_cost_changes(
    cost_changes: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Merge cost changes into the history, recomputing only the affected products. Idempotent."""
    validate_schema("cost_changes", cost_changes.schema)
    updates = (
        cost_changes.where(
            col("facility").isin([facility.name for facility in settings.facilities])
        )
        .dropna(subset=["sku", "registered_at", "sku_cost"])
        .withColumn("registered_days", array(to_date("registered_at")))
    )
    history_table(cost_changes.sparkSession, output_dir).merge(updates, cost_versions)


def read_cost_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored cost versions. Each product's current version has a null ``valid_to``."""
    return history_table(spark, output_dir).read().drop("registered_days")


def cost_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the cost changes in ``data_dir`` into the history and return the full history."""
    output_dir = output_dir or get_scratch_dir(spark)
    merge_cost_changes(
        read_source(spark, data_dir, "cost_changes"), output_dir, settings
    )
    return read_cost_history(spark, output_dir)
