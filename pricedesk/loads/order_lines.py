"""Validate raw order lines and split them into clean and quarantine tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.dates import month_start
from pricedesk.operators.copies import repeat_rows
from pricedesk.operators.joins import look_up
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize, get_scratch_dir, scratch_scope
from pricedesk.sources.stored_table import StoredTable

ACCEPTED = "accepted"
DUPLICATE = "repeat"


def clean_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of accepted, deduplicated order lines."""
    path = f"{output_dir}/clean_order_lines"
    return StoredTable(
        spark, path, partition_by=month_start("created_at"), rebalance=False
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of rejected rows, with the rejection reason in ``outcome``."""
    path = f"{output_dir}/quarantined_order_lines"
    return StoredTable(spark, path, partition_by=month_start("created_at"))


def _with_duplicate_counts(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and count their ``copies``. Only lines sharing an ID are fully compared."""
    id_counts = lines.groupBy(col("line_id").alias("repeated_id")).count()
    duplicate_ids = materialize(id_counts.where(col("count") > 1).drop("count"))
    join_condition = col("line_id").eqNullSafe(col("repeated_id"))
    unique_lines = lines.join(duplicate_ids, join_condition, "left_anti").withColumn(
        "copies", lit(1)
    )
    duplicate_groups = lines.join(duplicate_ids, join_condition, "left_semi").groupBy(
        *lines.columns
    )
    return unique_lines.unionByName(duplicate_groups.agg(count("*").alias("copies")))


def classify_lines(sources: Sources) -> DataFrame:
    """Return each distinct line with its number of ``copies`` and the first copy's ``outcome``."""
    lines = sources.order_lines
    known_skus = sources.product_master.select("sku").union(
        sources.pack_components.select("pack_sku")
    )
    has_missing_field = lit(False)
    for name in ("country", "order_status", "quantity", "gross_value", "net_value"):
        has_missing_field |= isnull(name)
    outcome = (
        when(has_missing_field, "missing_field")
        .when(col("quantity") == 0, "zero_quantity")
        .when(isnull("known"), "unknown_sku")
        .otherwise(ACCEPTED)
    )
    distinct_lines = _with_duplicate_counts(lines)
    joined = look_up(
        distinct_lines, known_skus.distinct().withColumn("known", lit(True)), ["sku"]
    )
    return joined.select(*distinct_lines.columns, outcome.alias("outcome"))


def load_order_lines(sources: Sources, output_dir: str) -> None:
    """Validate the full raw table and overwrite the clean and quarantine tables."""
    spark = sources.spark
    columns = sources.order_lines.columns
    clean = clean_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)
    is_accepted = col("outcome") == ACCEPTED
    rejection_counts = array(
        struct(
            "outcome", when(is_accepted, 0).otherwise(1).cast("long").alias("copies")
        ),
        struct(lit(DUPLICATE).alias("outcome"), (col("copies") - 1).alias("copies")),
    )
    with scratch_scope(spark):
        lines = materialize(classify_lines(sources))
        quarantined = repeat_rows(
            lines.select(*columns, inline(rejection_counts)), "copies"
        )
        run_concurrently(
            spark,
            partial(clean.replace, lines.where(is_accepted).select(*columns)),
            partial(quarantine.replace, quarantined),
        )


def reconcile_line_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count and gross value per order day and outcome from the stored tables."""
    clean = clean_table(spark, output_dir).read().withColumn("outcome", lit(ACCEPTED))
    return (
        clean.unionByName(quarantine_table(spark, output_dir).read())
        .groupBy(to_date("created_at").alias("order_day"), "outcome")
        .agg(count("*").alias("line_count"), F.sum("gross_value").alias("gross_total"))
    )


def order_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw order lines into clean and quarantine tables and return a reconciliation report."""
    output_dir = output_dir or get_scratch_dir(spark)
    load_order_lines(Sources.from_folder(spark, data_dir), output_dir)
    return reconcile_line_outcomes(spark, output_dir)
