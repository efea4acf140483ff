"""Training and holdout selection for manually annotated labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from pricedesk.llm.tables import read_labels


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out for evaluation; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, excluding the holdout set."""
    return read_labels(spark, data_dir).where(~held_out())


def get_unanimous_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and the boolean ``label_col`` for ids whose non-null labels all agree."""
    return (
        labels.select(col("doc_id").cast("long"), col(label_col).cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col), F.min(label_col).alias("lowest"))
        .where(col(label_col) == col("lowest"))
        .drop("lowest")
    )
