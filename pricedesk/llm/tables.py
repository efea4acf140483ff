"""Corpus table readers and helpers for joining narrow result tables back to wide rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pricedesk.sources.reader import source_path
from pricedesk.sources.scratch import materialize_and_count

# Broadcast threshold for narrow tables (a few numeric columns). Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(source_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels by ``doc_id``. Only some documents are labelled."""
    return spark.read.parquet(source_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(source_path(data_dir, "embeddings"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def tokenize_words(text: Column | str, word: str = WORD_PATTERN) -> Column:
    """Extract all matches of the regex ``word`` in order. Null text yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(word), 0)


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def sample(rows: DataFrame, count: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``count`` rows, with deterministic selection and order."""
    sample_key = hash_to_uniform(*rows.columns)
    return (
        rows.where(sample_key * count < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def row_key(*content_cols: Column | str) -> Column:
    """Build a composite key of id and content hash to distinguish rows with duplicate or null ids.

    Keys sort by ``doc_id``, nulls last.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(doc_id.alias("id"), xxhash64(*content_cols).alias("content"))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if their ``count`` is within the threshold."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize narrow ``rows`` and add a broadcast hint if the result is small enough."""
    return broadcast_if_small(*materialize_and_count(rows))


def replicate_rows(
    docs: DataFrame,
    key: Column,
    copy_counts: DataFrame,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count, dropping rows whose count is zero.

    ``copy_counts`` has one row per row of ``docs``, with ``row_key`` (its ``key``) and ``copies``.
    Rows with equal keys are indistinguishable, so ``combine`` aggregates their counts per key.
    """
    changed_counts = materialize_for_join(
        copy_counts.groupBy("row_key")
        .agg(F.count("*").alias("present"), combine("copies").alias("wanted"))
        .where(col("present") != col("wanted"))
        .selectExpr("row_key", "wanted div present AS each", "wanted % present AS rest")
    )
    keyed_df = docs.select(struct("*").alias("row"), key.alias("row_key"))
    base_df = keyed_df.join(changed_counts, "row_key", "left").select(
        "row", coalesce("each", lit(1))
    )
    remainder_df = keyed_df.join(
        changed_counts.where(col("rest") > 0), "row_key"
    ).dropDuplicates(["row_key"])
    return (
        remainder_df.select("row", col("rest").alias("copies"))
        .union(base_df)
        .where(col("copies") > 0)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
