"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, and all accept an empty DataFrame. Texts are never
truncated, and duplicate rows are treated identically unless a stage documents otherwise.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricedesk.llm.labels import read_training_labels
from pricedesk.llm.line_dedup import drop_repeated_lines
from pricedesk.llm.mixing import mix_sources
from pricedesk.llm.near_dedup import drop_near_duplicates
from pricedesk.llm.packing import (
    get_default_tokenizer_path,
    pack_documents,
    build_piece_manifest,
)
from pricedesk.llm.tables import read_documents
from pricedesk.llm.toxicity.classifier import drop_toxic
from pricedesk.sources.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``docs``. Null texts count as empty."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that become blank. Null and blank inputs are kept."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share, null included."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, and return the piece manifest with token ids."""
    return build_piece_manifest(
        pack_documents(docs, get_default_tokenizer_path()), "row_id", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
