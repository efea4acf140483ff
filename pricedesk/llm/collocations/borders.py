"""Range partition boundaries for a corpus's text windows, sized so each range sorts in memory.

Spark's built-in range partitioning would compute every window twice, once just for sampling. These
boundaries come from short text excerpts instead. They affect task skew, but never the counts.
"""

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    ltrim,
    rand,
    regexp_extract,
    sequence,
    spark_partition_id,
    substring,
    translate,
    when,
)

from pricedesk.sources.scratch import materialize, scratch_scope

# Input characters per range. The resulting windows are about 12 times as large in Spark's sorter.
RANGE_CHARS = 8 << 20

# Capped because every task receives all boundaries. Past the cap, ranges grow and sorts spill.
MAX_RANGES = 100_000

_BOUNDARY_CHARS = 64
_SAMPLES_PER_RANGE = 200


def compute_range_boundaries(
    texts_df: DataFrame, segment_delims: str, word_delims: str
) -> pa.Array:
    """Return fewer than ``MAX_RANGES`` short byte strings that partition the text windows evenly.

    ``texts_df`` must have ``head``, the prefix of each text's windows, and a non-null ``text``.
    """
    spark = texts_df.sparkSession
    total_chars = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    min_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(max(total_chars // RANGE_CHARS + 1, min_ranges), MAX_RANGES)
    step = total_chars // (num_ranges * _SAMPLES_PER_RANGE) + 1
    with scratch_scope(spark):
        lower_bounds = (
            materialize(_sample_windows(texts_df, step, segment_delims, word_delims))
            .repartitionByRange(num_ranges, "excerpt")
            .groupBy(spark_partition_id().alias("range"))
            .agg(F.min("excerpt").cast("binary").alias("border"))
            .toArrow()
        )
    return lower_bounds["border"].cast(pa.binary()).combine_chunks().sort()[1:]


def _sample_windows(
    texts_df: DataFrame, step: int, segment_delims: str, word_delims: str
) -> DataFrame:
    """Sample every ``step``-th character and approximate the window of the word containing it."""
    first_pos = col("first")
    length = col("length")
    pos = col("at").cast("int")
    positions = when(first_pos <= length, sequence(first_pos, length, lit(step)))
    lookback = least(pos - 1, lit(_BOUNDARY_CHARS))
    before = substring("text", pos - lookback, lookback)
    after = substring("text", pos, _BOUNDARY_CHARS)
    words = concat(
        regexp_extract(before, rf"[^{segment_delims}{word_delims}]*\z", 0),
        regexp_extract(after, f"^[^{segment_delims}]*", 0),
    )
    window = concat("head", translate(ltrim(words), ascii_uppercase, ascii_lowercase))
    return (
        texts_df.withColumns(
            {"first": floor(rand(0) * step) + 1, "length": F.length("text")}
        )
        .withColumn("at", explode(positions))
        .select(substring(window, 1, _BOUNDARY_CHARS).alias("excerpt"))
    )
