"""The counts of a phrase's parts and extensions, by merging sorted streams instead of lookups.

In prefix order a phrase comes after all of its beginnings and just before its extensions to the
right. So the streams of all lengths can be read in lockstep, with one cursor each: whenever a
phrase is reached, the cursors of the shorter streams rest on its beginnings. Suffix order, which
compares from the last word back, does the same for endings and extensions to the left.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    last,
    reverse,
    struct,
    transform,
    when,
)

from pricedesk.operators.totals import BLOCK_COLUMN, split_into_ordered_blocks


def with_neighbour_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """``lang`` and ``words`` of a written table of ``phrase_counts``, with three more columns.

    ``left[k]`` and ``right[k]`` count the phrase's first and last k words, from none to all.
    ``extension`` is the highest count of a phrase with one more word at either end, or null.
    """
    backwards = {"words": reverse("words")}
    by_prefix = _scan_prefix_counts(counts, max_words).withColumnRenamed(
        "beginnings", "left"
    )
    by_suffix = _scan_prefix_counts(
        counts.withColumns(backwards), max_words
    ).withColumns(backwards)
    # Aggregates of arrays are planned as a sort and a merge, which pairs up the two streams.
    return (
        by_prefix.unionByName(by_suffix.withColumnRenamed("beginnings", "right"), True)
        .groupBy("lang", "words")
        .agg(*(F.max(name).alias(name) for name in ("left", "right", "extension")))
    )


def _scan_prefix_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """Each phrase with the counts of its ``beginnings`` and of its top ``extension`` to the right.

    A phrase whose extensions reach into later blocks is returned by each of those too.
    """
    lang = col("lang")
    words = col("words")
    count = col("count")
    size = F.size("words")
    block = Window.partitionBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forwards = block.orderBy(lang, words)
    backwards = block.orderBy(lang.desc(), words.desc())

    def cursor(length: int) -> Column:
        return last(when(size == length, count), ignorenulls=True).over(forwards)

    def extension(length: int) -> Column:
        # Read backwards, the lowest stem that the longer stream has shown is its latest.
        stem = F.slice(words, 1, length).alias("stem")
        longer = when(
            size == length + 1, struct(lang, stem, (-count).alias("minus_count"))
        )
        latest = F.min(longer).over(backwards)
        return when(
            (latest["lang"] == lang) & (latest["stem"] == words), -latest["minus_count"]
        )

    return _partition_with_prefixes(counts).select(
        lang,
        words,
        F.slice(array(*map(cursor, range(max_words + 1))), 1, size + 1).alias(
            "beginnings"
        ),
        coalesce(*map(extension, range(1, max_words))).alias("extension"),
    )


def _partition_with_prefixes(counts: DataFrame) -> DataFrame:
    """Even ranges of the sorted phrases, each led by the beginnings of its first phrase."""
    blocks = split_into_ordered_blocks(counts, ["lang"], ["words"])
    first_words = col("first.words")
    beginnings = transform(first_words, lambda _, size: F.slice(first_words, 1, size))
    lead_ins = (
        blocks.groupBy(BLOCK_COLUMN)
        .agg(F.min(struct("lang", "words")).alias("first"))
        .select(BLOCK_COLUMN, "first.lang", explode(beginnings).alias("words"))
        .join(counts.hint("merge"), ["lang", "words"])
    )
    return blocks.unionByName(lead_ins)
