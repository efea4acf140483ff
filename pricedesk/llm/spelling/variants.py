"""Build a vocabulary from texts and map rare spelling variants to their preferred forms."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    translate,
    when,
)

from pricedesk.llm.spelling.neighbours import WORDS_PER_CELL, find_similar_words
from pricedesk.llm.tables import tokenize_words
from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize, materialize_and_count

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each word occurrence.

    A word is a maximal sequence of at least ``min_length`` letters. Texts are never truncated, and
    null texts yield no words. Input rows are not deduplicated, and other columns are ignored.
    """
    word = explode(tokenize_words("text", f"{LETTER_PATTERN}{{{min_length},}}")).alias(
        "word"
    )
    lowercased = translate("word", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", word).withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE_RATIO,
    cell_words: int = WORDS_PER_CELL,
) -> DataFrame:
    """Map each word to its preferred spelling and root.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its frequency and ``n_near`` its number of neighbours: words that differ
    by one inserted, deleted or substituted code point. The most frequent neighbour (ties broken by
    code point order) becomes its ``form`` if it is at least ``dominance`` times as frequent, and
    ``form_n`` is that neighbour's count. ``root`` is the last word in the chain of forms, or the
    word itself if it has no form.

    The result is exact for words of any length. Null words and other columns are ignored, and
    empty input returns no rows.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError("dominance must be above 1 and min_length at least 1")
    vocabulary = materialize(
        occurrences.groupBy("word").agg(count("*").alias("n"))
        # A single predicate prevents pushdown below the aggregation, so the length check runs
        # once per distinct word.
        .where(when(col("n") >= min_count, length("word")) >= min_length)
    )
    is_variant = col("best_n") >= dominance * col("n")
    words_df = materialize(
        vocabulary.join(
            find_similar_words(vocabulary, cell_words), "word", "left"
        ).select(
            "word",
            when(is_variant, col("best")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, col("best_n")).alias("form_n"),
        )
    )
    resolved_df = words_df.join(_resolve_roots(words_df), "word", "left")
    root = coalesce("root", "word").alias("root")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_roots(words_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so chains are short and acyclic.
    """
    roots_df = words_df.where(isnotnull("form")).selectExpr("word", "form AS root")
    changed = True
    while changed:
        ancestors_df = roots_df.selectExpr("word AS root", "root AS further")
        joined_df, changed = materialize_and_count(
            look_up(roots_df, ancestors_df, ["root"]), isnotnull("further")
        )
        roots_df = joined_df.select("word", coalesce("further", "root").alias("root"))
    return roots_df
