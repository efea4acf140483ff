"""Substring joins between terms and the texts that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize

# Up to this many terms in a group, testing each against a text is cheaper than an index lookup.
DIRECT_JOIN_LIMIT = 1000

_PREFIX_BYTES = 3


def join_containing(
    terms: DataFrame,
    texts: DataFrame,
    keys: Sequence[str],
    term_col: str,
    text_col: str,
    direct_join_limit: int = DIRECT_JOIN_LIMIT,
) -> DataFrame:
    """Inner join on ``keys`` where ``text_col`` contains the non-empty ``term_col``.

    Groups with few terms use a direct join that lets Spark spread a group's texts across tasks.
    Large groups use ``find_terms`` to avoid comparing every term with every text. Both paths
    return all matches. ``terms`` is read several times.
    """
    keys = list(keys)
    terms, texts = terms.dropna(subset=keys), texts.dropna(subset=keys)
    contains_term = col(text_col).contains(col(term_col))
    is_large_group = col("_crowded")
    group_flags = terms.groupBy(*keys).agg(
        (count("*") > direct_join_limit).alias("_crowded")
    )
    if group_flags.where(is_large_group).isEmpty():
        return look_up(texts, terms, keys).where(contains_term)

    terms, texts = (
        materialize(look_up(df, group_flags.where(is_large_group), keys))
        for df in (terms, texts)
    )
    direct_terms, direct_texts = (
        df.where(is_large_group.isNull()) for df in (terms, texts)
    )
    indexed_terms, indexed_texts = (df.where(is_large_group) for df in (terms, texts))
    direct_matches = look_up(direct_texts, direct_terms, keys).where(contains_term)
    indexed_matches = look_up(
        find_terms(indexed_terms, indexed_texts, keys, term_col, text_col),
        indexed_terms,
        [*keys, term_col],
    )
    return direct_matches.drop("_crowded").unionByName(indexed_matches.drop("_crowded"))


def find_terms(
    terms: DataFrame,
    texts: DataFrame,
    keys: Sequence[str],
    term_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row of ``texts`` once per distinct non-empty term of its group that it contains.

    A prefix index maps the first few bytes of the terms to their distinct lengths. Each text
    offset that matches a prefix yields substrings of those lengths, which are equi-joined to the
    terms. The cost per text therefore depends on its length, not on the number of terms. Texts
    are represented by a digest in the shuffles. Both inputs are read several times.
    """
    term_bytes = col(term_col).cast("binary")
    start = col("_start")
    length = col("_length")
    prefix_index = terms.groupBy(
        *keys, substring(term_bytes, 1, _PREFIX_BYTES).alias("_head")
    ).agg(collect_set(F.length(term_bytes)).alias("_lengths"))
    text_key = [*keys, "_digest"]
    texts = texts.where(F.length(text_col) > 0).withColumn(
        "_digest", unhex(sha2(text_col, 224))
    )
    distinct_texts = texts.select(
        *text_key, col(text_col).cast("binary").alias("_bytes")
    ).distinct()

    prefixes = array(
        *(substring("_bytes", start, size + 1) for size in range(_PREFIX_BYTES))
    )
    # Spark underestimates exploded row counts. The outer explode and the hint prevent a broadcast.
    candidate_spans = (
        distinct_texts.withColumn(
            "_start", explode(sequence(lit(1), F.length("_bytes")))
        )
        .select(*text_key, start, explode(prefixes).alias("_head"))
        .transform(look_up, prefix_index, [*keys, "_head"])
        .withColumn("_length", explode_outer("_lengths"))
        .where(length.isNotNull())
        .groupBy(*text_key)
        .agg(collect_list(struct(start, length)).alias("_places"))
    )
    matches = (
        distinct_texts.join(candidate_spans.hint("merge"), text_key)
        .select("*", inline("_places"))
        .select(*text_key, substring("_bytes", start, length).alias("_piece"))
        .join(
            terms.select(*keys, term_bytes.alias("_piece")),
            [*keys, "_piece"],
            "left_semi",
        )
        .select(*text_key, col("_piece").cast("string").alias(term_col))
        .distinct()
    )
    return (
        look_up(texts, materialize(matches), text_key)
        .where(isnotnull(term_col))
        .drop("_digest")
    )
