"""Score phrases by their lowest-scoring split and rank them per language."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from pricedesk.llm.collocations.counting import phrase_counts
from pricedesk.llm.collocations.streams import with_neighbour_counts
from pricedesk.llm.tables import read_documents
from pricedesk.operators.ranking import top_n_per_group
from pricedesk.sources.scratch import materialize

MIN_COUNT = 100
MAX_WORDS = 5
TOP_N_PER_LANGUAGE = 2000

# The score of a phrase that occurs exactly as often as expected by chance.
BASELINE_SCORE = 1000


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_pct: int = 100,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    language's word count ``n`` and ``score``: exactly floor(1000 a n / (l r)) for the split that
    minimizes it, taking the first split on a tie. A phrase is excluded if a single longer phrase
    accounts for at least ``subsumption_pct`` percent of its occurrences.

    Texts are never truncated, null texts are treated as empty, and a null language becomes ``und``.
    Rows are not deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    counts = materialize(phrase_counts(docs, min_count, max_words))
    prefix_counts = col("left")
    suffix_counts = col("right")
    num_words = size("words")
    phrase_count = prefix_counts[num_words]
    total_words = prefix_counts[0]

    def score_split(position: Column) -> Column:
        left_count = prefix_counts[position]
        right_count = suffix_counts[num_words - position]
        observed = _to_wide_decimal(phrase_count) * total_words * BASELINE_SCORE
        expected = _to_wide_decimal(left_count) * right_count
        score = call_function("div", observed, expected)
        return struct(
            score.alias("score"),
            position.alias("k"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return (
        with_neighbour_counts(counts, max_words)
        .where(
            (num_words > 1)
            & (100 * coalesce("extension", lit(0)) < subsumption_pct * phrase_count)
        )
        .select(
            "lang",
            array_join("words", " ").alias("phrase"),
            phrase_count.alias("a"),
            total_words.alias("n"),
            array_min(transform(sequence(lit(1), num_words - 1), score_split)).alias(
                "weakest"
            ),
        )
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_n_per_language(
    phrases: DataFrame, count: int = TOP_N_PER_LANGUAGE
) -> DataFrame:
    """Return the top ``count`` rows of ``find_collocations`` per language, with their ``rank``.

    Ties in score are broken by higher frequency, then by byte order. Phrases are first ranked in
    hash buckets, so that no single task ranks all phrases of a language.
    """
    order = [desc("score"), desc("a"), "phrase"]
    num_buckets = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = phrases.withColumn("heat", pmod(xxhash64("phrase"), lit(num_buckets)))
    candidates = top_n_per_group(bucketed, ["lang", "heat"], order, count, "rank")
    ranked = top_n_per_group(candidates, ["lang"], order, count, "rank")
    return ranked.select(
        "lang", col("rank").cast("long"), *phrases.drop("lang").columns
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language for the documents in ``data_dir``."""
    return top_n_per_language(find_collocations(read_documents(spark, data_dir)))


def _to_wide_decimal(count: Column) -> Column:
    return count.cast("decimal(38,0)")
