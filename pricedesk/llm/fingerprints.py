"""Document fingerprints by consistent weighted sampling, using only DataFrame operations.

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two texts
match on a sample with a probability equal to their generalised Jaccard similarity: the sum over all
terms of the smaller weight, divided by the sum of the larger.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    exp,
    explode,
    floor,
    forall,
    get,
    isnull,
    length,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pricedesk.llm.tables import broadcast_if_small, text_or_empty, tokenize_words
from pricedesk.sources.scratch import materialize, materialize_and_count

NUM_SAMPLES = 64

_DIGITS_PER_SAMPLE = 4

# A text's minimum draw is exponentially distributed, with a rate of at least its number of terms.
# The first pass skips draws above this multiple of the mean. Under 1% of texts are then missing a
# sample, and a second pass computes all of their draws.
_REACH = 9.0


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = NUM_SAMPLES,
    reload_docs: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of ``text``, with four hex digits per sample.

    Terms are the lowercased words, weighted by the square root of their counts. Equal texts have
    equal fingerprints; null and blank texts share one that is unlike any other. Rows are
    deduplicated on keys and text, including null keys. Other columns are ignored. Terms are counted
    within each row and samples are aggregated map-side, so only fingerprints are shuffled. Texts
    are never truncated, and empty input returns no rows.

    ``docs`` is read again for the few texts that need a second pass. If it is expensive to compute,
    ``reload_docs`` may instead return a smaller table with the ``text`` of all keys it is given.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    text_and_hash = text_or_empty().alias("text"), xxhash64(text_or_empty()).alias(
        "content"
    )
    texts = docs.select(*keys, *text_and_hash).toDF(*key_aliases, "text", "content")
    is_missing = isnull("fingerprint")
    fingerprinted, num_missing = materialize_and_count(
        _compute_fingerprints(texts, [*key_aliases, "content"], num_samples, _REACH),
        is_missing,
    )
    if num_missing:
        if reload_docs:
            texts = reload_docs(
                fingerprinted.where(is_missing).select(key_aliases).toDF(*keys)
            ).select(*text_and_hash)
        missing = broadcast_if_small(
            fingerprinted.where(is_missing).select("content"), num_missing
        )
        recomputed = _compute_fingerprints(
            texts.join(missing, "content", "left_semi"), ["content"], num_samples, inf
        )
        # Estimate a fingerprint's size as one narrow row per four samples.
        backfill = broadcast_if_small(
            materialize(recomputed), num_missing * num_samples // 4
        )
        fingerprinted = fingerprinted.join(
            backfill.toDF("content", "in_full"), "content", "left"
        )
        fingerprinted = fingerprinted.withColumn(
            "fingerprint", coalesce("fingerprint", "in_full")
        )
    return fingerprinted.select(*key_aliases, lower(F.hex("fingerprint"))).toDF(
        *keys, "fingerprint"
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of samples on which two fingerprints match."""
    left_samples, right_samples = (
        regexp_extract_all(col, lit("." * _DIGITS_PER_SAMPLE), 0)
        for col in (left, right)
    )
    num_matches = size(
        array_remove(zip_with(left_samples, right_samples, lambda a, b: a == b), False)
    )
    return num_matches / (length(left) / _DIGITS_PER_SAMPLE)


def _compute_fingerprints(
    texts: DataFrame, keys: list[str], num_samples: int, cutoff_factor: float
) -> DataFrame:
    """Compute a binary ``fingerprint`` per key, or null if a sample has no draw below the cutoff."""
    min_draws = [
        F.min(when(F.col("sample") == i, F.col("draw"))) for i in range(num_samples)
    ]
    encoded = unhex(array_join(transform("lowest", _encode_draw), ""))
    is_complete = forall("lowest", lambda draw: draw.isNotNull())
    return (
        _draw_weighted_samples(
            _compute_term_weights(texts, keys, cutoff_factor), keys, num_samples
        )
        .groupBy(*keys)
        .agg(array(*min_draws).alias("lowest"))
        .select(*keys, when(is_complete, encoded).alias("fingerprint"))
    )


def _encode_draw(draw: Column) -> Column:
    """Hash a draw to hex. It depends only on its term and step, so the hash represents both."""
    return lpad(
        F.hex(pmod(xxhash64(draw), 16**_DIGITS_PER_SAMPLE)), _DIGITS_PER_SAMPLE, "0"
    )


def _compute_term_weights(
    texts: DataFrame, keys: list[str], cutoff_factor: float
) -> DataFrame:
    """Return each text's distinct terms with their ``weight`` and its draw cutoff (``reach``)."""
    words = F.col("words")
    hashes = F.col("hashes")
    ends = F.col("ends")
    words_or_placeholder = when(size(words) > 0, words).otherwise(array(lit("")))
    sorted_hashes = sort_array(
        transform(words_or_placeholder, lambda word: xxhash64(word))
    )
    run_ends = F.filter(
        sequence(lit(0), size(hashes) - 1),
        lambda i: ~hashes[i].eqNullSafe(get(hashes, i + 1)),
    )
    term_frequency = F.col("end") - coalesce(get(ends, F.col("run") - 1), lit(-1))
    return (
        texts.select(*keys, tokenize_words(lower("text")).alias("words"))
        .select(*keys, sorted_hashes.alias("hashes"))
        .withColumn("ends", run_ends)
        .select("*", posexplode_outer(ends).alias("run", "end"))
        .select(
            *keys,
            hashes[F.col("end")].alias("term"),
            sqrt(term_frequency).alias("weight"),
            (cutoff_factor / size(ends)).alias("reach"),
            "run",
        )
    )


def _draw_weighted_samples(
    terms: DataFrame, keys: list[str], num_samples: int
) -> DataFrame:
    """Compute each term's ``draw`` per ``sample``, keeping draws below the cutoff (``reach``).

    Term and sample determine r and c from Gamma(2, 1) and a uniform beta, here the fraction of r
    contributed by the second of its two exponentials. The weight is quantized to step t =
    floor(ln(weight) / r + beta), and the draw is c / exp(r (t - beta + 1)). At step 0, that is c
    times u1. A lower bound that needs no logarithm prunes most draws up front. Each text's first
    row is always kept, with a null draw if necessary, so that no text is dropped.
    """
    sample_hash = xxhash64(F.col("term").bitwiseXOR(F.col("sample")))
    # u1 gets the most bits because it is tiny for a long text's minimum draw.
    u1, u2, u3, u4 = (
        _hash_bits_to_uniform(sample_hash, *bit_field)
        for bit_field in [(0, 28), (28, 12), (40, 12), (52, 12)]
    )
    weight, cutoff = F.col("weight"), F.col("reach")
    r, c = -log(u1 * u2), -log(u3 * u4)
    beta = -log(u2) / r
    step = floor(log(weight) / r + beta)
    is_first_step = weight * u1 < 1
    draw = c * when(is_first_step, u1).otherwise(u1 * exp(-r * step))
    lower_bound = (1 - u3 * u4) * when(is_first_step, u1).otherwise(u1 * u2 / weight)
    is_first_row = (F.col("run") == 0) & (F.col("sample") == 0)
    return (
        terms.withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
        .where(
            when(lower_bound < cutoff, draw < cutoff).otherwise(False) | is_first_row
        )
        .select(*keys, "sample", when(draw < cutoff, draw).alias("draw"))
    )


def _hash_bits_to_uniform(hash_value: Column, first_bit: int, num_bits: int) -> Column:
    """Map a bit field of a hash to a uniform value strictly between 0 and 1."""
    return (
        shiftright(hash_value, first_bit).bitwiseAND(2**num_bits - 1) + 0.5
    ) * 2.0**-num_bits
