"""Weighted source mixing using only DataFrame operations.

The fractional epoch is a weighted sample without replacement, using the exponential keys of
Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_count,
    try_divide,
)

from pricedesk.llm.tables import (
    replicate_rows,
    read_documents,
    row_key,
    hash_to_uniform,
    tokenize_words,
)
from pricedesk.operators.joins import look_up
from pricedesk.operators.totals import split_into_ordered_blocks, with_running_sums
from pricedesk.sources.scratch import materialize

Weights = Sequence[float] | Mapping[str | None, float]

DEFAULT_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

# ASCII symbols that are rare in prose and frequent in menus, tables and spam.
_SYMBOL_PATTERN = r"[!#$%&*+<=>@\\^_`{|}~]"
_MIN_QUALITY = 0.01


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``: either
    a mapping by name, where missing sources get weight 0, or a sequence cycled over the sources in
    code point order, null last. Each ``target`` is capped at ``max_epochs`` times ``source_size``,
    and the excess is redistributed to the other sources. Every document is included once per full
    epoch. The rest of the target is filled with whole documents in sampling key order, which favors
    high ``quality`` (``prose_quality`` by default) and misses the target by at most half a document.

    Returns one row per row of ``docs``, including duplicates: ``doc_id``, ``source``, ``row_key``,
    ``size`` in words, ``source_size``, ``target`` and ``copies``. Null is treated as a separate
    source. Null or blank text has size 0 and is included only in full epochs. Null or near-zero
    quality is treated as 0.01. The result is deterministic for the given rows and ``seed``: ties
    between keys are broken by id and content. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    keyed = materialize(_with_sampling_keys(docs, quality, seed))
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(compute_source_targets(sizes, weights, budget, max_epochs))
    order = ["key", "row_key"]
    cumulative = with_running_sums(
        split_into_ordered_blocks(keyed, ["source"], order),
        ["source"],
        order,
        {"reached": "size"},
    )
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    is_sampled = (size > 0) & (
        col("reached") - size / 2 <= target - full_epochs * source_size
    )
    copies = (full_epochs + is_sampled.cast("long")).alias("copies")
    return look_up(cumulative, targets, ["source"]).select(
        "doc_id", "source", "row_key", "size", "source_size", "target", copies
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix(docs, **options)``."""
    return replicate_rows(docs, _row_key(), plan_mix(docs, **options))


def compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` and ``source_size`` with a ``target``: its weight, scaled and capped.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming the first k are
    capped gives a scale factor for dividing the remaining budget among the others. No such factor
    exceeds the true one, so the maximum is correct.
    """
    weighted = _with_weights(sizes, weights).withColumn(
        "cap", max_epochs * col("source_size")
    )
    cap, weight = col("cap"), col("weight")
    order = [try_divide(cap, weight).asc_nulls_last(), "source"]
    sums = {"caps": cap, "weights": weight, "words": "source_size"}
    ranked = materialize(
        with_running_sums(
            split_into_ordered_blocks(weighted, [], order), [], order, sums
        )
    )
    remaining_words = budget * col("words_total") - (col("caps") - cap)
    remaining_weight = col("weights_total") - col("weights") + weight
    scale = (
        ranked.where(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return ranked.select(
        "source", "source_size", least(scale * weight, cap).alias("target")
    )


def prose_quality(text: Column, words: Column) -> Column:
    """Score text from 0 to 1, rewarding lexical diversity and penalizing symbol density."""
    diversity = try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))
    symbols_per_word = try_divide(
        regexp_count(text, lit(_SYMBOL_PATTERN)), F.size(words)
    )
    return F.pow(diversity, 2) / (1 + 10 * symbols_per_word)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _row_key() -> Column:
    return row_key("text", "source", isnull("source"))


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    tokenized = docs.select(
        "doc_id",
        "source",
        "text",
        _row_key().alias("row_key"),
        tokenize_words("text").alias("words"),
        lit(quality).cast("double").alias("given"),
    )
    weight = (
        prose_quality(col("text"), col("words")) if quality is None else col("given")
    )
    weight = greatest(nanvl(weight, lit(0.0)), lit(_MIN_QUALITY))
    key = -log(hash_to_uniform("row_key", lit(seed))) / weight
    size = F.size("words").cast("long")
    return tokenized.select(
        "doc_id", "source", "row_key", size.alias("size"), key.alias("key")
    )


def _with_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if is_mapping:
        source_weights = sizes.sparkSession.createDataFrame(
            list(zip(weights, values, strict=True)), "source string, weight double"
        )
        return look_up(sizes, source_weights, ["source"]).fillna({"weight": 0.0})
    order = [col("source").asc_nulls_last()]
    ranked = with_running_sums(
        split_into_ordered_blocks(sizes, [], order), [], order, {"rank": lit(1)}
    )
    weight = lit(values)[(col("rank") - 1) % len(values)]
    return ranked.select("source", "source_size", weight.alias("weight"))
