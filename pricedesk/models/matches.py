"""Classify candidate product matches, using curated links as training labels."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.text import normalize_url, word_set
from pricedesk.operators.joins import look_up
from pricedesk.plans.competitors.matches import filter_complete_pairs
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

NUM_FOLDS = 4
REGULARIZATION = 0.01
DEFAULT_PROBABILITY = 0.5


def _compute_name_similarity(name_matches: DataFrame) -> DataFrame:
    score = when(col("similarity_score").between(0, 1), col("similarity_score"))
    own_words = col("ours")
    competitor_words = col("theirs")
    shared_count = array_size(array_intersect(own_words, competitor_words))

    def words_with_digits(words: Column) -> Column:
        return F.filter(words, lambda word: word.rlike("[0-9]"))

    return (
        filter_complete_pairs(name_matches)
        .groupBy("sku", "product_link")
        .agg(
            F.min("site").alias("site"),
            F.max(score).alias("score"),
            word_set(F.max("description")).alias("ours"),
            word_set(F.max("competitor_description")).alias("theirs"),
        )
        .withColumns(
            {
                "overlap": try_divide(
                    shared_count, array_size(array_union(own_words, competitor_words))
                ),
                "their_words_known": try_divide(
                    shared_count, array_size(competitor_words)
                ),
                "same_size": (
                    words_with_digits(own_words) == words_with_digits(competitor_words)
                ).cast("double"),
            }
        )
        .drop("ours", "theirs")
    )


def build_pair_features(name_matches: DataFrame) -> DataFrame:
    """Build each pair's ``features`` from name similarity and its gap to the best candidates."""
    pairs = materialize(_compute_name_similarity(name_matches))
    best_by_product = pairs.groupBy("sku", "site").agg(
        F.max("overlap").alias("best_for_product")
    )
    best_by_page = pairs.groupBy("product_link").agg(
        F.max("overlap").alias("best_for_page")
    )
    features = [
        col("score"),
        isnull("score").cast("double"),
        col("overlap"),
        isnull("overlap").cast("double"),
        col("their_words_known"),
        col("same_size"),
        col("overlap") - col("best_for_product"),
        col("overlap") - col("best_for_page"),
    ]
    return (
        pairs.transform(look_up, best_by_product, ["sku", "site"])
        .transform(look_up, best_by_page, ["product_link"])
        .withColumn(
            "features", array(*(coalesce(feature, lit(0.0)) for feature in features))
        )
        .select("sku", "product_link", "features")
    )


def with_labels(pairs: DataFrame, curated_links: DataFrame) -> DataFrame:
    """Add ``is_curated``: whether the page is a curated link of the product, null if it has none."""
    page_url = normalize_url("product_link")
    links = (
        filter_complete_pairs(curated_links)
        .select("sku", page_url.alias("page"))
        .distinct()
    )
    return (
        pairs.withColumn("page", page_url)
        .transform(look_up, links.withColumn("linked", lit(1)), ["sku", "page"])
        .transform(
            look_up, links.select("sku", lit(0).alias("unlinked")).distinct(), ["sku"]
        )
        .select(*pairs.columns, coalesce("linked", "unlinked").alias("is_curated"))
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression on ``examples`` and return its match probability expression."""
    regression = LogisticRegression(
        labelCol="is_curated", regParam=REGULARIZATION, tol=1e-4
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        col("features")[index] * float(w) for index, w in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_matches(name_matches: DataFrame, curated_links: DataFrame) -> DataFrame:
    """Return every candidate pair with its out-of-fold match probability.

    Products are hashed into folds, and each fold is scored by a model fitted on the others, so
    that a product's own labels do not leak into its scores.
    """
    fold = col("fold")
    labelled = with_labels(build_pair_features(name_matches), curated_links)
    pairs = materialize(
        labelled.withColumn("fold", pmod(xxhash64("sku"), lit(NUM_FOLDS)))
    )
    examples = pairs.where(isnotnull("is_curated"))
    labels_by_fold = examples.select(fold, "is_curated").distinct().collect()

    def score_fold(held_out: int) -> Column:
        has_both_classes = (
            len({label for fold_id, label in labels_by_fold if fold_id != held_out})
            == 2
        )
        probability = (
            _fit_logistic_regression(examples.where(fold != held_out))
            if has_both_classes
            else lit(DEFAULT_PROBABILITY)
        )
        return when(fold == held_out, probability)

    fold_tasks = (partial(score_fold, fold_id) for fold_id in range(NUM_FOLDS))
    match_probability = coalesce(*run_concurrently(pairs.sparkSession, *fold_tasks))
    return pairs.select(
        "sku",
        "product_link",
        "is_curated",
        match_probability.alias("match_probability"),
    )


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate match with a classifier trained on the curated links."""
    sources = Sources.from_folder(spark, data_dir)
    return score_matches(sources.name_matches, sources.curated_links)
