"""Predict a product's category from the words in its description.

The model is naive Bayes, stored as a table of counts per word and category because its vocabulary
grows with the assortment. Subtracting a product's own label from the counts gives an exact
leave-one-out prediction for every product in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    exp,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    min_by,
    sort_array,
    struct,
)

from pricedesk.functions.text import word_set
from pricedesk.operators.joins import look_up
from pricedesk.sources.reader import read_source
from pricedesk.sources.scratch import materialize

# Pseudo-count added to each word, distributed across categories by their priors.
SMOOTHING = 1.0


def predict_categories(product_master: DataFrame) -> DataFrame:
    """Predict the most likely category and its probability for each product with a description.

    Words can only increase a category's odds, so only the largest categories and those sharing a
    word with the product are scored. All others contribute through their combined prior.
    """
    products = materialize(
        product_master.where(isnotnull("description")).select(
            "sku",
            col("category").alias("known_category"),
            word_set("description").alias("words"),
        )
    )
    category_sizes = materialize(
        products.groupBy(_category_label()).agg(F.count("*").alias("size")).dropna()
    )
    labelled_count = category_sizes.agg(F.sum("size")).first()[0] or 0
    training_count = labelled_count - isnotnull("known_category").cast("int")

    # Each word multiplies the odds by P(category | word) / P(category). The factor common to all
    # categories is dropped, so the multiplier is 1 for categories never seen with the word.
    prior = col("size") / training_count
    score = col("score")
    log_odds = aggregate(
        "word_counts",
        log(prior),
        lambda acc, count: acc + log1p(count / (SMOOTHING * prior)),
    )
    unscored_odds = (1 - F.sum("size") / training_count) * exp(-F.max(score))
    predictions = (
        _compute_leave_one_out_counts(products, category_sizes)
        .withColumn("score", log_odds)
        .withColumn("odds", exp(score - F.max(score).over(Window.partitionBy("sku"))))
        .groupBy("sku", "known_category")
        .agg(
            min_by("category", struct(-score, "category")).alias("predicted_category"),
            (1 / (F.sum("odds") + unscored_odds)).alias("confidence"),
        )
    )
    return products.drop("words").join(
        predictions.drop("known_category"), "sku", "left"
    )


def _category_label() -> Column:
    return col("known_category").alias("category")


def _compute_leave_one_out_counts(
    products: DataFrame, category_sizes: DataFrame
) -> DataFrame:
    """Compute leave-one-out ``size`` and ``word_counts`` per product and candidate category."""
    words = products.select("sku", "known_category", explode("words").alias("word"))
    word_counts = look_up(
        words.groupBy("word", _category_label()).count().dropna(),
        category_sizes,
        ["category"],
    )
    # Keep the top two: excluding the product's own label can make the second category the largest.
    largest_categories = [
        struct(lit(category), lit(size))
        for category, size in category_sizes.orderBy(desc("size"), "category").head(2)
    ]
    fallbacks = inline(
        array(largest_categories).cast("array<struct<category: string, size: long>>")
    )
    own_count = col("category").eqNullSafe(col("known_category")).cast("int")
    return (
        look_up(words, word_counts, ["word"])
        .unionByName(
            products.select("sku", "known_category", fallbacks),
            allowMissingColumns=True,
        )
        .where(col("size") > own_count)
        .groupBy(
            "sku", "known_category", "category", (col("size") - own_count).alias("size")
        )
        .agg(sort_array(collect_list(col("count") - own_count)).alias("word_counts"))
    )


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from descriptions to fill product master gaps and flag suspect labels."""
    return predict_categories(read_source(spark, data_dir, "product_master"))
