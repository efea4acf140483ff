"""Cluster products into segments that can share a pricing policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from pricedesk.functions.money import ratio
from pricedesk.plans.sales.lines import filter_shelf_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import read_source
from pricedesk.sources.scratch import materialize_and_count

NUM_SEGMENTS = 5
MIN_LINES = 20

# A standard deviation this small is floating-point noise in a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12


def build_price_profiles(lines: DataFrame) -> DataFrame:
    """Compute mean price, volume and min/max price ratio for products with enough order lines."""
    unit_price = ratio(col("gross_value"), col("quantity"))
    return (
        lines.groupBy("sku")
        .agg(
            ratio(F.sum("gross_value"), F.sum("quantity")).alias("mean_price"),
            F.sum("quantity").alias("total_quantity"),
            (F.min(unit_price) / F.max(unit_price)).alias("price_floor_ratio"),
            count("*").alias("lines"),
        )
        .where(col("lines") >= MIN_LINES)
        .drop("lines")
    )


def segment_products(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` using k-means on standardised profiles, with log-scaled price and volume."""
    profiles, row_count = materialize_and_count(profiles)
    if row_count < 2:
        return profiles.withColumn("segment", lit(0))
    features = [log("mean_price"), log("total_quantity"), col("price_floor_ratio")]
    feature_stats = profiles.agg(
        *(struct(avg(x), stddev_pop(x)) for x in features)
    ).first()
    standardised = [
        (feature - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    training_data = profiles.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=seed
    )
    return k_means.fit(training_data).transform(training_data).drop("features")


def sku_pricing_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster products into five pricing segments by price level, volume and price range."""
    lines = filter_shelf_lines(read_source(spark, data_dir, "order_lines"), settings)
    return segment_products(build_price_profiles(lines))
