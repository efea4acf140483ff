"""Recommended Spark configuration. The jobs are tuned for it but do not require it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse compiled stages across jobs. The report alone exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # ICU stalls each new executor for seconds while it builds its case tables. Java's mapping
    # differs only in letters that are new to Unicode, and in Turkic and Lithuanian locales.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for each column expression slows down planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the full plan description after every stage; simple mode is sufficient.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration and any overrides.

    The master URL and resource settings come from ``spark-submit``.
    """
    conf = {**RECOMMENDED_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
