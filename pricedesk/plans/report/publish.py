"""Publish the report and query the published version.

A report is stored under ``<output_dir>/<name>`` and registered as the temporary view ``<name>``.
Without an ``output_dir`` it is written to a scratch directory derived from its sources and
settings, and is retained until the scratch space is removed.

Publishing requires unique keys in both the sources and the report. A violation raises
``RepeatedKeysError``, writes the duplicate keys to ``<output_dir>/key_violations`` and leaves the
previous report unchanged.
"""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.money import AMOUNT_TYPE
from pricedesk.operators.partitions import sort_in_ranges
from pricedesk.plans.competitors.product_days import load_product_days
from pricedesk.plans.report.build import (
    ALL_QUIRKS,
    NO_QUIRKS,
    REPORT_SOURCES,
    LegacyQuirks,
    basic_report,
    build_full_report,
    drop_dashboard_columns,
)
from pricedesk.plans.report.stored import REPORT, StoredReport
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.arrivals import run_id
from pricedesk.sources.constraints import (
    RepeatedKeysError,
    clear_violations,
    enforce_source_keys,
    violations_table,
)
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import get_scratch_dir, scratch_scope

BASIC_REPORT = "price_comparison_report_basic"
LEGACY_REPORT = "price_comparison_report_legacy"


def _resolve_output_dir(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> str:
    return output_dir or get_scratch_dir(
        spark, run_id(spark, data_dir, REPORT_SOURCES, settings)
    )


def open_report(spark: SparkSession, output_dir: str, name: str = REPORT) -> DataFrame:
    """Read a stored report's latest version, sorted by day and product, and register it as a view."""
    df = sort_in_ranges(
        StoredReport(spark, output_dir, name).read(), ["order_day", "sku"]
    )
    df.createOrReplaceTempView(name)
    return df


def publish(
    df: DataFrame, output_dir: str, name: str = REPORT, dealt: bool = False
) -> DataFrame:
    """Atomically overwrite a stored report with ``df`` if its keys are unique, then open it.

    Set ``dealt`` if ``df`` is already partitioned by product, to write it without a shuffle.
    """
    spark = df.sparkSession
    report = StoredReport(spark, output_dir, name)
    with report.store.transaction() as manifest:
        manifest.clear()
        report.rows.replace(df, dealt=dealt)
        report.check_written_keys()
    clear_violations(spark, output_dir)
    return open_report(spark, output_dir, name)


def get_or_build_report(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> StoredReport:
    """Return the published report, building it first if it does not exist."""
    report = StoredReport(
        spark, _resolve_output_dir(spark, data_dir, settings, output_dir)
    )
    if not report.exists():
        price_comparison_report(spark, data_dir, settings, report.output_dir)
    return report


def price_comparison_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    quirks: LegacyQuirks = NO_QUIRKS,
    bucket_dir: str | None = None,
) -> DataFrame:
    """Publish the daily report of our sales, costs and promotions with competitor prices.

    ``settings`` holds the run date, the input start and the report start. If any ``quirks`` are
    enabled, the result is published as the legacy report and the main report is left unchanged.
    If ``bucket_dir`` is set, stock and competitor prices come from the bucketed tables there
    (see ``load_product_days``).
    """
    sources = Sources.from_folder(spark, data_dir)
    matrix = None
    if bucket_dir:
        stock, matrix = load_product_days(spark, data_dir, settings, bucket_dir)
        sources = sources.replace(supply_stock=stock)

    sources.require(*REPORT_SOURCES)
    target_dir = _resolve_output_dir(spark, data_dir, settings, output_dir)
    enforce_source_keys(sources, settings, target_dir)
    with scratch_scope(spark):
        df = build_full_report(sources, settings, quirks, matrix)
        name = REPORT if quirks == NO_QUIRKS else LEGACY_REPORT
        published = publish(df, target_dir, name, dealt=True)
    return drop_dashboard_columns(published)


def price_comparison_report_legacy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report with all legacy quirks enabled, for reconciliation during a migration."""
    return price_comparison_report(spark, data_dir, settings, output_dir, ALL_QUIRKS)


def price_comparison_report_basic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the basic report: curated links only, with no costs, plausibility check or searches."""
    sources = Sources.from_folder(spark, data_dir)
    output_dir = output_dir or get_scratch_dir(spark)
    with scratch_scope(spark):
        validate_keys = partial(enforce_source_keys, sources, settings, output_dir)
        df, _ = run_concurrently(
            spark, partial(basic_report, sources, settings), validate_keys
        )
        return publish(df, output_dir, BASIC_REPORT, dealt=True)


def report_publish_gate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Try to publish the report and return any duplicate keys that blocked it.

    Each row also includes the row count and revenue of the currently published report.
    """
    output_dir = _resolve_output_dir(spark, data_dir, settings, output_dir)
    with suppress(RepeatedKeysError):
        price_comparison_report(spark, data_dir, settings, output_dir)
    report = StoredReport(spark, output_dir)
    row_count = 0
    revenue = None
    if report.exists():
        row_count, revenue = (
            report.read().agg(count("*"), F.sum("allocated_revenue")).first()
        )
    violations = violations_table(spark, output_dir).read()
    return violations.select(
        "source_table",
        *(get("key", index).alias(f"key_{index + 1}") for index in range(3)),
        "copies",
        lit(row_count).cast("bigint").alias("published_rows"),
        lit(revenue).cast(AMOUNT_TYPE).alias("published_revenue"),
    )


def report_sku_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    sku: str = "2880",
) -> DataFrame:
    """Return one product's history from the published report, building the report if it is missing.

    A product's rows depend on the other components of its packs and on all products' searches,
    so they cannot be computed from that product's inputs alone.
    """
    report = get_or_build_report(spark, data_dir, settings, output_dir)
    history = open_report(spark, report.output_dir).where(col("sku") == sku)
    return drop_dashboard_columns(history)
