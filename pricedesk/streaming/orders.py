"""Streaming jobs over incoming order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from pricedesk.functions.dates import week_start
from pricedesk.functions.money import divide_to_cents
from pricedesk.functions.text import strip_trailing_slashes
from pricedesk.operators.joins import look_up
from pricedesk.plans.competitors.comparison import (
    unpivot_current_prices,
    is_implausibly_low,
)
from pricedesk.plans.competitors.matrix import get_curated_links, price_matrix
from pricedesk.plans.sales.lines import (
    counted_lines,
    reported_revenue,
    filter_shelf_lines,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.keyed_table import KeyedTable
from pricedesk.sources.reader import Sources, stream_source
from pricedesk.sources.scratch import materialize, get_scratch_dir
from pricedesk.sources.stored_table import StoredTable
from pricedesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# An order line priced above this multiple of a competitor's price raises an alert.
ALERT_PRICE_RATIO = Decimal("1.1")

_TOTALS_SCHEMA = """
    order_day date, sku string, line_count bigint, quantity decimal(28,3), revenue decimal(28,2),
    unit_price decimal(28,2)
"""
_ALERTS_SCHEMA = """
    line_id bigint, competitor string, order_day date, sku string, own_price decimal(28,2),
    competitor_price decimal(18,2), gap decimal(28,2)
"""


def revenue_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of running totals per order day and SKU sold."""
    path = f"{output_dir}/daily_revenue"
    return KeyedTable(
        spark, path, ["sku", "order_day"], _TOTALS_SCHEMA, week_start("order_day")
    )


def alert_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the alerts table, with one row per order line and undercutting competitor."""
    path = f"{output_dir}/undercut_alerts"
    return StoredTable(
        spark, path, _ALERTS_SCHEMA, col("order_day"), ["line_id", "competitor"]
    )


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Aggregate order lines and stored totals by day and SKU, and recompute the unit price."""
    return (
        totals.groupBy("order_day", "sku")
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "quantity", "revenue"))
        )
        .withColumn("unit_price", divide_to_cents(col("revenue"), col("quantity")))
    )


def find_undercut_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return distinct line and competitor pairs whose same-day price ratio triggers an alert.

    Implausibly low competitor prices are ignored.
    """
    own_price = col("own_price")
    competitor_price = col("competitor_price")
    return (
        look_up(lines, prices, ["sku", "order_day"])
        .withColumn("own_price", divide_to_cents(col("gross_value"), col("quantity")))
        .where(
            (own_price > competitor_price * ALERT_PRICE_RATIO)
            & ~is_implausibly_low(competitor_price, own_price)
        )
        .select(
            "line_id", "competitor", "order_day", "sku", own_price, competitor_price
        )
        .distinct()
        .withColumn("gap", own_price - competitor_price)
    )


def prices_for_lines(
    lines: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Return current competitor prices from curated links for the SKUs and days in ``lines``."""
    days = lines.agg(collect_set("order_day")).first()[0]
    links = get_curated_links(sources).join(
        lines.select("sku").distinct(), "sku", "left_semi"
    )
    join_key = strip_trailing_slashes("product_link").alias("stem")
    scrapes = sources.competitor_scrapes.where(col("effective_day").isin(days)).select(
        "*", join_key
    )
    linked_scrapes = scrapes.join(links.select(join_key), "stem", "left_semi")
    return unpivot_current_prices(
        price_matrix(links, linked_scrapes, settings), settings
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update daily quantity, revenue and unit price per SKU, including late data."""
    totals = revenue_table(spark, output_dir or get_scratch_dir(spark))
    source_stream = stream_source(spark, data_dir, "order_lines", pace.files_per_batch)
    lines = counted_lines(source_stream, settings).select(
        "order_day",
        "sku",
        lit(1).alias("line_count"),
        "quantity",
        reported_revenue().alias("revenue"),
    )

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        if totals.last_change_id() != batch_id:
            totals.merge(batch, add_up_totals, batch_id)

    run_stream(lines, apply_batch, totals.path, pace)
    return totals.read()


def stream_undercut_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on each incoming order line priced over 10% above a competitor's same-day price."""
    alerts = alert_table(spark, output_dir or get_scratch_dir(spark))
    source_stream = stream_source(spark, data_dir, "order_lines", pace.files_per_batch)
    lines = filter_shelf_lines(source_stream, settings).select(
        "line_id", "order_day", "sku", "gross_value", "quantity"
    )

    def apply_batch(batch: DataFrame, batch_id: str) -> None:
        # Reload the sources for every micro-batch, so a long-running stream sees today's scrapes.
        prices = prices_for_lines(batch, Sources.from_folder(spark, data_dir), settings)
        alerts.append(
            alerts.unseen(materialize(find_undercut_lines(batch, prices))), batch_id
        )

    run_stream(lines, apply_batch, alerts.path, pace)
    return alerts.read()
