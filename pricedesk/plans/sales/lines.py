"""Sales filters and row-level business rules for order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    size,
    to_date,
    when,
)

from pricedesk.functions.dates import month_start, in_date_range
from pricedesk.functions.money import PRICE_TYPE, divide_to_cents
from pricedesk.operators.joins import can_broadcast
from pricedesk.settings import Settings
from pricedesk.sources.reader import read_source

# Coupon prefixes whose lines are reported at their net value; all others are reported gross.
NET_COUPON_FAMILIES = ("POC-MAY-", "MAY-", "POC-FAV-", "FAV-")

# The tier prefix that identifies a wholesaler, and the labels of the two customer clusters.
WHOLESALE_TIER = "mayorista"
WHOLESALE = "Mayorista"
RETAIL = "No Mayorista"


def filter_market_lines(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Filter to non-cancelled order lines in the configured country and input date range.

    Adds ``order_day`` and ``order_month``. Duplicate source rows are not removed.
    """
    if "order_day" in order_lines.columns:
        # Enables partition pruning on day-partitioned input, which the created_at filter does not.
        order_lines = order_lines.where(
            in_date_range("order_day", *settings.input_days)
        )
    return order_lines.where(
        (col("country") == settings.country)
        & (col("order_status") != "CANCEL")
        & in_date_range("created_at", *settings.input_days)
    ).withColumns(
        {"order_day": to_date("created_at"), "order_month": month_start("created_at")}
    )


def counted_lines(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``filter_market_lines`` and keep lines whose facility is the home facility or null."""
    is_home_facility = col("facility").isNull() | (
        col("facility") == settings.home_facility
    )
    return filter_market_lines(order_lines, settings).where(is_home_facility)


def is_price_observation(paid: str = "gross_value") -> Column:
    """Return a predicate that excludes returns, free items and items sold as part of a pack."""
    return (col("quantity") > 0) & (col(paid) > 0) & col("item_pack_sku").isNull()


def filter_shelf_lines(
    order_lines: DataFrame, settings: Settings, paid: str = "gross_value"
) -> DataFrame:
    """Apply ``counted_lines`` and keep only valid price observations."""
    return counted_lines(order_lines, settings).where(is_price_observation(paid))


def compute_shelf_prices(lines: DataFrame) -> DataFrame:
    """Compute the maximum unit ``price`` per product and day from ``filter_shelf_lines`` output."""
    unit_price = divide_to_cents(col("gross_value"), col("quantity"))
    return lines.groupBy("sku", "order_day").agg(
        F.max(unit_price.cast(PRICE_TYPE)).alias("price")
    )


def net_coupon_family() -> Column:
    """Return the ``NET_COUPON_FAMILIES`` prefix that matches the line's coupon, or null."""
    coupon = col("coupon")
    return coalesce(
        *(when(coupon.startswith(prefix), prefix) for prefix in NET_COUPON_FAMILIES)
    )


def reported_revenue() -> Column:
    """Return the net value if the coupon matches ``NET_COUPON_FAMILIES``, else the gross value."""
    is_net = net_coupon_family().isNotNull()
    return when(is_net, col("net_value")).otherwise(col("gross_value"))


def build_sold_lines(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``counted_lines`` and add ``revenue``.

    Product columns are renamed to distinguish them from pack component columns.
    """
    column_mapping = {
        "sku": "sold_sku",
        "category": "shop_category",
        "description": "shop_description",
    }
    lines = counted_lines(order_lines, settings).withColumnsRenamed(column_mapping)
    return lines.withColumn("revenue", reported_revenue())


def offered_sku() -> Column:
    """Return the SKU the customer ordered: the line's parent pack if any, else its own SKU.

    As a join key, this also avoids the skew of the mostly null ``item_pack_sku``.
    """
    return coalesce("item_pack_sku", "sold_sku")


def _get_wholesale_months(leader_tiers: DataFrame) -> DataFrame:
    return leader_tiers.where(col("tier").startswith(WHOLESALE_TIER)).select(
        "leader_id",
        col("calendar_month").alias("order_month"),
        lit(WHOLESALE).alias("customer_cluster"),
    )


def with_customer_cluster(rows: DataFrame, leader_tiers: DataFrame) -> DataFrame:
    """Add ``customer_cluster`` from the tier that ``leader_id`` had in ``order_month``."""
    joined = rows.join(
        _get_wholesale_months(leader_tiers), ["leader_id", "order_month"], "left"
    )
    return joined.fillna({"customer_cluster": RETAIL})


def with_customer_cluster_broadcast(
    rows: DataFrame, leader_tiers: DataFrame
) -> DataFrame:
    """Add ``customer_cluster`` using a broadcast join to avoid shuffling ``rows``.

    Falls back to ``with_customer_cluster`` if the wholesaler lookup is too large to broadcast.
    """
    wholesale_months = col("_months")
    wholesalers = (
        _get_wholesale_months(leader_tiers)
        .groupBy("leader_id")
        .agg(collect_list("order_month").alias("_months"))
    )
    if not can_broadcast(wholesalers):
        return with_customer_cluster(rows, leader_tiers)
    # Duplicate tier records produce duplicate rows, matching the join on leader and month.
    match_count = size(wholesale_months) - size(
        array_remove(wholesale_months, col("order_month"))
    )
    return (
        rows.join(broadcast(wholesalers), "leader_id", "left")
        .withColumn(
            "customer_cluster", explode_outer(array_repeat(lit(WHOLESALE), match_count))
        )
        .drop("_months")
        .fillna({"customer_cluster": RETAIL})
    )


def order_lines_preview(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return up to ``rows`` raw order lines for inspecting the source."""
    return read_source(spark, data_dir, "order_lines").limit(rows)
