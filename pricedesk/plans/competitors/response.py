"""Measure how our shelf prices respond to competitor price changes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    datediff,
    isnotnull,
    lag,
    last,
    struct,
    unix_date,
    when,
)

from pricedesk.functions.money import cents
from pricedesk.plans.competitors.comparison import unpivot_current_prices
from pricedesk.plans.competitors.matrix import build_curated_matrix
from pricedesk.plans.sales.lines import filter_shelf_lines, compute_shelf_prices
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

# Minimum relative price change to consider, and the length of the response window.
MIN_PRICE_CHANGE = Decimal("0.05")
RESPONSE_DAYS = 14


def _price_change_direction(before: Column, after: Column) -> Column:
    """Return ``'up'`` or ``'down'`` for a change of at least ``MIN_PRICE_CHANGE``, else null."""
    has_changed = F.abs(after - before) >= before * MIN_PRICE_CHANGE
    return when(has_changed & (after > before), "up").when(
        has_changed & (after < before), "down"
    )


def detect_competitor_price_changes(prices: DataFrame) -> DataFrame:
    """Return ``sku``, ``order_day``, ``competitor`` and ``direction`` for each price change.

    Changes smaller than ``MIN_PRICE_CHANGE`` are ignored.
    """
    price = col("competitor_price")
    previous_price = lag(price).over(
        Window.partitionBy("sku", "competitor").orderBy("order_day")
    )
    return (
        prices.where(price > 0)
        .withColumn("previous_price", previous_price)
        .withColumn("direction", _price_change_direction(col("previous_price"), price))
        .where(isnotnull("direction"))
        .select("sku", "order_day", "competitor", "direction")
    )


def find_price_responses(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Pair each competitor change with our prior shelf price and first same-direction response.

    Changes and shelf prices are unioned into one timeline per product, with only a few rows per day.
    """
    timeline = compute_shelf_prices(lines).unionByName(
        detect_competitor_price_changes(prices), allowMissingColumns=True
    )
    sku_window = Window.partitionBy("sku").orderBy(unix_date(col("order_day")))
    lookback_window = sku_window.rangeBetween(Window.unboundedPreceding, -1)
    response_window = sku_window.rangeBetween(0, RESPONSE_DAYS)
    shelf_entry = when(isnotnull("price"), struct("order_day", "price"))

    def is_same_direction(entry: Column) -> Column:
        return _price_change_direction(col("before"), entry["price"]) == col(
            "direction"
        )

    return (
        timeline.withColumn(
            "before", last("price", ignorenulls=True).over(lookback_window)
        )
        .withColumn("upcoming", collect_list(shelf_entry).over(response_window))
        .where(isnotnull("direction") & isnotnull("before"))
        .withColumn("response", array_min(F.filter("upcoming", is_same_direction)))
        .select(
            "sku",
            "competitor",
            col("order_day").alias("move_day"),
            "direction",
            cents(col("before")).alias("own_price_before"),
            col("response.order_day").alias("response_day"),
            cents(col("response.price")).alias("own_price_after"),
            datediff("response.order_day", "order_day").alias("lag_days"),
        )
    )


def competitor_price_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether and how soon our shelf price follows each competitor change of 5% or more."""
    sources = Sources.from_folder(spark, data_dir)
    prices = unpivot_current_prices(build_curated_matrix(sources, settings), settings)
    return find_price_responses(
        filter_shelf_lines(sources.order_lines, settings), prices
    )
