"""Rank our prices against any number of competitors.

Prices are in long format (one row per competitor), so a site is included as soon as it is scraped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from pricedesk.functions.dates import in_date_range
from pricedesk.functions.money import divide_to_cents
from pricedesk.functions.text import strip_trailing_slashes
from pricedesk.plans.competitors.comparison import (
    is_implausibly_high,
    is_implausibly_low,
)
from pricedesk.plans.competitors.matrix import get_all_links
from pricedesk.plans.sales.daily import build_daily_sales
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources


def get_site_prices(
    links: DataFrame, scrapes: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return the highest linked-page price of each type per ``sku``, ``order_day`` and ``site``."""
    page = strip_trailing_slashes("product_link").alias("page")
    return (
        scrapes.groupBy("site", page, col("effective_day").alias("order_day"))
        .agg(*(F.max(f"{kind}_price").alias(kind) for kind in kinds))
        .join(links.select("sku", page).distinct(), "page")
        # Repartition so this aggregation and the later join with our prices share one shuffle.
        .repartition("sku", "order_day")
        .groupBy("sku", "order_day", "site")
        .agg(*(F.max(kind).alias(kind) for kind in kinds))
    )


def compute_own_prices(sales: DataFrame) -> DataFrame:
    """Compute ``own_price`` per product and day from paid, non-pack sales."""
    return (
        sales.where((col("is_pack") == 0) & (col("revenue") > 0) & (col("units") > 0))
        .groupBy("sku", "order_day")
        .agg(divide_to_cents(F.sum("revenue"), F.sum("units")).alias("own_price"))
    )


def rank_own_prices(
    own_prices: DataFrame, site_prices: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Rank ``own_prices`` among plausible ``site_prices``, cheapest first. Ties share a rank."""
    own_price = col("own_price")
    price = col("price")
    return (
        own_prices.join(site_prices, ["sku", "order_day"])
        .unpivot(
            ["order_day", "sku", "own_price", "site"],
            list(kinds),
            "price_kind",
            "price",
        )
        .where(
            ~is_implausibly_low(price, own_price)
            & ~is_implausibly_high(price, own_price)
        )
        .groupBy("order_day", "sku", "price_kind", own_price)
        .agg(
            count("*").cast("int").alias("rival_count"),
            F.min(price).alias("lowest_price"),
            F.max(price).alias("highest_price"),
            F.min(struct(price, "site"))["site"].alias("cheapest_site"),
            (1 + count_if(price < own_price)).cast("int").alias("own_rank"),
        )
    )


def market_price_position(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sites: tuple[str, ...] = (),
) -> DataFrame:
    """Report our daily price rank and the cheapest site among ``sites`` (default: all scraped)."""
    sources = Sources.from_folder(spark, data_dir).without_costs()
    kinds = settings.price_kinds
    scrapes = sources.competitor_scrapes.where(
        in_date_range("effective_day", *settings.input_days)
    )
    if sites:
        scrapes = scrapes.where(col("site").isin(*sites))
    site_prices = get_site_prices(get_all_links(sources, settings), scrapes, kinds)
    return rank_own_prices(
        compute_own_prices(build_daily_sales(sources, settings).rows),
        site_prices,
        kinds,
    )
