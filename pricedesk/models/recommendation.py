"""Recommend next week's shelf price per product and customer cluster.

Demand is modelled with a constant elasticity ``e``, so margin is maximized at the price
``cost * e / (1 + e)``. The recommendation moves towards that optimum subject to three rules,
each of which overrides the previous one:

1. Stay close to the lowest competitor price, and never exceed it on products that drive price
   perception: the most searched products and the key assortment.
2. Keep a minimum markup on cost.
3. Limit the weekly price change, since the elasticity is only known near past prices.
"""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    least,
    max_by,
    when,
)

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.money import cents, clamp
from pricedesk.models.demand_response import OFFER_KEY, demand_models
from pricedesk.plans.competitors.comparison import (
    unpivot_current_prices,
    is_implausibly_high,
    is_implausibly_low,
)
from pricedesk.plans.competitors.matrix import build_merged_matrix
from pricedesk.plans.costs.validity import get_current_costs
from pricedesk.plans.search.demand import searches_per_sku
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources

# Lookback window, ending on the run date, for competitor prices and stock records.
RECENT_DAYS = 14


@dataclass(frozen=True)
class PricingRules:
    """Constraints on a recommended price, each expressed as a fraction of its reference price."""

    competitor_premium: float = 0.05
    min_markup: float = 0.05
    max_step: float = 0.05


DEFAULT_RULES = PricingRules()


def _is_recent(date_col: str, settings: Settings) -> Column:
    return col(date_col).between(
        settings.run_date - timedelta(RECENT_DAYS - 1), settings.run_date
    )


def get_latest_competitor_prices(
    price_matrix: DataFrame, settings: Settings
) -> DataFrame:
    """Collect each competitor's latest recent price into a ``competitor_prices`` array per product."""
    return (
        unpivot_current_prices(
            price_matrix.where(_is_recent("effective_day", settings)), settings
        )
        .where(col("competitor_price") > 0)
        .groupBy("sku", "competitor")
        .agg(max_by("competitor_price", "order_day").alias("price"))
        .groupBy("sku")
        .agg(collect_list("price").alias("competitor_prices"))
    )


def get_key_assortment_flags(supply_stock: DataFrame, settings: Settings) -> DataFrame:
    """Return each product's ``is_nbo`` flag from its latest recent home-facility stock record."""
    is_home_facility = col("facility") == settings.home_facility
    return (
        supply_stock.where(is_home_facility & _is_recent("calendar_date", settings))
        .groupBy("sku")
        .agg(max_by(isnotnull("nbo").cast("int"), "calendar_date").alias("is_nbo"))
    )


def _to_decimal(fraction: float) -> Decimal:
    return Decimal(str(fraction))


def recommend_prices(
    offers: DataFrame, rules: PricingRules = DEFAULT_RULES
) -> DataFrame:
    """Recommend prices from demand models, costs, competitor prices, and search and assortment flags.

    ``decided_by`` names the rule that set the price. Without a plausible cost, margin cannot be
    optimized, so the price only changes if it exceeds the competitor price ceiling.
    """
    price = col("current_price")
    cost = col("unit_cost")
    elasticity = col("elasticity")
    plausible_prices = F.filter(
        "competitor_prices",
        lambda p: ~is_implausibly_low(p, price) & ~is_implausibly_high(p, price),
    )
    is_key_value_item = (col("most_searched") == 1) | (col("is_nbo") == 1)
    premium = when(is_key_value_item, 0).otherwise(
        _to_decimal(rules.competitor_premium)
    )
    optimal_price = when(
        elasticity < -1, cost * elasticity / (1 + elasticity)
    ).otherwise(float("inf"))
    # Round each bound towards its allowed range so that a price rounded to cents still satisfies it.
    max_change = floor(price * _to_decimal(rules.max_step), 2)
    price_ceiling = floor(col("competitor_price") * (1 + premium), 2)
    price_floor = ceil(cost * (1 + _to_decimal(rules.min_markup)), 2)
    constrained_offers = (
        offers.withColumn("competitor_price", array_min(plausible_prices))
        .withColumn(
            "unit_cost", when((cost > 0) & ~is_implausibly_high(cost, price), cost)
        )
        .withColumn("ideal", when(cost.isNull(), price).otherwise(optimal_price))
        .withColumn("competitive", least("ideal", price_ceiling))
        .withColumn("profitable", greatest("competitive", price_floor))
        .withColumn(
            "stepped", clamp(col("profitable"), price - max_change, price + max_change)
        )
    )
    decided_by = (
        when(col("stepped") != col("profitable"), "max_step")
        .when(col("profitable") != col("competitive"), "min_markup")
        .when(col("competitive") != col("ideal"), "competitor")
        .when(cost.isNull(), "no_cost")
        .otherwise("margin_peak")
    )
    recommended_price = col("recommended_price")
    units = col("weekly_units")
    expected_units = units * F.pow(recommended_price / price, elasticity)
    return constrained_offers.withColumn(
        "recommended_price", cents(col("stepped"))
    ).select(
        *OFFER_KEY,
        price,
        "price_basis",
        cost,
        "competitor_price",
        "most_searched",
        "is_nbo",
        elasticity,
        recommended_price,
        decided_by.alias("decided_by"),
        F.round(units, 3).alias("weekly_units"),
        F.round(expected_units, 3).alias("expected_units"),
        cents(
            expected_units * (recommended_price - cost) - units * (price - cost)
        ).alias("expected_margin_gain"),
    )


def price_recommendation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: PricingRules = DEFAULT_RULES,
) -> DataFrame:
    """Recommend next week's price per product and cluster from demand, costs, competitors and searches."""
    sources = Sources.from_folder(spark, data_dir)
    costs = get_current_costs(sources.cost_changes, settings).toDF("sku", "unit_cost")
    models, searches = run_concurrently(
        spark,
        partial(demand_models, sources, settings),
        partial(searches_per_sku, sources, settings),
    )
    offers = (
        models.join(costs, "sku", "left")
        .join(
            get_latest_competitor_prices(
                build_merged_matrix(sources, settings), settings
            ),
            "sku",
            "left",
        )
        .join(searches, "sku", "left")
        .join(get_key_assortment_flags(sources.supply_stock, settings), "sku", "left")
        .fillna({"is_nbo": 0})
        .withColumn("most_searched", isnotnull("estimated_searches").cast("int"))
    )
    return recommend_prices(offers, rules)
