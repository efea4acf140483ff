"""Fit a demand curve for every product and customer cluster, including low-volume ones.

Elasticity is estimated from promotions, whose dates are known even when nothing sold; fitting
only on days with sales would miss most of a slow seller's response. Sales are modelled as Poisson
counts. Elasticity is first fitted per category and cluster, and each product's estimate is then
shrunk towards that peer value, less so the more data the product has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    isnotnull,
    lit,
    log,
    max_by,
    median,
    when,
)

from pricedesk.functions.money import cents, clamp, ratio, sum_or_zero
from pricedesk.models.elasticity import aggregate_daily_demand
from pricedesk.models.forecast import estimate_days_on_offer
from pricedesk.operators.joins import look_up
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.sales.lines import filter_shelf_lines, with_customer_cluster
from pricedesk.settings import Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

OFFER_KEY = ["sku", "customer_cluster"]

# Lookback window, ending on the run date, for the current price and volume.
RECENT_DAYS = 28

# Prior elasticity used when there is no data, and the range that estimates are clamped to.
DEFAULT_ELASTICITY = -1.5
ELASTICITY_RANGE = (-6.0, -0.2)

# Prior weights that shrink a category towards the default and a product towards its category.
# A weight of 1 is equivalent to observing about 100 units, a quarter of them sold at 20% off.
DEFAULT_WEIGHT = 1.0
PEER_WEIGHT = 28.0

_PEER_GROUP_KEY = ["category", "customer_cluster"]
_PEER_NEWTON_STEPS = 2


def _aggregate_sales_by_promotion(sources: Sources, settings: Settings) -> DataFrame:
    """Aggregate promoted and unpromoted days, quantities and prices per product and cluster."""
    in_date_range = col("order_day").between(settings.input_start, settings.run_date)
    lines = filter_shelf_lines(sources.order_lines, settings).where(in_date_range)
    calendar = get_promoted_days(sources.promo_calendar, settings)
    calendar = calendar.withColumnRenamed("promo_day", "order_day").where(in_date_range)
    is_promoted = isnotnull("campaign")
    demand = col("demand")
    is_recent = col("order_day") > settings.run_date - timedelta(RECENT_DAYS)

    def units_sold(condition: Column) -> Column:
        return sum_or_zero(when(condition, demand), "double")

    def mean_price(condition: Column) -> Column:
        return ratio(
            F.sum(when(condition, demand * col("price"))), units_sold(condition)
        )

    def days_since(day: Column) -> Column:
        return datediff(lit(settings.run_date), day) + 1

    def latest_price(price_col: str, condition: Column) -> Column:
        return max_by(price_col, when(condition, col("order_day")))

    # Candidates for the current shelf price in priority order; the first non-null one is used.
    price_candidates = {
        "recent": median(when(is_recent & ~is_promoted, col("price"))),
        "last_unpromoted": latest_price("price", ~is_promoted),
        "declared_regular": latest_price("regular_price", col("regular_price") > 0),
        "last_promoted": latest_price("price", is_promoted),
    }
    price_basis = coalesce(
        *(when(price.isNotNull(), name) for name, price in price_candidates.items())
    )
    promotions = calendar.groupBy("sku").agg(
        count("*").alias("promo_days"), F.min("order_day").alias("first_promo")
    )
    days_on_offer = estimate_days_on_offer(
        days_since(col("first_sale")), col("selling_days")
    )
    total_days = days_since(lit(settings.input_start))
    return (
        aggregate_daily_demand(
            with_customer_cluster(lines, sources.leader_tiers), OFFER_KEY
        )
        .join(calendar, ["sku", "order_day"], "left")
        .groupBy(*OFFER_KEY)
        .agg(
            F.min("order_day").alias("first_sale"),
            count("*").alias("selling_days"),
            units_sold(is_promoted).alias("promo_sold"),
            units_sold(~is_promoted).alias("plain_sold"),
            units_sold(is_recent & is_promoted).alias("recent_promo_sold"),
            units_sold(is_recent & ~is_promoted).alias("recent_plain_sold"),
            log(mean_price(is_promoted) / mean_price(~is_promoted)).alias(
                "log_price_ratio"
            ),
            coalesce(*map(cents, price_candidates.values())).alias("current_price"),
            price_basis.alias("price_basis"),
        )
        .join(promotions, "sku", "left")
        .join(sources.product_master.select("sku", "category"), "sku", "left")
        .fillna({"promo_days": 0})
        .withColumn(
            "days", clamp(days_on_offer, days_since(col("first_promo")), total_days)
        )
    )


def _log_likelihood_derivatives() -> tuple[Column, Column]:
    """Return the gradient and curvature of an offer's Poisson log-likelihood at ``elasticity``."""
    x = col("log_price_ratio")
    promo_days = col("promo_days")
    total_sold = col("promo_sold") + col("plain_sold")
    effective_promo_days = promo_days * exp(col("elasticity") * x)
    share = effective_promo_days / (col("days") - promo_days + effective_promo_days)
    return x * (col("promo_sold") - total_sold * share), x * x * total_sold * share * (
        1 - share
    )


def _newton_step(gradient: Column, curvature: Column) -> Column:
    return clamp(col("elasticity") + gradient / curvature, *map(lit, ELASTICITY_RANGE))


def _with_peer_elasticity(offers: DataFrame) -> DataFrame:
    """Add the pooled ``elasticity`` fitted on all products in the same category and cluster."""
    log_price_ratio = col("log_price_ratio")
    peer_estimates = offers.groupBy(*_PEER_GROUP_KEY).agg(
        avg(log_price_ratio).alias("usual_ratio"),
        lit(DEFAULT_ELASTICITY).alias("elasticity"),
    )

    def join_to_offers(estimates: DataFrame) -> DataFrame:
        # Impute the peer group's average discount depth for promotions without sales.
        imputed_ratio = coalesce(log_price_ratio, "usual_ratio", lit(0.0))
        return look_up(offers, estimates, _PEER_GROUP_KEY).withColumn(
            "log_price_ratio", imputed_ratio
        )

    gradient, curvature = _log_likelihood_derivatives()
    prior_gradient = DEFAULT_WEIGHT * (DEFAULT_ELASTICITY - col("elasticity"))
    next_elasticity = _newton_step(
        F.sum(gradient) + prior_gradient, F.sum(curvature) + DEFAULT_WEIGHT
    )
    for _ in range(_PEER_NEWTON_STEPS):
        updated = (
            join_to_offers(peer_estimates)
            .groupBy(*peer_estimates.columns)
            .agg(next_elasticity.alias("improved"))
        )
        peer_estimates = updated.drop("elasticity").withColumnRenamed(
            "improved", "elasticity"
        )
    return join_to_offers(peer_estimates)


def demand_models(sources: Sources, settings: Settings) -> DataFrame:
    """Estimate ``elasticity``, ``current_price`` and ``weekly_units`` for every offer with sales.

    ``price_basis`` identifies the source of the current price; recent unpromoted sales are preferred.
    """
    gradient, curvature = _log_likelihood_derivatives()
    promo_lift = exp(col("elasticity") * col("log_price_ratio"))
    baseline_units = col("recent_plain_sold") + col("recent_promo_sold") / promo_lift
    return (
        _with_peer_elasticity(
            materialize(_aggregate_sales_by_promotion(sources, settings))
        )
        .withColumn(
            "elasticity", F.round(_newton_step(gradient, curvature + PEER_WEIGHT), 4)
        )
        .withColumn("weekly_units", baseline_units * 7 / RECENT_DAYS)
        .select(
            *OFFER_KEY, "elasticity", "current_price", "price_basis", "weekly_units"
        )
    )
