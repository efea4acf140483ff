"""Estimate how much promotional uplift is cannibalized from other products or later sales.

Each promotion spell is compared with its unpromoted baseline days, normalized by the shop's order
count to control for growth and weekday patterns. The same comparison is applied to unpromoted
single products in the same family, unpromoted packs containing the product, and the product's
own post-promotion weeks. A negative loss means that those sales also increased.
Per-spell estimates are noisy, so each includes the standard error of its net effect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from pricedesk.functions.money import QUANTITY_TYPE, ratio, sum_or_zero
from pricedesk.operators.joins import look_up
from pricedesk.operators.partitions import choose_num_partitions
from pricedesk.plans.promotions.calendar import get_promoted_days
from pricedesk.plans.promotions.spells import (
    BASELINE_DAYS,
    SPELL_COLUMNS,
    build_product_days,
    build_spells,
)
from pricedesk.plans.sales.lines import counted_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

# Number of days after a spell in which demand may dip because customers stocked up.
POST_PROMO_DAYS = 14

_LOSS_COLUMNS = ("taken_from_family", "taken_from_packs", "taken_from_later_weeks")


def _compute_baseline_rates(product_days: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute each product's quantity sold per shop order on unpromoted days."""
    total_orders = traffic.agg(F.sum("orders")).scalar()
    is_promoted = col("promoted")
    # Use a decimal so that subtracting every rate from their sum gives exactly zero.
    rate = ratio(col("quantity"), total_orders - col("promo_orders")).cast(
        "decimal(24,18)"
    )
    return (
        look_up(product_days, traffic, ["day"])
        .groupBy("sku")
        .agg(
            sum_or_zero(when(~is_promoted, col("quantity")), QUANTITY_TYPE).alias(
                "quantity"
            ),
            sum_or_zero(when(is_promoted, col("orders")), "long").alias("promo_orders"),
        )
        .select("sku", rate.alias("rate"))
    )


def _aggregate_peer_group(
    circle: str, group_key: str, members: DataFrame, product_days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each peer group's baseline rate and the daily sales of its unpromoted members.

    ``circle`` is the output column prefix. ``members`` has the ``group_key`` column, ``member``,
    its baseline ``rate`` and the ``units`` per item. Aggregating by day before the join to spells
    avoids a pairwise product join.
    """
    is_promoted = col("promoted")
    baseline_rate = col("rate") * col("units")
    group_rates = members.groupBy(group_key).agg(
        F.sum(baseline_rate).alias(f"{circle}_rate")
    )
    daily_sales = (
        product_days.withColumnRenamed("sku", "member")
        .join(members, "member")
        .groupBy(group_key, "day")
        .agg(
            F.sum(when(~is_promoted, col("quantity") * col("units"))).alias(
                f"{circle}_sold"
            ),
            F.sum(when(is_promoted, baseline_rate)).alias(f"{circle}_promoted_rate"),
            count_if(is_promoted).alias(f"{circle}_promoted"),
        )
    )
    return group_rates, daily_sales


def _with_expected_sales(spell_days: DataFrame, circle: str) -> DataFrame:
    """Convert ``_aggregate_peer_group`` rates into the expected sales of unpromoted members."""
    rate_col = f"{circle}_rate"
    promoted_rate_col = f"{circle}_promoted_rate"
    expected = (col(rate_col) - coalesce(promoted_rate_col, lit(0))) * col("orders")
    return spell_days.withColumn(f"{circle}_normal", expected).drop(
        rate_col, promoted_rate_col
    )


def _exclude_own_share(spell_days: DataFrame) -> DataFrame:
    """Subtract the product's own contribution from the family totals that include it."""
    is_included = isnotnull("rate") & ~col("promoted")

    def subtract_own(total_col: str, contribution: Column) -> Column:
        return col(total_col) - coalesce(when(is_included, contribution), lit(0))

    return spell_days.withColumns(
        {
            "family_sold": subtract_own("family_sold", col("quantity")),
            "family_normal": subtract_own("family_normal", col("rate") * col("orders")),
        }
    )


def _excess_sales(
    sold_col: str, expected_col: str, in_period: Column, in_baseline: Column
) -> Column:
    """Aggregate the period's sales above the level implied by the baseline sold/expected ratio."""

    def sum_where(column: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(column)), "double")

    baseline_ratio = try_divide(
        sum_where(sold_col, in_baseline), sum_where(expected_col, in_baseline)
    )
    return sum_where(sold_col, in_period) - baseline_ratio * sum_where(
        expected_col, in_period
    )


def _daily_variance(sold_col: str, in_baseline: Column) -> Column:
    """Return an aggregate expression for the sample variance of daily baseline sales."""
    return var_samp(when(in_baseline, col(sold_col)))


def _build_spell_days(
    sales: DataFrame, traffic: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Build each spell's baseline, promotion and post-promotion days within the input date range.

    ``traffic`` has the ``orders`` for each ``day``, either an order count or a proxy for it.
    Spell-level attributes are joined before each spell is exploded into daily rows.
    """
    promoted_days = materialize(get_promoted_days(sources.promo_calendar, settings))
    product_days = materialize(build_product_days(sales, promoted_days))
    traffic = materialize(traffic)
    rates = materialize(
        _compute_baseline_rates(product_days, traffic)
    ).withColumnRenamed("sku", "member")

    families = sources.product_master.select("sku", "product_family")
    packs = sources.pack_components.select(
        col("pack_sku").alias("member"),
        col("component_sku").alias("sku"),
        coalesce("qty", lit(1)).alias("units"),
    )
    family_members = (
        families.dropna()
        .select(col("sku").alias("member"), "product_family", lit(1).alias("units"))
        .join(packs.select("member").distinct(), "member", "left_anti")
        .join(rates, "member")
    )
    last_day = least(col("end_day") + POST_PROMO_DAYS, lit(settings.run_date))
    first_day = greatest(col("start_day") - BASELINE_DAYS, lit(settings.input_start))
    campaigns = promoted_days.select("sku", "promo_day", "campaign").toDF(
        "sku", "day", "day_campaign"
    )
    family_rates, family_days = _aggregate_peer_group(
        "family", "product_family", family_members, product_days
    )
    pack_rates, pack_days = _aggregate_peer_group(
        "packs", "sku", look_up(packs, rates, ["member"]), product_days
    )
    spells_with_rates = materialize(
        build_spells(promoted_days)
        .where(col("start_day") <= settings.run_date)
        .where(col("end_day") >= settings.input_start)
        .join(families, "sku", "left")
        .join(family_members.select(col("member").alias("sku"), "rate"), "sku", "left")
        .join(pack_rates, "sku", "left")
        .transform(look_up, family_rates, ["product_family"])
    )
    row_count = spells_with_rates.agg(
        sum_or_zero(datediff(last_day, first_day) + 1, "long")
    ).first()[0]
    num_partitions = choose_num_partitions(sources.spark, row_count)
    return (
        spells_with_rates.withColumn("day", explode(sequence(first_day, last_day)))
        .repartition(num_partitions, "sku", "day")
        .join(product_days, ["sku", "day"], "left")
        .join(campaigns, ["sku", "day"], "left")
        .join(pack_days, ["sku", "day"], "left")
        .fillna({"promoted": False})
        .transform(look_up, family_days, ["product_family", "day"])
        .transform(look_up, traffic, ["day"])
        .transform(_with_expected_sales, "family")
        .transform(_exclude_own_share)
        .transform(_with_expected_sales, "packs")
        .repartition(num_partitions, "sku", "start_day")
    )


def _build_online_spell_days(sources: Sources, settings: Settings) -> DataFrame:
    lines = counted_lines(sources.order_lines, settings).where(col("quantity") > 0)
    order_count = count_distinct("order_id").alias("orders")
    traffic = lines.groupBy(col("order_day").alias("day")).agg(order_count)
    return _build_spell_days(
        lines.where(isnull("item_pack_sku")), traffic, sources, settings
    )


def _estimate_store_traffic(sales: DataFrame, promoted_days: DataFrame) -> DataFrame:
    """Estimate daily traffic as unpromoted quantity, scaled up to account for promoted products."""
    product_days = materialize(build_product_days(sales, promoted_days))
    is_promoted = col("promoted")
    unpromoted_sold = F.sum(when(~is_promoted, col("quantity")))
    open_days = product_days.where(col("quantity") > 0).select("day").distinct()
    product_days = product_days.join(open_days, "day", "left_semi")
    unpromoted_days = open_days.count() - count_if(is_promoted)
    rates = materialize(
        product_days.groupBy("sku").agg(
            ratio(unpromoted_sold, unpromoted_days).alias("usual")
        )
    )
    promoted_baseline = sum_or_zero(when(is_promoted, col("usual")), "double")
    unpromoted_share = 1 - ratio(
        promoted_baseline, lit(rates.agg(F.sum("usual")).first()[0])
    )
    traffic = F.round(ratio(unpromoted_sold, unpromoted_share), 3).alias("orders")
    return product_days.join(rates, "sku").groupBy("day").agg(traffic)


def _is_in_spell() -> Column:
    return col("day").between(col("start_day"), col("end_day"))


def _compute_spell_effects(spell_days: DataFrame) -> DataFrame:
    """Compute effects per spell, attributed to the spell's first ``campaign``."""
    return _compute_effects(
        spell_days.withColumn("campaign", col("first_campaign")), _is_in_spell()
    )


def _compute_campaign_effects(spell_days: DataFrame) -> DataFrame:
    """Compute effects per spell and ``campaign``, attributing each day to its active campaign."""
    active_campaign = when(_is_in_spell(), col("day_campaign"))
    with_campaigns = spell_days.withColumn(
        "campaigns", collect_set(active_campaign).over(_spell_window())
    )
    campaign_days = with_campaigns.withColumn("campaign", explode("campaigns"))
    return _compute_effects(campaign_days, active_campaign.eqNullSafe(col("campaign")))


def _spell_window() -> WindowSpec:
    return Window.partitionBy("sku", "start_day")


def _compute_effects(spell_days: DataFrame, in_promo: Column) -> DataFrame:
    """Compute uplift and cannibalization per spell and campaign.

    Campaigns in a spell share a baseline and split its post-promotion loss in proportion to uplift.
    """
    day = col("day")
    is_unpromoted = ~col("promoted")
    in_baseline = is_unpromoted & (day < col("start_day"))
    in_post_promo = is_unpromoted & (day > col("end_day"))

    def lost_sales(sold_col: str, expected_col: str, in_period: Column) -> Column:
        return coalesce(
            -_excess_sales(sold_col, expected_col, in_period, in_baseline), lit(0.0)
        )

    def avg_promoted_in_family(in_period: Column) -> Column:
        return avg(when(in_period, col("family_promoted")))

    # Split a family's loss across its concurrently promoted products to avoid double counting.
    num_promoted = greatest(
        avg_promoted_in_family(in_promo) - avg_promoted_in_family(in_baseline), lit(1.0)
    )
    estimates = {
        "promo_quantity": sum_or_zero(when(in_promo, col("quantity")), QUANTITY_TYPE),
        "extra_quantity": _excess_sales("quantity", "orders", in_promo, in_baseline),
        "taken_from_family": lost_sales("family_sold", "family_normal", in_promo)
        / num_promoted,
        "taken_from_packs": lost_sales("packs_sold", "packs_normal", in_promo),
        "taken_from_later_weeks": lost_sales("quantity", "orders", in_post_promo),
        "own_variance": _daily_variance("quantity", in_baseline),
        "other_variance": _daily_variance("family_sold", in_baseline)
        / F.pow(num_promoted, 2)
        + _daily_variance("packs_sold", in_baseline),
        "usual_quantity": avg(when(in_baseline, col("quantity"))),
        "days": count_if(in_promo),
        "days_before": count_if(in_baseline),
        "days_after": count_if(in_post_promo),
    }
    uplift = greatest("extra_quantity", lit(0.0))
    day_share = col("days") / F.sum("days").over(_spell_window())
    metric_cols = ("extra_quantity", *_LOSS_COLUMNS, "standard_error")
    group_keys = [*SPELL_COLUMNS, "campaign", "product_family"]
    return (
        spell_days.fillna(
            0, ["quantity", "family_sold", "family_promoted", "packs_sold"]
        )
        .groupBy(group_keys)
        .agg(*(estimate.alias(name) for name, estimate in estimates.items()))
        .withColumn(
            "share",
            coalesce(ratio(uplift, F.sum(uplift).over(_spell_window())), day_share),
        )
        .withColumn(
            "taken_from_later_weeks", col("taken_from_later_weeks") * col("share")
        )
        .withColumn("standard_error", _standard_error())
        .select(
            *group_keys,
            "promo_quantity",
            *(F.round(name, 3).alias(name) for name in metric_cols),
        )
        .transform(_with_net_effect)
    )


def _standard_error() -> Column:
    """Return the net effect's standard error, combining daily and baseline-mean variance.

    Daily variance is assumed to grow with sales, as it does for count data.
    """
    promo_days = col("days")
    post_days = col("days_after")
    share = col("share")
    effective_days = greatest(
        ratio(col("promo_quantity"), col("usual_quantity")), promo_days
    )
    baseline_days = col("days_before")
    own_factor = (
        effective_days
        + share**2 * post_days
        + ratio((promo_days + share * post_days) ** 2, baseline_days)
    )
    other_factor = promo_days + ratio(promo_days**2, baseline_days)
    fallback_variance = when(
        col("usual_quantity") == 0, col("promo_quantity")
    ).otherwise(0)
    return sqrt(
        col("own_variance") * own_factor
        + col("other_variance") * other_factor
        + fallback_variance
    )


def _with_net_effect(effects: DataFrame) -> DataFrame:
    """Add the net uplift and, where gross uplift exceeds the standard error, the cannibalized share."""
    uplift = col("extra_quantity")
    total_loss = sum(map(col, _LOSS_COLUMNS))
    return effects.withColumns(
        {
            "net_extra_quantity": F.round(uplift - total_loss, 3),
            "cannibalized_share": when(
                uplift > col("standard_error"), total_loss / uplift
            ),
        }
    )


def pool_effects_by_campaign(effects: DataFrame) -> DataFrame:
    """Pool each campaign's spells, treating their errors as independent.

    Effects include only the ``measured_spells``, which have an unpromoted baseline.
    """
    is_measured = isnotnull("extra_quantity") & isnotnull("standard_error")

    def sum_measured(value: Column) -> Column:
        return F.sum(when(is_measured, value))

    return (
        effects.groupBy("campaign")
        .agg(
            count("*").alias("spell_count"),
            count_if(is_measured).alias("measured_spells"),
            F.sum("promo_quantity").cast(QUANTITY_TYPE).alias("promo_quantity"),
            *(
                F.round(sum_measured(col(name)), 3).alias(name)
                for name in ("extra_quantity", *_LOSS_COLUMNS)
            ),
            F.round(sqrt(sum_measured(F.pow("standard_error", 2))), 3).alias(
                "standard_error"
            ),
        )
        .transform(_with_net_effect)
    )


def promo_cannibalization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the promotional uplift cannibalized from related products, packs and later weeks."""
    return _compute_spell_effects(
        _build_online_spell_days(Sources.from_folder(spark, data_dir), settings)
    )


def campaign_net_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each campaign's uplift net of cannibalization, with its standard error."""
    spell_days = _build_online_spell_days(
        Sources.from_folder(spark, data_dir), settings
    )
    return pool_effects_by_campaign(_compute_campaign_effects(spell_days))


def store_campaign_net_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each campaign's uplift and cannibalization in physical stores.

    In stores, related products are those with the same family and brand. Point-of-sale data has
    no orders, so daily traffic is estimated from the sales of unpromoted products.
    """
    sources = Sources.from_folder(spark, data_dir)
    sales = sources.store_sales.withColumnRenamed("sale_day", "order_day").where(
        (col("order_day") >= settings.input_start) & (col("quantity") > 0)
    )
    traffic = _estimate_store_traffic(
        sales, get_promoted_days(sources.promo_calendar, settings)
    )
    family_brand_key = concat("product_family", lit("\n"), "brand")
    store_products = sources.product_master.withColumn(
        "product_family", family_brand_key
    )
    spell_days = _build_spell_days(
        sales, traffic, sources.replace(product_master=store_products), settings
    )
    return pool_effects_by_campaign(_compute_campaign_effects(spell_days))
