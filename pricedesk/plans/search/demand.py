"""Search demand estimates per product.

A search matches products that were added to the cart in the same session and whose name contains
the search term. Each term's volume is allocated across those products, which are then ranked by
estimated searches.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    substring,
    to_date,
    when,
)

from pricedesk.functions.money import (
    AMOUNT_TYPE,
    QUANTITY_TYPE,
    cents,
    divide_and_round,
    divide_to_cents,
    ratio,
)
from pricedesk.functions.text import clean_text
from pricedesk.operators.containment import join_containing
from pricedesk.operators.joins import look_up
from pricedesk.operators.totals import (
    split_into_ordered_blocks,
    with_group_sums,
    with_running_sums,
)
from pricedesk.plans.promotions.calendar import get_first_entries
from pricedesk.plans.search.events import SEARCH_COLUMNS, cart_lines, final_searches
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import materialize

# Promotion filter values: all matches, promoted products only, or non-promoted products only.
ALL_MATCHES = "ALL"
PROMO_FILTERS = (ALL_MATCHES, "Yes", "No")

_SHARE_TYPE = "decimal(18,4)"


def get_product_names(logistics_skus: DataFrame, settings: Settings) -> DataFrame:
    """Return the company's distinct pairs of ``sku`` and normalised name (``product``).

    A renamed product has one row per name.
    """
    company_skus = logistics_skus.where(col("company_id") == settings.company_id)
    product_names = company_skus.select("external_id", clean_text("description")).toDF(
        "sku", "product"
    )
    return product_names.where(isnotnull("sku")).distinct()


def match_carts(
    searches: DataFrame, carts: DataFrame, logistics_skus: DataFrame, settings: Settings
) -> DataFrame:
    """Join each search to its distinct matching cart items (``sku``, ``product``, ``quantity``).

    ``searches`` is scanned multiple times.
    """
    cart_items = carts.select("session_id", "sku", "quantity").distinct()
    cart_products = cart_items.join(get_product_names(logistics_skus, settings), "sku")
    return join_containing(
        searches, cart_products, ["session_id"], "search_term", "product"
    )


def match_searches(
    searches: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Match searches to the cart lines in the search window using ``match_carts``."""
    carts = cart_lines(sources.app_events, settings)
    return match_carts(searches, carts, sources.logistics_skus, settings)


def build_search_matches(sources: Sources, settings: Settings) -> DataFrame:
    """Apply ``match_searches`` to the final searches in the search window."""
    searches = materialize(final_searches(sources.app_events, settings))
    return match_searches(searches, sources, settings)


def with_promotion(
    matches: DataFrame, promo_calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``campaign`` and ``is_promo`` from the offers feed, by SKU, search date and state."""
    offers = get_first_entries(promo_calendar, settings).where(col("feed") == "offers")
    state_exprs = (
        when(col("facility_id") == facility.app_id, facility.offers_state)
        for facility in settings.facilities
    )
    join_key_exprs = {
        "promo_day": to_date("event_ts"),
        "state_code": coalesce(*state_exprs),
    }
    return (
        look_up(matches.withColumns(join_key_exprs), offers, ["sku", *join_key_exprs])
        .withColumn("is_promo", when(isnotnull("campaign"), "Yes").otherwise("No"))
        .select(*matches.columns, "campaign", "is_promo")
    )


def estimate_demand(matches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Allocate each term's matches across its products in proportion to their cart quantities.

    Product quantities are summed per facility across all terms; term quantities are summed across
    facilities. The calculation runs independently for each group in ``group_cols``.
    """
    term_keys = [*group_cols, "search_term"]
    product_keys = [*group_cols, "sku", "facility_id"]
    term_products = materialize(
        matches.groupBy(*term_keys, "facility_id", "sku", "product").agg(
            count("*").alias("matches"), F.sum("quantity").alias("quantity")
        )
    )
    # No need to split groups: a product's term count is bounded by the substrings of its names.
    weighted = with_group_sums(
        term_products, product_keys, {"sku_quantity": "quantity"}, split=False
    )
    term_totals = (
        weighted.groupBy(*term_keys, "facility_id")
        .agg(
            F.sum("matches").alias("term_matches"),
            F.sum("sku_quantity").alias("at_facility"),
        )
        .transform(
            with_group_sums, term_keys, {"term_quantity": "at_facility"}, split=False
        )
    )
    quantity_cols = {
        name: col(name).cast(QUANTITY_TYPE)
        for name in ("sku_quantity", "term_quantity")
    }
    share = divide_to_cents(col("sku_quantity"), col("term_quantity"))
    return (
        look_up(weighted, term_totals, [*term_keys, "facility_id"])
        .withColumns(quantity_cols)
        .select(
            *term_keys, "facility_id", "sku", "product", "term_matches", *quantity_cols
        )
        .withColumn("quantity_share", share)
        .withColumn(
            "estimated_searches", cents(col("term_matches") * col("quantity_share"))
        )
    )


def select_top_products(
    estimates: DataFrame, group_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Select the most searched products whose cumulative share does not exceed ``demand_cut``.

    The product that crosses the threshold is excluded, even if it ranks first.
    """
    searches = col("estimated_searches")
    total_searches = col("all_searches")
    order_by = [searches.desc(), "sku", "product"]
    product_totals = (
        estimates.groupBy(*group_cols, "sku", "product")
        .agg(F.sum(searches).cast(AMOUNT_TYPE).alias("estimated_searches"))
        .where(searches.isNotNull())
    )
    running_total = col("so_far")
    if settings.exact_shares:
        value_to_sum = searches
        share = ratio(searches, total_searches)
        cumulative_share = ratio(running_total, total_searches)
        numerator, denominator = settings.demand_cut.as_integer_ratio()
        remaining = total_searches * numerator - running_total * denominator
        within_threshold = when(total_searches > 0, remaining >= 0).when(
            total_searches < 0, remaining <= 0
        )
    else:
        value_to_sum = share = divide_and_round(searches, total_searches, 4).cast(
            _SHARE_TYPE
        )
        cumulative_share = running_total.cast(_SHARE_TYPE)
        within_threshold = cumulative_share <= settings.demand_cut
    # Ties are rare at high search counts; the SKU prefix splits the many ties at low counts.
    block_key = struct(
        (-searches).alias("figure"), substring("sku", 1, 2).alias("start")
    )
    return (
        split_into_ordered_blocks(
            product_totals, group_cols, order_by, in_views=block_key
        )
        .transform(with_group_sums, group_cols, {"all_searches": searches})
        .transform(with_running_sums, group_cols, order_by, {"so_far": value_to_sum})
        .where(within_threshold)
        .withColumns({"search_share": share, "cumulative_share": cumulative_share})
        .select(
            *group_cols, "sku", "product", searches, "search_share", "cumulative_share"
        )
    )


def most_searched(
    sources: Sources, settings: Settings, promo_filters: Sequence[str] = (ALL_MATCHES,)
) -> DataFrame:
    """Return the top products for each ``promo_filter`` in a single pass over the events."""
    if not promo_filters or not set(promo_filters) <= set(PROMO_FILTERS):
        raise ValueError(
            f"promotion filters must be among {PROMO_FILTERS}, got {promo_filters}"
        )
    matches = build_search_matches(sources, settings)
    filter_values = [lit(ALL_MATCHES)]
    if set(promo_filters) != {ALL_MATCHES}:
        matches = with_promotion(matches, sources.promo_calendar, settings)
        filter_values.append(col("is_promo"))
    filtered = matches.withColumn("promo_filter", explode(array(*filter_values))).where(
        col("promo_filter").isin(*promo_filters)
    )
    group_cols = ["promo_filter"]
    return select_top_products(
        estimate_demand(filtered, group_cols), group_cols, settings
    )


def aggregate_searches_by_sku(top_products: DataFrame) -> DataFrame:
    """One row per leading ``sku``, with ``estimated_searches`` over all of its names."""
    total = F.sum("estimated_searches").cast(AMOUNT_TYPE).alias("estimated_searches")
    return top_products.groupBy("sku").agg(total)


def searches_per_sku(sources: Sources, settings: Settings) -> DataFrame:
    """Return estimated searches per ``sku`` for the most searched products."""
    return aggregate_searches_by_sku(most_searched(sources, settings))


def search_cart_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return final searches joined to their matching cart items, with a promotion flag."""
    sources = Sources.from_folder(spark, data_dir)
    matches = with_promotion(
        build_search_matches(sources, settings), sources.promo_calendar, settings
    )
    return matches.select(
        *SEARCH_COLUMNS, "sku", "product", "quantity", "campaign", "is_promo"
    )


def search_demand_estimates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each search term's volume allocated across its matched products."""
    return estimate_demand(
        build_search_matches(Sources.from_folder(spark, data_dir), settings)
    )


def top_searched_products(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    promo_filter: str = ALL_MATCHES,
) -> DataFrame:
    """Return the top products, by default covering 80% of the last 31 days' estimated searches."""
    sources = Sources.from_folder(spark, data_dir)
    return most_searched(sources, settings, [promo_filter]).drop("promo_filter")


def top_searched_products_exact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most searched products using unrounded shares, suitable for any catalog size."""
    return top_searched_products(spark, data_dir, replace(settings, exact_shares=True))


def top_searched_by_promo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most searched products separately for all, promoted and non-promoted matches."""
    return most_searched(Sources.from_folder(spark, data_dir), settings, PROMO_FILTERS)
