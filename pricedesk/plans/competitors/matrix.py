"""Competitor prices per product and day, pivoted to one column per competitor and price type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    repeat,
    when,
)

from pricedesk.functions.text import strip_trailing_slashes
from pricedesk.operators.partitions import (
    repartition_unless_skewed,
    choose_num_partitions,
)
from pricedesk.plans.competitors.matches import select_best_matches
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources


def competitor_column(competitor: str, kind: str, measure: str) -> str:
    """Return the name of a per-competitor column, such as ``a_card_price``."""
    return f"{competitor.lower()}_{kind}_{measure}"


def competitor_columns(
    measure: str, settings: Settings, kinds: Sequence[str] | None = None
) -> list[str]:
    """Return a measure's column names for every competitor and price type.

    ``kinds`` defaults to ``settings.price_kinds``.
    """
    return [
        competitor_column(code, kind, measure)
        for code in settings.competitor_codes
        for kind in (settings.price_kinds if kinds is None else kinds)
    ]


def to_curated_link_format(scraped_link: Column, settings: Settings) -> Column:
    """Convert a scraped link to the curated format by appending the suffix for its ``site``."""
    site = col("site")
    suffixes = (
        when(site == comp.code, comp.hand_kept_suffix) for comp in settings.competitors
    )
    return concat(scraped_link, coalesce(*suffixes, lit("")))


def _select_link_columns(df: DataFrame, hand_kept: bool) -> DataFrame:
    return df.select(
        "sku",
        "description",
        "competitor",
        "product_link",
        lit(hand_kept).alias("hand_kept"),
    )


def get_curated_links(sources: Sources) -> DataFrame:
    """Return the curated links as input for ``price_matrix``."""
    return _select_link_columns(
        sources.curated_links.where(isnotnull("sku")), hand_kept=True
    )


def get_matched_links(sources: Sources, settings: Settings) -> DataFrame:
    """Return each product's best name match as input for ``price_matrix``."""
    return _select_link_columns(select_best_matches(sources, settings), hand_kept=False)


def get_all_links(sources: Sources, settings: Settings) -> DataFrame:
    """Return the union of curated links and best name matches."""
    return get_curated_links(sources).unionByName(get_matched_links(sources, settings))


def price_matrix(
    links: DataFrame, scrapes: DataFrame, settings: Settings, by_page: bool = False
) -> DataFrame:
    """Return the maximum of each price across a product's links, per product and scrape day.

    A link without scrapes yields a row with a null day. Both sides are deduplicated before the
    join, so repeated scrapes and duplicate links cannot cause a join explosion.
    ``by_page`` eagerly counts ``scrapes`` to aggregate and join them in one shuffle instead of two.
    """
    price_cols = [f"{kind}_price" for kind in settings.price_kinds]
    link = col("product_link")
    stem = strip_trailing_slashes("product_link")
    valid_scrapes = scrapes.where(
        col("site").isin(settings.competitor_codes) & link.isNotNull()
    )
    slash_count = octet_length(link) - octet_length(stem)
    keyed_scrapes = valid_scrapes.withColumns(
        {"page_stem": stem, "page_slashes": slash_count}
    )
    if by_page:
        num_partitions = choose_num_partitions(
            scrapes.sparkSession, valid_scrapes.count()
        )
        keyed_scrapes = repartition_unless_skewed(
            keyed_scrapes, "page_stem", num_partitions
        )
    daily_prices = keyed_scrapes.groupBy(
        "site", "page_stem", "page_slashes", "effective_day"
    ).agg(*(F.max(price_col).alias(price_col) for price_col in price_cols))
    page = concat("page_stem", repeat(lit("/"), col("page_slashes")))
    # Curated and scraped URL formats share a join key; the second condition requires an exact match.
    join_conditions = [
        stem == col("page_stem"),
        link
        == when(col("hand_kept"), to_curated_link_format(page, settings)).otherwise(
            page
        ),
    ]
    pivot_exprs = [
        F.max(when(col("competitor") == code, col(price_col)))
        for code in settings.competitor_codes
        for price_col in price_cols
    ]
    return (
        links.distinct()
        .join(daily_prices, join_conditions, "left")
        .groupBy("sku", "effective_day")
        .agg(F.max("description"), *pivot_exprs)
        .toDF(
            "sku",
            "effective_day",
            "description",
            *competitor_columns("price", settings),
        )
    )


def build_curated_matrix(sources: Sources, settings: Settings) -> DataFrame:
    """Build the price matrix from the curated links."""
    return price_matrix(
        get_curated_links(sources), sources.competitor_scrapes, settings
    )


def build_merged_matrix(
    sources: Sources, settings: Settings, by_page: bool = False
) -> DataFrame:
    """Build the price matrix from curated links and name matches in one pass over the scrapes."""
    return price_matrix(
        get_all_links(sources, settings), sources.competitor_scrapes, settings, by_page
    )


def curated_price_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return competitor prices per product and day, using the curated links."""
    return build_curated_matrix(Sources.from_folder(spark, data_dir), settings)


def matched_price_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return competitor prices per product and day, using each product's best name match."""
    sources = Sources.from_folder(spark, data_dir)
    return price_matrix(
        get_matched_links(sources, settings), sources.competitor_scrapes, settings
    )


def competitor_price_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge curated and name-matched competitor prices into one row per product and day."""
    return build_merged_matrix(Sources.from_folder(spark, data_dir), settings)
