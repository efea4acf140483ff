"""Match competitor pages to our products."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from pricedesk.functions.text import normalize_url, word_set
from pricedesk.operators.components import find_linked_groups
from pricedesk.operators.joins import look_up
from pricedesk.operators.matching import greedy_matching
from pricedesk.operators.ranking import first_per_group
from pricedesk.operators.similarity import find_similar_sets
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source
from pricedesk.sources.scratch import materialize

# Product master statuses for gifts and packs, which have no like-for-like competitor page.
BUNDLE_STATUSES = ("YAPA", "PACK")

# Minimum similarity scores for assigning a proposed match and for using it in an identity group.
MIN_ASSIGNMENT_SCORE = 0.5
MIN_IDENTITY_SCORE = 0.8

MIN_WORD_OVERLAP = Fraction(7, 10)


def competitor_from_link(settings: Settings) -> Column:
    """Derive the competitor code from the ``link_mark`` substring found in ``product_link``."""
    codes = {
        competitor.link_mark: competitor.code for competitor in settings.competitors
    }
    default_code = lit(codes.pop(None, None))
    cases = (
        when(col("product_link").contains(marker), code)
        for marker, code in codes.items()
    )
    return coalesce(*cases, default_code)


def select_best_matches(
    sources: Sources, settings: Settings, closest_length: bool = False
) -> DataFrame:
    """Select one proposed page per product, excluding packs, gifts and pack components.

    By default, pick the page whose name is longest relative to ours, consistent with the report.
    With ``closest_length``, pick the page whose name is closest to ours in length.
    """
    name = col("description")
    # A DOYPACK is a kind of pouch, not a pack.
    is_bundle_name = (
        name.contains("YAPA")
        | name.contains("+")
        | (name.contains("PACK") & ~name.contains("DOYPACK"))
    )
    candidates = sources.name_matches.where(
        isnotnull("similarity_score") & ~is_bundle_name
    )
    tie_breakers = (
        "competitor_sku",
        "product_link",
        "description",
        "competitor_description",
    )
    length_sort_key = F.abs("length_diff") if closest_length else col("length_diff")
    best_matches = first_per_group(
        candidates.withColumn(
            "length_diff", length(name) - length("competitor_description")
        ),
        ["sku"],
        [
            *map(asc_nulls_last, (length_sort_key, *tie_breakers)),
            desc("similarity_score"),
        ],
    )
    non_bundles = sources.product_master.where(
        ~col("sku_status").isin(*BUNDLE_STATUSES)
    )
    components = sources.pack_components.where(isnotnull("qty"))
    return (
        best_matches.join(non_bundles, "sku", "left_semi")
        .join(
            components.select(col("component_sku").alias("sku")).distinct(),
            "sku",
            "left_anti",
        )
        .select(
            "sku",
            "description",
            competitor_from_link(settings).alias("competitor"),
            "competitor_sku",
            "competitor_description",
            "product_link",
            "similarity_score",
            "length_diff",
        )
    )


def filter_complete_pairs(links: DataFrame) -> DataFrame:
    """Keep links or matches with a non-null ``sku`` and ``product_link``."""
    return links.where(isnotnull("sku") & isnotnull("product_link"))


def assign_pages(name_matches: DataFrame) -> DataFrame:
    """Greedily match products to pages one-to-one within each site, highest score first."""
    candidates = (
        filter_complete_pairs(name_matches)
        .where(col("similarity_score").between(MIN_ASSIGNMENT_SCORE, 1))
        .groupBy("site", "sku", "product_link")
        .agg(F.max("similarity_score").alias("score"))
        .withColumns(
            {"left": struct("site", "sku"), "right": struct("site", "product_link")}
        )
    )
    return greedy_matching(candidates).select(
        "left.site",
        "left.sku",
        "right.product_link",
        col("score").alias("similarity_score"),
    )


def build_identity_groups(
    curated_links: DataFrame, name_matches: DataFrame
) -> DataFrame:
    """Return the lowest SKU and size of each linked product's connected component."""
    confident_matches = name_matches.where(
        col("similarity_score").between(MIN_IDENTITY_SCORE, 1)
    )
    curated, matched = (
        filter_complete_pairs(links).select(
            "sku", normalize_url("product_link").alias("page")
        )
        for links in (curated_links, confident_matches)
    )
    edges = find_linked_groups(
        materialize(curated.union(matched).distinct()), "sku", "page"
    )
    edges = edges.withColumnRenamed("root", "group_sku")
    group_sizes = edges.groupBy("group_sku").agg(
        count_distinct("sku").alias("sku_count"),
        count_distinct("page").alias("page_count"),
    )
    return look_up(
        edges.select("sku", "group_sku").distinct(), group_sizes, ["group_sku"]
    )


def find_name_candidates(
    product_master: DataFrame, name_matches: DataFrame
) -> DataFrame:
    """Find all pairs of a product and a known page whose names meet ``MIN_WORD_OVERLAP``."""
    page_names = (
        name_matches.where(isnotnull("product_link"))
        .groupBy("product_link")
        .agg(F.max("competitor_description").alias("description"))
    )
    words = word_set("description").alias("words")
    product_words, page_words = (
        materialize(names.select(key, words)).where(array_size("words") > 0)
        for names, key in ((product_master, "sku"), (page_names, "product_link"))
    )
    proposed = name_matches.select(
        "sku", "product_link", lit(True).alias("proposed")
    ).distinct()
    return (
        find_similar_sets(product_words, page_words, MIN_WORD_OVERLAP)
        .join(product_words.withColumnRenamed("words", "left_words"), "left_words")
        .join(page_words.withColumnRenamed("words", "right_words"), "right_words")
        .join(proposed, ["sku", "product_link"], "left")
        .select(
            "sku",
            "product_link",
            col("overlap").alias("word_overlap"),
            isnotnull("proposed").alias("already_proposed"),
        )
    )


def best_name_match(
    spark: SparkSession,
    data_dir: str,
    closest_length: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one name-matched competitor page per product, excluding packs, gifts and components."""
    return select_best_matches(
        Sources.from_folder(spark, data_dir), settings, closest_length
    )


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign competitor pages to products by score, using each at most once per competitor."""
    return assign_pages(read_source(spark, data_dir, "name_matches"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by shared competitor pages to detect duplicates or conflicting matches."""
    sources = Sources.from_folder(spark, data_dir)
    return build_identity_groups(sources.curated_links, sources.name_matches)


def approx_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match competitor pages to products by name to extend coverage beyond proposed matches."""
    sources = Sources.from_folder(spark, data_dir)
    return find_name_candidates(sources.product_master, sources.name_matches)
