"""Build the price comparison report from the sales, competitor and search plans."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, month, weekofyear

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.dates import month_start, in_date_range
from pricedesk.operators.joins import look_up
from pricedesk.plans.competitors.comparison import (
    comparison_columns,
    with_competitor_prices,
)
from pricedesk.plans.competitors.matrix import build_curated_matrix, build_merged_matrix
from pricedesk.plans.products.attributes import completed_master, sku_label
from pricedesk.plans.sales.allocation import (
    allocate_pack_amounts,
    build_allocated_sales,
)
from pricedesk.plans.sales.daily import SALES_KEY, DailySales, build_daily_sales
from pricedesk.plans.sales.enrichment import SALES_SOURCES
from pricedesk.plans.sales.history import LOOKBACK_COLUMNS, with_price_history
from pricedesk.plans.search.demand import searches_per_sku
from pricedesk.settings import Settings
from pricedesk.sources.reader import Sources

REPORT_SOURCES = [
    *SALES_SOURCES,
    *"curated_links name_matches competitor_scrapes app_events logistics_skus".split(),
]

_SALES_COLUMNS = (
    "sku_label product_family brand units revenue month_avg_price revenue_share allocated_revenue "
    "allocated_cost simulated_list_revenue unit_price list_price unit_cost simulated_list_price "
    "list_revenue discount discount_valued"
).split()
SEARCH_COLUMNS = ["most_searched", "estimated_searches"]

# Derived columns for dashboards. The competitor discount columns are also derived.
_DASHBOARD_COLUMNS = ["sku_label", "month_number", "week_number", "list_revenue"]


@dataclass(frozen=True)
class LegacyQuirks:
    """Compatibility flags that reproduce the legacy view's figures for migration reconciliation.

    Attributes:
        b_card_from_a: Show competitor A's card price as competitor B's.
        whole_offer_prices: Round regular prices from the ``offers`` feed to whole amounts.
        discounts_from_net_price: Measure discounts against the net price before allocation.
    """

    b_card_from_a: bool = False
    whole_offer_prices: bool = False
    discounts_from_net_price: bool = False


NO_QUIRKS = LegacyQuirks()
ALL_QUIRKS = LegacyQuirks(
    b_card_from_a=True, whole_offer_prices=True, discounts_from_net_price=True
)


def report_columns(settings: Settings) -> list[str]:
    """Return the published report's column names, including one set per competitor."""
    return [
        *SALES_KEY,
        *_SALES_COLUMNS,
        *comparison_columns(settings),
        *LOOKBACK_COLUMNS,
        "month_number",
        "week_number",
        *SEARCH_COLUMNS,
    ]


def drop_dashboard_columns(report: DataFrame) -> DataFrame:
    """Drop the derived columns that are published but omitted from job results."""
    discount_columns = [name for name in report.columns if name.endswith("_discount")]
    return report.drop(*_DASHBOARD_COLUMNS, *discount_columns)


def drop_warm_up_days(sales: DataFrame, settings: Settings) -> DataFrame:
    """Drop rows before the report start. Apply after all steps that need a product's history."""
    return sales.where(col("order_day") >= settings.report_start)


def build_report_allocation(sources: Sources, settings: Settings) -> DataFrame:
    """Build the report rows with the columns that depend only on data from the same month.

    These need no warm-up period, so months before the report start are not read.
    """
    input_start = max(settings.input_start, settings.report_start.replace(day=1))
    return drop_warm_up_days(
        build_allocated_sales(sources, replace(settings, input_start=input_start)),
        settings,
    )


def with_search_columns(
    df: DataFrame, searches: DataFrame, partitioned_by_sku: bool = False
) -> DataFrame:
    """Add ``SEARCH_COLUMNS`` by joining the search estimates of the most searched SKUs.

    Set ``partitioned_by_sku`` to avoid shuffling ``df`` when it is already partitioned by ``sku``.
    """
    most_searched = isnotnull("estimated_searches").cast("int").alias("most_searched")
    joined = (
        df.join(searches, "sku", "left")
        if partitioned_by_sku
        else look_up(df, searches, ["sku"])
    )
    return joined.select(*df.columns, most_searched, "estimated_searches")


def _filter_prices_to_report_period(matrix: DataFrame, settings: Settings) -> DataFrame:
    return matrix.where(col("effective_day") >= settings.report_start)


def _build_report_matrix(sources: Sources, settings: Settings) -> DataFrame:
    scrapes = sources.competitor_scrapes.where(
        in_date_range("effective_day", *settings.input_days)
    )
    filtered_sources = sources.replace(
        competitor_scrapes=_filter_prices_to_report_period(scrapes, settings)
    )
    return build_merged_matrix(filtered_sources, settings, by_page=True)


def _cluster_for_write(df: DataFrame, sales: DailySales) -> DataFrame:
    """Rebalance ``df`` by product and month, unless its source ``sales`` is partitioned by product."""
    if sales.by_product:
        return df
    with_month = df.withColumn("_month", month_start("order_day"))
    return with_month.hint("rebalance", "sku", "_month").drop("_month")


def build_full_report(
    sources: Sources,
    settings: Settings,
    quirks: LegacyQuirks = NO_QUIRKS,
    stored_matrix: DataFrame | None = None,
) -> DataFrame:
    """Build the report with all ``report_columns`` at the grain of daily sales.

    The merged price matrix is computed from the sources unless ``stored_matrix`` is provided.
    Rows are co-located by product and month, so they can be written without another shuffle.
    """

    def build_sales() -> DailySales:
        daily_sales = build_daily_sales(
            sources,
            settings,
            quirks.whole_offer_prices,
            by_day=stored_matrix is not None,
            gross_and_net=quirks.discounts_from_net_price,
        )
        allocated = allocate_pack_amounts(daily_sales, quirks.discounts_from_net_price)
        return daily_sales._replace(
            rows=with_price_history(allocated, daily_sales.split)
        )

    def build_matrix() -> DataFrame:
        prices = (
            _build_report_matrix(sources, settings)
            if stored_matrix is None
            else stored_matrix
        )
        prices = _filter_prices_to_report_period(prices, settings)
        legacy_overrides = {"b_card_price": col("a_card_price")}
        return prices.withColumns(legacy_overrides) if quirks.b_card_from_a else prices

    sources.require(*REPORT_SOURCES)
    sales, prices, searches = run_concurrently(
        sources.spark,
        build_sales,
        build_matrix,
        partial(searches_per_sku, sources, settings),
    )
    df = drop_warm_up_days(sales.rows, settings)
    partitioned_by_sku = sales.by_product
    with_prices = with_competitor_prices(
        df, prices, settings, in_place=partitioned_by_sku
    )
    report = with_search_columns(
        with_dashboard_labels(with_prices), searches, partitioned_by_sku
    )
    return _cluster_for_write(report.select(report_columns(settings)), sales)


def basic_report(sources: Sources, settings: Settings) -> DataFrame:
    """Build the basic report, which omits the cost and search columns.

    It needs no costs, name matches or app events, fills gaps in the product master from the
    warehouse system, and uses prices from curated links without a plausibility check.
    """
    product_master = completed_master(sources, settings)
    sources = sources.replace(product_master=product_master).without_costs()
    sales = build_daily_sales(sources, settings)
    matrix = _filter_prices_to_report_period(
        build_curated_matrix(sources, settings), settings
    )
    df = drop_warm_up_days(
        with_price_history(allocate_pack_amounts(sales), sales.split), settings
    )
    with_prices = with_competitor_prices(
        df, matrix, settings, plausible_only=False, in_place=sales.by_product
    )
    columns = [name for name in report_columns(settings) if name not in SEARCH_COLUMNS]
    report = with_dashboard_labels(with_prices).select(
        [name for name in columns if "_cost" not in name]
    )
    return _cluster_for_write(report, sales)


def with_dashboard_labels(df: DataFrame) -> DataFrame:
    """Add the product label, month number and week number."""
    return df.withColumns(
        {
            "sku_label": sku_label(),
            "month_number": month("order_day"),
            "week_number": weekofyear("order_day"),
        }
    )
