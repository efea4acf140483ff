"""Temporary views of the report's pipeline steps, for tracing a figure with ad-hoc SQL."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pricedesk.concurrency import run_concurrently
from pricedesk.functions.sql import register_functions
from pricedesk.plans.competitors.comparison import competitor_comparison
from pricedesk.plans.competitors.matches import best_name_match
from pricedesk.plans.competitors.matrix import competitor_price_matrix
from pricedesk.plans.costs.validity import cost_validity_intervals
from pricedesk.plans.promotions.calendar import daily_promotions
from pricedesk.plans.report.build import build_full_report, drop_dashboard_columns
from pricedesk.plans.report.stored import REPORT
from pricedesk.plans.sales.allocation import pack_revenue_allocation
from pricedesk.plans.sales.daily import daily_sku_sales
from pricedesk.plans.sales.enrichment import enriched_order_lines
from pricedesk.plans.search.demand import (
    search_cart_matches,
    search_demand_estimates,
    top_searched_products,
)
from pricedesk.plans.search.events import (
    cart_add_lines,
    final_app_searches,
    latest_app_searches,
)
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources
from pricedesk.sources.scratch import as_views, freeing_shuffles, materialize


def _unpublished_report(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return drop_dashboard_columns(
        build_full_report(Sources.from_folder(spark, data_dir), settings)
    )


_STEP_JOBS = (
    daily_promotions,
    cost_validity_intervals,
    best_name_match,
    competitor_price_matrix,
    enriched_order_lines,
    daily_sku_sales,
    pack_revenue_allocation,
    competitor_comparison,
    latest_app_searches,
    final_app_searches,
    cart_add_lines,
    search_cart_matches,
    search_demand_estimates,
    top_searched_products,
)
STEPS = {**{job.__name__: job for job in _STEP_JOBS}, REPORT: _unpublished_report}

# These steps shuffle all sales data, so they are profiled sequentially to limit peak disk usage.
_SALES_JOBS = (
    enriched_order_lines,
    daily_sku_sales,
    pack_revenue_allocation,
    competitor_comparison,
)
_LARGE_STEPS = [*(job.__name__ for job in _SALES_JOBS), REPORT]

# Candidate label columns in priority order. Each step uses the first one in its schema.
LABEL_COLUMNS = ("description", "product", "item_name", "search_term")

_STEP_STATS_SQL = """
    WITH pairs AS (SELECT {sku} AS sku, {label} AS label, count(*) AS n FROM {step} GROUP BY 1, 2),
    cleaned AS (SELECT *, nullif(clean_term(label), '') AS clean_label FROM pairs),
    counts AS (
        SELECT coalesce(sum(n), 0) AS row_count, count(DISTINCT sku) AS sku_count,
               count(DISTINCT label) AS label_count,
               count(DISTINCT clean_label) AS clean_label_count
        FROM cleaned)
    SELECT '{step}' AS step_name, row_count, sku_count, div0(row_count, sku_count) AS rows_per_sku,
           label_count, clean_label_count
    FROM counts
"""


def register_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Register all ``STEPS`` as temporary views, along with the functions in ``functions.sql``.

    The views are not materialized: each query recomputes what it needs from the sources. Run
    ``REFRESH TABLE`` on a view to pick up new source files.
    """
    register_functions(spark)
    with as_views():
        builders = (
            partial(job, spark, data_dir, settings=settings) for job in STEPS.values()
        )
        for name, step_df in zip(
            STEPS, run_concurrently(spark, *builders), strict=True
        ):
            step_df.createOrReplaceTempView(name)


def compute_step_stats(spark: SparkSession, step: str) -> DataFrame:
    """Return one row with a registered step's row, product, label and cleaned label counts."""
    columns = spark.table(step).columns

    def resolve_column(*names: str) -> str:
        return next((name for name in names if name in columns), "CAST(NULL AS STRING)")

    statement = _STEP_STATS_SQL.format(
        step=step, sku=resolve_column("sku"), label=resolve_column(*LABEL_COLUMNS)
    )
    return materialize(spark.sql(statement))


def report_steps_in_sql(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    statement: str | None = None,
) -> DataFrame:
    """Run a SQL statement against the step views, or return per-step statistics if none is given."""
    register_steps(spark, data_dir, settings)
    if statement:
        return spark.sql(statement)

    def profile_steps(steps: list[str]) -> dict[str, DataFrame]:
        return {step: compute_step_stats(spark, step) for step in steps}

    step_groups = _LARGE_STEPS, [step for step in STEPS if step not in _LARGE_STEPS]
    with freeing_shuffles(spark):
        large_stats, small_stats = run_concurrently(
            spark, *(partial(profile_steps, steps) for steps in step_groups)
        )
    return reduce(
        DataFrame.union, ((large_stats | small_stats)[step] for step in STEPS)
    )
