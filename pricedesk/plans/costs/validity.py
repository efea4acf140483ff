"""Build validity intervals from the cost change log for point-in-time cost lookups.

A product's records are ordered by day, then cost, then tax, so the highest cost of each day
takes effect. A product's first record is backdated to ``HISTORY_START``, and its last record
is valid through the run date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from pricedesk.functions.money import COST_TYPE, QUANTITY_FACTOR_TYPE
from pricedesk.operators.copies import repeat_rows
from pricedesk.operators.joins import join_date_ranges
from pricedesk.operators.partitions import repartition_unless_skewed
from pricedesk.plans.sales.lines import build_sold_lines
from pricedesk.settings import DEFAULT_SETTINGS, Settings
from pricedesk.sources.reader import Sources, read_source

HISTORY_START = date(2021, 1, 1)

_RECORD_COLUMNS = ["sku", "registered_day", "sku_cost", "tax"]


def _select_cost_records(cost_changes: DataFrame, facility: str) -> DataFrame:
    is_valid = (
        (col("facility") == facility) & isnotnull("sku") & isnotnull("registered_at")
    )
    records = cost_changes.where(is_valid).withColumn(
        "registered_day", to_date("registered_at")
    )
    return records.select(*_RECORD_COLUMNS)


def _get_effective_records(records: DataFrame, run_date: date) -> DataFrame:
    """Return each product's first record and its last record per day, with validity intervals.

    The log is first aggregated to one row per product and day to bound the window partition size.
    """
    entry = struct("sku_cost", "tax")
    day = col("registered_day")
    sku_window = Window.partitionBy("sku").orderBy(day)
    start, end = lit(HISTORY_START), col("end")

    def build_interval(record_col: str, valid_from: Column, valid_to: Column) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            f"{record_col}.sku_cost",
            f"{record_col}.tax",
        )

    intervals = (
        when(col("day_number") > 1, array(build_interval("last", day, end)))
        .when(col("records") == 1, array(build_interval("last", start, end)))
        .otherwise(
            array(
                build_interval("first", start, day - 1),
                build_interval("last", day, end),
            )
        )
    )
    return (
        records.groupBy("sku", day)
        .agg(
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
            count("*").alias("records"),
        )
        .withColumns(
            {
                "day_number": row_number().over(sku_window),
                "end": coalesce(lead(day).over(sku_window) - 1, lit(run_date)),
            }
        )
        .select("sku", day, inline(intervals))
    )


def build_cost_periods(
    cost_changes: DataFrame, settings: Settings, num_partitions: int | None = None
) -> DataFrame:
    """Build the non-empty validity intervals. A product's intervals never overlap.

    Pass ``num_partitions`` to avoid extra shuffles when joining to a DataFrame partitioned by
    ``sku`` into that many partitions.
    """
    records = _select_cost_records(cost_changes, settings.home_facility)
    if num_partitions:
        records = repartition_unless_skewed(records, "sku", num_partitions)
    effective_records = _get_effective_records(records, settings.run_date)
    return effective_records.where(col("valid_from") <= col("valid_to"))


def build_cost_intervals(cost_changes: DataFrame, settings: Settings) -> DataFrame:
    """Return every cost record with its validity interval.

    Records superseded on the same day get an empty interval (``valid_to < valid_from``).
    """
    records = _select_cost_records(cost_changes, settings.home_facility)
    effective_records = _get_effective_records(records, settings.run_date)
    superseded = (
        records.withColumn("copies", lit(1))
        .unionByName(
            effective_records.select(*_RECORD_COLUMNS, lit(-1).alias("copies"))
        )
        .groupBy(*_RECORD_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    day = col("registered_day")
    empty_intervals = repeat_rows(superseded, "copies").withColumns(
        {"valid_from": day, "valid_to": day - 1}
    )
    return effective_records.unionByName(empty_intervals)


def get_current_costs(cost_changes: DataFrame, settings: Settings) -> DataFrame:
    """Return ``sku`` and ``sku_cost`` for products with a cost in effect on the run date."""
    is_current = lit(settings.run_date).between(col("valid_from"), col("valid_to"))
    periods = build_cost_periods(cost_changes, settings)
    return periods.where(is_current & isnotnull("sku_cost")).select("sku", "sku_cost")


def with_unit_costs(
    lines: DataFrame, cost_changes: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ``sku_cost`` in effect for ``sold_sku`` on ``order_day``, or null if there is none."""
    periods = build_cost_periods(cost_changes, settings).select(
        col("sku").alias("sold_sku"),
        greatest("valid_from", lit(settings.input_start)).alias("valid_from"),
        "valid_to",
        "sku_cost",
    )
    validity_cols = ("valid_from", "valid_to")
    joined = join_date_ranges(
        lines, periods, ["sold_sku"], "order_day", validity_cols, "left"
    )
    return joined.drop(*validity_cols)


def line_cost() -> Column:
    """Return the unrounded line cost: unit cost times quantity."""
    return (col("sku_cost") * col("quantity").cast(QUANTITY_FACTOR_TYPE)).cast(
        COST_TYPE
    )


def build_costed_lines(sources: Sources, settings: Settings) -> DataFrame:
    """Return counted order lines with their costs. A pack uses its own SKU's cost, or null."""
    lines = build_sold_lines(sources.order_lines, settings)
    costed_lines = with_unit_costs(lines, sources.cost_changes, settings)
    return costed_lines.withColumn("line_cost", line_cost()).withColumnRenamed(
        "sold_sku", "sku"
    )


def cost_validity_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cost change log with each record's validity interval."""
    return build_cost_intervals(read_source(spark, data_dir, "cost_changes"), settings)


def order_line_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every counted order line with the unit cost in effect on its order day."""
    return build_costed_lines(Sources.from_folder(spark, data_dir), settings).select(
        "line_id", "order_day", "sku", "quantity", "net_value", "sku_cost", "line_cost"
    )
