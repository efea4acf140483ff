"""Group totals, running totals and medians that never hold a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log, spark_partition_id

from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import is_defining_views, materialize

BLOCK_COLUMN = "_block"


def with_group_sums(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column | str],
    split: bool = True,
) -> DataFrame:
    """Add group-level sums to each row.

    With ``split`` they are aggregated and joined back, which scales to any group size but reads
    ``rows`` twice. Otherwise a window is used, for groups known to fit in one task.
    """
    if not split:
        group_window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: F.sum(value).over(group_window) for name, value in sums.items()}
        )
    group_sums = rows.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return look_up(rows, group_sums, keys)


def split_into_ordered_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    in_views: Column | None = None,
) -> DataFrame:
    """Range partition the rows into balanced, ordered blocks, numbered in ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result is materialized to keep later reads consistent.
    Views cannot be materialized and use ``in_views`` as the block ID instead, which must be
    non-decreasing in ``order``.
    """
    if is_defining_views():
        if in_views is None:
            raise ValueError("ranges that come from a sample cannot be part of a view")
        return rows.withColumn(BLOCK_COLUMN, in_views)
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_running_sums(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str],
) -> DataFrame:
    """Add running sums that include the current row, and group totals as ``<name>_total``.

    ``blocks`` must have a ``BLOCK_COLUMN`` that is non-decreasing in ``order``. Rows are summed
    within their block, so the group-level window sees only one subtotal per block.
    """
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *keys,
            BLOCK_COLUMN,
            *(
                F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )
    running_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(value).over(running_window) + coalesce(f"_before_{name}", lit(0))
        for name, value in sums.items()
    }
    return (
        look_up(blocks, offsets, [*keys, BLOCK_COLUMN])
        .withColumns(running_sums)
        .drop(BLOCK_COLUMN, *(f"_before_{name}" for name in sums))
    )


def compute_exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` and ``value_count`` from a histogram of positive values.

    Blocks are logarithmic bins about one percent wide, so no sampling is needed. For an even
    count, the median is the mean of the two middle values.
    """
    binned = histogram.withColumn(BLOCK_COLUMN, floor(log(value_col) * 100))
    cumulative = with_running_sums(binned, keys, [value_col], {"reached": count_col})
    running_count = col("reached")
    total = col("reached_total")
    is_middle_value = (2 * running_count >= total) & (
        2 * (running_count - col(count_col)) <= total
    )
    return (
        cumulative.where(is_middle_value)
        .groupBy(*keys)
        .agg(
            ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
            F.max(total).alias("value_count"),
        )
    )
