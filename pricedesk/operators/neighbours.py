"""Previous, next and as-of value lookups within ordered groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from pricedesk.operators.joins import look_up


def with_nearest_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    split_by: str | None = None,
) -> DataFrame:
    """Add ``previous_<value_col>`` and ``next_<value_col>``, the group's nearest non-null values.

    ``split_by`` names a column that is non-decreasing in ``order``, such as the hour. Each group
    is then sorted in blocks of that column, and only the first and last value of each block
    are propagated between blocks. This gives the same result but reads ``df`` twice.
    """
    previous_col = f"previous_{value_col}"
    next_col = f"next_{value_col}"
    block_keys = [*keys, split_by] if split_by else keys
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    nearest = df.withColumns(
        {
            previous_col: _previous_non_null(value_col).over(block_window),
            next_col: _next_non_null(value_col).over(block_window),
        }
    )
    if not split_by:
        return nearest

    sort_key = when(isnotnull(value_col), struct(*order))
    group_window = Window.partitionBy(*keys).orderBy(split_by)
    boundary_values = (
        df.groupBy(*block_keys)
        .agg(
            min_by(value_col, sort_key).alias("_first"),
            max_by(value_col, sort_key).alias("_last"),
        )
        .select(
            *block_keys,
            _previous_non_null("_last").over(group_window).alias("_earlier"),
            _next_non_null("_first").over(group_window).alias("_later"),
        )
        .dropna(how="all", subset=["_earlier", "_later"])
    )
    return (
        look_up(nearest, boundary_values, block_keys)
        .withColumn(previous_col, coalesce(previous_col, "_earlier"))
        .withColumn(next_col, coalesce(next_col, "_later"))
        .drop("_earlier", "_later")
    )


def _previous_non_null(column: str) -> Column:
    return expr(f"lag({column}) IGNORE NULLS")


def _next_non_null(column: str) -> Column:
    return expr(f"lead({column}) IGNORE NULLS")


def with_as_of_values(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    position_col: str,
    lookups: Mapping[str, tuple[str, str]],
    *,
    horizon_days: int,
    split: bool = False,
) -> DataFrame:
    """Add as-of values from each group's own history, without a range self-join.

    ``lookups`` maps an output column to a source column and a minimum age, given as a number of
    days (``"7"``) or an interval (``"INTERVAL 1 MONTH"``). The output is the last non-null value,
    by ``day_col`` and ``position_col``, that is at least that old and at most ``horizon_days`` old.

    With ``split`` the history is first aggregated to one row per day and the result joined back,
    for groups that may be too large for one task. This reads ``df`` twice.
    """
    dated_values = {
        f"_dated_{source_col}": when(
            isnotnull(source_col), struct(day_col, position_col, source_col)
        )
        for source_col, _ in lookups.values()
    }
    history = df.withColumns(dated_values)
    if split:
        history = history.groupBy(*keys, day_col).agg(
            *(F.max(name).alias(name) for name in dated_values)
        )

    # Window frames bounded in months require SQL, and cannot have their other bound in days.
    latest_values = {
        name: expr(
            f"max(_dated_{source_col}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {day_col} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {min_age} PRECEDING)"
        )
        for name, (source_col, min_age) in lookups.items()
    }
    values_in_horizon = {
        name: when(
            datediff(day_col, col(name)[day_col]) <= horizon_days, col(name)[source_col]
        )
        for name, (source_col, _) in lookups.items()
    }
    as_of_values = (
        history.withColumns(latest_values)
        .withColumns(values_in_horizon)
        .drop(*dated_values)
    )
    return look_up(df, as_of_values, [*keys, day_col]) if split else as_of_values
