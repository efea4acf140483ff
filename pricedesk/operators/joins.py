"""Skew-tolerant joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, unix_date

from pricedesk.sources.scratch import is_defining_views

# A narrow table with this many rows uses a few hundred MB of executor memory.
MOST_BROADCAST_ROWS = 2_000_000

_BIN_DAYS = 32


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a narrow table has few enough rows to broadcast and avoid a shuffle.

    Always false if broadcast joins are disabled, or when defining a view, whose tables may grow.
    """
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if threshold.startswith("-") or is_defining_views():
        return False
    return table.count() <= MOST_BROADCAST_ROWS


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` that may be skewed in ``rows``.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join often fails both conditions
    by sharing its shuffle with an adjacent aggregation. A null-safe join gets its own shuffle. It
    also lets null keys match each other, as they do in ``groupBy``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )


def _date_bin(day_col: str) -> Column:
    return floor(unix_date(col(day_col)) / _BIN_DAYS)


def join_date_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    day_col: str,
    bound_cols: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join each row to the date ranges of its key that contain ``day_col``, bounds inclusive.

    Each range is exploded into the 32-day bins it overlaps, and the bin becomes part of the join
    key. A row is therefore compared only with nearby ranges instead of its key's whole history,
    and a hot key is spread across bins. ``how`` is ``"inner"`` or ``"left"``.
    """
    start_col, end_col = bound_cols
    key_aliases = {key: f"_range_{key}" for key in keys}
    binned = (
        ranges.where(col(start_col) <= col(end_col))
        .withColumn("_bin", explode(sequence(_date_bin(start_col), _date_bin(end_col))))
        .withColumnsRenamed(key_aliases)
    )
    condition = [
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
        _date_bin(day_col) == col("_bin"),
        col(day_col).between(col(start_col), col(end_col)),
    ]
    return rows.join(binned, condition, how).drop("_bin", *key_aliases.values())
