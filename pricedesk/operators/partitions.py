"""Size-bounded repartitioning, and joins that reuse it to avoid further shuffles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, pmod, when
from pyspark.sql.types import DecimalType

from pricedesk.sources.scratch import is_defining_views

# This many rows can be sorted in a few hundred MB, even for the report, which has the widest rows.
ROWS_PER_TASK = 150_000

# Once every core has a task, extra partitions only help if each gets at least this many rows.
_MIN_ROWS_PER_TASK = 5_000

# Spark stores decimals up to this precision in 8 bytes, and wider ones in 24.
_NARROW_DECIMAL_PRECISION = 18

Shuffle = Callable[[DataFrame], DataFrame]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the session's shuffle partition count, adjusted up or down for the row count."""
    useful_partitions = max(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK
    )
    return max(
        min(_get_shuffle_partitions(spark), useful_partitions),
        -(-rows // ROWS_PER_TASK),
    )


def repartition_unless_skewed(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition by ``key`` so that later aggregations, windows and joins on it need no shuffle.

    Returns ``rows`` unchanged if a partition would be too large, since those steps reduce a hot key
    before shuffling it. Also skipped when defining a view, whose tables may grow.
    """
    if is_defining_views():
        return rows
    partition_sizes = rows.groupBy(pmod(F.hash(key), lit(tasks))).count()
    is_balanced = partition_sizes.where(col("count") > 2 * ROWS_PER_TASK).isEmpty()
    return rows.repartition(tasks, key) if is_balanced else rows


def _shuffle_compacted(
    rows: DataFrame, keys: Sequence[str], shuffle: Shuffle
) -> DataFrame:
    """Apply ``shuffle`` on ``keys`` using a more compressible encoding, then restore the types.

    Wide decimals are downcast for the shuffle. The rare values that overflow are encoded
    losslessly as strings.
    """
    narrowed_cols = {}
    overflow_cols = {}
    restored_cols = {}
    for field in rows.schema:
        name, dtype = field.name, field.dataType
        is_wide = (
            isinstance(dtype, DecimalType)
            and dtype.scale < _NARROW_DECIMAL_PRECISION < dtype.precision
        )
        if is_wide and name not in keys:
            narrowed_cols[name] = col(name).try_cast(
                DecimalType(_NARROW_DECIMAL_PRECISION, dtype.scale)
            )
            overflow_cols[f"_wide_{name}"] = when(
                narrowed_cols[name].isNull(), col(name).cast("string")
            )
            restored_cols[name] = coalesce(
                col(name).cast(dtype), col(f"_wide_{name}").cast(dtype)
            )
    return (
        shuffle(rows.withColumns(narrowed_cols | overflow_cols))
        .withColumns(restored_cols)
        .drop(*overflow_cols)
    )


def dealt_compactly(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, compacting wide decimals such as sums to reduce shuffle size."""
    return _shuffle_compacted(
        rows, keys, lambda compacted: compacted.repartition(tasks, *keys)
    )


def sort_in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally in range partitions that fit in memory. ``rows`` should be cheap to count."""
    num_partitions = choose_num_partitions(rows.sparkSession, rows.count())

    def sort(compacted: DataFrame) -> DataFrame:
        if num_partitions <= _get_shuffle_partitions(rows.sparkSession):
            return compacted.orderBy(*order)
        return compacted.repartitionByRange(
            num_partitions, *order
        ).sortWithinPartitions(*order)

    return _shuffle_compacted(rows, order, sort)


def same_day_condition(left_col: str, right_col: str, in_place: bool) -> Column:
    """Build a join condition that two date columns are equal.

    Spark shuffles both sides by all join keys. ``in_place`` uses a non-equi condition instead, so
    rows already partitioned by the other keys are not reshuffled, at the cost of comparing each
    row with every date of its key. This is suitable for at most a few years of dates.
    """
    return (
        datediff(left_col, right_col) == 0
        if in_place
        else col(left_col) == col(right_col)
    )


def overwrite_from(
    rows: DataFrame, table: DataFrame, key: str, applies: Column
) -> DataFrame:
    """Overwrite ``rows`` with non-null values of ``table``, left joined on ``key`` and ``applies``.

    Columns that exist only in ``table`` can be used in ``applies`` but are not returned.
    """
    aliases = {name: f"_new_{name}" for name in table.columns if name in rows.columns}
    condition = (col(key) == col(aliases[key])) & applies
    updated_cols = {
        name: coalesce(alias, name).alias(name) for name, alias in aliases.items()
    }
    joined = rows.join(table.withColumnsRenamed(aliases), condition, "left")
    return joined.select(
        [key if name == key else updated_cols.get(name, name) for name in rows.columns]
    )
