"""Compression of daily rows into day bitmaps, for tables whose other values rarely change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    unix_date,
    when,
)

# Each day set is a bitmap stored in a long, with one bit per day of its span.
_SPAN_DAYS = 64


def to_day_sets(df: DataFrame, day_col: str) -> DataFrame:
    """Group by 64-day span and all other columns, aggregating ``day_col`` into a bitmap."""
    day_offset = pmod(unix_date(day_col), lit(_SPAN_DAYS))
    bitmap = bit_or(call_function("shiftleft", lit(1).cast("long"), day_offset))
    has_duplicate_rows = count("*") > coalesce(bit_count(bitmap), lit(1))
    spans = df.groupBy(
        *df.drop(day_col).columns, (unix_date(day_col) - day_offset).alias("_first_day")
    )
    return spans.agg(bitmap.alias("_days"), has_duplicate_rows.alias("_repeats"))


def has_duplicates(day_sets: DataFrame) -> bool:
    """Return whether the input to ``to_day_sets`` had duplicate rows. Nulls compare as equal."""
    return not day_sets.where("_repeats").isEmpty()


def in_day_set(day_col: str) -> Column:
    """Build a non-equi join condition that a row of ``to_day_sets`` contains ``day_col``."""
    day_offset = unix_date(day_col) - col("_first_day")
    return (
        when(day_offset.between(0, _SPAN_DAYS - 1), bit_get("_days", day_offset)) == 1
    )
