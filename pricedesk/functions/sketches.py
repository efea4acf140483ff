"""Approximate distinct counts from mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2^14 registers: nearly exact up to about 1,500 values, with a standard error of 0.8% above that.
_LOG2_REGISTERS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into an HLL sketch, ranging in size from a few bytes to 8 kB."""
    return hll_sketch_agg(value, _LOG2_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independently of insertion order.

    An unmerged sketch's estimate depends on its update history. A union with itself discards
    that history and leaves the registers, which depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
