"""Flattening a bill of materials of any depth."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    try_add,
    try_multiply,
    try_sum,
    when,
)

from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize

# An assembly with more unresolved sub-assemblies than this is not yet expanded into its parents.
_MAX_PENDING = 8


class FlattenResult(NamedTuple):
    """The result of ``flatten``.

    Attributes:
        leaves: ``parent``, leaf ``child``, total ``units``, number of ``paths`` (null on bigint
            overflow) and the ``depth`` of the longest path.
        broken: Each ``parent`` that is part of a cycle or has a descendant in one.
    """

    leaves: DataFrame
    broken: DataFrame


def flatten(edges: DataFrame) -> FlattenResult:
    """Resolve distinct rows of ``parent``, ``child`` and ``units`` down to the leaves.

    Each iteration replaces sub-assemblies with their current expansion, which halves the length
    of every path. Assemblies with high fan-out are deferred until they are nearly resolved, to
    avoid a cross product of their parents and sub-assemblies. In an acyclic graph every iteration
    resolves at least one assembly; once progress stops, all remaining assemblies reach a cycle.
    """
    assemblies = edges.select(col("parent").alias("child"), lit(True).alias("pending"))
    bom = materialize(
        look_up(edges, assemblies.distinct(), ["child"]).select(
            "parent",
            "child",
            col("pending").isNotNull().alias("pending"),
            col("units").cast("double"),
            lit(1).cast("long").alias("paths"),
            lit(1).cast("long").alias("depth"),
        )
    )
    previous_count = None
    unresolved_count = _count_unresolved(bom).count()
    while unresolved_count not in (0, previous_count):
        bom = materialize(_expand_pending(bom))
        previous_count = unresolved_count
        unresolved_count = _count_unresolved(bom).count()
    cyclic_parents = _count_unresolved(bom).select("parent")
    return FlattenResult(
        bom.join(cyclic_parents, "parent", "left_anti").drop("pending"), cyclic_parents
    )


def _count_unresolved(bom: DataFrame) -> DataFrame:
    return bom.where("pending").groupBy("parent").count()


def _expand_pending(bom: DataFrame) -> DataFrame:
    deferred_parents = _count_unresolved(bom).where(col("count") > _MAX_PENDING)
    expansions = bom.join(deferred_parents, "parent", "left_anti").select(
        col("parent").alias("child"),
        struct("child", "pending", "units", "paths", "depth").alias("below"),
    )
    # Counts grow without limit inside a cycle, so overflow must not fail the job.
    expanded = struct(
        "below.child",
        "below.pending",
        (col("units") * col("below.units")).alias("units"),
        try_multiply("paths", "below.paths").alias("paths"),
        try_add("depth", "below.depth").alias("depth"),
    )
    unchanged = struct("child", "pending", "units", "paths", "depth")
    next_edge = when(col("below").isNull(), unchanged).otherwise(expanded)
    return (
        look_up(bom.where("pending"), expansions, ["child"])
        .select("parent", next_edge.alias("step"))
        .select("parent", "step.*")
        .unionByName(bom.where(~col("pending")))
        .groupBy("parent", "child", "pending")
        .agg(
            F.sum("units").alias("units"),
            when(count("paths") == count("*"), try_sum("paths")).alias("paths"),
            F.max("depth").alias("depth"),
        )
    )
