"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from pricedesk.operators.joins import look_up
from pricedesk.sources.scratch import materialize_and_count


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shrink geometrically, the number of edges never grows,
    and the neighbours of a high-degree node are only aggregated, never collected into a list.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    distinct_edges = (
        edges.select(*endpoints).where(col("high") != col("low")).distinct()
    )
    edges, num_changed = materialize_and_count(distinct_edges)
    while num_changed:
        edges, num_changed = materialize_and_count(
            _small_star(_large_star(edges)), col("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def find_linked_groups(edges: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Add ``root`` to each member-link edge: the minimum member reachable through shared links.

    Members that share a link are connected only to its minimum member, not pairwise. ``edges`` is
    read several times.
    """
    min_members = edges.groupBy(link_col).agg(F.min(member_col).alias("_lowest"))
    roots = connected_components(
        look_up(edges, min_members, [link_col]), member_col, "_lowest"
    )
    grouped = look_up(edges, roots.withColumnRenamed("node", member_col), [member_col])
    return grouped.withColumn("root", coalesce("root", member_col))


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that endpoint's minimum neighbour."""
    return look_up(edges, _find_min_neighbours(edges, "low"), ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of each node to its minimum neighbour."""
    needs_update = col("low") != col("lowest")
    return (
        look_up(edges, _find_min_neighbours(edges, "high"), ["high"])
        .select(
            when(needs_update, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | needs_update).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
