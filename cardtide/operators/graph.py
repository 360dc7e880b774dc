"""Connected components of graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators.relational import lookup
from cardtide.sources.workspace import materialize


def link_to_min_node(members: DataFrame, group_column: str) -> DataFrame:
    """Build (node, parent) edges from each ``node`` to its group's minimum: n - 1 edges rather than all pairs."""
    min_nodes = members.groupBy(group_column).agg(F.min("node").alias("parent"))
    edges = lookup(members, min_nodes, [group_column], "inner").select("node", "parent")
    return edges.filter(F.col("node") != F.col("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return lookup(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    members = edges.select(
        F.col("node").alias("hub"), F.explode(F.array("node", "parent")).alias("node")
    )
    return link_to_min_node(members, "hub").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "end", "id").groupBy("id")
    is_non_leaf_child = (F.count_if(F.col("end") == "node") > 0) & (F.count("*") > 1)
    return (
        endpoints.agg(is_non_leaf_child.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Link every node to its component's minimum node, given edges from a ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. Uses the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the iteration count grows with the logarithm of a component's
    size rather than with its diameter, and the number of edges never increases.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
