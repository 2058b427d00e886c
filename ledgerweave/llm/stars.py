"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step collects
adjacency lists: each computes a minimum, which is partially aggregated before the shuffle, and
joins it back with high-degree nodes salted. Long paths shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import measured, store


def star_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that the edges ``a, b`` connect to a smaller node.

    The component ID is the smallest reachable node. Edges may be duplicated, in either direction.
    """
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        min_neighbours = _find_min_neighbours(edges_df)
        edges_df, metrics = measured(
            store, _large_star(edges_df, min_neighbours), moved=F.count_if("moved")
        )
        if not metrics["moved"] and not min_neighbours.counted:
            return edges_df.selectExpr("node", "parent AS component")
        edges_df = store(_small_star(edges_df, _find_min_neighbours(edges_df)))


def _find_min_neighbours(edges_df: DataFrame) -> Lookup:
    """Build a lookup of each node's minimum parent and count the nodes with multiple parents."""
    has_multiple_parents = (F.min("parent") != F.max("parent")).alias("several")
    parents_df = edges_df.groupBy("node").agg(
        F.min("parent").alias("smallest"), has_multiple_parents
    )
    return Lookup(parents_df, "node", count_if="several")


def _large_star(edges_df: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = min_neighbours.attach(edges_df.select("node", "parent"), "parent")
    grouped_edges = joined_df.groupBy(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )
    return grouped_edges.agg(F.bool_or(F.isnotnull("smallest")).alias("moved"))


def _small_star(edges_df: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = min_neighbours.attach(edges_df.select("node", "parent"))
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
