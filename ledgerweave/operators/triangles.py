"""Triangle enumeration and the clustering metrics derived from it.

Direction, self-loops and parallel transfers are ignored unless a function says otherwise. Each
edge is oriented from its lower-degree endpoint to its higher-degree endpoint (Suri and
Vassilvitskii, 2011). With E edges, out-degree is then at most sqrt(2E), and close to zero for hubs,
so each adjacency list fits in a row. Each triangle is found once, by intersecting two such lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import (
    TransferGraph,
    count_neighbours,
    canonicalize_edges,
    stack_rows,
    undirected_links,
)
from ledgerweave.operators.subgraphs import (
    DEFAULT_RANGE_COUNT,
    build_id_ranges,
    assign_range_buckets,
)
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import store

SIDES = (("a", "b"), ("b", "c"), ("a", "c"))


def orient_links_by_degree(
    links: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Orient undirected links as ``a, b``, where ``b`` is the higher-degree endpoint.

    ``neighbours`` is the sum of both endpoints' degrees. Other columns are preserved.
    """
    links = store(links)
    degrees = Lookup(count_neighbours(links, group_cols), *group_cols, "id")
    return degrees.attach_to_each(links).selectExpr(
        "* EXCEPT (src, dst, src_neighbours, dst_neighbours)",
        "if(src_neighbours <= dst_neighbours, src, dst) AS a",
        "if(src_neighbours <= dst_neighbours, dst, src) AS b",
        "src_neighbours + dst_neighbours AS neighbours",
    )


def build_oriented_adjacency(
    oriented: DataFrame, group_cols: Sequence[str] = (), flags: Sequence[str] = ()
) -> Lookup:
    """Build an ``a, busier`` lookup of each wallet's out-neighbours, plus a sublist per flag."""
    sublists = [
        F.collect_list(F.when(F.col(flag), F.col("b"))).alias(flag) for flag in flags
    ]
    adjacency = oriented.groupBy(*group_cols, "a").agg(
        F.collect_list("b").alias("busier"), *sublists
    )
    return Lookup(adjacency, *group_cols, "a")


def find_common_neighbours(
    adjacency: Lookup, link_filter: Column | None = None
) -> DataFrame:
    """Return oriented links ``a, b`` with their common out-neighbours in ``corners``.

    ``link_filter`` optionally restricts the links. The adjacency lists of both endpoints are
    included, with those of ``b`` prefixed by ``b_``.
    """
    links = adjacency.table.filter("size(busier) > 1").withColumn(
        "b", F.explode("busier")
    )
    if link_filter is not None:
        links = links.filter(link_filter)
    joined = adjacency.attach_to_each(links, ["b"], "inner")
    return joined.withColumn("corners", F.array_intersect("busier", "b_busier"))


def triangles(oriented: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one ``a, b, c`` row per triangle, with vertices in ascending order of degree."""
    common_neighbours = find_common_neighbours(
        build_oriented_adjacency(oriented, group_cols)
    )
    return common_neighbours.select(
        *group_cols, "a", "b", F.explode("corners").alias("c")
    )


def count_triangles_and_neighbours(transfers: DataFrame) -> DataFrame:
    """Return ``id, triangles, neighbours`` for every wallet with at least one neighbour."""
    oriented = orient_links_by_degree(undirected_links(transfers))
    triangle_vertices = triangles(oriented).selectExpr(
        "explode(array(a, b, c)) AS id", "true AS corner"
    )
    endpoints = oriented.selectExpr("explode(array(a, b)) AS id", "false AS corner")
    return (
        union_all([triangle_vertices, endpoints])
        .groupBy("id")
        .agg(
            F.count_if("corner").alias("triangles"),
            F.count_if(~F.col("corner")).alias("neighbours"),
        )
    )


def count_triangles(graph: TransferGraph) -> DataFrame:
    """Return ``id, triangles`` for every vertex. Each triangle counts at all three vertices."""
    triangles_df = triangles(orient_links_by_degree(undirected_links(graph.transfers)))
    triangle_vertices = triangles_df.select(
        F.explode(F.array("a", "b", "c")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles"))
    return graph.vertex_ids.join(counts, "id", "left").fillna(0, "triangles")


def clustering() -> Column:
    """Return the local clustering coefficient, which is null for fewer than two ``neighbours``."""
    return F.expr("try_divide(triangles, neighbours / 2 * (neighbours - 1))").alias(
        "clustering"
    )


def compute_clustering_coefficient(graph: TransferGraph) -> DataFrame:
    """Return ``id, neighbours, clustering`` for every vertex."""
    counts = graph.vertex_ids.join(
        count_triangles_and_neighbours(graph.transfers), "id", "left"
    )
    return counts.fillna(0, "neighbours").select("id", "neighbours", clustering())


def count_triangles_by_id_range(
    graph: TransferGraph, num_ranges: int = DEFAULT_RANGE_COUNT
) -> DataFrame:
    """Count the triangles fully contained in each id range, in a single pass over all ranges.

    ``vertex_triangle_sum`` is the sum of the per-wallet counts, so it is three times ``triangles``.
    """
    ranges = build_id_ranges(graph, num_ranges)
    edges = assign_range_buckets(
        graph.transfers.select("src", "dst"), ranges, "src", "dst"
    )
    triangles_df = triangles(
        orient_links_by_degree(undirected_links(edges, ["bucket"]), ["bucket"]),
        ["bucket"],
    )
    bounds = graph.spark.range(1).select(
        stack_rows(
            *[
                {name: F.lit(value) for name, value in id_range._asdict().items()}
                for id_range in ranges
            ]
        )
    )
    return bounds.join(
        triangles_df.groupBy("bucket").count(), "bucket", "left"
    ).selectExpr(
        "bucket",
        "bigint(lo) AS lo",
        "bigint(hi) AS hi",
        "3 * zeroifnull(count) AS vertex_triangle_sum",
        "zeroifnull(count) AS triangles",
    )


def compute_link_strength(transfers: DataFrame) -> DataFrame:
    """Return ``low_id, high_id, shared, overlap``: the count and fraction of common neighbours."""
    oriented = orient_links_by_degree(undirected_links(transfers))
    triangle_edges = triangles(oriented).select(
        stack_rows(*[{"a": a, "b": b} for a, b in SIDES])
    )
    grouped_links = union_all([oriented, triangle_edges]).groupBy("a", "b")
    counts = grouped_links.agg(
        (F.count("*") - 1).alias("shared"), F.max("neighbours").alias("neighbours")
    )
    return counts.selectExpr(
        "least(a, b) AS low_id",
        "greatest(a, b) AS high_id",
        "shared",
        "try_divide(shared, neighbours - 2 - shared) AS overlap",
    )


def find_payment_cycles(transfers: DataFrame) -> DataFrame:
    """Find three-wallet payment cycles ``a, b, c``, where ``a`` is the smallest id.

    ``laps`` is the minimum transfer count and ``circulated`` the minimum total amount across the
    cycle's three edges.
    """
    edge_totals = (
        transfers.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("rows"), F.sum(F.zeroifnull("amount")).alias("total"))
    )
    edge_totals = Lookup(edge_totals, "src", "dst")
    stacked_edges = stack_rows(
        *[{"src": payer, "dst": payee} for payer, payee in ("ab", "bc", "ca")]
    )
    cycle_edges = store(_find_directed_triangles(edge_totals.table)).select(
        "*", stacked_edges
    )
    return (
        edge_totals.attach(cycle_edges)
        .groupBy("a", "b", "c")
        .agg(F.min("rows").alias("laps"), F.min("total").alias("circulated"))
    )


def _find_directed_triangles(links: DataFrame) -> DataFrame:
    """Return directed 3-cycles ``a, b, c`` in payment order, starting from the smallest id.

    Each wallet has separate lists of its outgoing and incoming higher-degree neighbours. An edge
    forms a cycle with any wallet that is paid by its payee and pays its payer.
    """
    pairs = canonicalize_edges(links, F.col("src").alias("payer")).groupBy("src", "dst")
    oriented = orient_links_by_degree(
        pairs.agg(F.min("payer").alias("one"), F.max("payer").alias("other"))
    )
    oriented = oriented.selectExpr(
        "*", "a IN (one, other) AS pays", "b IN (one, other) AS paid_by"
    )
    common_neighbours = find_common_neighbours(
        build_oriented_adjacency(oriented, flags=["pays", "paid_by"])
    )

    closing_a_to_b = F.expr(
        "if(array_contains(pays, b), array_intersect(b_pays, paid_by), NULL)"
    )
    closing_b_to_a = F.expr(
        "if(array_contains(paid_by, b), array_intersect(pays, b_paid_by), NULL)"
    )
    payments = common_neighbours.select(
        stack_rows(
            dict(a="a", b="b", closing=closing_a_to_b),
            dict(a="b", b="a", closing=closing_b_to_a),
        )
    )
    cycles = payments.withColumn("c", F.explode("closing"))
    rotated = cycles.selectExpr(
        "least(array(a, b, c), array(b, c, a), array(c, a, b)) AS ids"
    )
    return rotated.selectExpr("ids[0] AS a", "ids[1] AS b", "ids[2] AS c")


def count_incremental_triangles(
    existing_transfers: DataFrame, new_transfers: DataFrame
) -> DataFrame:
    """Return ``id, triangles_before, triangles_after`` for wallets whose triangle count increases.

    The existing and combined graphs share one orientation, so a single pass finds every triangle.
    A second adjacency list, holding only existing links, identifies those that already existed.
    """
    flagged_edges = union_all(
        canonicalize_edges(transfers, F.lit(is_existing).alias("old"))
        for transfers, is_existing in (
            (existing_transfers, True),
            (new_transfers, False),
        )
    )
    oriented = orient_links_by_degree(
        flagged_edges.groupBy("src", "dst").agg(F.bool_or("old").alias("old"))
    )
    common_neighbours = find_common_neighbours(
        build_oriented_adjacency(oriented, flags=["old"])
    )
    old_corners = F.expr(
        "if(array_contains(old, b), array_intersect(old, b_old), array())"
    )
    triangles_df = common_neighbours.withColumn("old_corners", old_corners).withColumn(
        "c", F.explode("corners")
    )
    triangle_vertices = triangles_df.selectExpr(
        "explode(array(a, b, c)) AS id", "array_contains(old_corners, c) AS old"
    )
    counts = triangle_vertices.groupBy("id").agg(
        F.count_if("old").alias("triangles_before"),
        F.count("*").alias("triangles_after"),
    )
    return counts.filter("triangles_after > triangles_before")
