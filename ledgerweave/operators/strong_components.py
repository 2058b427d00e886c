"""Strongly connected components (SCCs) and the bow-tie decomposition around the largest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import (
    TransferGraph,
    add_reverse_edges,
    directed_links,
    explode_directions,
)
from ledgerweave.operators.components import connected_components
from ledgerweave.operators.statistics import compute_wallet_degrees
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import spread_minimum, union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sessions import run_concurrently
from ledgerweave.plans.storage import (
    checkpoint,
    discard,
    measured,
    store,
    store_and_count,
)


def count_two_hop_paths(links: DataFrame) -> DataFrame:
    """Return ``id, crossings``: the number of two-hop paths through each wallet that has any."""
    degrees = compute_wallet_degrees(links).filter("in_degree > 0 AND out_degree > 0")
    return degrees.selectExpr("id", "double(in_degree) * out_degree AS crossings")


def spread_both_ways(
    adjacency: Adjacency, seeds: DataFrame, message_expr: str
) -> DataFrame:
    """Run ``spread_minimum`` forward and backward, returning the minima as ``ahead, behind``.

    ``adjacency`` must be built from the output of ``add_reverse_edges``.
    """
    minima = spread_minimum(adjacency, explode_directions(seeds), message_expr)
    return minima.groupBy(*seeds.drop("best").columns).agg(
        F.expr("min(best) FILTER (WHERE forward) AS ahead"),
        F.expr("min(best) FILTER (WHERE NOT forward) AS behind"),
    )


def strongly_connected_components(graph: TransferGraph) -> DataFrame:
    """Return ``id, component, size`` per vertex, where ``component`` is its SCC's smallest id.

    Each wallet is labelled with its highest-priority ancestor and descendant. If both are the same
    wallet, it belongs to that wallet's SCC. Members of an SCC always share both labels, so links
    between differently labelled wallets are dropped and the process repeats on the remainder.
    Priority is by two-hop path count, which resolves large components first, then by hash, which
    tends to split long chains in the middle.
    """
    links, link_count = store_and_count(directed_links(graph.transfers))
    resolved = []
    while link_count or not resolved:
        seeds = count_two_hop_paths(links).selectExpr(
            "id", "struct(-crossings, xxhash64(id), id) AS best"
        )
        seed_lookup = Lookup(seeds, "id")
        trimmed_links = seed_lookup.attach_to_each(links, how="left_semi")
        with Adjacency(add_reverse_edges(trimmed_links), ["forward"]) as adjacency:
            reached = spread_both_ways(adjacency, seed_lookup.table, "best")
        labels = reached.selectExpr(
            "id", "struct(ahead.id AS ahead, behind.id AS behind) AS mark"
        )
        labels = Lookup(labels, "id")
        members = labels.table.filter("mark.ahead = mark.behind")
        resolved.append(members.selectExpr("id", "mark.ahead AS pivot"))

        same_label_links = labels.attach_to_each(links, how="inner").filter(
            "src_mark = dst_mark"
        )
        unresolved = same_label_links.filter("src_mark.ahead != src_mark.behind")
        previous, (links, link_count) = links, store_and_count(
            unresolved.select("src", "dst")
        )
        discard(previous)
    discard(links)

    members = union_all(resolved)
    components = members.groupBy("pivot").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    labelled = graph.vertex_ids.join(
        Lookup(components, "pivot").attach(members), "id", "left"
    )
    return labelled.selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )


def classify_bow_tie_zones(graph: TransferGraph) -> DataFrame:
    """Return ``id, zone``, classifying each vertex relative to the largest SCC, the core.

    ``in`` can reach the core, ``out`` is reachable from it, ``fringe`` is only weakly connected
    to it, and ``apart`` is disconnected from it.
    """
    zones, components = run_concurrently(
        graph.spark,
        lambda: _find_core_zones(graph),
        lambda: connected_components(graph),
    )
    core_component = F.min(F.when(F.col("zone") == "core", F.col("component")))
    joined, metrics = measured(
        checkpoint, components.join(zones, "id", "left"), component=core_component
    )
    fallback_zone = F.when(
        F.col("component") == metrics["component"], "fringe"
    ).otherwise("apart")
    return joined.select("id", F.coalesce("zone", fallback_zone).alias("zone"))


def _find_core_zones(graph: TransferGraph) -> DataFrame:
    """Return ``id, zone`` for vertices in the ``core``, ``in`` and ``out`` zones.

    The wallet with the most two-hop paths is tried as the pivot first. Every other SCC lies entirely
    in its ``in`` zone, its ``out`` zone or the remainder, so if the pivot's SCC is larger than each
    of these, the full SCC computation can be skipped.
    """
    links = store(directed_links(graph.transfers))
    candidates, candidate_count = store_and_count(count_two_hop_paths(links))
    zone = F.expr(
        "CASE WHEN ahead IS NULL THEN 'in' WHEN behind IS NULL THEN 'out' ELSE 'core' END"
    )

    with Adjacency(add_reverse_edges(links), ["forward"]) as adjacency:

        def compute_zones(ranked: DataFrame) -> DataFrame:
            pivot = checkpoint(ranked.limit(1).selectExpr("id", "0 AS best"))
            reached = spread_both_ways(adjacency, pivot, "best")
            return checkpoint(reached.select("id", zone.alias("zone")))

        zones = compute_zones(candidates.orderBy(F.desc("crossings"), "id"))
        size_aggs = [
            F.count_if(F.col("zone") == name) for name in ("core", "in", "out")
        ]
        core_size, in_size, out_size = (
            zones.join(candidates, "id", "left_semi").agg(*size_aggs).first()
        )
        if core_size > max(
            in_size, out_size, candidate_count - core_size - in_size - out_size, 1
        ):
            return zones
        return compute_zones(
            strongly_connected_components(graph).orderBy(F.desc("size"), "id")
        )
