"""Weakly connected components and the summaries derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.values import asset_name
from ledgerweave.graph import (
    TransferGraph,
    add_reverse_edges,
    count_neighbours,
    undirected_links,
)
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import (
    iter_self_join_checkpointers,
    discard,
    store,
    store_and_count,
)

DEFAULT_HUB_THRESHOLD = 50
EXTRA_JUMPS_PER_BROADCAST = 6


def build_component_mapping(edges: DataFrame, group_cols: Sequence[str] = ()) -> Lookup:
    """Map each non-root ``id`` to its ``component``, the smallest id it is connected to.

    Each id points to its smallest neighbour, pointer jumping flattens the resulting trees, and each
    tree is contracted into its root. Two passes at least halve the ids that still have an edge, so
    long chains take a logarithmic number of steps, and only the first pass scans all edges.
    """
    links, num_links = store_and_count(undirected_links(edges, group_cols))
    pass_mappings = []
    while num_links or not pass_mappings:
        parents = links.groupBy(*group_cols, F.col("dst").alias("id")).agg(
            F.min("src").alias("component")
        )
        pass_mappings.append(_find_tree_roots(parents, group_cols))
        prev_links = links
        links, num_links = store_and_count(
            undirected_links(
                relabel_endpoints(pass_mappings[-1], prev_links), group_cols
            )
        )
        discard(prev_links)
    discard(links)

    mapping = pass_mappings.pop()
    for prev_mapping in reversed(pass_mappings):
        resolved = relabel(mapping, prev_mapping.table, "component")
        mapping = Lookup(resolved.unionByName(mapping.table), *group_cols, "id")
    return mapping


def _find_tree_roots(parents: DataFrame, group_cols: Sequence[str] = ()) -> Lookup:
    """Apply pointer jumping to an ``id -> component`` forest until each id points to its root."""
    pointers = Lookup(parents, *group_cols, "id")
    for checkpointer in iter_self_join_checkpointers():
        df = pointers.table
        if pointers.fits_in_memory:
            df = _jump_pointers_by_broadcast(df, group_cols)
        df = pointers.attach(df, [*group_cols, "component"], further="component")
        updated = df.selectExpr(
            *group_cols,
            "id",
            "coalesce(further, component) AS component",
            "further IS NOT NULL AS moved",
        )
        prev_pointers = pointers
        pointers = Lookup(
            updated, *group_cols, "id", count_if="moved", cut=checkpointer
        )
        prev_pointers.discard()
        if not pointers.counted:
            return pointers


def _jump_pointers_by_broadcast(
    pointers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Advance pointers several hops without a shuffle. Callers must check they fit in memory."""
    next_hops = F.broadcast(
        pointers.selectExpr(*group_cols, "id AS component", "component AS further")
    )
    for _ in range(EXTRA_JUMPS_PER_BROADCAST):
        joined = pointers.join(next_hops, [*group_cols, "component"], "left")
        pointers = joined.selectExpr(
            *group_cols, "id", "coalesce(further, component) AS component"
        )
    return pointers


def with_component(mapping: Lookup, wallets: DataFrame) -> DataFrame:
    """Add a ``component`` column to a DataFrame with few rows per ``id``."""
    joined = wallets.join(mapping.plain, mapping.keys, "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def relabel(mapping: Lookup, df: DataFrame, column: str) -> DataFrame:
    """Replace the ids in ``column`` with their component labels. Safe for skewed ids."""
    joined = mapping.attach(df, [*mapping.keys[:-1], column], _root="component")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def relabel_endpoints(mapping: Lookup, edges: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with their component labels."""
    endpoint_exprs = {
        name: F.coalesce(f"{name}_component", name) for name in ("src", "dst")
    }
    return (
        mapping.attach_to_each(edges).withColumns(endpoint_exprs).select(*edges.columns)
    )


def connected_components(graph: TransferGraph) -> DataFrame:
    """Return ``id, component`` for every vertex, labelling each component with its smallest id."""
    return with_component(build_component_mapping(graph.transfers), graph.vertex_ids)


def compute_component_sizes(components: DataFrame) -> DataFrame:
    """Aggregate the output of ``connected_components`` into ``component, size, last_id``."""
    grouped = components.groupBy("component")
    return grouped.agg(F.count("*").alias("size"), F.max("id").alias("last_id"))


def summarize_components(graph: TransferGraph) -> DataFrame:
    """Return each component's size and the addresses of its smallest and largest ids."""
    sizes = compute_component_sizes(connected_components(graph))
    summary = graph.with_addresses(
        sizes, first_address="component", last_address="last_id"
    )
    return summary.drop("last_id")


def compute_graph_counts(graph: TransferGraph) -> DataFrame:
    """Return one row of graph statistics.

    Counts wallets with an address, vertices, edges and components, and reports the largest label.
    """
    labelled = with_component(build_component_mapping(graph.transfers), graph.vertices)
    edge_count = graph.transfers.agg(F.count("*").alias("edges"))
    return union_all([labelled, edge_count]).agg(
        F.count("address").alias("wallets"),
        F.count("id").alias("vertices"),
        F.max("edges").alias("edges"),
        F.count_if(F.col("id") == F.col("component")).alias("components"),
        F.max("component").alias("max_component"),
    )


def find_components_without_hubs(
    graph: TransferGraph, hub_threshold: int = DEFAULT_HUB_THRESHOLD
) -> DataFrame:
    """Find components after removing wallets with more than ``hub_threshold`` neighbours.

    Returns ``component, size, inner_transfers`` and the number of adjacent ``hubs``.
    """
    min_id = F.least("src", "dst").alias("src")
    max_id = F.greatest("src", "dst").alias("dst")
    links = store(
        graph.transfers.groupBy(min_id, max_id).agg(F.count("*").alias("transfers"))
    )
    hub_degrees = count_neighbours(links.filter("src != dst")).filter(
        F.col("neighbours") > hub_threshold
    )
    hubs = Lookup(hub_degrees.selectExpr("id", "true AS hub"), "id")
    links = store(hubs.attach_to_each(links).fillna(False, ["src_hub", "dst_hub"]))

    inner_links = links.filter("NOT src_hub AND NOT dst_hub")
    hub_links = links.filter("src_hub != dst_hub")
    metric_rows = union_all(
        [
            graph.vertex_ids.join(hubs.plain, "id", "left_anti").withColumn(
                "member", F.lit(True)
            ),
            inner_links.selectExpr("src AS id", "transfers"),
            hub_links.selectExpr(
                "if(dst_hub, src, dst) AS id", "if(dst_hub, dst, src) AS hub"
            ),
        ]
    )
    grouped = with_component(build_component_mapping(inner_links), metric_rows).groupBy(
        "component"
    )
    return grouped.agg(
        F.count("member").alias("size"),
        F.zeroifnull(F.sum("transfers")).alias("inner_transfers"),
        F.count_distinct("hub").alias("hubs"),
    )


def summarize_asset_networks(transfers: DataFrame) -> DataFrame:
    """Compute size, fees, components and highest-degree wallet for all asset subgraphs at once."""
    links = transfers.groupBy(asset_name(), "src", "dst")
    links = store(
        links.agg(F.count("*").alias("transfers"), F.sum("fee").alias("fees"))
    )
    asset_totals = links.groupBy("asset").agg(
        F.sum("transfers").alias("transfers"), F.sum("fees").alias("fees")
    )

    links_by_wallet = add_reverse_edges(links).groupBy(
        "asset", F.col("src").alias("id")
    )
    degrees = links_by_wallet.agg(F.sum("transfers").alias("degree"))
    labelled = with_component(build_component_mapping(links, ["asset"]), degrees)
    components = labelled.groupBy("asset", "component").agg(
        F.count("*").alias("size"),
        F.min(F.struct(-F.col("degree"), "id")).alias("busiest"),
    )
    component_stats = components.groupBy("asset").agg(
        F.sum("size").alias("wallets"),
        F.count("*").alias("components"),
        F.max("size").alias("largest_component"),
        F.min("busiest")["id"].alias("busiest_id"),
    )
    return asset_totals.join(component_stats, "asset").select(
        "asset",
        "transfers",
        "wallets",
        "fees",
        "components",
        "largest_component",
        "busiest_id",
    )
