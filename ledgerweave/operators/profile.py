"""Build a wide table of per-wallet metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerweave.graph import TransferGraph
from ledgerweave.operators.communities import label_propagation
from ledgerweave.operators.components import connected_components
from ledgerweave.operators.ranking import pagerank_static
from ledgerweave.operators.statistics import compute_wallet_totals
from ledgerweave.operators.triangles import count_triangles
from ledgerweave.plans.sessions import run_concurrently


def build_wallet_profile(graph: TransferGraph) -> DataFrame:
    """Return each vertex's address, flows, degrees, triangles, component, community and rank."""
    analyses = run_concurrently(
        graph.spark,
        lambda: count_triangles(graph),
        lambda: connected_components(graph),
        lambda: label_propagation(graph),
        lambda: pagerank_static(graph),
    )
    profile = graph.vertices.select("id", "address")
    for wallet_metrics in [
        compute_wallet_totals(graph.transfers).drop("degree"),
        *analyses,
    ]:
        profile = profile.join(wallet_metrics, "id", "left")
    return profile.fillna(0, ["in_degree", "out_degree"])
