"""K-core decomposition: compute the core number of each wallet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import (
    TransferGraph,
    add_reverse_edges,
    stack_rows,
    undirected_links,
)
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.storage import iter_self_join_checkpointers, discard, measured

LEVEL_CHANGES_MAP_EXPR = (
    "map_from_entries(collect_list(if(change = 0, NULL, struct(level, change))))"
)

# H-index of the histogram: the largest k such that k neighbours have an estimate of at least k.
CORE_ESTIMATE_EXPR = """aggregate(
    sort_array(map_entries(tally), false),
    struct(0L AS holders, 0L AS k),
    (above, next) -> struct(
        above.holders + next.value AS holders,
        greatest(above.k, least(next.key, above.holders + next.value)) AS k)).k"""


def compute_core_numbers(graph: TransferGraph) -> DataFrame:
    """Return ``id, neighbours, core`` for every vertex.

    ``core`` is the largest k for which the wallet belongs to a subgraph of minimum degree k.
    Estimates start at the degree and decrease to the h-index of the neighbours' estimates
    (Montresor et al., 2013), which solves for all k at once. Each wallet keeps a histogram of its
    neighbours' estimates in ``tally``, so only wallets whose estimate decreased send messages.
    With E edges, a histogram holds at most about 2 * sqrt(E) distinct estimates.
    """
    with Adjacency(
        add_reverse_edges(undirected_links(graph.transfers)).drop("forward")
    ) as adjacency:
        degrees = adjacency.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("level")
        )
        neighbour_degrees = adjacency.follow(degrees).groupBy(
            F.col("dst").alias("id"), "level"
        )
        histograms = neighbour_degrees.agg(F.count("*").alias("change")).groupBy("id")
        state = _update_core_estimates(
            histograms.agg(
                F.sum("change").alias("core"),
                F.expr(f"{LEVEL_CHANGES_MAP_EXPR} AS tally"),
            )
        )
        prev_state = state
        for checkpointer in iter_self_join_checkpointers():
            state, metrics = measured(
                checkpointer, state, fell=F.count_if(F.expr("core < was"))
            )
            discard(prev_state)
            if not metrics["fell"]:
                break
            prev_state, state = state, _propagate_core_updates(adjacency, state)
    cores = graph.vertex_ids.join(adjacency.leave(state), "id", "left")
    return cores.selectExpr(
        "id",
        "zeroifnull(aggregate(map_values(tally), 0L, (sum, more) -> sum + more)) AS neighbours",
        "int(zeroifnull(core)) AS core",
    )


def _update_core_estimates(wallets: DataFrame) -> DataFrame:
    return wallets.selectExpr(
        "id", "core AS was", f"{CORE_ESTIMATE_EXPR} AS core", "tally"
    )


def _propagate_core_updates(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Propagate decreased estimates, shuffling only the affected wallets."""
    saved_state = state.selectExpr("id", "struct(was, core, tally) AS saved")
    affected = state.filter("core < was")
    for _ in range(adjacency.steps_per_test):
        affected = _tell_neighbours(adjacency, affected, saved_state)
    updates = affected.selectExpr("id", "struct(was, core, tally) AS renewed")
    merged = saved_state.join(updates, "id", "left").selectExpr(
        "id", "coalesce(renewed, saved) AS own"
    )
    return merged.select("id", "own.*")


def _tell_neighbours(
    adjacency: Adjacency, affected: DataFrame, saved_state: DataFrame
) -> DataFrame:
    """Move each decreased estimate to its new bin in the neighbours' histograms and re-estimate."""
    null = F.lit(None)
    message_rows = stack_rows(
        dict(level=null, change=F.lit(0), own=F.struct("was", "core", "tally")),
        dict(level="was", change=F.lit(-1), own=null),
        dict(level="core", change=F.lit(1), own=null),
    )
    messages = affected.select("id", F.expr("core < was AS fell"), message_rows).filter(
        "fell OR change = 0"
    )
    own_state = F.expr("first(own, true) AS own")
    received = adjacency.gather(messages, "level", sending="change != 0")
    level_deltas = received.agg(
        F.expr("sum(if(dst IS NULL, 0, change)) AS change"), own_state
    )
    wallets = level_deltas.groupBy("id").agg(
        F.expr(f"{LEVEL_CHANGES_MAP_EXPR} AS changes"), own_state
    )
    with_state = wallets.join(saved_state, "id", "left").withColumn(
        "own", F.coalesce("own", "saved")
    )
    merge_expr = (
        "map_zip_with(own.tally, changes, (_, a, b) -> coalesce(a, 0) + coalesce(b, 0))"
    )
    histogram_expr = f"map_filter({merge_expr}, (_, holders) -> holders > 0) AS tally"
    return _update_core_estimates(
        with_state.selectExpr("id", "own.core", histogram_expr)
    )
