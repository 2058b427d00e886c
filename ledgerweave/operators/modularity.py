"""Modularity-based community detection using a parallel Louvain method."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.functions.chance import uniform
from ledgerweave.graph import add_reverse_edges, undirected_links
from ledgerweave.operators.components import relabel, relabel_endpoints
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sizes import shuffle_partitions
from ledgerweave.plans.storage import (
    checkpoint,
    discard,
    measured,
    store,
    store_and_count,
)

# A level has converged when SWEEPS_PER_TEST sweeps together gain less than NO_GAIN in modularity.
SWEEPS_PER_TEST, NO_GAIN = 3, 0.001

# Only a fraction of nodes may move per sweep; otherwise neighbours would keep swapping communities.
MOVE_FRACTION = 0.7


def detect_modularity_communities(
    transfers: DataFrame, min_gain: float = 0.02
) -> DataFrame:
    """Return ``id, community`` for every wallet with a neighbour, labelled by smallest member id.

    At each level, nodes move to the neighbouring community with the highest modularity gain until
    convergence, and then each community is contracted to one node (Blondel et al., 2008). Stops at
    the first level whose relative modularity gain does not exceed ``min_gain``.
    """
    links = add_reverse_edges(undirected_links(transfers)).selectExpr(
        "src", "dst", "1L AS weight"
    )
    links, total_weight = store_and_count(links)
    nodes = _compute_node_weights(links)
    wallets = nodes.table.selectExpr("id", "id AS node")
    modularity = _compute_modularity(nodes.table, total_weight)

    for level in itertools.count():
        communities = Lookup(_move_nodes(links, nodes, total_weight, level), "id")
        contracted = relabel_endpoints(communities, links).groupBy("src", "dst")
        previous = links
        links = store(contracted.agg(F.sum("weight").alias("weight")))
        discard(previous)
        nodes = _compute_node_weights(links)
        gain = _compute_modularity(nodes.table, total_weight) - modularity
        if gain > 0:
            previous = wallets
            wallets = store(relabel(communities, wallets, "node"))
            discard(previous)
            modularity += gain
        if gain <= min_gain * abs(modularity):
            break
    discard(links)

    labels = Lookup(wallets.groupBy("node").agg(F.min("id").alias("community")), "node")
    return labels.attach(wallets).select("id", "community")


def _compute_node_weights(links: DataFrame) -> Lookup:
    """Return ``id, strength, inside``: each node's weighted degree and self-loop weight."""
    sums = F.expr("sum(weight) AS strength"), F.expr(
        "sum(if(src = dst, weight, 0)) AS inside"
    )
    return Lookup(links.groupBy(F.col("src").alias("id")).agg(*sums), "id")


def _compute_modularity(nodes: DataFrame, total_weight: int) -> float:
    contribution = F.col("inside") / total_weight - F.pow(
        F.col("strength") / total_weight, 2
    )
    return nodes.agg(F.zeroifnull(F.sum(contribution))).first()[0]


def _move_nodes(
    links: DataFrame, nodes: Lookup, total_weight: int, level: int
) -> DataFrame:
    """Run one level's local moving phase and return each node's community as ``id, component``.

    A zero-weight self-loop makes a node's current community a candidate alongside its neighbours'.
    If no node's strength exceeds the average weight per partition, candidates are shuffled only
    once, to co-partition them with the strengths. Otherwise, to handle the skew, they are first
    aggregated by community, and the best one is selected after a second shuffle.
    """
    neighbour_links = nodes.attach(
        links.filter("src != dst"), "dst", strength="strength"
    )
    self_loops = nodes.table.selectExpr(
        "id AS src", "id AS dst", "0L AS weight", "strength"
    )
    candidate_keys = F.col("dst").alias("id"), "strength", "community", "volume"
    is_self_loop = F.col("weight") == 0
    link_aggs = F.sum("weight").alias("weight"), F.bool_or(is_self_loop).alias("own")
    expected = (
        F.expr("double(strength) * (volume - if(own, strength, 0))") / total_weight
    )
    best_community = F.max(F.struct(F.col("weight") - expected, "own", "community"))[
        "community"
    ]
    contribution = F.col("weight") - F.expr("double(strength) * volume") / total_weight
    node_aggs = best_community.alias("community"), F.max(
        F.when(F.col("own"), contribution)
    ).alias("merit")
    modularity_expr = F.zeroifnull(F.sum(F.col("merit") / total_weight))

    with Adjacency(neighbour_links.unionByName(self_loops)) as adjacency:
        stored_state = adjacency.enter(nodes.table).selectExpr(
            "id", "id AS community", "strength"
        )
        strengths = stored_state.selectExpr("id AS dst", "strength").repartition("dst")
        strengths = checkpoint(strengths.sortWithinPartitions("dst"))
        max_strength = strengths.agg(F.zeroifnull(F.max("strength"))).first()[0]
        is_balanced = (
            max_strength * shuffle_partitions(strengths.sparkSession) <= total_weight
        )
        sweeps, modularity, gain = itertools.count(), -math.inf, math.inf
        while gain >= NO_GAIN:
            state = previous = stored_state
            for sweep in itertools.islice(sweeps, SWEEPS_PER_TEST):
                members = _with_volumes(state, adjacency.fits_in_memory).drop(
                    "strength"
                )
                may_move = uniform("dst", F.lit(level), F.lit(sweep)) < MOVE_FRACTION
                candidates = adjacency.follow(members).filter(may_move | is_self_loop)
                if is_balanced:
                    candidates = candidates.drop("strength").join(
                        strengths.hint("merge"), "dst"
                    )
                state = (
                    candidates.groupBy(*candidate_keys)
                    .agg(*link_aggs)
                    .groupBy("id", "strength")
                    .agg(*node_aggs)
                )
            stored_state, metrics = measured(store, state, modularity=modularity_expr)
            modularity, gain = metrics["modularity"], metrics["modularity"] - modularity
            discard(previous)
        communities = checkpoint(
            stored_state.selectExpr("id", "community AS component")
        )
        discard(stored_state)
        return adjacency.leave(communities)


def _with_volumes(state: DataFrame, fits_in_memory: bool) -> DataFrame:
    """Add each community's total strength as ``volume``.

    A window moves a whole community to one partition, so it is only used if the graph is known to
    fit in memory.
    """
    if fits_in_memory:
        return state.withColumn(
            "volume", F.sum("strength").over(Window.partitionBy("community"))
        )
    state = checkpoint(state)
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    return Lookup(volumes, "community").attach(state)
