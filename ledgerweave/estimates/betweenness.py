"""Approximate betweenness centrality of wallets, based on unweighted shortest paths.

A wallet's betweenness is the probability that it is an interior vertex of a random shortest path
between a random pair, so it is estimated by sampling such paths (Riondato and Kornaropoulos, 2016).
Each path is found by a bidirectional BFS that expands the cheaper side (Borassi and Natale, 2019).
The two sides meet at a hub instead of expanding it, so only a small part of the graph is visited.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.chance import uniform
from ledgerweave.graph import (
    add_reverse_edges,
    directed_links,
    explode_endpoints,
    explode_directions,
)
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import with_row_number
from ledgerweave.plans.sizes import shuffle_partitions
from ledgerweave.plans.storage import (
    checkpoint,
    iter_self_join_checkpointers,
    measured,
    store,
    store_and_count,
)

# A frontier with at most this many edges is expanded even if the other side is cheaper.
MIN_EDGE_BUDGET = 32
SEARCH_WEIGHT = 32
VISITS_PER_TASK = 500_000


def betweenness(transfers: DataFrame, samples: int = 4_000, seed: int = 0) -> DataFrame:
    """Return ``id, betweenness`` for every wallet with a transfer.

    The estimate is unbiased, with a standard error of sqrt(b * (1 - b) / samples) for true value b.
    """
    vertices, count = store_and_count(explode_endpoints(transfers).distinct())
    if count < 3:
        return vertices.withColumn("betweenness", F.lit(0.0))
    paths = _sample_shortest_paths(
        transfers, _sample_vertex_pairs(vertices, count, samples, seed)
    )
    interior_vertices = paths.selectExpr(
        "explode(slice(route, 2, size(route) - 2)) AS id"
    )
    path_counts = vertices.join(interior_vertices.groupBy("id").count(), "id", "left")
    return path_counts.select(
        "id", (F.zeroifnull("count") / samples).alias("betweenness")
    )


def _sample_vertex_pairs(
    vertices: DataFrame, count: int, samples: int, seed: int
) -> DataFrame:
    """Sample pairs of distinct wallets as ``pair, forward, id``; ``forward`` marks the source."""
    pairs = vertices.sparkSession.range(seed * samples, (seed + 1) * samples).toDF(
        "pair"
    )
    source = F.pmod(F.xxhash64("pair"), F.lit(count))
    target = (source + 1 + F.pmod(F.xxhash64("pair", "pair"), F.lit(count - 1))) % count
    row_number = F.when(F.col("forward"), source).otherwise(target) + 1
    endpoints = explode_directions(pairs).withColumn("place", row_number)
    return store(
        with_row_number(vertices, ["id"], "place")
        .join(F.broadcast(endpoints), "place")
        .drop("place")
    )


def _sample_shortest_paths(transfers: DataFrame, ends: DataFrame) -> DataFrame:
    """Return one ``route`` per connected pair, sampled uniformly from its shortest paths.

    Each visited wallet tracks the number of shortest paths from its endpoint (``routes``), one of
    those paths (``path``), and its number of unexplored edges (``onward``). The expansion plan
    broadcast in each iteration has at most one row per sample.
    """
    links = add_reverse_edges(store(directed_links(transfers)))
    degrees = Lookup(links.groupBy("forward", "src").count(), "forward", "src")
    links = degrees.attach(links, ["forward", "dst"], onward="count").fillna(
        0, "onward"
    )
    roots = checkpoint(
        degrees.attach(ends, ["forward", "id"], onward="count").fillna(0, "onward")
    )

    with Adjacency(links, ["forward"], SEARCH_WEIGHT) as adjacency:
        visited = adjacency.enter(roots)
        visited = visited.selectExpr(
            "*", "0 AS hops", "1d AS routes", "array(id) AS path"
        )
        metric_exprs = {
            "open": F.count_if("open"),
            "visits": F.expr("sum(if(open, visits, 0))"),
        }
        plans = []
        for checkpointer in iter_self_join_checkpointers():
            plan, metrics = measured(
                checkpointer, _plan_next_expansion(visited), **metric_exprs
            )
            plans.append(plan)
            if not metrics["open"]:
                return adjacency.leave(union_all(plans)).select("route").dropna()
            active_searches = visited.join(
                F.broadcast(plan.filter("open").drop("route", "visits")), "pair"
            )
            visited = checkpoint(
                _expand_frontiers(adjacency, active_searches, metrics["visits"])
            )


def _expand_frontiers(
    adjacency: Adjacency, active_searches: DataFrame, visits: int
) -> DataFrame:
    """Expand the selected frontiers by one BFS level, setting ``onward`` to 0 on expanded rows.

    Many searches may expand the same hub at once. To avoid skew, the task holding the hub's edges
    only streams the resulting rows, and the number of aggregation tasks scales with ``visits``.
    """
    should_expand = "hops <=> if(forward, grow_ahead, grow_behind)"
    visited = active_searches.selectExpr(
        "* EXCEPT (onward, grow_ahead, grow_behind)",
        f"{should_expand} AS growing",
        f"if({should_expand}, 0, onward) AS unused",
    )
    sample_key = F.when(
        F.col("dst").isNotNull(),
        _weighted_sample_key("routes", "pair", "forward", "src", "dst"),
    )

    def coalesce_existing(existing: str, new: str) -> Column:
        return F.expr(f"coalesce(max({existing}) FILTER (WHERE stays), {new})")

    neighbours = adjacency.follow(visited.filter("growing")).withColumn(
        "id", F.col("dst")
    )
    candidates = union_all([visited.withColumn("stays", F.lit(True)), neighbours])
    num_partitions = max(
        shuffle_partitions(candidates.sparkSession), math.ceil(visits / VISITS_PER_TASK)
    )
    merged = (
        candidates.repartition(num_partitions, "pair", "id")
        .groupBy("pair", "id", "forward")
        .agg(
            coalesce_existing("unused", "max(onward)").alias("onward"),
            coalesce_existing("hops", "max(hops) + 1").alias("hops"),
            coalesce_existing("routes", "sum(routes)").alias("routes"),
            F.min_by("path", F.when(F.col("stays"), -1).otherwise(sample_key)).alias(
                "path"
            ),
        )
    )
    return merged.withColumn(
        "path", F.expr("if(size(path) > hops, path, array_append(path, id))")
    )


def _plan_next_expansion(visited: DataFrame) -> DataFrame:
    """Return each pair's ``route`` if its sides met, else its ``open`` flag and sides to expand.

    Paths are sampled at a single BFS level of meeting points, which each path crosses exactly once.
    """
    visit_state = "struct(hops, routes, path)"
    meeting_points = (
        visited.groupBy("pair", "id").agg(*_max_per_direction(visit_state)).dropna()
    )
    candidate = F.struct(
        F.expr("ahead.hops + behind.hops"),
        "ahead.hops",
        _weighted_sample_key("ahead.routes * behind.routes", "pair", "id"),
        F.expr(
            "concat(ahead.path, slice(reverse(behind.path), 2, behind.hops)) AS route"
        ),
    )
    candidate_paths = meeting_points.select("pair", candidate.alias("draw"))
    level_aggs = F.sum("onward").alias("edges"), F.count("*").alias("held")
    levels = visited.groupBy("pair", "forward", "hops").agg(*level_aggs)
    by_pair = union_all([levels, candidate_paths]).groupBy("pair")
    budget = f"greatest(least(ahead.edges, behind.edges), {MIN_EDGE_BUDGET})"
    edges_to_expand = [
        f"if({side}.edges <= {budget}, {side}.edges, 0)" for side in ("ahead", "behind")
    ]
    pair_aggs = F.min("draw").alias("draw"), F.sum("held").alias("held")
    return by_pair.agg(
        *pair_aggs, *_max_per_direction("struct(hops, edges)")
    ).selectExpr(
        "pair",
        "draw.route",
        "draw IS NULL AND ahead.edges > 0 AND behind.edges > 0 AS open",
        f"if(ahead.edges <= {budget}, ahead.hops, NULL) AS grow_ahead",
        f"if(behind.edges <= {budget}, behind.hops, NULL) AS grow_behind",
        f"held + {' + '.join(edges_to_expand)} AS visits",
    )


def _max_per_direction(value: str) -> list[Column]:
    filters = {"ahead": "forward", "behind": "NOT forward"}
    return [
        F.expr(f"max({value}) FILTER (WHERE {condition}) AS {side}")
        for side, condition in filters.items()
    ]


def _weighted_sample_key(weight: str, *hash_cols: str) -> Column:
    """Return a key whose group minimum selects a row with probability proportional to weight."""
    return -F.log(uniform(*hash_cols)) / F.expr(weight)
