"""Trace funds to and from watched wallets. ``watchlist`` is a table of distinct ``id`` values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import (
    add_reverse_edges,
    directed_links,
    explode_directions,
    undirected_links,
)
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import repeat, spread_minimum, union_all
from ledgerweave.plans.lookup import Lookup

WATCHED_PER_LIST = 64


def compute_exposure(transfers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``direction, id, hops, watched_id``: the nearest watched wallet in each direction.

    A single multi-source search covers all watched wallets, both downstream and upstream. Ties are
    broken by the smallest watched id.
    """
    seeds = explode_directions(
        watchlist.selectExpr("id", "struct(0 AS hops, id AS watched_id) AS best")
    )
    next_hop_expr = "struct(best.hops + 1 AS hops, best.watched_id AS watched_id)"
    with Adjacency(
        add_reverse_edges(directed_links(transfers)), ["forward"]
    ) as adjacency:
        nearest = spread_minimum(adjacency, seeds, next_hop_expr)
    return nearest.selectExpr(
        "if(forward, 'downstream', 'upstream') AS direction", "id", "best.*"
    )


def compute_earliest_arrivals(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute the earliest time that funds from a watched wallet could reach each other wallet.

    Returns ``id, first_arrival, via_id``. Timestamps must strictly increase along a path.
    ``via_id`` is the sender of the last transfer, with ties broken by the smallest id.
    """
    seeds = watchlist.selectExpr(
        "id", "struct(timestamp(NULL) AS first_arrival, id AS via_id) AS best"
    )
    arrival_expr = """CASE WHEN best.first_arrival IS NULL OR block_time > best.first_arrival
                  THEN struct(block_time AS first_arrival, src AS via_id) END"""
    with Adjacency(feed.select("src", "dst", "block_time").distinct()) as adjacency:
        arrivals = spread_minimum(adjacency, seeds, arrival_expr)
    return arrivals.select("id", "best.*").dropna(subset="first_arrival")


def find_neighbourhood_members(
    transfers: DataFrame, watchlist: DataFrame, radius: int = 2
) -> DataFrame:
    """Return ``watched_id, id, hops`` for wallets within ``radius`` hops, ignoring direction."""
    min_hops = F.expr("min(if(stays, hops, hops + 1)) AS hops")
    links = add_reverse_edges(undirected_links(transfers)).drop("forward")
    with Adjacency(links, crowded=True) as adjacency:
        seeds = adjacency.enter(watchlist).selectExpr(
            "id AS watched_id", "id", "0 AS hops"
        )
        members = repeat(
            seeds,
            lambda state: adjacency.gather(state, "watched_id").agg(min_hops),
            radius,
        )
        return adjacency.leave(members)


def get_neighbourhood_transfers(transfers: DataFrame, members: DataFrame) -> DataFrame:
    """Return each transfer once per neighbourhood that contains both of its endpoints.

    ``watched_id`` is added as the first column. Memberships are joined as arrays, so a transfer is
    exploded only for the neighbourhoods it belongs to. Watched ids are hashed into buckets to keep
    the arrays short, even for hubs.
    """
    num_buckets = max(
        1, math.ceil(members.filter("hops = 0").count() / WATCHED_PER_LIST)
    )
    bucket = F.pmod(F.xxhash64("watched_id"), F.lit(num_buckets)).alias("group")
    memberships = members.groupBy(bucket, "id").agg(
        F.collect_list("watched_id").alias("near")
    )
    membership_lookup = Lookup(memberships, "group", "id")
    sender_lookup = Lookup(membership_lookup.table, "id")
    joined = sender_lookup.attach(
        transfers, "src", "inner", group="group", src_near="near"
    )
    joined = membership_lookup.attach(
        joined, ["group", "dst"], "inner", dst_near="near"
    )
    watched_id = F.explode(F.array_intersect("src_near", "dst_near")).alias(
        "watched_id"
    )
    return joined.select(watched_id, *transfers.columns)


def summarize_neighbourhoods(
    members: DataFrame, neighbourhood_transfers: DataFrame
) -> DataFrame:
    """Return ``watched_id, neighbours, wallets, transfers, amount, fees`` per neighbourhood."""
    combined = union_all(
        [members, neighbourhood_transfers.select("watched_id", "amount", "fee")]
    )
    return combined.groupBy("watched_id").agg(
        F.count_if(F.col("hops") == 1).alias("neighbours"),
        F.count("hops").alias("wallets"),
        F.count_if(F.col("hops").isNull()).alias("transfers"),
        F.sum("amount").alias("amount"),
        F.sum("fee").alias("fees"),
    )
