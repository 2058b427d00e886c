"""Estimate how many wallets each wallet reaches at each distance, without enumerating pairs.

Every wallet has a sketch of the wallets within h hops, and builds the one for h + 1 by merging its
payees' sketches (Boldi and Vigna, 2013). Only changed registers are stored and propagated.
Registers that can be derived from a wallet's distance to a hub and that hub's sketch are also
pruned, which is lossless (Akiba et al., 2013). The standard error is at most
``1 / sqrt(2 ** precision)``.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.estimates.balls import HubSketches
from ledgerweave.graph import directed_links, explode_endpoints
from ledgerweave.operators.strong_components import count_two_hop_paths
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import with_row_number
from ledgerweave.plans.storage import (
    checkpoint,
    discard,
    measured,
    store,
    store_and_count,
)

EFFECTIVE_DIAMETER_QUANTILE = 0.9
SKETCH_UPDATES_SCHEMA = "id long, hops int, places array<long>"

# Performance tuning only; these values do not affect the estimates.
HUBS = 32
SKETCH_UPDATE_WEIGHT = 32
REGISTERS_PER_BLOCK = 1 << 22
TABLES_PER_MERGE = 8


def estimate_closeness(transfers: DataFrame, precision: int = 10) -> DataFrame:
    """Estimate each wallet's reach and harmonic centrality as ``id, reached, harmonic``.

    ``reached`` counts the other wallets it can reach; ``harmonic`` sums 1 / hops over them.
    """
    harmonic_terms = (
        "transform(wallets, (found, hops) -> zeroifnull(try_divide(found, hops)))"
    )
    return _estimate_distance_counts(transfers, precision).selectExpr(
        "id",
        "aggregate(wallets, -1L, (total, found) -> total + found) AS reached",
        f"aggregate({harmonic_terms}, 0d, (total, part) -> total + part) AS harmonic",
    )


def estimate_hop_plot(transfers: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate the number of ordered pairs within each distance, including self-pairs.

    Returns ``hops, pairs, effective``, where ``effective`` marks the effective diameter: the
    smallest distance that covers 90% of the pairs.
    """
    pairs_by_distance = dict(
        estimate_wallets_by_distance(transfers, precision)
        .groupBy("hops")
        .sum("wallets")
        .collect()
    )
    cumulative_pairs = list(
        accumulate(
            pairs_by_distance.get(hops, 0)
            for hops in range(max(pairs_by_distance, default=0) + 1)
        )
    )
    plot_cols = F.posexplode(F.lit(cumulative_pairs).cast("array<long>")).alias(
        "hops", "pairs"
    )
    hop_plot = transfers.sparkSession.range(1).select(plot_cols)
    return hop_plot.withColumn(
        "effective",
        F.col("hops")
        == bisect_left(
            cumulative_pairs, EFFECTIVE_DIAMETER_QUANTILE * cumulative_pairs[-1]
        ),
    )


def estimate_wallets_by_distance(transfers: DataFrame, precision: int) -> DataFrame:
    """Estimate the number of wallets at exactly each distance, as ``id, hops, wallets``.

    Each wallet counts itself at distance 0.
    """
    by_distance = F.posexplode("wallets").alias("hops", "wallets")
    return (
        _estimate_distance_counts(transfers, precision)
        .select("id", by_distance)
        .filter("wallets > 0")
    )


def _estimate_distance_counts(transfers: DataFrame, precision: int) -> DataFrame:
    """Return ``id, wallets``, where ``wallets`` is an array of counts indexed by distance."""
    hashed = store(
        explode_endpoints(transfers).distinct().withColumn("lot", F.xxhash64("id"))
    )
    ranked = with_row_number(hashed, ["lot", "id"], "place").selectExpr(
        "id", "place - 1L AS place"
    )
    wallets, num_wallets = store_and_count(ranked)
    links = store(directed_links(transfers))
    top_hubs = count_two_hop_paths(links).orderBy(F.desc("crossings"), "id").limit(HUBS)
    hub_rows = wallets.join(F.broadcast(top_hubs), "id").collect()
    hub_rows.sort(key=lambda hub: (-hub.crossings, hub.id))
    hubs = HubSketches(num_wallets, 2**precision, [hub.place for hub in hub_rows])
    updates = _all_gains(links, wallets, hubs, [hub.id for hub in hub_rows])
    discard(hashed, wallets, links)

    sorted_updates = F.sort_array(F.collect_list(F.struct("hops", "places"))).alias(
        "gains"
    )
    histories = (
        updates.repartition("id")
        .groupBy("id")
        .agg(sorted_updates)
        .selectExpr(
            "id",
            "flatten(gains.places) AS places",
            "flatten(transform(gains, gain -> array_repeat(gain.hops, size(gain.places)))) AS hops",
        )
    )
    hub_distances = "zip_with(places, hops, (place, hop) -> if(place < 0, concat(place, ':', hop), NULL))"
    sorted_histories = histories.withColumn(
        "legs", F.array_join(F.expr(hub_distances), "")
    ).sortWithinPartitions("legs")
    return sorted_histories.mapInArrow(hubs.growth, "id long, wallets array<long>")


def _all_gains(
    links: DataFrame, wallets: DataFrame, hubs: HubSketches, ids: list[int]
) -> DataFrame:
    """Return the per-hop sketch updates not implied by ``hubs``, as ``SKETCH_UPDATES_SCHEMA``.

    ``hubs`` is updated in place. Each hop's updates are partitioned by wallet once, and later
    messages are shuffled to those partitions.
    """
    hub_index = F.array_position(F.lit(ids).cast("array<long>"), F.col("id")) - 1
    hub_updates = F.collect_list(
        F.when(hub_index >= 0, F.array_prepend("places", hub_index))
    )
    metric_exprs = {
        "senders": F.count_if(hub_index < 0),
        "hubs": F.to_json(hub_updates),
    }
    chunk_size = math.ceil(REGISTERS_PER_BLOCK / hubs.registers)
    payers = links.groupBy("src").agg((F.count("*") > hubs.registers).alias("busy"))
    hot_keys = Lookup(payers.filter("busy"), "src")
    reversed_links = hot_keys.attach(links).selectExpr(
        "dst AS src", "src AS dst", "busy IS TRUE AS busy"
    )

    with Adjacency(reversed_links, weight=SKETCH_UPDATE_WEIGHT) as adjacency:
        initial_ranks = F.when(hub_index < 0, F.array("place")).otherwise(
            F.array("place", -1 - hub_index)
        )
        frontier = adjacency.enter(wallets).select(
            "id", F.lit(0).alias("hops"), initial_ranks.alias("places")
        )
        frontier, num_senders = (
            checkpoint(_repartition_by_wallet(frontier)),
            hubs.wallets,
        )
        tables = [(num_senders, frontier)]
        for hop in count(1):
            history = union_all(table for _, table in tables)
            messages = adjacency.follow(frontier).selectExpr(
                "dst AS id", "places", "busy"
            )
            if hubs.wallets > chunk_size and 2 * num_senders < hubs.wallets:
                receivers = messages.select("id").distinct().hint("shuffle_hash")
                history = history.join(receivers, "id", "left_semi")
            messages = (
                _preaggregate_skewed_updates(messages, hubs.registers)
                if hot_keys.counted
                else messages.drop("busy")
            )
            messages = messages.repartition("id").withColumn("hops", F.lit(hop))
            combined = _repartition_by_wallet(history.unionByName(messages))
            updates = combined.mapInArrow(
                lambda batches: hubs.sorted_gains(batches, chunk_size),
                SKETCH_UPDATES_SCHEMA,
            )
            updates, metrics = measured(
                checkpoint, _repartition_by_wallet(updates), **metric_exprs
            )
            hubs.grow((hub, ranks) for hub, *ranks in json.loads(metrics["hubs"]))
            tables.append((num_senders := metrics["senders"], updates))
            if not num_senders:
                hubs.finish()
                return adjacency.leave(union_all(table for _, table in tables))
            tables, frontier = _compact_tables(tables), updates.filter(hub_index < 0)


def _repartition_by_wallet(rows: DataFrame) -> DataFrame:
    """Repartition by ``id`` and sort within partitions.

    Spark skips the shuffle for DataFrames, and unions of them, that are already partitioned by it.
    """
    return rows.repartition("id").sortWithinPartitions("id")


def _compact_tables(tables: list[tuple[int, DataFrame]]) -> list[tuple[int, DataFrame]]:
    """Merge the smallest tables in a long ``(size, table)`` list, without rewriting large ones."""
    if len(tables) < 2 * TABLES_PER_MERGE:
        return tables
    tables = sorted(tables, key=lambda entry: entry[0])
    sizes, smallest = zip(*tables[:TABLES_PER_MERGE])
    return [
        (sum(sizes), checkpoint(_repartition_by_wallet(union_all(smallest)))),
        *tables[TABLES_PER_MERGE:],
    ]


def _preaggregate_skewed_updates(messages: DataFrame, num_registers: int) -> DataFrame:
    """Pre-aggregate messages to high-degree (``busy``) payers by register to avoid task skew."""
    exploded = messages.filter("busy").selectExpr("id", "explode(places) AS place")
    by_register = exploded.groupBy(
        "id", F.expr(f"if(place < 0, place, place % {num_registers})")
    )
    merged = by_register.agg(F.array(F.min("place")).alias("places")).select(
        "id", "places"
    )
    return messages.filter("NOT busy").drop("busy").union(merged)
