"""Cluster wallets by likely owner, based on shared exchange deposit wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import (
    add_reverse_edges,
    directed_links,
    explode_endpoints,
    count_neighbours,
    undirected_links,
)
from ledgerweave.operators.components import (
    DEFAULT_HUB_THRESHOLD,
    build_component_mapping,
    with_component,
)
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import store


def find_deposit_wallets(
    links: DataFrame, hub_neighbours: int = DEFAULT_HUB_THRESHOLD
) -> DataFrame:
    """Return ``id, hub_id`` for wallets that receive only from non-hubs and send only to one hub.

    ``links`` are distinct directed pairs. A hub has more than ``hub_neighbours`` counterparties.
    """
    high_degree = count_neighbours(undirected_links(links)).filter(
        F.col("neighbours") > hub_neighbours
    )
    hubs = Lookup(high_degree.selectExpr("id", "true AS hub"), "id")
    non_hub_links = hubs.attach_to_each(add_reverse_edges(links)).filter(
        "src_hub IS NULL"
    )
    wallets = non_hub_links.groupBy(F.col("src").alias("id")).agg(
        F.count_if("forward").alias("payees"),
        F.count_if(~F.col("forward")).alias("payers"),
        F.expr("every(forward = (dst_hub IS NOT NULL)) AS only_into_hubs"),
        F.expr("max(dst) FILTER (WHERE forward) AS hub_id"),
    )
    return wallets.filter("payees = 1 AND payers > 0 AND only_into_hubs").select(
        "id", "hub_id"
    )


def find_deposit_owners(
    transfers: DataFrame, hub_neighbours: int = DEFAULT_HUB_THRESHOLD
) -> DataFrame:
    """Return ``id, owner_id, group_size, deposits, hub_id`` for every wallet with a transfer.

    An exchange assigns each customer a deposit wallet, so that wallet and its payers form a group,
    and overlapping groups are merged. ``owner_id`` is the group's smallest id and ``deposits`` is
    its number of deposit wallets. ``hub_id`` is only set for deposit wallets.
    """
    links = store(directed_links(transfers))
    deposits = Lookup(find_deposit_wallets(links, hub_neighbours), "id")
    components = build_component_mapping(deposits.attach(links, "dst", "left_semi"))
    wallets = explode_endpoints(transfers).distinct().join(deposits.plain, "id", "left")
    members = store(
        with_component(components, wallets).withColumnRenamed("component", "owner_id")
    )
    group_stats = members.groupBy("owner_id").agg(
        F.count("*").alias("group_size"), F.count("hub_id").alias("deposits")
    )
    enriched = Lookup(group_stats, "owner_id").attach(members)
    return enriched.select("id", "owner_id", "group_size", "deposits", "hub_id")
