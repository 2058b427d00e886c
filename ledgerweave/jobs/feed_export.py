"""Export the transaction feed as the two text files that the report job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import TransferGraph, get_min_address_per_id
from ledgerweave.operators.timeline import transactions
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import with_row_number
from ledgerweave.plans.storage import scratch_scope, store
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.text import parse_transfers, parse_wallets, read_lines


def export_feed(
    feed: DataFrame, wallets: DataFrame, output: OutputFolder
) -> TransferGraph:
    """Save ``wallets.tsv`` and ``transactions.tsv``, and return the graph as read back from them.

    Transactions missing an amount, fee or hash are dropped, as the line format requires all three.
    Wallets are renumbered from 0 by first occurrence: by time, then hash, sender before receiver.
    A wallet without an address keeps its number but is omitted from ``wallets.tsv``.
    """
    spark = output.spark
    with scratch_scope(spark):
        complete = (
            feed.filter("tx_hash != ''")
            .dropna(subset=["amount", "fee"])
            .drop("seen_at")
        )
        exported = store(transactions(complete))
        endpoints = exported.selectExpr("*", "posexplode(array(src, dst)) AS (end, id)")
        first_seen = endpoints.groupBy("id").agg(
            F.min(F.struct("block_time", "tx_hash", "end")).alias("at")
        )
        ranked = with_row_number(store(first_seen), ["at"], "place")
        id_map = Lookup(ranked.selectExpr("id", "place - 1 AS number"), "id")

        addresses = get_min_address_per_id(wallets.filter("address != ''")).join(
            id_map.plain, "id"
        )
        wallets_path = output.tsv("wallets", addresses.select("number", "address"))
        fields = "src_number", "dst_number", "amount", "fee", "tx_hash", "asset"
        renumbered = id_map.attach_to_each(exported).select(*fields)
        transfers_path = output.tsv("transactions", renumbered)
    return TransferGraph(
        parse_wallets(read_lines(spark, wallets_path)).accepted(),
        parse_transfers(read_lines(spark, transfers_path)).accepted(),
    )
