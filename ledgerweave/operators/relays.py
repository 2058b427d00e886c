"""Detect chains of relay wallets, which each receive from one wallet and send to one other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import stack_rows
from ledgerweave.plans.storage import iter_self_join_checkpointers, measured, store


def find_relays(transfers: DataFrame) -> DataFrame:
    """Return ``id, payer, payee`` for wallets with exactly one payer and one different payee."""
    null = F.lit(None)
    counterparties = transfers.filter("src != dst").select(
        stack_rows(
            dict(id="src", payer=null, payee="dst"),
            dict(id="dst", payer="src", payee=null),
        )
    )
    single_value_aggs = [
        F.when(F.min(role) == F.max(role), F.min(role)).alias(role)
        for role in ("payer", "payee")
    ]
    return counterparties.groupBy("id").agg(*single_value_aggs).filter("payer != payee")


def find_relay_chains(transfers: DataFrame, min_relays: int = 3) -> DataFrame:
    """Return ``first_id, last_id, relays, payer_id, payee_id`` for every maximal relay chain.

    Uses pointer jumping: each relay tracks the segment starting at it and doubles it by appending
    the next segment, so n relays take log n joins. All join keys are unique. While any chain is
    incomplete, each iteration closes at least one segment; if none closes, only cycles remain.
    """
    relays = store(find_relays(transfers))
    has_successor = relays.selectExpr("payer AS id", "true AS open")
    has_predecessor = relays.selectExpr("payee AS id").distinct()
    segments = relays.join(has_successor.distinct(), "id", "left").selectExpr(
        "id", "id AS last_id", "1L AS relays", "payee", "open IS NOT NULL AS open"
    )

    prev_open_count = None
    for checkpointer in iter_self_join_checkpointers():
        segments, metrics = measured(checkpointer, segments, open=F.count_if("open"))
        if metrics["open"] in (0, prev_open_count):
            break
        prefixes = segments.filter("open").selectExpr(
            "id AS start", "relays AS so_far", "payee AS id"
        )
        extended = prefixes.join(segments, "id").selectExpr(
            "start AS id", "last_id", "so_far + relays AS relays", "payee", "open"
        )
        segments = segments.filter("NOT open").unionByName(extended)
        prev_open_count = metrics["open"]

    chain_heads = relays.join(has_predecessor, "id", "left_anti").select("id", "payer")
    chains = chain_heads.join(segments.filter(F.col("relays") >= min_relays), "id")
    return chains.selectExpr(
        "id AS first_id", "last_id", "relays", "payer AS payer_id", "payee AS payee_id"
    )
