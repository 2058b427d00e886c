"""Counterparty analysis: transfers aggregated by wallet pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.graph import TransferGraph, stack_rows
from ledgerweave.plans.ordered import get_top_n_per_group


def compute_pair_flows(transfers: DataFrame) -> DataFrame:
    """Return one weighted edge per ordered pair, with the reverse transfer count and amount."""
    per_asset = transfers.groupBy("src", "dst", "asset").agg(
        F.count("*").alias("transfers"),
        F.sum("amount").alias("amount"),
        F.sum("fee").alias("fees"),
        F.min("fee").alias("min_fee"),
    )
    links = per_asset.groupBy("src", "dst").agg(
        *[F.sum(name).alias(name) for name in ("transfers", "amount", "fees")],
        F.min("min_fee").alias("min_fee"),
        F.count("asset").alias("assets"),
    )
    # A window partition holds both directions of a pair, or a self-loop, which is its own reverse.
    pair_window = Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst"))
    src_is_smaller = F.col("src") < F.col("dst")
    reverse_exprs = {
        f"back_{name}": F.when(
            src_is_smaller, F.max_by(name, "src").over(pair_window)
        ).otherwise(F.min_by(name, "src").over(pair_window))
        for name in ("transfers", "amount")
    }
    has_reverse = (F.count("*").over(pair_window) == 2) | (F.col("src") == F.col("dst"))
    flows = links.withColumns(
        {name: F.when(has_reverse, expr) for name, expr in reverse_exprs.items()}
    )
    return flows.fillna(0, "back_transfers")


def get_top_counterparties(graph: TransferGraph, top_n: int = 3) -> DataFrame:
    """Return each wallet's most frequent payees (``out``) and payers (``in``), with their share."""
    links = graph.transfers.filter("src != dst").groupBy("src", "dst").count()
    counterparties = links.select(
        stack_rows(
            {"id": "src", "direction": F.lit("out"), "counterparty": "dst"},
            {"id": "dst", "direction": F.lit("in"), "counterparty": "src"},
        ),
        F.col("count").alias("transfers"),
    )
    group_cols = ["id", "direction"]
    totals = counterparties.groupBy(*group_cols).agg(F.sum("transfers").alias("total"))
    top_ranked = get_top_n_per_group(
        counterparties, group_cols, [F.desc("transfers"), "counterparty"], top_n
    )
    return graph.with_addresses(
        top_ranked.join(totals, group_cols), address="counterparty"
    ).selectExpr(
        *group_cols,
        "position",
        "counterparty",
        "address",
        "transfers",
        "transfers / total AS share",
    )
