"""Data quality checks for wallet and transfer defects that would distort an analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.values import is_valid_amount
from ledgerweave.graph import TransferGraph, explode_endpoints
from ledgerweave.plans.iteration import union_all
from ledgerweave.sources.tables import TRANSFER_COLUMNS


def audit_integrity(graph: TransferGraph) -> DataFrame:
    """Return ``finding, n`` for ten data quality checks, with a count of 0 for those that pass."""
    wallets = graph.wallets.select("id", "address", F.lit(True).alias("listed"))
    endpoints = (
        explode_endpoints(graph.transfers).distinct().withColumn("listed", F.lit(False))
    )
    per_id = (
        union_all([wallets, endpoints])
        .groupBy("id")
        .agg(
            F.count_if("listed").alias("rows"),
            F.count("address").alias("addresses"),
            (F.min("address") != F.max("address")).alias("conflicting"),
            F.bool_or(~F.col("listed")).alias("active"),
        )
    )
    per_address = (
        graph.wallets.dropna(subset="address")
        .groupBy("address")
        .agg((F.min("id") != F.max("id")).alias("shared"))
    )
    per_transfer = graph.transfers.groupBy(*TRANSFER_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    copies = F.col("copies")
    return union_all(
        [
            _count_findings(
                per_id,
                null_addresses=F.sum(F.col("rows") - F.col("addresses")),
                repeated_ids=F.count_if(F.col("rows") > 1),
                conflicting_ids=F.count_if("conflicting"),
                unlisted_endpoints=F.count_if(F.col("rows") == 0),
                isolated_wallets=F.count_if(~F.col("active")),
            ),
            _count_findings(per_address, shared_addresses=F.count_if("shared")),
            _count_findings(
                per_transfer,
                self_loops=F.sum(F.when(F.col("src") == F.col("dst"), copies)),
                repeated_transfers=F.sum(copies - 1),
                unusable_amounts=F.sum(F.when(~is_valid_amount("amount"), copies)),
                unusable_fees=F.sum(F.when(~is_valid_amount("fee"), copies)),
            ),
        ]
    )


def _count_findings(df: DataFrame, **count_exprs: Column) -> DataFrame:
    totals = df.agg(
        *[F.zeroifnull(expr).alias(name) for name, expr in count_exprs.items()]
    )
    return totals.unpivot([], list(count_exprs), "finding", "n")
