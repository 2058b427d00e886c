"""Approximate queries over the full transfer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.estimates import reach, similarity, summaries
from ledgerweave.estimates.betweenness import betweenness
from ledgerweave.estimates.triangle_total import estimate_triangle_count
from ledgerweave.operators.diameter import estimate_diameter
from ledgerweave.sources.tables import read_table


def approx_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct payees and payers per wallet."""
    return summaries.estimate_counterparty_counts(
        read_table(spark, folder, "transfers")
    )


def approx_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper fee quantiles per asset."""
    return summaries.estimate_fee_quantiles(read_table(spark, folder, "transfers"))


def approx_triangle_total(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the triangle count and the global clustering coefficient."""
    return estimate_triangle_count(read_table(spark, folder, "transfers"))


def approx_hop_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of reachable pairs within each hop count, and the effective diameter."""
    return reach.estimate_hop_plot(read_table(spark, folder, "transfers"))


def approx_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each wallet's number of reachable wallets and its closeness centrality."""
    return reach.estimate_closeness(read_table(spark, folder, "transfers"))


def approx_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each wallet's betweenness centrality."""
    return betweenness(read_table(spark, folder, "transfers"))


def approx_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """Find a wallet pair whose fee-weighted distance is at least half the diameter."""
    return estimate_diameter(read_table(spark, folder, "transfers"))


def similar_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Match each wallet to another with a near-identical set of counterparties."""
    return similarity.find_similar_wallets(read_table(spark, folder, "transfers"))
