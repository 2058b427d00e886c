"""Queries that fit a model to the ledger and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.learning import (
    anomalies,
    classification,
    embeddings,
    fees,
    payees,
    segments,
)
from ledgerweave.queries.inputs import read_transactions
from ledgerweave.sources.tables import read_table


def classify_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each wallet's type with a classifier trained on analyst tags."""
    transfers, tags = (
        read_table(spark, folder, name) for name in ("transfers", "wallet_tags")
    )
    return classification.classify_wallets(transfers, tags)


def segment_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets into eight segments by flow and degree features."""
    return segments.segment_wallets(read_table(spark, folder, "transfers"))


def wallet_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 32-dimensional wallet embeddings that capture graph proximity."""
    return embeddings.compute_wallet_embeddings(read_table(spark, folder, "transfers"))


def wallet_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank active wallets by descending anomaly score, with the main reason for each score."""
    return anomalies.score_wallet_anomalies(TransferGraph.read(spark, folder))


def predict_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each sender's top ten new payees from the history and evaluate against the feed."""
    predictions = payees.predict_payees(read_table(spark, folder, "transfers"))
    return payees.mark_hits(predictions, read_table(spark, folder, "transfer_feed"))


def predict_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fees for the feed's last three days with a model trained on the earlier days."""
    return fees.predict_fees(read_transactions(spark, folder))
