"""Rank wallets by an anomaly score over their flow, fee and neighbourhood features."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import TransferGraph
from ledgerweave.learning.features import (
    FEATURE_DECIMALS,
    standardize_columns,
    build_wallet_features,
)
from ledgerweave.plans.ordered import with_row_number
from ledgerweave.plans.storage import store

ANOMALY_FEATURES = (
    "out_total",
    "in_total",
    "out_transfers",
    "in_transfers",
    "out_largest_fee",
    "self_transfers",
    "payees",
    "payers",
    "mutual_contacts",
    "clustering",
)

# Regularization added to the diagonal, so that nearly collinear features can't inflate the score.
RIDGE = 0.05


def score_wallet_anomalies(graph: TransferGraph) -> DataFrame:
    """Return ``position, id, address, score, reason, deviation`` for every wallet with a transfer.

    ``score`` is the Mahalanobis distance over ``ANOMALY_FEATURES``, so it captures both rare values
    and rare combinations, such as large payments without income. ``reason`` is the feature that
    deviates most from its expected value given the other features, and ``deviation`` is that signed
    residual in standard deviations. Position 1 is the most anomalous wallet.
    """
    features = standardize_columns(
        build_wallet_features(graph.transfers).select("id", *ANOMALY_FEATURES),
        ANOMALY_FEATURES,
    )
    precision = np.linalg.inv(
        _compute_correlation_matrix(features) + RIDGE * np.eye(len(ANOMALY_FEATURES))
    )
    residuals = {
        f"residual_{name}": sum(
            F.col(other) * float(weight) for other, weight in zip(ANOMALY_FEATURES, row)
        )
        for name, row in zip(ANOMALY_FEATURES, precision)
    }
    squared_distance = sum(
        F.col(name) * F.col(f"residual_{name}") for name in ANOMALY_FEATURES
    )

    deviations = []
    for name, scale in zip(ANOMALY_FEATURES, np.sqrt(precision.diagonal())):
        deviation = F.col(f"residual_{name}") / float(scale)
        deviations.append(
            F.struct(
                F.abs(deviation),
                F.lit(name).alias("reason"),
                deviation.alias("deviation"),
            )
        )
    scored = features.withColumns(residuals).select(
        "id",
        F.round(F.sqrt(F.abs(squared_distance)), FEATURE_DECIMALS).alias("score"),
        F.greatest(*deviations).alias("largest"),
    )
    scored = graph.with_addresses(scored, address="id")
    scored = store(
        scored.select("id", "address", "score", "largest.reason", "largest.deviation")
    )
    return with_row_number(scored, [F.desc("score"), "id"], "position").select(
        "position", *scored.columns
    )


def _compute_correlation_matrix(features: DataFrame) -> np.ndarray:
    index_pairs = list(
        itertools.combinations_with_replacement(range(len(ANOMALY_FEATURES)), 2)
    )
    products = [
        f"zeroifnull(avg({ANOMALY_FEATURES[row]} * {ANOMALY_FEATURES[column]}))"
        for row, column in index_pairs
    ]
    matrix = np.empty((len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)))
    for (row, column), value in zip(
        index_pairs, features.selectExpr(*products).first()
    ):
        matrix[row, column] = matrix[column, row] = value
    return matrix
