"""Cluster wallets into segments of similar behaviour with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.learning.features import standardize_columns
from ledgerweave.operators.statistics import compute_wallet_totals
from ledgerweave.plans.storage import store

SEGMENT_FEATURES = ("sent", "received", "fees", "out_degree", "in_degree")


def segment_wallets(
    transfers: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return ``id, segment, distance`` for every wallet with a transfer.

    Wallets are clustered on log-transformed, standardized ``SEGMENT_FEATURES``. Null and negative
    amounts and fees count as 0. ``distance`` is the Euclidean distance to the segment's centroid.
    """
    clipped = transfers.withColumns(
        {name: F.greatest(name, F.lit(0.0)) for name in ("amount", "fee")}
    )
    log_features = [
        F.log1p(F.zeroifnull(name)).alias(name) for name in SEGMENT_FEATURES
    ]
    features = standardize_columns(
        compute_wallet_totals(clipped).select("id", *log_features), SEGMENT_FEATURES
    )
    if features.isEmpty():
        return features.selectExpr("id", "0 AS segment", "0d AS distance")

    features = features.withColumn(
        "features", array_to_vector(F.array(*SEGMENT_FEATURES))
    )
    # The block solver fails when there are fewer distinct feature vectors than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    )
    assignments = store(k_means.fit(features).transform(features).drop("features"))
    centroids = assignments.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in SEGMENT_FEATURES]
    )
    squared_distance = sum(
        F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in SEGMENT_FEATURES
    )
    with_centroids = assignments.join(F.broadcast(centroids), "segment")
    return with_centroids.select(
        "id", "segment", F.sqrt(squared_distance).alias("distance")
    )
