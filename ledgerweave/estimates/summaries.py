"""Per-wallet and per-asset metrics from mergeable sketches: one scan and one small shuffle each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.values import asset_name
from ledgerweave.graph import add_reverse_edges

FEE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_counterparty_counts(
    transfers: DataFrame, precision: int = 14
) -> DataFrame:
    """Return ``id, payees, payers``: approximate distinct counterparty counts per wallet.

    The standard error is ``1.04 / sqrt(2 ** precision)``. The HyperLogLog sketches stay small and
    nearly exact for the many wallets with few counterparties.
    """
    filters = {"payees": F.col("forward"), "payers": ~F.col("forward")}
    estimates = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(condition, F.col("dst")), precision)
        ).alias(name)
        for name, condition in filters.items()
    ]
    return (
        add_reverse_edges(transfers).groupBy(F.col("src").alias("id")).agg(*estimates)
    )


def estimate_fee_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the exact fee count and maximum per asset, plus approximate fee quantiles.

    The quantiles have a relative rank error of at most ``1 / accuracy``.
    """
    fees_by_asset = transfers.dropna(subset="fee").groupBy(asset_name())
    summary = fees_by_asset.agg(
        F.count("*").alias("transfers"),
        F.max("fee").alias("max_fee"),
        F.percentile_approx("fee", list(FEE_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(FEE_QUANTILES)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")
