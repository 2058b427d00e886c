"""Wallet features derived from transfer activity and graph structure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.values import TIE_TOLERANCE
from ledgerweave.graph import add_reverse_edges
from ledgerweave.operators.triangles import clustering, count_triangles_and_neighbours
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sessions import run_concurrently
from ledgerweave.plans.storage import store

NATIVE_ASSET = "COIN"

# Floating-point sums depend on summation order; rounding keeps models reproducible.
FEATURE_DECIMALS = 6


def build_wallet_features(transfers: DataFrame) -> DataFrame:
    """Return ``id`` and non-null numeric features for every wallet with a transfer."""
    behaviour, counterparties, triangles = run_concurrently(
        transfers.sparkSession,
        lambda: store(_build_behaviour_features(transfers)),
        lambda: store(_build_counterparty_features(transfers)),
        lambda: store(
            count_triangles_and_neighbours(transfers).select("id", clustering())
        ),
    )
    features = behaviour.join(counterparties, "id", "left").join(
        triangles, "id", "left"
    )
    rounded = {
        name: F.round(F.zeroifnull(name), FEATURE_DECIMALS)
        for name in features.columns[1:]
    }
    return features.withColumns(rounded)


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale the columns to mean 0 and population variance 1; a constant column becomes 0."""
    moments = {name: F.array(F.avg(name), F.stddev_pop(name)) for name in columns}
    df = store(df)
    stats = df.agg(*moments.values()).first()

    def standardize(name: str, mean: float | None, stddev: float | None) -> Column:
        if not stddev or stddev <= TIE_TOLERANCE * abs(mean):
            return F.lit(0.0)
        return (F.col(name) - mean) / stddev

    return df.withColumns(
        {name: standardize(name, *pair) for name, pair in zip(columns, stats)}
    )


def _build_behaviour_features(transfers: DataFrame) -> DataFrame:
    features = {"self_transfers": F.log1p(F.count_if(F.expr("forward AND src = dst")))}
    for direction, condition in (("out", F.col("forward")), ("in", ~F.col("forward"))):
        amount = F.when(condition & (F.col("amount") > 0), F.col("amount"))
        fee = F.when(condition & (F.col("fee") > 0), F.col("fee"))
        is_token = F.when(condition, F.col("asset") != NATIVE_ASSET).cast("double")
        features |= {
            f"{direction}_transfers": F.log1p(F.count_if(condition)),
            f"{direction}_total": F.log1p(F.sum(amount)),
            f"{direction}_amount_level": F.avg(F.log(amount)),
            f"{direction}_amount_spread": F.stddev_pop(F.log(amount)),
            f"{direction}_fee_level": F.avg(F.log(fee)),
            f"{direction}_fee_spread": F.stddev_pop(F.log(fee)),
            f"{direction}_largest_fee": F.log1p(F.max(fee)),
            f"{direction}_token_share": F.avg(is_token),
        }
    by_wallet = add_reverse_edges(transfers).groupBy(F.col("src").alias("id"))
    return by_wallet.agg(*[feature.alias(name) for name, feature in features.items()])


def _build_counterparty_features(transfers: DataFrame) -> DataFrame:
    pairs = add_reverse_edges(transfers.filter("src != dst")).groupBy(
        F.col("src").alias("id"), "dst"
    )
    pairs = store(
        pairs.agg(
            F.bool_or("forward").alias("payee"), F.expr("bool_or(NOT forward) AS payer")
        )
    )
    log_degrees = Lookup(
        pairs.groupBy("id").agg(F.log(F.count("*")).alias("busyness")), "id"
    )

    features = {"mutual_contacts": F.log1p(F.count_if(F.col("payee") & F.col("payer")))}
    for role in ("payee", "payer"):
        counterparty_log_degree = F.when(F.col(role), F.col("busyness"))
        features |= {
            f"{role}s": F.log1p(F.count_if(role)),
            f"{role}_busyness": F.avg(counterparty_log_degree),
            f"busiest_{role}": F.max(counterparty_log_degree),
            f"quietest_{role}": F.min(counterparty_log_degree),
        }
    by_wallet = log_degrees.attach(pairs, "dst").groupBy("id")
    return by_wallet.agg(*[feature.alias(name) for name, feature in features.items()])
