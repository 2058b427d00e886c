"""Node embeddings that map wallets close in the graph to similar low-dimensional vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.chance import uniform
from ledgerweave.graph import stack_rows
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import repeat


def compute_wallet_embeddings(
    transfers: DataFrame, dimensions: int = 32, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``id, embedding`` with unit L2 norm for every wallet with a neighbour.

    Vectors are initialized randomly, and each iteration replaces a wallet's vector with the
    normalized sum of its own and its neighbours'. This is a random projection of its short random
    walk distribution (Chen et al., 2019), so no model has to fit on a single machine. Each
    dimension is a separate column, so the sums are partially aggregated before the shuffle.
    """
    dim_columns = [f"x{dim}" for dim in range(dimensions)]
    receiver = F.col("dst").alias("id")
    sums = [F.expr(f"sum({x}) AS {x}") for x in dim_columns]
    l2_norm = F.sqrt(F.expr(" + ".join(f"{x} * {x}" for x in dim_columns)))

    def normalize(vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("length", l2_norm).selectExpr(
            "id", *[f"{x} / length AS {x}" for x in dim_columns]
        )

    endpoints = ("src", "dst")
    edges_and_self_loops = stack_rows(
        *[{"src": a, "dst": b} for a in endpoints for b in endpoints]
    )
    edges = transfers.filter("src != dst").select(edges_and_self_loops).distinct()
    with Adjacency(edges, weight=dimensions) as adjacency:
        wallets = adjacency.edges.select(F.col("src").alias("id")).distinct()
        random_init = [
            (uniform("id", F.lit(f"{seed} {x}")) - 0.5).alias(x) for x in dim_columns
        ]
        vectors = repeat(
            normalize(wallets.select("id", *random_init)),
            lambda vectors: normalize(
                adjacency.follow(vectors).groupBy(receiver).agg(*sums)
            ),
            iterations,
        )
        return adjacency.leave(vectors).select(
            "id", F.array(*dim_columns).alias("embedding")
        )
