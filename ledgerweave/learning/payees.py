"""Link prediction: rank the new wallets each sender is most likely to pay next.

Candidates come from three ranked lists: global popularity, popularity within the sender's
community, and the sender's own payers (reciprocity). Popularity is the share of a group that
transacts with a wallet. A candidate's score is its maximum across the lists, so the best new payees
must be near the top of one of them. This gives the exact top N without a sender-wallet cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import (
    add_reverse_edges,
    directed_links,
    count_neighbours,
    stack_rows,
    undirected_links,
)
from ledgerweave.operators.communities import elect_labels
from ledgerweave.operators.statistics import compute_wallet_degrees
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import with_row_number, get_top_n_per_group
from ledgerweave.plans.sizes import fixed_partitions
from ledgerweave.plans.storage import measured, store

COMMUNITY_ITERATIONS = 4
VOTES_PER_WALLET = 1_000_000
RANKS_PER_CHUNK = 10_000

# Approximate probabilities of a first payment to a wallet that the whole community transacts with,
# and to one of the sender's own payers.
COMMUNITY_PROBABILITY = 0.5
RECIPROCITY_PROBABILITY = 0.1

# Pseudocount added to community sizes to smooth the noisy shares of very small communities.
PRIOR_MEMBERS = 2


def predict_payees(transfers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each sender's ``top_n`` most likely new payees as ``src, position, dst``."""
    paid_pairs = store(directed_links(transfers))
    degrees, totals = measured(
        store,
        compute_wallet_degrees(paid_pairs),
        senders=F.expr("count_if(out_degree > 0)"),
    )
    edges = store(undirected_links(paid_pairs))
    communities = Lookup(_detect_communities(edges), "id")

    popularity = (F.col("in_degree") / totals["senders"]).alias("score")
    global_scores = degrees.select(
        F.expr("true AS everyone"),
        F.expr("0L AS label"),
        F.expr("id AS dst"),
        popularity,
    )
    rankings = store(
        global_scores.unionByName(_score_community_payees(edges, communities))
    )
    rankings = with_row_number(
        rankings, [F.desc("score"), "dst"], "place", ["everyone", "label"]
    )

    senders = degrees.filter("out_degree > 0").join(communities.plain, "id")
    # Over-fetch by out_degree + 1: only existing payees and the sender itself get filtered out.
    lookup_keys = _explode_ranks(senders, F.col("out_degree") + 1 + top_n).select(
        F.col("id").alias("src"),
        "place",
        stack_rows(
            dict(everyone=F.lit(True), label=F.lit(0)),
            dict(everyone=F.lit(False), label="label"),
        ),
    )
    popular = Lookup(rankings, "everyone", "label", "place").attach(
        lookup_keys, how="inner"
    )
    payers = Lookup(senders.select("id"), "id").attach(
        paid_pairs.toDF("dst", "src"), "src", "left_semi"
    )
    payers = payers.withColumn("score", F.lit(RECIPROCITY_PROBABILITY))
    scores = (
        union_all([popular, payers])
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"))
    )
    new_payees = scores.filter("src != dst").join(
        paid_pairs, ["src", "dst"], "left_anti"
    )
    top_payees = get_top_n_per_group(
        new_payees, ["src"], [F.desc("score"), "dst"], top_n
    )
    return top_payees.select("src", "position", "dst")


def mark_hits(predictions: DataFrame, future_transfers: DataFrame) -> DataFrame:
    """Add ``hit``: whether ``future_transfers`` has a transfer from ``src`` to ``dst``."""
    actual_pairs = directed_links(future_transfers).withColumn("hit", F.lit(True))
    evaluated = predictions.join(actual_pairs, ["src", "dst"], "left").fillna(
        False, "hit"
    )
    return evaluated.select(*predictions.columns, "hit")


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Run label propagation with votes weighted by inverse degree, so that hubs don't dominate."""
    with_degrees = Lookup(count_neighbours(edges), "id").attach(
        add_reverse_edges(edges), "src"
    )
    votes = F.ceil(VOTES_PER_WALLET / F.col("neighbours")).alias("votes")
    return elect_labels(with_degrees.select("src", "dst", votes), COMMUNITY_ITERATIONS)


def _score_community_payees(edges: DataFrame, communities: Lookup) -> DataFrame:
    sizes = Lookup(
        communities.table.groupBy("label").agg(F.count("*").alias("size")), "label"
    )
    counterparties = communities.attach(add_reverse_edges(edges), "src").select(
        "dst", "label"
    )
    candidates = counterparties.unionByName(
        communities.table.withColumnRenamed("id", "dst")
    )
    share = F.col("count") / (F.col("size") + PRIOR_MEMBERS)
    return sizes.attach(candidates.groupBy("label", "dst").count()).select(
        F.lit(False).alias("everyone"),
        "label",
        "dst",
        (COMMUNITY_PROBABILITY * share).alias("score"),
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row over ``place`` 1 to ``max_rank``, in chunks to avoid skew from hubs."""
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_CHUNK)))
    partitions = fixed_partitions(df.sparkSession)
    chunks = df.withColumn("start", chunk_starts).repartition(partitions, "id", "start")
    ranks = F.sequence(
        "start", F.least(F.col("start") + (RANKS_PER_CHUNK - 1), max_rank)
    )
    return chunks.withColumn("place", F.explode(ranks))
