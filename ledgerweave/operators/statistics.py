"""Per-wallet aggregates, their distributions, and the top-ranked wallet for each measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.functions.values import is_close_to
from ledgerweave.graph import TransferGraph, stack_rows
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.ordered import with_running_aggregates
from ledgerweave.plans.storage import checkpoint

LARGEST, SMALLEST = 1, -1

# Maps each measure to the per-wallet column it ranks by and the sort direction.
MEASURES = {
    "top_spender": ("sent", LARGEST),
    "top_receiver": ("received", LARGEST),
    "top_fee_payer": ("fees", LARGEST),
    "least_fee_payer": ("fees", SMALLEST),
    "max_degree": ("degree", LARGEST),
    "max_in_degree": ("in_degree", LARGEST),
    "max_out_degree": ("out_degree", LARGEST),
}


def to_postings(transfers: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Split each transfer into a debit row for the sender and a credit row for the receiver."""
    null = F.lit(None)
    debit = dict(
        id="src", outgoing=F.lit(True), sent="amount", received=null, fees="fee"
    )
    credit = dict(
        id="dst", outgoing=F.lit(False), sent=null, received="amount", fees=null
    )
    return transfers.select(*extra_cols, stack_rows(debit, credit))


def build_posting_aggregates() -> list[Column]:
    """Return aggregates for ``to_postings`` rows. Sums skip nulls and are null if all inputs are."""
    return [
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.sum("fees").alias("fees"),
        F.count("*").alias("degree"),
        F.count_if(~F.col("outgoing")).alias("in_degree"),
        F.count_if("outgoing").alias("out_degree"),
    ]


def compute_wallet_totals(transfers: DataFrame) -> DataFrame:
    """Compute ``id, sent, received, fees, degree, in_degree, out_degree`` per wallet.

    Requires one scan and one shuffle.
    """
    return to_postings(transfers).groupBy("id").agg(*build_posting_aggregates())


def compute_wallet_flows(transfers: DataFrame) -> DataFrame:
    """Return ``id, sent, received, fees`` per wallet with a transfer. The sender pays the fee."""
    return compute_wallet_totals(transfers).select("id", "sent", "received", "fees")


def compute_wallet_degrees(
    transfers: DataFrame, wallets: DataFrame | None = None
) -> DataFrame:
    """Return ``id, degree, in_degree, out_degree`` per wallet.

    Pass ``wallets`` to include those without transfers, with zero degrees.
    """
    endpoints = transfers.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "id")
    )
    if wallets is not None:
        endpoints = union_all([endpoints, wallets.select("id")])
    return endpoints.groupBy("id").agg(
        F.count("incoming").alias("degree"),
        F.count_if(F.col("incoming") == 1).alias("in_degree"),
        F.count_if(F.col("incoming") == 0).alias("out_degree"),
    )


def unpivot_measures(
    totals: DataFrame, measures: Sequence[str] = tuple(MEASURES), by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot totals to ``id, measure, value, score``, where the highest ``score`` ranks first.

    Null values are not ranked, so a wallet that never sent cannot be the least fee payer.
    """

    def build_row(measure: str) -> dict[str, Column]:
        column, direction = MEASURES[measure]
        value = F.nullifzero(column) if column.endswith("degree") else F.col(column)
        value = value.cast("double")
        return {"measure": F.lit(measure), "value": value, "score": value * direction}

    return totals.select(*by, "id", stack_rows(*map(build_row, measures)))


def get_measure_leaders(
    totals: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``measure, id, value`` for the top wallet per measure; see ``unpivot_measures``.

    Sums that differ only by rounding error are tied, and ties are broken by smallest id. ``by``
    lists calendar period columns to rank within; one best score per period and measure is broadcast.
    """
    group_keys = [*by, "measure"]
    scores = unpivot_measures(checkpoint(totals), measures, by)
    best_scores = scores.groupBy(*group_keys).agg(F.max("score").alias("best"))
    tied = scores.join(F.broadcast(best_scores), group_keys).filter(
        is_close_to("score", "best")
    )
    return tied.groupBy(*group_keys).agg(
        F.min("id").alias("id"), F.min_by("value", "id").alias("value")
    )


def get_wallet_extremes(
    graph: TransferGraph, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return ``measure, id, address, value`` for each measure; see ``get_measure_leaders``."""
    required_cols = dict.fromkeys(MEASURES[measure][0] for measure in measures)
    leaders = get_measure_leaders(
        compute_wallet_totals(graph.transfers).select("id", *required_cols), measures
    )
    with_addresses = graph.with_few_addresses(leaders, address="id")
    return with_addresses.select("measure", "id", "address", "value")


def compute_degree_distribution(graph: TransferGraph) -> DataFrame:
    """Count wallets per ``in``, ``out`` and ``both`` degree, with the share at or above each.

    The windows run over the histogram, which is small: E edges allow only about 2 * sqrt(E)
    distinct degrees.
    """
    directions = {"in": "in_degree", "out": "out_degree", "both": "degree"}
    rows = [
        {"direction": F.lit(name), "degree": degree}
        for name, degree in directions.items()
    ]
    degrees = compute_wallet_degrees(graph.transfers, graph.wallets).select(
        stack_rows(*rows)
    )
    histogram = degrees.groupBy("direction", "degree").agg(
        F.count("*").alias("wallets")
    )
    window = Window.partitionBy("direction")
    running_count = F.sum("wallets").over(window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "share_at_least", running_count / F.sum("wallets").over(window)
    )


def compute_flow_concentration(transfers: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top 1% share of amounts sent, amounts received and fees.

    Only positive values are included. Wallets with equal totals occupy consecutive ranks, so both
    metrics can be derived from each distinct total, its wallet count and its last rank.
    """
    values = transfers.select(
        stack_rows(
            {"measure": F.lit("sent"), "id": "src", "value": "amount"},
            {"measure": F.lit("received"), "id": "dst", "value": "amount"},
            {"measure": F.lit("fees"), "id": "src", "value": "fee"},
        )
    ).filter("value > 0")
    totals = values.groupBy("measure", "id").agg(F.sum("value").alias("value"))
    histogram = checkpoint(
        totals.groupBy("measure", "value").agg(F.count("*").alias("holders"))
    )

    value, holders, last_rank, wallets = map(
        F.col, ("value", "holders", "last_rank", "wallets")
    )
    measure_totals = histogram.groupBy("measure").agg(
        F.sum(holders).alias("wallets"), F.sum(value * holders).alias("total")
    )
    ranked = with_running_aggregates(
        histogram, ["measure"], ["value"], sums={"last_rank": holders}
    )
    top_percent_count = F.least(holders, last_rank - (wallets - F.ceil(wallets / 100)))
    return (
        ranked.join(F.broadcast(measure_totals), "measure")
        .groupBy("measure", "wallets", "total")
        .agg(
            F.sum(value * holders * (2 * last_rank - holders - wallets)).alias(
                "spread"
            ),
            F.sum(F.when(top_percent_count > 0, value * top_percent_count)).alias(
                "top"
            ),
        )
        .selectExpr(
            "measure",
            "wallets",
            "total",
            "spread / (wallets * total) AS gini",
            "top / total AS top_percent_share",
        )
    )
