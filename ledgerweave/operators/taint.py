"""FIFO taint analysis: the share of each wallet's funds that originates from watched wallets.

Every payment from a watched wallet is fully tainted. Any other payment spends its sender's oldest
unspent receipts from strictly earlier blocks and inherits their weighted average taint. Any
shortfall is drawn from the opening balance held before the feed began, which is treated as clean.
Taint therefore never propagates backward in time and is never double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.values import TIE_TOLERANCE
from ledgerweave.graph import stack_rows
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import with_running_aggregates, get_top_n_per_group
from ledgerweave.plans.storage import discard, measured, store

# Defer substitution for equations with more unknowns than this, to limit growth in the term count.
UNKNOWN_COUNT_THRESHOLD = 8


def compute_taint_shares(transactions: DataFrame, watched: DataFrame) -> DataFrame:
    """Return taint metrics for each wallet that sent or received funds.

    ``received`` and ``sent`` are its totals, ``tainted_received`` and ``tainted_sent`` are their
    tainted portions, and ``tainted_held`` is the remaining tainted balance. ``taint_share`` is the
    tainted fraction of its receipts, or 1 if the wallet itself is ``watched``.
    """
    watchlist = Lookup(watched.selectExpr("id", "true AS watched"), "id")
    transfers = transactions.filter("amount > 0 AND src != dst")
    transfers = transfers.select("src", "dst", "amount", "tx_hash", "block_time")
    transfers = store(watchlist.attach(transfers, "src").fillna(False, "watched"))

    seeds = transfers.filter("watched").selectExpr("tx_hash AS dst", "amount AS share")
    tainted = _solve_linear_system(
        union_all([build_funding_links(transfers), seeds])
    ).toDF("tx_hash", "value")

    taint = F.least(F.zeroifnull("value"), "amount")
    zero = F.lit(0.0)
    postings = transfers.join(tainted, "tx_hash", "left").select(
        stack_rows(
            dict(
                id="dst",
                received="amount",
                tainted_received=taint,
                sent=zero,
                tainted_sent=zero,
            ),
            dict(
                id="src",
                received=zero,
                tainted_received=zero,
                sent="amount",
                tainted_sent=taint,
            ),
        )
    )
    amount_cols = postings.columns[1:]
    totals = postings.groupBy("id").agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    return totals.join(watchlist.plain, "id", "left").selectExpr(
        "id",
        "watched IS NOT NULL AS watched",
        *amount_cols,
        "greatest(tainted_received - tainted_sent, 0d) AS tainted_held",
        "if(watched, 1d, zeroifnull(try_divide(tainted_received, received))) AS taint_share",
    )


def _solve_linear_system(terms: DataFrame) -> DataFrame:
    """Solve ``value(dst) = sum(share * value(src))``, where a term with null ``src`` is a constant.

    Each iteration substitutes all unknowns with their own equations at once. This doubles the
    dependency depth covered, so a chain of payments takes a logarithmic number of iterations.
    """
    previous = terms
    while True:
        terms, metrics = measured(store, terms, unknowns=F.count("src"))
        discard(previous)
        if not metrics["unknowns"]:
            return terms.select("dst", "share")
        capped_terms = get_top_n_per_group(
            terms, ["dst"], ["src"], UNKNOWN_COUNT_THRESHOLD + 2
        )
        equations = capped_terms.groupBy(F.col("dst").alias("id")).agg(
            F.count("src").alias("unknowns"),
            F.expr("collect_list(struct(src, share)) AS terms"),
        )
        joined = Lookup(equations, "id").attach_to_each(terms)
        # An unknown without an equation is 0: its term array is null, so inline() drops the row.
        is_deferred = f"src_unknowns > 0 AND greatest(src_unknowns, dst_unknowns) > {UNKNOWN_COUNT_THRESHOLD}"
        substitution = f"if(src IS NULL OR {is_deferred}, array(struct(src, 1d AS share)), src_terms)"
        expanded = joined.selectExpr(
            "dst", "share AS factor", f"inline({substitution})"
        )
        total_share = F.expr("sum(factor * share) AS share")
        previous = terms
        terms = expanded.groupBy("src", "dst").agg(total_share)


def build_funding_links(transfers: DataFrame) -> DataFrame:
    """Return ``src, dst, share``: the fraction of receipt ``src`` spent by payment ``dst``.

    ``src`` and ``dst`` are transaction hashes. A wallet's receipts map to consecutive intervals of
    cumulative amount, as do the funded portions of its payments. The overlap between a receipt and
    a payment is the amount that receipt funded. A sweep line finds each overlap at the start of
    the later interval, so there are fewer links than postings. Payments from watched wallets are
    already fully tainted and need no funding links.
    """
    postings = transfers.select(
        "tx_hash",
        "block_time",
        "amount",
        "watched",
        stack_rows(
            {"id": "src", "incoming": F.lit(False)},
            {"id": "dst", "incoming": F.lit(True)},
        ),
    ).filter("incoming OR NOT watched")
    postings = postings.selectExpr("*", "if(incoming, amount, 0) AS credit")
    order_cols = ["block_time", "incoming", "tx_hash"]
    debit = F.col("amount") - F.col("credit")
    ledger = with_running_aggregates(
        postings, ["id"], order_cols, sums={"got": F.col("credit"), "paid": debit}
    )
    prior_deficit = (F.col("paid") - debit) - (F.col("got") - F.col("credit"))
    ledger = with_running_aggregates(
        ledger, ["id"], order_cols, maxima={"opening_funds": prior_deficit}
    )

    begin = F.expr("if(incoming, got - amount, paid - amount - opening_funds)")
    bounds = begin.alias("begin"), F.least(begin + F.col("amount"), "got").alias("end")
    intervals = ledger.select(
        "id",
        "incoming",
        F.struct(*bounds, "tx_hash", "block_time", "amount").alias("stretch"),
    ).filter("stretch.end > stretch.begin")
    incoming = F.col("incoming")
    interval = F.col("stretch")
    active_intervals = {
        "receipt": F.when(incoming, interval),
        "payment": F.when(~incoming, interval),
    }
    pairs = with_running_aggregates(
        intervals, ["id"], ["stretch"], maxima=active_intervals
    )

    overlap = F.least("receipt.end", "payment.end") - F.greatest(
        "receipt.begin", "payment.begin"
    )
    above_tolerance = overlap > TIE_TOLERANCE * F.col("receipt.end")
    return pairs.filter(
        above_tolerance & F.expr("receipt.block_time < payment.block_time")
    ).select(
        F.col("receipt.tx_hash").alias("src"),
        F.col("payment.tx_hash").alias("dst"),
        (overlap / F.col("receipt.amount")).alias("share"),
    )
