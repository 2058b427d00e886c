"""Queries for temporal fund tracing and watchlist exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.operators import taint, timeline, watchlist
from ledgerweave.queries import sql_parts as sql
from ledgerweave.queries.inputs import read_transactions, read_watched
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import GRAPH_TABLES, read_table


def watchlist_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's minimum hop count from a watched wallet, downstream and upstream."""
    return watchlist.compute_exposure(
        read_table(spark, folder, "transfers"), read_watched(spark, folder)
    )


EXPOSURE_SQL = f"""
WITH RECURSIVE {sql.WATCHED},
links(direction, id, onward) AS (
    SELECT 'downstream', src, dst FROM transfers UNION SELECT 'upstream', dst, src FROM transfers),
reached(direction, id, hops, watched_id) USING KEY (direction, id) AS (
    SELECT unnest(['downstream', 'upstream']), id, 0, id FROM watched
    UNION ALL
    SELECT links.direction, onward, min(reached.hops) + 1, min(reached.watched_id)
    FROM reached JOIN links USING (direction, id)
    ANTI JOIN recurring.reached known ON known.direction = links.direction AND known.id = onward
    GROUP BY links.direction, onward)
SELECT * FROM reached"""


def watchlist_neighbourhoods(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the transfers in each watched wallet's two-hop subgraph and return summary metrics."""
    sink = OutputFolder.for_tables(
        spark, output, "watchlist_neighbourhoods", folder, "watchlist", *GRAPH_TABLES
    )
    transfers = read_table(spark, folder, "transfers")
    members = watchlist.find_neighbourhood_members(
        transfers, read_watched(spark, folder)
    )
    neighbourhood_transfers = sink.table(
        "transfers",
        lambda: watchlist.get_neighbourhood_transfers(transfers, members),
        ["watched_id"],
    )
    return watchlist.summarize_neighbourhoods(members, neighbourhood_transfers)


NEIGHBOURHOOD_SIZES_SQL = f"""
WITH {sql.WATCHED}, {sql.NEIGHBOURS},
near AS (
    SELECT id AS watched_id, id FROM watched
    UNION SELECT id, dst FROM watched JOIN neighbours ON src = id),
members AS (FROM near UNION SELECT watched_id, dst FROM near JOIN neighbours ON src = id),
inside AS (
    SELECT payer.watched_id, src, amount, fee
    FROM transfers JOIN members payer ON payer.id = src
    SEMI JOIN members payee ON payee.id = dst AND payee.watched_id = payer.watched_id)
SELECT watched_id, (SELECT count(*) FROM neighbours n WHERE n.src = watched_id) AS neighbours,
       wallets, count(src) AS transfers, sum(amount) AS amount, sum(fee) AS fees
FROM (SELECT watched_id, count(*) AS wallets FROM members GROUP BY watched_id)
LEFT JOIN inside USING (watched_id) GROUP BY watched_id, wallets"""


def trace_funds_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest time that funds from a watched wallet could have reached each wallet."""
    feed = read_table(spark, folder, "transfer_feed")
    return watchlist.compute_earliest_arrivals(feed, read_watched(spark, folder))


FIRST_ARRIVALS_SQL = f"""
WITH RECURSIVE {sql.WATCHED},
trails AS (
    SELECT src, dst, block_time FROM transfer_feed WHERE src IN (FROM watched)
    UNION
    SELECT onward.src, onward.dst, onward.block_time
    FROM trails JOIN transfer_feed onward
      ON onward.src = trails.dst AND onward.block_time > trails.block_time)
SELECT dst AS id, min(block_time) AS first_arrival, first(src ORDER BY block_time, src) AS via_id
FROM trails WHERE dst NOT IN (FROM watched) GROUP BY dst"""


def taint_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each wallet's funds that came from watched wallets, using FIFO."""
    return taint.compute_taint_shares(
        read_transactions(spark, folder), read_watched(spark, folder)
    )


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's running totals of amount sent, amount received and fees paid."""
    return timeline.running_totals(read_transactions(spark, folder))


RUNNING_TOTALS_SQL = f"""
WITH {sql.TRANSACTIONS},
moments AS (
    SELECT id, block_time, count(*) AS n,
           sum(amount) FILTER (src = id) AS paid, sum(amount) FILTER (dst = id) AS got,
           sum(fee) FILTER (src = id) AS charged
    FROM (SELECT *, unnest(list_distinct([src, dst])) AS id FROM transactions)
    GROUP BY id, block_time)
SELECT id, block_time, coalesce(sum(paid) OVER so_far, 0) AS sent,
       coalesce(sum(got) OVER so_far, 0) AS received, coalesce(sum(charged) OVER so_far, 0) AS fees,
       (sum(n) OVER so_far)::BIGINT AS transactions
FROM moments WINDOW so_far AS (PARTITION BY id ORDER BY block_time)"""


def pass_through_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers that forward 50-100% of the sender's last incoming amount within an hour."""
    return timeline.pass_through_transfers(read_transactions(spark, folder))


PASS_THROUGH_SQL = f"""
WITH {sql.TRANSACTIONS},
moves AS (SELECT * FROM transactions WHERE amount > 0 AND src <> dst)
SELECT paid.tx_hash AS out_hash, got.tx_hash AS in_hash, paid.src AS id,
       (epoch_us(paid.block_time) - epoch_us(got.block_time)) / 1e6 AS seconds,
       paid.amount / got.amount AS share
FROM moves paid JOIN moves got ON got.dst = paid.src AND got.block_time < paid.block_time
QUALIFY row_number() OVER (PARTITION BY paid.tx_hash ORDER BY got.block_time DESC, got.tx_hash) = 1
    AND seconds <= 3600 AND paid.amount BETWEEN got.amount / 2 AND got.amount"""
