"""Streaming queries that process all available data in a table and return the final result.

When rerun with the same ``output``, they resume from the checkpoint and read only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.plans.storage import new_scratch_path
from ledgerweave.queries import sql_parts as sql
from ledgerweave.queries.inputs import read_watched
from ledgerweave.sources.tables import read_table, stream_table
from ledgerweave.streaming.alerts import RoundTrips, WatchlistAlerts
from ledgerweave.streaming.bursts import SenderBursts
from ledgerweave.streaming.components import IncrementalComponents
from ledgerweave.streaming.heavy_receivers import HeavyHitterReceivers
from ledgerweave.streaming.landing import LandingJob
from ledgerweave.streaming.totals import DailyExtremes, HourlyVolume, WalletTotals

_IS_LATE_EXPR = "epoch_us(seen_at) - epoch_us(block_time) > 3600e6"


def stream_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest valid feed transactions, deduplicated and partitioned by day."""
    job = LandingJob(spark, output or new_scratch_path(spark, "landing"))
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


LANDED_TRANSACTIONS_SQL = f"""
SELECT DISTINCT src, dst, amount, fee, tx_hash, asset, block_time,
       {sql.UTC_DAY} AS day, {_IS_LATE_EXPR} AS late
FROM transfer_feed WHERE amount >= 0 AND fee >= 0 AND isfinite(amount) AND isfinite(fee)"""


def stream_wallet_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each wallet's flow totals and degrees."""
    job = WalletTotals(spark, output or new_scratch_path(spark, "wallet_totals"))
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


FEED_TOTALS_SQL = f"""
WITH transfers AS (SELECT DISTINCT * FROM transfer_feed), {sql.TOTALS}
SELECT * FROM totals
JOIN (SELECT id, max(block_time) AS last_active
      FROM (SELECT unnest([src, dst]) AS id, block_time FROM transfers) GROUP BY id) USING (id)"""


def stream_hourly_volume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate hourly volume per asset, excluding transactions that arrive over an hour late."""
    job = HourlyVolume(spark, output or new_scratch_path(spark, "hourly_volume"))
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


HOURLY_VOLUME_SQL = f"""
WITH {sql.TRANSACTIONS}
SELECT to_timestamp(floor(epoch(block_time) / 3600) * 3600) AS hour_start,
       coalesce(asset, 'unknown') AS asset, count(*) AS transfers, count(DISTINCT src) AS senders,
       sum(amount) AS amount, sum(fee) AS fees
FROM transactions WHERE NOT {_IS_LATE_EXPR} GROUP BY ALL"""


def stream_daily_extremes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each day's top spender, receiver, fee payer and highest-degree wallet."""
    job = DailyExtremes(spark, output or new_scratch_path(spark, "daily_extremes"))
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


DAILY_EXTREMES_SQL = f"""
WITH dated AS (SELECT DISTINCT *, {sql.UTC_DAY} AS day FROM transfer_feed),
entries(day, measure, id, value) AS (
    SELECT day, 'top_spender', src, sum(amount) FROM dated GROUP BY ALL
    UNION ALL SELECT day, 'top_receiver', dst, sum(amount) FROM dated GROUP BY ALL
    UNION ALL SELECT day, 'top_fee_payer', src, sum(fee) FROM dated GROUP BY ALL
    UNION ALL SELECT day, 'max_degree', id, count(*)
              FROM (SELECT day, unnest([src, dst]) AS id FROM dated) GROUP BY ALL)
SELECT day, measure, id, value
FROM (SELECT *, max(value) OVER (PARTITION BY day, measure) AS best FROM entries)
WHERE best - value <= 1e-12 * abs(best)
QUALIFY row_number() OVER (PARTITION BY day, measure ORDER BY id) = 1"""


def stream_sender_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find per-sender sessions of three or more transfers with gaps of at most ten minutes."""
    job = SenderBursts(spark, output or new_scratch_path(spark, "sender_bursts"))
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


SENDER_BURSTS_SQL = f"""
WITH {sql.TRANSACTIONS},
gaps AS (
    SELECT *, epoch_us(block_time) - lag(epoch_us(block_time)) OVER in_order AS gap
    FROM transactions WINDOW in_order AS (PARTITION BY src ORDER BY block_time)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY src ORDER BY block_time) AS burst
    FROM gaps)
SELECT src, min(block_time) AS started, max(block_time) AS ended, count(*) AS transfers,
       count(DISTINCT dst) AS payees, sum(fee) AS fees
FROM numbered GROUP BY src, burst HAVING count(*) >= 3"""


def stream_watchlist_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit one alert each time a watched wallet sends or receives a transfer."""
    watched = read_watched(spark, folder)
    history = read_table(spark, folder, "transfers")
    job = WatchlistAlerts(
        spark, output or new_scratch_path(spark, "alerts"), watched, history
    )
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


WATCHLIST_ALERTS_SQL = f"""
WITH {sql.TRANSACTIONS}, {sql.WATCHED}
SELECT *, NOT EXISTS (FROM transfers WHERE least(src, dst) = least(watched_id, counterparty)
                      AND greatest(src, dst) = greatest(watched_id, counterparty)) AS new_contact
FROM (SELECT tx_hash, unnest(['sent', 'received']) AS side, unnest([src, dst]) AS watched_id,
             unnest([dst, src]) AS counterparty, block_time, amount
      FROM transactions)
WHERE watched_id IN (FROM watched)"""


def stream_round_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect transfers followed by a transfer in the opposite direction within an hour."""
    job = RoundTrips(spark, output or new_scratch_path(spark, "round_trips"))
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


ROUND_TRIPS_SQL = f"""
WITH {sql.TRANSACTIONS}
SELECT there.tx_hash AS out_hash, back.tx_hash AS back_hash, there.src, there.dst,
       (epoch_us(back.block_time) - epoch_us(there.block_time)) / 1e6 AS seconds
FROM transactions there JOIN transactions back ON back.src = there.dst AND back.dst = there.src
WHERE there.src <> there.dst AND seconds > 0 AND seconds <= 3600"""


def stream_components(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update connected components, starting from the stored graph."""
    graph = TransferGraph.read(spark, folder)
    job = IncrementalComponents(
        spark, output or new_scratch_path(spark, "components"), graph
    )
    return job.catch_up(stream_table(spark, folder, "transfer_feed"))


JOINT_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.components_cte()},
all_edges AS (SELECT src, dst FROM transfers UNION SELECT src, dst FROM transfer_feed),
all_ids AS (SELECT id FROM vertices UNION SELECT unnest([src, dst]) FROM transfer_feed),
{sql.components_cte("all_ids", "all_edges", "joint")}
SELECT id, joint.component, components.component AS stored_component
FROM joint LEFT JOIN components USING (id)"""


def stream_heavy_receivers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track heavy hitters that receive at least 1% of all transfers, using fixed-size state."""
    job = HeavyHitterReceivers(
        spark, output or new_scratch_path(spark, "heavy_receivers")
    )
    return job.catch_up(stream_table(spark, folder, "transfers"))
