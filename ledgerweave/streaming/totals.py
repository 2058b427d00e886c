"""Running aggregates of the transfer feed: wallet totals, hourly asset volume and daily leaders.

Each batch aggregates its new transactions and writes only the deltas for the affected groups.
Partial aggregation runs before the shuffle, so a hot wallet or asset key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerweave.functions.clock import utc_day, utc_hour_start
from ledgerweave.functions.values import asset_name
from ledgerweave.operators.statistics import (
    build_posting_aggregates,
    get_measure_leaders,
    to_postings,
)
from ledgerweave.plans.iteration import union_all
from ledgerweave.sources.tables import SCHEMAS
from ledgerweave.streaming.deliveries import deduplicate_stream, is_late
from ledgerweave.streaming.job import StreamJob
from ledgerweave.streaming.tables import AppendTable, UpsertTable

ACCOUNT_SCHEMA = (
    "id long, sent double, received double, fees double,"
    " degree long, in_degree long, out_degree long"
)
ACCOUNT_SUMS = dict.fromkeys(
    ["sent", "received", "fees", "degree", "in_degree", "out_degree"], F.sum
)
DAILY_MEASURES = ("top_spender", "top_receiver", "top_fee_payer", "max_degree")


class WalletTotals(StreamJob):
    """Maintains each wallet's flows, degrees and last activity time in the ``totals`` table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = f"{ACCOUNT_SCHEMA}, last_active timestamp"
        aggregators = ACCOUNT_SUMS | {"last_active": F.max}
        self.totals = UpsertTable(
            spark, f"{base_dir}/totals", schema, ["id"], folds=aggregators
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": self.for_each_batch(_deduplicate_transactions(stream), self._add)
        }

    def result(self) -> DataFrame:
        return self.totals.read().drop("degree")

    def _add(self, transactions: DataFrame, batch_id: int) -> None:
        by_wallet = to_postings(transactions, "block_time").groupBy("id")
        last_active = F.max("block_time").alias("last_active")
        self.totals.upsert(
            by_wallet.agg(*build_posting_aggregates(), last_active), batch_id
        )


class HourlyVolume(StreamJob):
    """Maintains transfers, senders, amount and fees per asset and UTC hour in the ``volume`` table.

    Transactions published over an hour late go to ``too_late`` instead. Lateness is based on each
    row's own timestamps, since a watermark would make it depend on arrival order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.too_late = AppendTable(
            spark, f"{base_dir}/too_late", SCHEMAS["transfer_feed"]
        )
        self.volume = UpsertTable(
            spark,
            f"{base_dir}/volume",
            "hour_start timestamp, asset string, transfers long, senders long,"
            " amount double, fees double",
            ["hour_start", "asset"],
            folds=dict.fromkeys(["transfers", "senders", "amount", "fees"], F.sum),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Distinct counts aren't additive, so count each sender's first occurrence in a group.
        senders = stream.filter(~is_late()).select(
            F.struct(*self._group(), "src").alias("sender")
        )
        events = deduplicate_stream(union_all([stream, senders]))
        return {"volume": self.for_each_batch(events, self._add)}

    def result(self) -> DataFrame:
        return self.volume.read()

    def _add(self, events: DataFrame, batch_id: int) -> None:
        self.too_late.append(events.filter(is_late()), batch_id)
        on_time = events.filter(~is_late()).select(
            *self._group(), "tx_hash", "amount", "fee"
        )
        senders = events.filter("sender IS NOT NULL").select("sender.*")
        deltas = (
            union_all([on_time, senders])
            .groupBy(*self.volume.keys)
            .agg(
                F.count("tx_hash").alias("transfers"),
                F.count("src").alias("senders"),
                F.sum("amount").alias("amount"),
                F.sum("fee").alias("fees"),
            )
        )
        self.volume.upsert(deltas, batch_id)

    @staticmethod
    def _group() -> list[Column]:
        return [utc_hour_start("block_time").alias("hour_start"), asset_name()]


class DailyExtremes(StreamJob):
    """Maintains each UTC day's top wallets for ``DAILY_MEASURES`` in the ``winners`` table.

    Each batch recomputes the top wallets for the affected days only, however old those days are.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.totals = UpsertTable(
            spark,
            f"{base_dir}/totals",
            f"day date, {ACCOUNT_SCHEMA}",
            ["day", "id"],
            ["day"],
            ACCOUNT_SUMS,
        )
        self.winners = UpsertTable(
            spark,
            f"{base_dir}/winners",
            "day date, measure string, id long, value double",
            ["day", "measure"],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "winners": self.for_each_batch(
                _deduplicate_transactions(stream), self._update
            )
        }

    def result(self) -> DataFrame:
        return self.winners.read()

    def _update(self, transactions: DataFrame, batch_id: int) -> None:
        postings = to_postings(transactions, utc_day("block_time").alias("day"))
        self.totals.upsert(
            postings.groupBy("day", "id").agg(*build_posting_aggregates()), batch_id
        )
        affected_days = postings.agg(F.collect_set("day")).first()[0]
        daily_totals = self.totals.read(before=batch_id + 1).filter(
            F.col("day").isin(affected_days)
        )
        self.winners.upsert(
            get_measure_leaders(daily_totals, DAILY_MEASURES, ["day"]), batch_id
        )


def _deduplicate_transactions(stream: DataFrame) -> DataFrame:
    return deduplicate_stream(stream.drop("asset", "seen_at")).drop("tx_hash")
