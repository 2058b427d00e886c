"""Detect bursts in which one wallet sends many transfers in quick succession."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerweave.functions.clock import period_number, seconds_between
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import checkpoint, measured
from ledgerweave.streaming.deliveries import deduplicate_stream
from ledgerweave.streaming.job import StreamJob
from ledgerweave.streaming.tables import AppendTable, UpsertTable

BURST_SCHEMA = "src long, started timestamp, ended timestamp, transfers long"


class SenderBursts(StreamJob):
    """Sessionizes each sender's transactions into bursts, split at gaps over ``pause_seconds``.

    An arbitrarily late transaction can merge two bursts, which Spark's session windows support
    only by rewriting every session in each batch. Instead, ``activity`` aggregates transactions by
    sender, payee and time slot, and each batch recomputes only the bursts adjacent to its slots. A
    slot is ``pause_seconds`` long, so it never contains more than one burst per sender.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pause_seconds: int = 600,
        min_transfers: int = 3,
    ):
        super().__init__(spark, folder)
        self.pause_seconds = pause_seconds
        self.min_transfers = min_transfers
        self.activity = AppendTable(
            spark,
            f"{folder}/activity",
            f"{BURST_SCHEMA}, fees double, dst long, slot long",
        )
        schema = f"{BURST_SCHEMA}, payees long, fees double, first_batch long"
        self.bursts = UpsertTable(spark, f"{folder}/bursts", schema, ["src", "started"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        transfers = deduplicate_stream(
            stream.select("tx_hash", "src", "dst", "fee", "block_time")
        )
        return {"bursts": self.for_each_batch(transfers.drop("tx_hash"), self._update)}

    def result(self) -> DataFrame:
        """Return ``src, started, ended, transfers, payees, fees``, including still-open bursts."""
        bursts = self.bursts.read().drop("first_batch")
        return bursts.filter(F.col("transfers") >= self.min_transfers)

    def _update(self, transfers: DataFrame, batch: int) -> None:
        slot_totals = transfers.groupBy(
            "src", "dst", self._slot("block_time").alias("slot")
        ).agg(
            F.min("block_time").alias("started"),
            F.max("block_time").alias("ended"),
            F.count("*").alias("transfers"),
            F.sum("fee").alias("fees"),
        )
        self.activity.append(slot_totals, batch)
        new_activity = self.activity.read([batch])
        stale_bursts, metrics = measured(
            checkpoint,
            self._adjoining_bursts(new_activity, batch),
            batch=F.min("first_batch"),
        )
        start_batch = batch if metrics["batch"] is None else metrics["batch"]

        ranges = self._slot_ranges(union_all([stale_bursts, new_activity]))
        activity = ranges.attach(
            self.activity.read(range(start_batch, batch + 1)), how="inner"
        )
        recomputed = self._bursts_of(activity.filter("slot BETWEEN first AND last"))
        changes = recomputed.join(
            stale_bursts.select(*self.bursts.keys), self.bursts.keys, "full"
        )
        self.bursts.upsert(
            changes.withColumn("removed", F.col("transfers").isNull()), batch
        )

    def _adjoining_bursts(self, new_activity: DataFrame, batch: int) -> DataFrame:
        ranges = self._slot_ranges(new_activity)
        bursts = ranges.attach(
            self.bursts.read(batch, partial(ranges.attach, how="left_semi"))
        )
        within_lower_bound = self._slot("ended") >= F.col("first") - 1
        within_upper_bound = self._slot("started") <= F.col("last") + 1
        return bursts.filter(within_lower_bound & within_upper_bound)

    def _bursts_of(self, activity: DataFrame) -> DataFrame:
        """Sessionize slot-level activity into bursts.

        The window has one row per slot, so its size is bounded by the time span for any sender.
        """
        start = F.min("started").alias("started")
        end = F.max("ended").alias("ended")
        slots = activity.groupBy("src", "slot").agg(start, end)
        window = Window.partitionBy("src").orderBy("slot")
        is_new_burst = (
            seconds_between(F.lag("ended").over(window), "started") > self.pause_seconds
        )
        burst_ids = slots.withColumn("paused", is_new_burst).select(
            "src", "slot", F.count_if("paused").over(window).alias("burst")
        )
        bursts = (
            Lookup(burst_ids, "src", "slot").attach(activity).groupBy("src", "burst")
        )
        return bursts.agg(
            start,
            end,
            F.sum("transfers").alias("transfers"),
            F.count_distinct("dst").alias("payees"),
            F.sum("fees").alias("fees"),
            F.min("batch").alias("first_batch"),
        )

    def _slot_ranges(self, intervals: DataFrame) -> Lookup:
        first = F.min(self._slot("started"))
        last = F.max(self._slot("ended"))
        return Lookup(
            intervals.groupBy("src").agg(first.alias("first"), last.alias("last")),
            "src",
        )

    def _slot(self, timestamp_col: str) -> Column:
        return period_number(timestamp_col, self.pause_seconds)
