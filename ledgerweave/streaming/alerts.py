"""Streaming alerts for watchlist activity and round-trip transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerweave.functions.clock import HOUR_SECONDS, period_number, seconds_between
from ledgerweave.graph import stack_rows
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.salting import Salting
from ledgerweave.plans.sizes import shuffle_partitions
from ledgerweave.plans.storage import store
from ledgerweave.streaming.deliveries import deduplicate_stream
from ledgerweave.streaming.job import StreamJob
from ledgerweave.streaming.tables import AppendTable, PeriodPartitionedLog

MATCH_KEY = ["src", "dst", "period"]
HARMLESS_PER_PERIOD = 1_000


class WatchlistAlerts(StreamJob):
    """Appends one row to ``alerts`` for each transaction endpoint whose id is in ``watched``.

    ``new_contact`` is true if ``history`` has no transfer between the two wallets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watched: DataFrame, history: DataFrame
    ):
        super().__init__(spark, folder)
        self.watched, self.history = watched, history
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            "tx_hash string, side string, watched_id long, counterparty long,"
            " block_time timestamp, amount double, new_contact boolean",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sides = stack_rows(
            {"side": F.lit("sent"), "watched_id": "src", "counterparty": "dst"},
            {"side": F.lit("received"), "watched_id": "dst", "counterparty": "src"},
        )
        watchlist = Lookup(self.watched.selectExpr("id AS watched_id"), "watched_id")
        known_pairs = watchlist.attach(
            self.history.select(sides).drop("side"), how="left_semi"
        ).distinct()
        contacts = Lookup(
            known_pairs.withColumn("new_contact", F.lit(False)), *known_pairs.columns
        )

        def append_alerts(endpoints: DataFrame, batch: int) -> None:
            alerts = contacts.attach(watchlist.attach(endpoints, how="left_semi"))
            self.alerts.append(alerts.fillna(True, "new_contact"), batch)

        endpoints = stream.select("tx_hash", sides, "block_time", "amount")
        if watchlist.fits_in_memory:
            # Filter first so the deduplication state only holds hashes of watchlist matches.
            endpoints = watchlist.attach(endpoints, how="left_semi")
        return {
            "alerts": self.for_each_batch(deduplicate_stream(endpoints), append_alerts)
        }

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


class RoundTrips(StreamJob):
    """Appends transfers followed by a reverse one within ``within_seconds`` to ``round_trips``.

    The two transfers may arrive out of order. Each micro-batch is joined with itself and with the
    logged transfers in the same and adjacent time periods, so its cost doesn't grow with the
    history. Skewed wallet pairs are salted by transaction hash.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = HOUR_SECONDS
    ):
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        schema = "tx_hash string, src long, dst long, block_time timestamp"
        self.moves = PeriodPartitionedLog(spark, f"{folder}/moves", schema)
        schema = "out_hash string, back_hash string, src long, dst long, seconds double"
        self.trips = AppendTable(spark, f"{folder}/round_trips", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        transfers = stream.filter("src != dst").select(
            "tx_hash", "src", "dst", "block_time"
        )
        return {
            "round_trips": self.for_each_batch(
                deduplicate_stream(transfers), self._match
            )
        }

    def result(self) -> DataFrame:
        return self.trips.read().drop("batch")

    def _match(self, transfers: DataFrame, batch: int) -> None:
        transfers = transfers.withColumn(
            "period", period_number("block_time", self.within_seconds)
        )
        reversed_transfers = transfers.selectExpr(
            "tx_hash AS new_hash",
            "block_time AS new_time",
            "dst AS src",
            "src AS dst",
            "explode(sequence(period - 1, period + 1)) AS period",
        )
        periods = reversed_transfers.agg(F.collect_set("period")).first()[0]
        join_keys = Lookup(reversed_transfers.select(*MATCH_KEY).distinct(), *MATCH_KEY)
        history = self.moves.read(periods, before=batch).withColumn(
            "is_old", F.lit(True)
        )
        candidates = history.unionByName(transfers.withColumn("is_old", F.lit(False)))
        candidates = store(join_keys.attach(candidates, how="left_semi").distinct())

        num_partitions = shuffle_partitions(self.spark)
        salting = Salting(
            candidates.select(*MATCH_KEY), num_partitions, HARMLESS_PER_PERIOD
        )
        pairs = salting.scatter(candidates, MATCH_KEY, F.xxhash64("tx_hash")).join(
            salting.copy(reversed_transfers, MATCH_KEY), MATCH_KEY + salting.columns
        )
        # Pairs within a batch match twice; keep the match whose reversed side is the earlier one.
        pairs_with_delay = pairs.withColumn(
            "wait", seconds_between("new_time", "block_time")
        )
        trips = pairs_with_delay.filter("wait > 0 OR wait < 0 AND is_old").selectExpr(
            "if(wait > 0, new_hash, tx_hash) AS out_hash",
            "if(wait > 0, tx_hash, new_hash) AS back_hash",
            "if(wait > 0, dst, src) AS src",
            "if(wait > 0, src, dst) AS dst",
            "abs(wait) AS seconds",
        )
        self.trips.append(trips.filter(F.col("seconds") <= self.within_seconds), batch)
        self.moves.append(transfers, batch)
