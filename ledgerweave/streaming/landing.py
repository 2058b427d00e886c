"""Ingestion of the transfer feed into a landing table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerweave.functions.clock import utc_day
from ledgerweave.functions.values import is_valid_amount
from ledgerweave.sources.tables import SCHEMAS
from ledgerweave.streaming.deliveries import deduplicate_stream, is_late
from ledgerweave.streaming.job import StreamJob
from ledgerweave.streaming.tables import AppendTable


class LandingJob(StreamJob):
    """Appends each transaction once, to ``landed`` (partitioned by UTC day) or ``quarantine``.

    A transaction is quarantined, with a ``reason``, if its amount or fee is null, negative or not
    finite. Late transactions are written to their event-date partition and flagged as ``late``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = f"{SCHEMAS['transfers']}, block_time timestamp, day date, late boolean"
        self.landed = AppendTable(
            spark, f"{base_dir}/landed", schema, partition_by=["day"]
        )
        schema = f"{SCHEMAS['transfer_feed']}, reason string"
        self.quarantine = AppendTable(spark, f"{base_dir}/quarantine", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"landed": self.for_each_batch(deduplicate_stream(stream), self._land)}

    def result(self) -> DataFrame:
        return self.landed.read().select(*self.landed.columns)

    def quarantined(self) -> DataFrame:
        return self.quarantine.read().drop("batch")

    def _land(self, transactions: DataFrame, batch_id: int) -> None:
        reason = F.when(~is_valid_amount("amount"), "bad_amount").when(
            ~is_valid_amount("fee"), "bad_fee"
        )
        annotated = transactions.withColumns(
            {"day": utc_day("block_time"), "late": is_late(), "reason": reason}
        )
        self.landed.append(annotated.filter("reason IS NULL"), batch_id)
        self.quarantine.append(annotated.filter("reason IS NOT NULL"), batch_id)
