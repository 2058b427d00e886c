"""Fixed-space heavy-hitter detection for wallets that receive a large share of all transfers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.storage import measured, store
from ledgerweave.streaming.job import StreamJob
from ledgerweave.streaming.tables import AppendTable


class HeavyHitterReceivers(StreamJob):
    """Reports every wallet receiving at least ``min_share`` of all rows, and none below half that.

    The only state is a mergeable Misra-Gries summary (Agarwal et al., 2012) of ``4 / min_share``
    counters. Each batch merges in its exact counts, keeps the top k, and decrements them by the
    (k + 1)th count. The cumulative decrement, ``slack``, bounds every counter's error and stays
    below ``min_share / 4`` of the row count, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, base_dir: str, min_share: float = 0.01):
        super().__init__(spark, base_dir)
        self.share = min_share
        self.counters = math.ceil(4 / min_share)
        self.summaries = AppendTable(
            spark,
            f"{base_dir}/summaries",
            "id long, counted long, slack long, total long",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "summaries": self.for_each_batch(
                stream.selectExpr("dst AS id"), self._update
            )
        }

    def result(self) -> DataFrame:
        """Return ``id, transfers, total``, where ``transfers`` overcounts by at most ``slack``."""
        summary = self.summaries.read(self.summaries.batches()[-1:])
        estimates = summary.selectExpr("id", "counted + slack AS transfers", "total")
        return estimates.filter(F.col("transfers") / F.col("total") >= self.share)

    def _update(self, receivers: DataFrame, batch_id: int) -> None:
        prev_summary = self.summaries.read([batch_id - 1] if batch_id else [])
        slack, total = prev_summary.select("slack", "total").first() or (0, 0)
        counts = union_all(
            [
                receivers.withColumn("counted", F.lit(1)),
                prev_summary.select("id", "counted"),
            ]
        )
        counts = counts.groupBy("id").agg(F.sum("counted").alias("counted"))
        top_counts = counts.orderBy(F.desc("counted"), "id").limit(self.counters + 1)
        top_counts, metrics = measured(
            store, top_counts, rows=F.count("*"), least=F.min("counted")
        )
        decrement = metrics["least"] if metrics["rows"] > self.counters else 0
        summary_columns = {
            "counted": F.col("counted") - decrement,
            "slack": F.lit(slack + decrement).cast("long"),
            "total": F.lit(total + receivers.count()).cast("long"),
        }
        self.summaries.append(top_counts.withColumns(summary_columns), batch_id)
