"""Base class for streaming jobs: storage location, Spark settings and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerweave.plans.sessions import bind_to_session, create_child_session
from ledgerweave.plans.sizes import fixed_partitions
from ledgerweave.plans.storage import scratch_scope, store

# A transaction can be redelivered at any time, so its hash must never be evicted by a watermark.
# RocksDB keeps that state on disk, and changelog checkpointing uploads only each batch's changes.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


class StreamJob(ABC):
    """A job that stores its tables and checkpoints under ``base_dir`` and resumes from them.

    The result never depends on arrival order, batch sizes or restarts.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger such as ``processingTime="1 minute"``."""
        settings = STREAM_SETTINGS | {
            "spark.sql.shuffle.partitions": fixed_partitions(self.spark)
        }
        stream = bind_to_session(create_child_session(self.spark, settings), stream)
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the queries, and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Wrap ``foreachBatch`` to materialize each batch for reuse and scope its scratch tables."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(bind_to_session(self.spark, store(batch_df)), batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(on_batch)
