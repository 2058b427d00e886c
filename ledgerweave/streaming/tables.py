"""Parquet tables with exactly-once micro-batch writes, using one immutable directory per batch."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerweave.plans.iteration import union_all
from ledgerweave.sources import files

BEFORE_FIRST_BATCH = -1
BATCHES_PER_SNAPSHOT = 32
PERIODS_PER_FOLDER = 24


class AppendTable:
    """An append-only table with idempotent writes: replaying a batch adds no rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names
        self._written: deque[int] = deque()

    def append(self, rows: DataFrame, batch: int) -> None:
        rows = rows.select(*self.columns)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.partitionBy(*self.partition_by)
        if files.publish_once(self.spark, self._folder(batch), writer.parquet):
            self._written.append(batch)

    def remove_own_before(self, batch: int) -> None:
        """Delete batches that this run wrote before ``batch``. Other runs' batches are retained."""
        while self._written and self._written[0] < batch:
            files.remove_owned_folder(self.spark, self._folder(self._written.popleft()))

    def has(self, batch: int) -> bool:
        return files.is_published(self.spark, self._folder(batch))

    def batches(self) -> list[int]:
        """List committed batch IDs. Writes are sequential, so only the last can be incomplete."""
        names = files.list_child_names(self.spark, self.path)
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return batch_ids[:-1] + list(filter(self.has, batch_ids[-1:]))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        reader = self.spark.read.schema(f"{self.schema}, batch long")
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest version of each key. Columns in ``folds`` are instead aggregated over
    all versions (summed, for example), so a batch only needs to write deltas. Periodic full
    snapshots let readers skip all earlier batch directories. The run that wrote those directories
    deletes them one snapshot later, when no reader or replay needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        folds: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self.keys, self.folds = keys, folds or {}
        self.changes = AppendTable(
            spark, path, f"{schema}, removed boolean", partition_by
        )

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert rows by key, deleting keys where the optional ``removed`` column is true."""
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", F.lit(False))
        if _is_snapshot(batch):
            versions = union_all(
                [rows.withColumn("batch", F.lit(batch)), self._versions(batch)]
            )
            rows = self._newest(versions)
        self.changes.append(rows, batch)
        if _is_snapshot(batch - BATCHES_PER_SNAPSHOT):
            self.changes.remove_own_before(batch - BATCHES_PER_SNAPSHOT)

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, as needed to replay it.

        ``prefilter`` is applied to all row versions ahead of the shuffle that selects the latest.
        If it keeps any version of a key, it must keep the latest one.
        """
        versions = self._versions(before)
        return self._newest(prefilter(versions) if prefilter else versions).drop(
            "removed"
        )

    def _versions(self, before: int | None) -> DataFrame:
        if before is None:
            before = max(self.changes.batches(), default=BEFORE_FIRST_BATCH) + 1
        recent_batches = range(max(before - BATCHES_PER_SNAPSHOT, 0), before)
        start_batch = max(
            filter(_is_snapshot, recent_batches), default=BEFORE_FIRST_BATCH
        )
        return self.changes.read(
            list(filter(self.changes.has, range(start_batch, before)))
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            return (
                self.folds[name](name)
                if name in self.folds
                else F.max_by(name, "batch")
            )

        columns = self.changes.columns
        aggregates = [
            merge_column(name).alias(name) for name in columns if name not in self.keys
        ]
        return (
            versions.groupBy(*self.keys)
            .agg(*aggregates)
            .filter("NOT removed")
            .select(*columns)
        )


class PeriodPartitionedLog:
    """A log partitioned by ``period`` range, so a batch lists and reads only relevant partitions.

    Writes are at-least-once: a replayed batch may add duplicates, so readers must not count rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, period long, batch long"

    def append(self, rows: DataFrame, batch: int) -> None:
        span = F.floor(F.col("period") / PERIODS_PER_FOLDER)
        rows = rows.withColumns({"batch": F.lit(batch).cast("long"), "span": span})
        sorted_rows = rows.hint("rebalance", "span").sortWithinPartitions(
            "span", "period"
        )
        sorted_rows.write.mode("append").partitionBy("span").parquet(self.path)

    def read(self, periods: Collection[int], before: int) -> DataFrame:
        """Read the rows for ``periods`` written prior to batch ``before``."""
        span_paths = {
            f"{self.path}/span={period // PERIODS_PER_FOLDER}" for period in periods
        }
        existing_paths = [path for path in span_paths if files.exists(self.spark, path)]
        rows = self.spark.read.schema(self.schema).parquet(*existing_paths)
        return rows.filter(
            F.col("period").isin(*periods) & (F.col("batch") < before)
        ).drop("batch")


def _is_snapshot(batch: int) -> bool:
    return batch > 0 and batch % BATCHES_PER_SNAPSHOT == 0
