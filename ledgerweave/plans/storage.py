"""Truncate lineage by materializing to shared storage, so that long jobs survive executor loss.

There are two options. ``store`` writes a compact Parquet table, which gives downstream plans
accurate size statistics and column pruning, and suits tables as large as the edge table.
``checkpoint`` has less startup overhead and preserves partitioning, which suits iteration state.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import cycle
from posixpath import normpath
from typing import Any
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerweave.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

CheckpointFn = Callable[[DataFrame], DataFrame]

_shared_folder_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    If that is unset, fall back to a folder in the SQL warehouse, which executors also share.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured = spark.conf.get(CHECKPOINT_SETTING, None)
        current = sc.getCheckpointDir()
        if current is None or (
            configured and _normalize_path(configured) not in current
        ):
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            sc.setCheckpointDir(configured or f"{warehouse}/_checkpoints")
        return sc.getCheckpointDir()


def _normalize_path(folder: str) -> str:
    return normpath(urlparse(folder).path).lstrip("./")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch scope, or else in the shared folder."""
    return (
        f"{_scope_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Delete the tables stored inside the block on exit. Save any results before exiting."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield folder
        finally:
            _scope_folder.reset(token)


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table and return a scan of that table."""
    return _store_at(new_scratch_path(frame.sparkSession, "table"), frame)


def store_sequentially(frames: Iterable[DataFrame]) -> DataFrame:
    """Store one or more DataFrames as a single table, writing each before requesting the next."""
    frames = iter(frames)
    first = store(next(frames))
    path = _scratch_tables[first]
    for frame in frames:
        frame.write.mode("append").parquet(path)
    return first.sparkSession.read.schema(first.schema).parquet(path)


def store_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``compute`` and delete any intermediate tables it stored."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store_at(path, compute(), spark)


def _store_at(
    path: str, frame: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    frame.write.parquet(path)
    table = (read_session or frame.sparkSession).read.schema(frame.schema).parquet(path)
    _scratch_tables[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by ``store``, ignoring others. Call only once no plan needs them."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            files.remove_owned_folder(table.sparkSession, path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def iter_self_join_checkpointers() -> Iterator[CheckpointFn]:
    """Return an iterator of checkpoint functions, one per iteration of a self-joining loop.

    A checkpoint retains Spark's size estimate and each self-join squares it, until arithmetic on
    the estimate stalls the planner. Periodically using ``store`` resets it to the actual size.
    """
    return cycle([checkpoint, checkpoint, store])


def measured(
    cut: CheckpointFn, frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply ``store`` or ``checkpoint`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return cut(frame.observe(observation, *metric_exprs)), observation.get


def store_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Store ``frame`` and return the stored table and its row count."""
    table, metrics = measured(store, frame, rows=F.count("*"))
    return table, metrics["rows"]
