"""Run jobs concurrently or with different SQL settings, without modifying the caller's session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def create_child_session(
    spark: SparkSession, overrides: Mapping[str, Any]
) -> SparkSession:
    """Create a session on the same cluster with the caller's settings and ``overrides`` applied."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Static settings can't be set at runtime, but are inherited anyway.
        if session.conf.get(key, None) != value:
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``session``, so that later planning uses that session's settings."""
    view_name = f"handover_{uuid.uuid4().hex}"
    # Add a projection, since dropping a view of the identical plan would evict the caller's cache.
    df.select("*").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to make use of otherwise idle cores."""
    # Wrap each job separately so that every thread gets its own copy of the job properties.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
