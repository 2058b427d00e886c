"""Deduplication and late-arrival rules for the transaction feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.clock import HOUR_SECONDS, seconds_between


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however late they arrive. Requires update output mode.

    Streaming ``dropDuplicates`` has no map-side combine, so a source that keeps resending one
    transaction would overload a single task. An aggregation avoids this skew. The current timestamp
    is fixed per batch, even on replay, so a row is new exactly when all its arrival times are equal.
    """
    grouped = stream.withColumn("arrived", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg((F.min("arrived") == F.max("arrived")).alias("is_new"))
    return flagged.filter("is_new").drop("is_new")


def is_late() -> Column:
    """Flag transactions first published more than an hour after their block time."""
    return seconds_between("block_time", "seen_at") > HOUR_SECONDS
