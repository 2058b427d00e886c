"""Salt hot keys to reduce skew in shuffle joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.plans.storage import checkpoint, measured, store

HOT_KEYS_PER_PARTITION = 4

# Several shards can hash to the same partition, so each must be much smaller than a hot key.
MIN_SHARDS = 8


class Salting:
    """Shard counts for the hot keys in ``keys_df``, which has one row per key occurrence.

    One side of a join is distributed across the shards, the other is replicated to every shard,
    and ``columns`` is added to the join key. A key is salted only if it has over a quarter of an
    average partition's rows, so the broadcast table of hot keys has fewer than four rows per
    partition. Keys with at most ``min_threshold`` rows are never salted. If there are no hot keys,
    the plan is unchanged.
    """

    def __init__(self, keys_df: DataFrame, num_partitions: int, min_threshold: int):
        key_counts, stats = measured(
            checkpoint,
            keys_df.groupBy(*keys_df.columns).count(),
            all=F.zeroifnull(F.sum("count")),
            busiest=F.zeroifnull(F.max("count")),
        )
        hot_key_threshold = max(
            min_threshold, stats["all"] / (HOT_KEYS_PER_PARTITION * num_partitions)
        )
        self.columns = ["_shard"] if stats["busiest"] > hot_key_threshold else []
        if self.columns:
            num_shards = F.ceil(MIN_SHARDS * F.col("count") / hot_key_threshold).alias(
                "_shards"
            )
            hot_keys = key_counts.filter(F.col("count") > hot_key_threshold).select(
                *keys_df.columns, num_shards
            )
            # Spark doesn't recognise repeated scans of a checkpoint as equal, so checkpointing here
            # would prevent both broadcast reuse and cache hits on the salted rows.
            self._busy_keys = F.broadcast(store(hot_keys))

    def scatter(self, df: DataFrame, on: Sequence[str], salt: Column) -> DataFrame:
        """Assign each row to one shard. ``salt`` must be deterministic across task retries."""
        return self._sharded(df, on, F.pmod(salt, F.col("_shards")))

    def copy(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._sharded(df, on, F.expr("explode(sequence(0, _shards - 1))"))

    def _sharded(
        self, df: DataFrame, on: Sequence[str], shard_expr: Column
    ) -> DataFrame:
        if not self.columns:
            return df
        with_shard_counts = df.join(
            self._busy_keys.toDF(*on, "_shards"), list(on), "left"
        )
        return (
            with_shard_counts.fillna(1, "_shards")
            .withColumn("_shard", shard_expr)
            .drop("_shards")
        )
