"""An edge table prepared once for the repeated joins of an iterative job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerweave.plans.salting import Salting
from ledgerweave.plans.sessions import bind_to_session, create_child_session
from ledgerweave.plans.sizes import (
    WORD_BYTES,
    get_broadcast_threshold,
    shuffle_partitions,
    estimate_total_bytes,
)
from ledgerweave.plans.storage import discard, measured, store

MIN_ROWS_PER_TASK = 20_000
MOST_BYTES_PER_TASK = 128 << 20
SMALLEST_HUB = 100_000

# Every iteration plans the same simple query; these settings reduce that overhead.
LOOP_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    "spark.sql.ui.explainMode": "simple",
}
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}


class Adjacency:
    """Context manager that prepares distinct edges ``src, dst, ...`` for iterative joins.

    Edges whose measured size fits ``spark.sql.autoBroadcastJoinThreshold`` are broadcast.
    Otherwise, hubs are salted and the edges are partitioned by source, sorted and cached once, so
    each iteration shuffles only its state. Because partition sizing and skew are handled up front,
    the loop runs without adaptive query execution (AQE), which would replan every stage and lose
    the partitioning at every checkpoint.

    ``group_cols`` lists the columns that identify independent graphs, such as the day. ``weight``
    is the size of the state sent along an edge, as a multiple of one numeric value. ``crowded``
    indicates that a single wallet may accumulate an unbounded number of state rows. That skew
    can't be predicted from the edges, so large joins then rely on AQE skew join handling.
    """

    def __init__(
        self,
        edges: DataFrame,
        group_cols: Sequence[str] = (),
        weight: int = 1,
        crowded: bool = False,
    ):
        self._caller = caller_session = edges.sparkSession
        metrics = {"rows": F.count("*"), "bytes": estimate_total_bytes(edges)}
        if weight > 1:
            metrics["receivers"] = F.approx_count_distinct("dst", 0.2)
        edges, edge_stats = measured(store, edges, **metrics)
        self._stored = edges
        self.fits_in_memory: bool = edge_stats["bytes"] <= get_broadcast_threshold(
            caller_session
        )
        num_partitions = _choose_partition_count(caller_session, edge_stats, weight)

        use_aqe = crowded and not self.fits_in_memory
        non_aqe_settings = {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        settings = LOOP_SETTINGS | (SKEW_JOIN_SETTINGS if use_aqe else non_aqe_settings)
        self._session = create_child_session(caller_session, settings)

        self.edges = self.enter(edges)
        self._salting = None
        self._by = self._shared = list(group_cols)
        if not self.fits_in_memory:
            # Salting adds a second shuffle to every iteration, which is only worthwhile for a hub
            # larger than a whole partition. With AQE, the state is shuffled anyway.
            skew_threshold = 0 if use_aqe else edge_stats["rows"] / num_partitions
            self._salt_hubs(
                num_partitions, math.ceil(max(SMALLEST_HUB / weight, skew_threshold))
            )
            if not use_aqe:
                partitioned_edges = self.edges.repartition(
                    num_partitions, *self._shared, "src"
                )
                self.edges = partitioned_edges.sortWithinPartitions(
                    *self._shared, "src"
                ).persist()

        self._hinted = self.edges.hint("broadcast" if self.fits_in_memory else "merge")
        self._apart = self._hinted.withColumnsRenamed(
            {key: f"edge_{key}" for key in self._shared}
        )

    @property
    def steps_per_test(self) -> int:
        """Number of iterations between convergence checks, whose cost dominates on small graphs."""
        return 8 if self.fits_in_memory else 4

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_) -> None:
        self.edges.unpersist()
        discard(self._stored)

    def enter(self, df: DataFrame) -> DataFrame:
        """Bind a caller's DataFrame to the loop's session, which has its own settings."""
        return bind_to_session(self._session, df)

    def leave(self, df: DataFrame) -> DataFrame:
        """Bind a checkpointed result back to the caller's session."""
        return bind_to_session(self._caller, df)

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each state row to the outgoing edges of its ``id``, which is renamed to ``src``."""
        src_state = self._at_every_shard(state).withColumnRenamed("id", "src")
        return src_state.join(self._hinted, [*self._shared, "src"])

    def gather(
        self, state: DataFrame, *keys: str, sending: str = "true"
    ) -> GroupedData:
        """Group each wallet's own state rows and incoming messages by ``keys`` and ``id``.

        Rows matching the SQL condition ``sending`` are sent as messages along all outgoing edges
        of their ``id`` and include the edge's columns. A wallet's own rows have ``stays`` true and
        null edge columns. A sender without edges adds a row with ``stays`` false and null edge
        columns. The state is read only once, unlike in a union, so many iterations fit in one plan.
        """
        stays_expr = f"explode(if({sending}, array(true, false), array(true))) AS stays"
        state = self._at_every_shard(state).selectExpr("*", stays_expr)
        if "_shard" in self._shared:
            state = state.filter("NOT stays OR _shard = 0")
        join_conditions = [
            "NOT stays",
            *[f"{key} = edge_{key}" for key in self._shared],
            "id = src",
        ]
        joined_df = state.join(
            self._apart, F.expr(" AND ".join(join_conditions)), "left"
        )
        return joined_df.groupBy(*keys, F.expr("coalesce(dst, id) AS id"))

    def _at_every_shard(self, state: DataFrame) -> DataFrame:
        return self._salting.copy(state, [*self._by, "id"]) if self._salting else state

    def _salt_hubs(self, num_partitions: int, min_hub_degree: int) -> None:
        src_keys = [*self._by, "src"]
        self._salting = Salting(
            self.edges.select(*src_keys), num_partitions, min_hub_degree
        )
        self._shared = self._by + self._salting.columns
        self.edges = self._salting.scatter(
            self.edges, src_keys, F.xxhash64(*self.edges.columns)
        )


def _choose_partition_count(
    spark: SparkSession, size: dict[str, int], weight: int
) -> int:
    """Choose a partition count based on parallelism, measured edge size and estimated state size.

    The state size assumes one row per receiver. As it is only an estimate, the count derived from
    it is capped at the session's shuffle partition setting.
    """
    message_partitions = size["rows"] * weight / MIN_ROWS_PER_TASK
    state_partitions = (
        size.get("receivers", 0) * weight * WORD_BYTES / MOST_BYTES_PER_TASK
    )
    target_partitions = max(
        min(message_partitions, spark.sparkContext.defaultParallelism),
        size["bytes"] / MOST_BYTES_PER_TASK,
        min(state_partitions, shuffle_partitions(spark)),
    )
    return max(2, math.ceil(target_partitions))
