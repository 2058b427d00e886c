"""Three iterative join-and-aggregate patterns shared by the graph operators.

Each runs several steps as one Spark job and then truncates the lineage with a checkpoint, which
also counts the rows that are still changing. Steps after convergence are no-ops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.storage import checkpoint, measured

STEPS_PER_CHECKPOINT = 16
CHECKPOINTS_PER_SUBTOTAL = 32


class StateTooLargeError(RuntimeError):
    """Raised when a search's state exceeds the caller's row limit."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_steps: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times. ``step`` must reference its input only once."""
    for i in range(num_steps):
        if i and i % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = step(state)
    return checkpoint(state)


def spread_minimum(
    adjacency: Adjacency,
    seeds: DataFrame,
    message_expr: str,
    prune: Callable[[DataFrame], DataFrame] | None = None,
    max_rows: float = math.inf,
) -> DataFrame:
    """Propagate values from ``seeds`` along the edges until each wallet's minimum converges.

    ``seeds`` has ``id``, ``best`` and any columns that identify independent searches.
    ``message_expr`` is a SQL expression over the sender's ``best`` and the edge's columns, and is
    null if the edge can't be traversed. Only ``active`` rows, those that just improved, send
    messages; ``prune`` may deactivate rows after each checkpoint. If the state exceeds ``max_rows``
    before converging, ``StateTooLargeError`` is raised instead of returning a partial result.
    """
    search_keys = [name for name in seeds.columns if name not in ("id", "best")]
    keys = [*search_keys, "id"]
    new_best = (
        f"min(CASE WHEN stays THEN best WHEN dst IS NOT NULL THEN {message_expr} END)"
    )
    prev_best = "min(if(stays, best, NULL))"
    agg_exprs = F.expr(f"{new_best} AS best"), F.expr(
        f"{new_best} IS DISTINCT FROM {prev_best} AS active"
    )
    metrics = {"rows": F.count("*"), "active": F.count_if("active")}

    def step(df: DataFrame) -> DataFrame:
        return adjacency.gather(df, *search_keys, sending="active").agg(*agg_exprs)

    state = adjacency.enter(seeds).withColumn("active", F.lit(True))
    num_steps = adjacency.steps_per_test if max_rows == math.inf else 1
    prev_frontier_size = None
    while True:
        if adjacency.fits_in_memory:
            for _ in range(num_steps):
                state = step(state)
        else:
            state = _run_delta_iterations(state, keys, step, num_steps)
        state, counts = measured(
            checkpoint, state.filter("best IS NOT NULL"), **metrics
        )
        num_rows = counts["rows"]
        frontier_size = counts["active"]
        if not frontier_size:
            return adjacency.leave(state.drop("active"))
        if num_rows > max_rows:
            raise StateTooLargeError(f"the search holds more than {max_rows} rows")
        growth = frontier_size / (
            prev_frontier_size or max(num_rows - frontier_size, 1)
        )
        num_steps = min(
            adjacency.steps_per_test,
            _estimate_steps_for_growth(max_rows / frontier_size, growth),
        )
        prev_frontier_size = frontier_size
        if prune:
            # Partition and sort by key so that later steps don't each shuffle the whole state.
            state = checkpoint(
                prune(state).repartition(*keys).sortWithinPartitions(*keys)
            )


def _run_delta_iterations(
    state: DataFrame,
    keys: list[str],
    step: Callable[[DataFrame], DataFrame],
    num_steps: int,
) -> DataFrame:
    """Run steps that shuffle only improved rows, comparing them with the existing state in place."""
    baseline = state.withColumnsRenamed(
        {name: f"settled_{name}" for name in state.columns}
    )
    not_improved = [f"{key} = settled_{key}" for key in keys] + ["best >= settled_best"]
    changes = state.filter("active")
    for _ in range(num_steps):
        changes = step(changes).join(
            baseline, F.expr(" AND ".join(not_improved)), "left_anti"
        )
    changes = checkpoint(changes.filter("best IS NOT NULL"))
    unchanged = state.join(changes, keys, "left_anti").withColumn(
        "active", F.lit(False)
    )
    return unchanged.unionByName(changes)


def _estimate_steps_for_growth(factor: float, growth_per_step: float) -> float:
    if growth_per_step <= 1 or factor == math.inf:
        return math.inf
    return 1 + int(math.log(factor, growth_per_step))


def propagate_sum(
    adjacency: Adjacency, seeds: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Propagate ``value`` along the edges, weighted by ``share``, until no vertex is active.

    A value is forwarded only if it exceeds ``threshold``, and inactive ids are dropped from the
    state at the next checkpoint. Returns ``id, value``: the total received, excluding the seed.
    """
    active_condition = f"value > {float(threshold)!r}d"
    agg_exprs = (
        F.expr("sum(value * share) AS value"),
        F.expr("sum(if(stays, gained, value * share)) AS gained"),
    )

    def merge_subtotals(dfs: list[DataFrame]) -> DataFrame:
        return checkpoint(
            union_all(dfs).groupBy("id").agg(F.sum("gained").alias("gained"))
        )

    state, subtotals = adjacency.enter(seeds), []
    while True:
        state = state.filter(active_condition).selectExpr(
            "id", "value", "double(NULL) AS gained"
        )
        # Few rows remain once propagation stops, so extra steps are cheap.
        for _ in range(2 * adjacency.steps_per_test):
            state = adjacency.gather(state, sending=active_condition).agg(*agg_exprs)
        state = state.dropna(subset="gained")
        state, counts = measured(
            checkpoint, state, moving=F.count_if(F.expr(active_condition))
        )
        subtotals.append(state)
        if not counts["moving"]:
            return adjacency.leave(merge_subtotals(subtotals)).toDF("id", "value")
        if len(subtotals) == CHECKPOINTS_PER_SUBTOTAL:
            subtotals = [merge_subtotals(subtotals)]
