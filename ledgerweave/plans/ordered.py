"""Running aggregates and top-N queries over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.plans.sizes import fixed_partitions
from ledgerweave.plans.storage import store


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, up to and including the current row.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into
    equal-sized slices, and each slice is scanned independently and combined with a carry-over from
    the preceding slices. Only the first group in a slice can have a carry-over, so the broadcast
    has fewer rows than there are slices. ``group_cols`` values must be non-null, and ``order_by``
    must be unique within a group. Nulls count as 0 in sums.
    """
    measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
    measures += [(name, F.max, value) for name, value in (maxima or {}).items()]
    num_slices = fixed_partitions(df.sparkSession)
    range_partitioned = df.repartitionByRange(num_slices, *group_cols, *order_by)
    sliced = store(range_partitioned.withColumn("_slice", F.spark_partition_id()))

    subtotals = sliced.groupBy(*group_cols, "_slice").agg(
        *[agg_fn(value).alias(name) for name, agg_fn, value in measures]
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_overs = subtotals.select(
        *group_cols,
        "_slice",
        F.count("*").over(preceding_window).alias("_earlier"),
        *[
            agg_fn(name).over(preceding_window).alias(f"_carry_{name}")
            for name, agg_fn, _ in measures
        ],
    ).filter("_earlier > 0")

    running_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    combiners = {
        F.sum: lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        F.max: F.greatest,
    }
    partitioned_by_slice = sliced.repartitionById(num_slices, "_slice")
    return partitioned_by_slice.join(
        F.broadcast(carry_overs), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *[
            combiners[agg_fn](
                F.col(f"_carry_{name}"), agg_fn(value).over(running_window)
            ).alias(name)
            for name, agg_fn, value in measures
        ],
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return with_running_aggregates(
        df, group_cols, order_by, sums={output_col: F.lit(1)}
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled to
    a single task in full.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
