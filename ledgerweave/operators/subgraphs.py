"""Extract subgraphs by wallet id range or by connected component."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.graph import TransferGraph
from ledgerweave.operators.components import (
    compute_component_sizes,
    build_component_mapping,
    with_component,
)
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import store

DEFAULT_RANGE_COUNT = 5


class IdRange(NamedTuple):
    """A range of ids from ``lo`` to ``hi``, inclusive."""

    bucket: int
    lo: int
    hi: int


def build_id_ranges(
    graph: TransferGraph, count: int = DEFAULT_RANGE_COUNT
) -> list[IdRange]:
    """Return ``count`` equal-width id ranges starting at 0.

    The width is the number of wallets with an address divided by ``count``, rounded down. Adjacent
    ranges share a boundary id, and ids above the last upper bound are not covered.
    """
    width = (
        graph.wallets.dropna(subset="address").select("id").distinct().count() // count
    )
    return [
        IdRange(bucket, bucket * width, (bucket + 1) * width) for bucket in range(count)
    ]


def assign_range_buckets(
    df: DataFrame, ranges: Sequence[IdRange], *id_columns: str
) -> DataFrame:
    """Emit each row once per range containing all of its ids, with ``bucket`` as first column."""
    for column in id_columns:
        df = df.filter(F.col(column).between(ranges[0].lo, ranges[-1].hi))
    ids = F.array(*id_columns)
    bucket_exprs = [
        F.when((F.array_min(ids) >= lo) & (F.array_max(ids) <= hi), bucket)
        for bucket, lo, hi in ranges
    ]
    return df.select(F.explode(F.array(*bucket_exprs)).alias("bucket"), "*").dropna(
        subset="bucket"
    )


def extract_id_range_subgraphs(
    graph: TransferGraph, ranges: Sequence[IdRange]
) -> TransferGraph:
    """Return the subgraphs induced by ascending id ranges, identified by a ``bucket`` column."""
    return TransferGraph(
        assign_range_buckets(graph.vertices.select("id", "address"), ranges, "id"),
        assign_range_buckets(graph.transfers, ranges, "src", "dst"),
    )


def extract_component_subgraph(
    graph: TransferGraph, component: int | None = None
) -> TransferGraph:
    """Return one connected component as a subgraph, with its label in a ``component`` column.

    Defaults to the component with the most vertices, breaking ties by smallest label.
    """
    vertices = store(
        with_component(build_component_mapping(graph.transfers), graph.vertices)
    )
    if component is None:
        largest = (
            compute_component_sizes(vertices)
            .orderBy(F.desc("size"), "component")
            .first()
        )
        component = largest.component if largest else None
    members = vertices.filter(F.col("component") == component)
    edges = Lookup(members.select("id", "component"), "id").attach(
        graph.transfers, "src", "inner"
    )
    return TransferGraph(
        members.select("component", "id", "address"),
        edges.select("component", *graph.transfers.columns),
    )
