"""Estimate the triangle count and global clustering coefficient by sampling links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.chance import uniform
from ledgerweave.graph import undirected_links
from ledgerweave.operators.triangles import (
    build_oriented_adjacency,
    find_common_neighbours,
    orient_links_by_degree,
)
from ledgerweave.plans.storage import discard, measured, store

SAMPLE_RATES = (1 / 1024, 1 / 256, 1 / 64, 1 / 16, 1 / 4, 1)

# The variance estimate is unreliable if fewer than this many sampled links close a triangle.
MIN_SAMPLE_HITS = 100


def estimate_triangle_count(
    transfers: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Return one row: exact ``links`` and ``wedges``, estimated ``triangles`` and ``clustering``.

    Only the neighbour list intersection is superlinear in graph size, so only that step is sampled.
    Each triangle is attributed to the link between its two lowest-degree vertices, which keeps hubs
    from inflating the variance. The same increasing sample rates are tried regardless of graph
    size, until the estimated standard error is within ``relative_error``.
    """
    oriented_links, exact_counts = measured(
        store,
        orient_links_by_degree(undirected_links(transfers)),
        links=F.count("*"),
        wedges=F.expr("zeroifnull(sum(CAST(neighbours - 2 AS DECIMAL(20)))) DIV 2"),
    )
    adjacency = build_oriented_adjacency(oriented_links)
    link_triangles = F.size("corners").cast("double")
    sample_aggs = (
        F.sum(link_triangles),
        F.sum(link_triangles * link_triangles),
        F.count_if(link_triangles > 0),
    )
    for rate in SAMPLE_RATES:
        sample = find_common_neighbours(adjacency, uniform("a", "b") < rate)
        sampled_triangles, sum_squares, hits = sample.agg(
            *map(F.zeroifnull, sample_aggs)
        ).first()
        if (
            hits >= MIN_SAMPLE_HITS
            and sum_squares * (1 - rate) <= (relative_error * sampled_triangles) ** 2
        ):
            break
    discard(oriented_links)

    counts = {**exact_counts, "triangles": round(sampled_triangles / rate)}
    count_cols = [
        F.lit(counts[name]).cast("long").alias(name)
        for name in ("links", "wedges", "triangles")
    ]
    totals = transfers.sparkSession.range(1).select(*count_cols)
    return totals.withColumn(
        "clustering", F.try_divide(3.0 * F.col("triangles"), "wedges")
    )
