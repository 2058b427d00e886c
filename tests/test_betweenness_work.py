"""Test that searches fanning out from a hub are partitioned across enough tasks to avoid skew."""

from pyspark.sql import functions as F

from ledgerweave.estimates import betweenness
from tests.ledgers import make_df, make_cycle_edges


def test_visits_per_partition_are_bounded(spark, spy, monkeypatch):
    monkeypatch.setattr(betweenness, "VISITS_PER_TASK", 1_000, raising=False)
    checkpoints = spy(betweenness, "checkpoint")
    star_edges = [
        edge for spoke in range(2, 202) for edge in make_cycle_edges([spoke % 2, spoke])
    ] + make_cycle_edges([0, 1])
    result_df = betweenness.betweenness(
        make_df(spark, "transfers", star_edges), samples=100
    )
    assert {row.id for row in result_df.filter("betweenness > 0").collect()} == {0, 1}
    partition_sizes = [
        row["count"]
        for row in checkpoints[-1].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 5_000 and max(partition_sizes) < 1_200
