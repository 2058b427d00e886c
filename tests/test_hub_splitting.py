"""Test that a hub is split only when its skew justifies a second shuffle per iteration."""

from ledgerweave.plans import adjacency
from ledgerweave.plans.storage import checkpoint


def test_hub_smaller_than_partition_adds_no_shuffle(
    large_data_spark, monkeypatch, capsys
):
    monkeypatch.setattr(adjacency, "SMALLEST_HUB", 1)
    edges_df = large_data_spark.range(1_000).selectExpr(
        "if(id % 5 = 0, 0, id) AS src", "id AS dst"
    )
    with adjacency.Adjacency(edges_df) as edges:
        state_df = checkpoint(edges.enter(large_data_spark.range(9)).repartition("id"))
        edges.gather(edges.gather(state_df).count()).count().explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 2
