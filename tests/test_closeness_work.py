"""Test that closeness is computed from one row per wallet."""

from ledgerweave.estimates import reach
from ledgerweave.estimates.reach import estimate_closeness
from tests.comparing import assert_rows
from tests.ledgers import make_path_edges, make_df, make_cycle_edges


def test_star_graph_closeness_is_exact_within_register_capacity(spark):
    spokes = range(1, 801)
    star_df = make_df(
        spark,
        "transfers",
        [edge for spoke in spokes for edge in make_cycle_edges([0, spoke])],
    )
    assert_rows(
        estimate_closeness(star_df),
        [(0, 800, 800.0), *[(id_, 800, 400.5) for id_ in spokes]],
    )


def count_shuffled_rows(plan) -> int:
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_previous_hops_are_not_reshuffled(large_data_spark, monkeypatch):
    original_measured = reach.measured
    shuffled_rows_per_hop = []

    def record_shuffled_rows(checkpoint_fn, deltas_df, **metrics):
        deltas_df.collect()
        shuffled_rows_per_hop.append(
            count_shuffled_rows(deltas_df._jdf.queryExecution().executedPlan())
        )
        return original_measured(checkpoint_fn, deltas_df, **metrics)

    monkeypatch.setattr(reach, "measured", record_shuffled_rows)
    monkeypatch.setattr(reach, "HUBS", 0)
    monkeypatch.setattr(reach, "TABLES_PER_MERGE", 2)
    monkeypatch.setattr(reach, "REGISTERS_PER_BLOCK", 3 << 10)
    result_df = estimate_closeness(
        make_df(large_data_spark, "transfers", make_path_edges(range(10)))
    )
    assert_rows(
        result_df,
        [(9 - n, n, sum(1 / (hop + 1) for hop in range(n))) for n in range(10)],
    )
    connected_pairs = 45
    assert connected_pairs <= sum(shuffled_rows_per_hop) <= 3 * connected_pairs
