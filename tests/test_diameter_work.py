"""Test that the diameter computation avoids unnecessary graph traversals."""

from ledgerweave.operators import diameter, eccentricity
from tests.comparing import assert_rows
from tests.ledgers import make_graph, make_cycle_edges


def test_long_paths_in_small_components_skip_iterative_propagation(spark, spy):
    propagation_calls = spy(eccentricity, "spread_minimum")
    cycle_edges = [
        (*edge, 0, 1.0)
        for start_id in (0, 100)
        for edge in make_cycle_edges(range(start_id, start_id + 25))
    ]
    result_df = diameter.compute_diameter(make_graph(spark, cycle_edges))
    assert_rows(result_df.select("cost", "src_id", "dst_id"), [(24.0, 0, 24)])
    assert not propagation_calls


def test_runs_single_sweep_when_diameter_path_crosses_hub(spark, spy):
    sweep_calls = spy(diameter, "spread_both_ways")
    star_edges = [
        (*edge, 0, float(spoke))
        for spoke in range(1, 99)
        for edge in make_cycle_edges([0, spoke])
    ]
    result_df = diameter.compute_diameter(
        make_graph(spark, [*star_edges, (200, 0, 0, 150.0)])
    )
    assert_rows(result_df.select("cost", "src_id", "dst_id"), [(248.0, 200, 98)])
    assert len(sweep_calls) == 1
