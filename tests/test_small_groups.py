"""Check that in-task search (small components) and joins (large ones) both match brute force."""

import random

from ledgerweave.operators import eccentricity as all_pairs
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.ledgers import make_df, make_cycle_edges


def test_only_large_components_use_iterative_joins(spark, spy, monkeypatch):
    monkeypatch.setattr(all_pairs, "SMALL_GROUP_LINKS", 20, raising=False)
    rng = random.Random(8)
    propagation_results = spy(all_pairs, "spread_minimum")
    large_component = [
        edge for spoke in range(1, 15) for edge in make_cycle_edges([0, spoke])
    ]
    small_components = (
        make_cycle_edges(range(20, 28)) + [(21, 25)] + make_cycle_edges(range(30, 33))
    )
    external_edges = [
        (50, 3),
        (50, 22),
        (50, 26),
        (50, 30),
        (50, 60),
        (4, 60),
        (23, 60),
        (31, 60),
    ]
    transfers = [
        (*edge, 0, float(rng.randrange(4)))
        for edge in large_component + small_components + external_edges
    ]

    fees = brute_force.get_min_edge_fees(transfers)
    expected = []
    for id_ in brute_force.vertices(transfers):
        costs = brute_force.shortest_path_costs(id_, fees)
        farthest = max(sorted(costs), key=costs.get)
        expected.append((id_, farthest, costs[farthest], len(costs)))
    assert_rows(
        all_pairs.compute_eccentricity(make_df(spark, "transfers", transfers)), expected
    )
    assert set(
        collect_rows(propagation_results[0].filter("source != id").select("id"))
    ) == {(n,) for n in range(15)}
