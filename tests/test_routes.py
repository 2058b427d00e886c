"""Compare weighted shortest-path results with Dijkstra's algorithm."""

import random

import pytest

from ledgerweave.operators import diameter as longest_route
from ledgerweave.operators.diameter import compute_diameter
from ledgerweave.operators.eccentricity import compute_eccentricity
from tests import brute_force
from tests.comparing import assert_rows
from tests.ledgers import (
    make_path_edges,
    make_df,
    make_graph,
    read_rows,
    make_cycle_edges,
)
from tests.runs import check_concurrently


def assert_valid_route(route, source, target, fees):
    assert (route.path[0], route.path[-1], route.hops) == (
        source,
        target,
        len(route.path) - 1,
    )
    assert len(set(route.path)) == len(route.path)
    assert sum(
        fees[src][dst] for src, dst in make_path_edges(route.path)
    ) == pytest.approx(route.cost)


def load_ids_by_address(ledger_dir):
    wallet_rows = [
        row for row in read_rows(ledger_dir, "wallets") if row[1] is not None
    ]
    return {address: id_ for id_, address in sorted(wallet_rows, reverse=True)}


def test_pivot_based_diameter_matches_all_pairs_reference(spark):
    def check(transfers):
        result = compute_diameter(make_graph(spark, transfers), pairs_per_link=1)
        assert_rows(
            result.select("cost", "src_id", "dst_id"), brute_force.diameter(transfers)
        )

    def make_star(hub, fee):
        return [
            (*edge, 0, fee)
            for spoke in range(hub - 9, hub)
            for edge in make_cycle_edges([hub, spoke])
        ]

    rng = random.Random(6)
    equal_fees = make_star(10, 0.1)
    zero_fees = make_star(10, 0.0)
    loose_bounds = make_star(10, 5.0) + [
        (*edge, 0, 0.5) for edge in make_cycle_edges(range(1, 10))
    ]
    random_transfers = [(*rng.sample(range(40), 2), 0, rng.random()) for _ in range(35)]
    check_concurrently(
        spark,
        check,
        [equal_fees, zero_fees, loose_bounds, random_transfers + make_star(30, 1.0)],
    )


def test_low_fee_second_hub_does_not_trigger_search_per_wallet(spark, spy):
    search_results = spy(longest_route, "spread_both_ways")
    high_fee_transfers = [
        (*edge, 0, 5.0)
        for spoke in range(2, 303)
        for edge in make_cycle_edges([0, spoke])
    ]
    transfers = high_fee_transfers + [
        (*edge, 0, 1.0)
        for spoke in range(2, 300)
        for edge in make_cycle_edges([1, spoke])
    ]
    result = compute_diameter(make_graph(spark, transfers))
    assert_rows(
        result.select("cost", "src_id", "dst_id"), brute_force.diameter(transfers)
    )
    assert sum(df.select("landmark").distinct().count() for df in search_results) < 20


def test_components_beyond_pivot_limit_are_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(longest_route, "MOST_PIVOTS", 1)
    transfers = [
        (*edge, 0, start + 1)
        for start in (0, 4, 8)
        for edge in make_cycle_edges(range(start, start + 4))
    ]
    result = compute_diameter(make_graph(spark, transfers), pairs_per_link=2)
    assert_rows(
        result.select("cost", "src_id", "dst_id"), brute_force.diameter(transfers)
    )


def test_batching_does_not_change_eccentricities(spark):
    transfers = make_df(
        spark, "transfers", [(*edge, 0, 1.0) for edge in make_path_edges(range(9))]
    )
    expected = [(id_, 8, 8.0 - id_, 9 - id_) for id_ in range(9)]
    assert_rows(compute_eccentricity(transfers, pairs_per_link=3), expected)
