"""Test properties that must hold for any graph on a disjoint union of random graphs."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerweave import TransferGraph
from ledgerweave.operators.cores import compute_core_numbers
from ledgerweave.operators.eccentricity import compute_eccentricity
from ledgerweave.operators.profile import build_wallet_profile
from ledgerweave.operators.strong_components import (
    classify_bow_tie_zones,
    strongly_connected_components,
)
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.ledgers import make_graph


@pytest.fixture(scope="module")
def transfers():
    """Generate transfers for 60 disjoint graphs, from sparse to dense, with interleaved IDs."""
    rng, rows = random.Random(11), []
    ids = rng.sample(range(-500, 500), 900)
    for start in range(0, len(ids), 15):
        members = ids[start : start + rng.randint(1, 15)]
        for _ in range(rng.randint(1, 4 * len(members))):
            endpoints = rng.choices(members, k=2)
            rows.append(
                (*endpoints, rng.choice([None, 1.0, 2.5]), rng.choice([0.0, 1.0, 2.0]))
            )
    return rows


@pytest.fixture(scope="module")
def graph(spark, transfers):
    return make_graph(spark, transfers)


@pytest.fixture(scope="module")
def profile(graph):
    return build_wallet_profile(graph)


def reverse_graph(graph):
    reversed_transfers = graph.transfers.withColumns(
        {"src": F.col("dst"), "dst": F.col("src")}
    )
    return TransferGraph(graph.wallets, reversed_transfers)


def test_profile_is_independent_of_row_order_and_partitioning(
    large_data_spark, transfers, profile
):
    reordered_graph = make_graph(large_data_spark, transfers[::-1])
    assert_rows(build_wallet_profile(reordered_graph), collect_rows(profile))


def test_profile_column_totals_are_consistent(profile, transfers):
    totals = profile.toPandas().sum(numeric_only=True)
    assert totals["rank"] == pytest.approx(len(brute_force.vertices(transfers)))
    assert totals["in_degree"] == totals["out_degree"] == len(transfers)
    assert totals["sent"] == totals["received"] and totals["triangles"] % 3 == 0


def test_reversing_edges_preserves_strongly_connected_components(graph, transfers):
    components = brute_force.strong_groups(transfers)
    expected = [
        (id_, min(members), len(members)) for id_, members in components.items()
    ]
    assert_rows(strongly_connected_components(reverse_graph(graph)), expected)


def test_reversing_edges_swaps_bow_tie_in_and_out_zones(graph, transfers):
    opposite_zone = {"in": "out", "out": "in"}
    zones = brute_force.bow_tie(transfers).items()
    assert_rows(
        classify_bow_tie_zones(reverse_graph(graph)),
        [(id_, opposite_zone.get(z, z)) for id_, z in zones],
    )


def test_core_numbers_match_peeling_algorithm(graph, transfers):
    result = compute_core_numbers(graph).where("neighbours > 0").select("id", "core")
    assert_rows(result, brute_force.core_numbers(transfers).items())


def test_eccentricities_match_single_source_shortest_paths(graph, transfers):
    fees = brute_force.get_min_edge_fees(transfers)
    expected = []
    for id_ in brute_force.vertices(transfers):
        costs = brute_force.shortest_path_costs(id_, fees)
        farthest = max(sorted(costs), key=costs.get)
        expected.append((id_, farthest, costs[farthest], len(costs)))
    assert_rows(compute_eccentricity(graph.transfers), expected)
