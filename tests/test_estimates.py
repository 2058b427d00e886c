"""Test that each estimate is within its documented error bound of the exact result."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerweave.estimates.betweenness import betweenness
from ledgerweave.estimates.similarity import find_similar_wallets
from ledgerweave.estimates.triangle_total import estimate_triangle_count
from ledgerweave.operators.diameter import estimate_diameter
from ledgerweave.queries import estimates
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.ledgers import make_path_edges, make_df, make_cycle_edges
from tests.runs import check_concurrently, parametrize_runs


@pytest.fixture
def transfers(run):
    return run.given("transfers")


def count_exact_triangles(transfers):
    adjacency = brute_force.build_undirected_adjacency(transfers)
    return (
        sum(len(adjacency[a] & adjacency[b]) for a in adjacency for b in adjacency[a])
        // 6
    )


@parametrize_runs(estimates.approx_counterparties)
def test_counterparties(run, transfers):
    pairs = {row[:2] for row in transfers}
    payee_counts = Counter(src for src, _ in pairs)
    payer_counts = Counter(dst for _, dst in pairs)
    actual = run.rows
    assert sorted(id_ for id_, *_ in actual) == sorted(brute_force.vertices(transfers))
    for id_, *counts in actual:
        assert counts == pytest.approx([payee_counts[id_], payer_counts[id_]], rel=0.05)


@parametrize_runs(estimates.approx_fee_quantiles)
def test_fee_quantiles(run, transfers):
    fees_by_asset = defaultdict(list)
    for _, _, _, fee, _, asset in transfers:
        if fee is not None:
            fees_by_asset["unknown" if asset is None else asset].append(fee)
    actual = run.rows
    assert_rows(
        [row[:3] for row in actual],
        [(a, len(f), max(f)) for a, f in fees_by_asset.items()],
    )
    for asset, count, _, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in fees_by_asset[asset]
            assert (
                sum(fee < value for fee in fees_by_asset[asset])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(fee <= value for fee in fees_by_asset[asset])
                >= (probability - 0.005) * count - 1
            )


@parametrize_runs(estimates.approx_triangle_total)
def test_triangle_count(run, transfers):
    degrees = [
        len(neighbors)
        for neighbors in brute_force.build_undirected_adjacency(transfers).values()
    ]
    wedges = sum(math.comb(degree, 2) for degree in degrees)
    (actual,) = run.rows
    assert (actual.links, actual.wedges) == (sum(degrees) // 2, wedges)
    assert actual.triangles == pytest.approx(count_exact_triangles(transfers), rel=0.1)
    assert actual.clustering == (
        pytest.approx(3 * actual.triangles / wedges) if wedges else None
    )


def test_sampled_triangle_count_is_within_tolerance(spark):
    rng = random.Random(3)
    dense_edges = [
        edge for edge in itertools.combinations(range(250), 2) if rng.random() < 0.5
    ]
    actual = estimate_triangle_count(make_df(spark, "transfers", dense_edges)).first()
    assert 0 < abs(actual.triangles / count_exact_triangles(dense_edges) - 1) < 0.1


@parametrize_runs(estimates.approx_hop_plot)
def test_hop_plot(run, transfers):
    distance_counts = Counter(
        h
        for hops in brute_force.all_pairs_hops(transfers).values()
        for h in hops.values()
    )
    hop_plot = sorted(run.rows)
    cumulative_counts = list(
        itertools.accumulate(distance_counts[hops] for hops in range(len(hop_plot)))
    )
    hops, pair_counts, effective_diameter_flags = map(list, zip(*hop_plot))
    assert hops == list(range(len(hop_plot))) and pair_counts == sorted(pair_counts)
    assert pair_counts == pytest.approx(cumulative_counts, rel=0.1)
    assert cumulative_counts[-1] >= 0.99 * distance_counts.total()
    assert effective_diameter_flags.count(True) == 1
    assert effective_diameter_flags.index(True) == sum(
        count < 0.9 * pair_counts[-1] for count in pair_counts
    )


@parametrize_runs(estimates.approx_closeness)
def test_closeness(run, transfers):
    exact_hops = brute_force.all_pairs_hops(transfers)
    actual = run.rows
    assert sorted(id_ for id_, *_ in actual) == sorted(exact_hops)
    within_tolerance_count = 0
    for id_, *metrics in actual:
        distances = [hops for hops in exact_hops[id_].values() if hops]
        expected = [len(distances), sum(1 / hops for hops in distances)]
        assert distances or metrics == [0, 0]
        within_tolerance_count += metrics == pytest.approx(expected, rel=0.15, abs=2)
    assert within_tolerance_count >= 0.95 * len(actual)


def assert_betweenness(actual, transfers):
    expected = brute_force.compute_betweenness(transfers)
    assert actual == pytest.approx(expected, abs=0.02, rel=0.2)
    assert not any(actual[id_] for id_ in expected if expected[id_] == 0)


@parametrize_runs(estimates.approx_betweenness)
def test_betweenness(run, transfers):
    assert_betweenness(dict(run.rows), transfers)


def test_betweenness_weights_branches_by_shortest_path_count(spark):
    multipath_edges = [
        edge for middle in range(10, 17) for edge in make_path_edges([0, middle, 1, 3])
    ]
    leaf_edges = [edge for id_ in range(20, 50) for edge in [(id_, 0), (3, id_ + 100)]]
    transfers = multipath_edges + make_path_edges([0, 4, 2, 3]) + leaf_edges
    result_df = betweenness(make_df(spark, "transfers", transfers))
    assert_betweenness(dict(collect_rows(result_df)), transfers)


def assert_at_least_half_diameter(actual, transfers):
    fees = brute_force.get_min_edge_fees(transfers)
    costs = {
        id_: brute_force.shortest_path_costs(id_, fees)
        for id_ in brute_force.vertices(transfers)
    }
    assert len(actual) == bool(transfers)
    for cost, src, dst in actual:
        assert cost == pytest.approx(costs[src][dst], rel=1e-9)
        assert (
            cost >= max(max(cost_by_dst.values()) for cost_by_dst in costs.values()) / 2
        )


@parametrize_runs(estimates.approx_diameter)
def test_diameter_bound(run, transfers):
    assert_at_least_half_diameter(run.rows, transfers)


def test_diameter_bound_with_multiple_hub_components(spark):
    star_edges = [
        edge
        for hub in (0, 20)
        for spoke in range(1, 9)
        for edge in make_cycle_edges([hub, hub + spoke])
    ]

    def check(outlier_edges):
        transfers = [(*edge, 0, 1.0) for edge in star_edges] + outlier_edges
        result_df = estimate_diameter(
            make_df(spark, "transfers", transfers), pairs_per_link=1
        )
        assert_at_least_half_diameter(collect_rows(result_df), transfers)

    disconnected_path_edges = [(50, 51, 0, 40.0), (51, 52, 0, 40.0)]
    hub_shortcut_edges = [(60, 61, 0, 99.0), (60, 0, 0, 1.0), (0, 61, 0, 1.0)]
    check_concurrently(spark, check, [disconnected_path_edges, hub_shortcut_edges])


@parametrize_runs(estimates.similar_wallets)
def test_similar_wallets(run, transfers):
    adjacency = brute_force.build_undirected_adjacency(transfers)
    eligible_ids = {id_ for id_ in adjacency if len(adjacency[id_]) >= 3}

    def compute_best_similarity(id_):
        # Prefix filter: a match shares at least half of the n neighbors, so one of the n // 2 + 1 lowest by degree.
        prefix = sorted(adjacency[id_], key=lambda neighbor: len(adjacency[neighbor]))[
            : len(adjacency[id_]) // 2 + 1
        ]
        candidates = (
            {other for neighbor in prefix for other in adjacency[neighbor]} - {id_}
        ) & eligible_ids
        return max(
            (
                brute_force.jaccard(adjacency[id_], adjacency[other])
                for other in candidates
            ),
            default=0,
        )

    actual = run.rows
    assert len(actual) == len({id_ for id_, *_ in actual})
    for id_, match, similarity in actual:
        assert id_ != match and {id_, match} <= eligible_ids
        assert (
            0.5 <= similarity == brute_force.jaccard(adjacency[id_], adjacency[match])
        )
    best_scores = {id_: compute_best_similarity(id_) for id_ in eligible_ids}
    within_tolerance_count = sum(
        similarity >= best_scores[id_] - 0.1 for id_, _, similarity in actual
    )
    assert within_tolerance_count >= 0.95 * sum(
        similarity >= 0.5 for similarity in best_scores.values()
    )


def test_matches_every_wallet_when_many_share_hubs(spark):
    transfers = [(id_, other) for id_ in range(10, 3010) for other in (1, 2, 3, -id_)]
    result_df = find_similar_wallets(make_df(spark, "transfers", transfers)).filter(
        "id >= 10"
    )
    assert_rows(
        result_df.select("id", "similarity"), [(id_, 0.6) for id_ in range(10, 3010)]
    )


def test_finds_best_matches_when_many_wallets_share_services(spark):
    rng = random.Random(1)
    payees = np.array([rng.sample(range(60), 12) for _ in range(20_000)])
    adjacency_matrix = np.eye(60, dtype=np.float32)[payees].sum(axis=1)
    blocks = np.split(adjacency_matrix, 20)
    max_overlaps = np.concatenate(
        [np.partition(block @ adjacency_matrix.T, -2)[:, -2] for block in blocks]
    )
    best_scores = {
        1_000 + index: count / (24 - count)
        for index, count in enumerate(max_overlaps)
        if count >= 8
    }

    transfers = [
        (1_000 + index, payee)
        for index, row in enumerate(payees.tolist())
        for payee in row
    ]
    actual = collect_rows(find_similar_wallets(make_df(spark, "transfers", transfers)))
    assert sum(
        similarity >= best_scores[id_] - 0.1 for id_, _, similarity in actual
    ) >= 0.95 * len(best_scores)


def test_finds_similar_pairs_among_high_degree_wallets(spark):
    rng = random.Random(2)
    transfers = []
    wallet_ids = range(1_000, 2_000)
    for id_ in wallet_ids[::2]:
        services = rng.sample(range(500), 387)
        transfers += [(id_, service) for service in services[:300]]
        transfers += [(id_ + 1, service) for service in services[-300:]]
    actual = set(
        collect_rows(find_similar_wallets(make_df(spark, "transfers", transfers)))
    )
    match_count = sum((id_, id_ ^ 1, 213 / 387) in actual for id_ in wallet_ids)
    assert match_count >= 0.95 * len(wallet_ids)


def test_star_graph_diameter_bound_is_independent_of_size(spark):
    def check(spoke_count):
        star_edges = [
            (*edge, 0, 1.0)
            for spoke in range(1, spoke_count + 1)
            for edge in make_cycle_edges([0, spoke])
        ]
        assert_rows(
            estimate_diameter(make_df(spark, "transfers", star_edges)), [(2.0, 1, 2)]
        )

    check_concurrently(spark, check, [20, 100])
