"""Compare components, k-cores, relay chains and communities with brute-force references."""

import itertools
import random

from ledgerweave.operators import (
    components,
    cores,
    modularity,
    relays,
    strong_components,
)
from ledgerweave.queries import communities, structure
from tests import brute_force
from tests.comparing import assert_rows
from tests.ledgers import (
    make_path_edges,
    make_df,
    make_graph,
    read_rows,
    make_cycle_edges,
)
from tests.runs import check_concurrently, parametrize_runs


def read_graph_rows(ledger_dir):
    return read_rows(ledger_dir, "transfers"), [
        id_ for id_, _ in read_rows(ledger_dir, "wallets")
    ]


def reference_scc_rows(transfers, ids=()):
    scc_by_id = brute_force.strong_groups(transfers, ids)
    return [(id_, min(members), len(members)) for id_, members in scc_by_id.items()]


@parametrize_runs(structure.strong_components)
def test_strongly_connected_components(run):
    assert_rows(run.rows, reference_scc_rows(*read_graph_rows(run.folder)))


def test_strongly_connected_components_of_chained_cycles(spark):
    transfers = [
        edge
        for start in range(0, 18, 3)
        for edge in make_cycle_edges([start, start + 1, start + 2])
    ]
    transfers += make_path_edges(range(0, 18, 3))
    result = strong_components.strongly_connected_components(
        make_graph(spark, transfers)
    )
    assert_rows(result, reference_scc_rows(transfers))


@parametrize_runs(structure.bow_tie)
def test_bow_tie(run):
    transfers, ids = read_graph_rows(run.folder)
    expected = brute_force.bow_tie(transfers, ids) if ids else {}
    assert_rows(run.rows, expected.items())


def test_bow_tie_when_highest_degree_wallet_is_poor_pivot(spark):
    def check(transfers):
        result = strong_components.classify_bow_tie_zones(
            make_graph(spark, transfers, [(20, "idle")])
        )
        assert_rows(result, brute_force.bow_tie(transfers, [20]).items())

    hub_outside_core = [(1, 5), (2, 5), (5, 6), (5, 7), *make_cycle_edges([7, 8, 9])]
    equal_size_cores = [
        *make_cycle_edges([5, 6]),
        *make_cycle_edges([2, 3]),
        (7, 5),
        (5, 8),
    ]
    acyclic = make_path_edges([3, 2, 4])
    check_concurrently(spark, check, [hub_outside_core, equal_size_cores, acyclic])


@parametrize_runs(structure.core_numbers)
def test_core_numbers(run):
    transfers, ids = read_graph_rows(run.folder)
    neighbours = brute_force.build_undirected_adjacency(transfers)
    core_numbers = brute_force.core_numbers(transfers)
    all_ids = brute_force.vertices(transfers) | set(ids)
    expected = [
        (id_, len(neighbours[id_]), core_numbers.get(id_, 0)) for id_ in all_ids
    ]
    assert_rows(run.rows, expected)


def test_long_path_forms_single_component(spark):
    def check(ids):
        result = components.connected_components(
            make_graph(spark, make_path_edges(ids))
        )
        assert_rows(result, [(id_, 5) for id_ in ids])

    sorted_ids = range(5, 3005)
    check_concurrently(
        spark, check, [sorted_ids, random.Random(1).sample(sorted_ids, len(sorted_ids))]
    )


def test_finds_long_relay_chains_in_full_and_excludes_cycles(spark):
    transfers = (
        make_path_edges(range(1000))
        + make_cycle_edges(range(2000, 2064))
        + make_path_edges(range(3000, 3004))
    )
    result = relays.find_relay_chains(
        make_df(spark, "transfers", [*transfers, (7, 7), (7, 8)])
    )
    assert_rows(result, [(1, 998, 998, 0, 999)])


@parametrize_runs(communities.modularity_communities)
def test_modularity_is_close_to_sequential_louvain(run):
    transfers = run.given("transfers")
    neighbours = brute_force.build_undirected_adjacency(transfers)
    labels = dict(run.rows)
    assert labels.keys() == neighbours.keys()
    for label in set(labels.values()):
        members = {id_ for id_ in labels if labels[id_] == label}
        assert (
            label == min(members)
            and members <= brute_force.shortest_path_hops(label, neighbours).keys()
        )
    if transfers:
        reference_modularity = brute_force.compute_modularity(
            transfers, brute_force.sequential_louvain(transfers)
        )
        assert (
            brute_force.compute_modularity(transfers, labels)
            >= 0.9 * reference_modularity
        )


def test_modularity_separates_cliques(spark):
    cliques = [
        edge
        for start in (0, 6, 12)
        for edge in itertools.combinations(range(start, start + 6), 2)
    ]
    result = modularity.detect_modularity_communities(
        make_df(spark, "transfers", cliques + make_cycle_edges([0, 6, 12]))
    )
    assert_rows(result, [(id_, id_ - id_ % 6) for id_ in range(18)])


def test_core_numbers_are_recomputed_only_near_decreased_estimates(
    spark, spy, monkeypatch
):
    # Keep the edges after the loop ends so that its first iteration can be inspected.
    monkeypatch.setattr("ledgerweave.plans.adjacency.discard", lambda _: None)
    iterations = spy(cores, "_tell_neighbours")
    transfers = make_path_edges(range(12)) + make_cycle_edges(range(100, 1_100))
    result = cores.compute_core_numbers(make_graph(spark, transfers)).select(
        "id", "core"
    )
    assert_rows(result, brute_force.core_numbers(transfers).items())
    assert_rows(iterations[0].select("id"), [(id_,) for id_ in (0, 1, 2, 9, 10, 11)])


def test_louvain_sweeps_continue_while_modularity_improves(spark, spy):
    sweeps = spy(modularity, "_with_volumes")
    levels = spy(modularity, "_move_nodes")
    rng = random.Random(5)
    edges = [
        rng.sample(range(start, start + 150), 2)
        for start in (0, 150, 300)
        for _ in range(2_500)
    ]
    modularity.detect_modularity_communities(
        make_df(spark, "transfers", edges), min_gain=10
    )
    assert len(levels) == 1 and len(sweeps) > 6
