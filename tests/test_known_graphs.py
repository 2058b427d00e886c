"""Test graph operators on small graphs with known results."""

import pytest

from ledgerweave.operators import components, statistics, subgraphs, triangles
from ledgerweave.operators.diameter import compute_diameter
from ledgerweave.operators.eccentricity import compute_eccentricity
from tests.comparing import assert_rows
from tests.ledgers import SAMPLE_TRANSFERS, SAMPLE_WALLETS, make_df, make_graph

CORNER_CASE_IDS = [*range(10), 99]


@pytest.fixture(scope="module")
def eight(spark):
    return make_graph(spark, SAMPLE_TRANSFERS, SAMPLE_WALLETS)


@pytest.fixture(scope="module")
def corner(spark):
    """Build a graph with parallel edges, a cycle, a self-loop, tied paths, an unlisted endpoint and an isolated wallet."""
    transfers = [
        (0, 1, 5, 1),
        (0, 1, 7, 4),
        (1, 0, 1, 1),
        (1, 2, 2, 1),
        (2, 0, 3, 2),
        (2, 2, 9, 0),
    ]
    transfers += [
        (3, 4, 4, 1),
        (3, 5, 4, 1),
        (4, 6, 6, 2),
        (5, 6, 6, 2),
        (6, 99, 12, 0),
    ]
    return make_graph(
        spark, [*transfers, (7, 8, 0, 3)], [(id_, f"w{id_}") for id_ in range(10)]
    )


def test_extremes_skip_non_senders_and_break_ties_by_smallest_id(eight):
    expected = [
        ("top_spender", 4, "D", 22.0),
        ("top_receiver", 6, "F", 25.0),
        ("top_fee_payer", 6, "F", 0.19),
        ("least_fee_payer", 2, "B", 0.005),
        ("max_degree", 3, "C", 3.0),
        ("max_in_degree", 3, "C", 2.0),
        ("max_out_degree", 1, "A", 2.0),
    ]
    assert_rows(statistics.get_wallet_extremes(eight), expected)


def test_sums_differing_only_by_floating_point_error_are_tied(spark):
    graph = make_graph(spark, [(1, 9, 0.3), (2, 9, 0.1), (2, 9, 0.2)])
    extremes_df = statistics.get_wallet_extremes(
        graph, ["top_spender", "top_fee_payer"]
    )
    assert_rows(extremes_df, [("top_spender", 1, None, 0.3)])


def test_eccentricity_of_selected_sources(spark, eight):
    result_df = compute_eccentricity(
        eight.transfers, make_df(spark, "id long", [(1,), (8,)])
    )
    assert_rows(result_df, [(1, 8, 0.207, 6), (8, 8, 0.0, 1)])


def test_summary_includes_component_zero_and_isolated_wallets(corner):
    expected = [
        (0, 3, "w0", "w2"),
        (3, 5, "w3", None),
        (7, 2, "w7", "w8"),
        (9, 1, "w9", "w9"),
    ]
    assert_rows(components.summarize_components(corner), expected)


def test_extracts_component_by_id(corner):
    subgraph = subgraphs.extract_component_subgraph(corner, component=7)
    assert_rows(subgraph.wallets, [(7, 7, "w7"), (7, 8, "w8")])
    assert_rows(subgraph.transfers, [(7, 7, 8, 0.0, 3.0, None, None)])


def test_triangles_spanning_id_ranges_are_not_counted(eight, corner):
    def collect_triangle_sums(graph):
        result_df = triangles.count_triangles_by_id_range(graph).orderBy("bucket")
        return [row.vertex_triangle_sum for row in result_df.collect()]

    assert_rows(
        triangles.count_triangles(eight).filter("triangles > 0"),
        [(1, 1), (3, 1), (4, 1)],
    )
    assert collect_triangle_sums(eight) == [0, 0, 0, 0, 0]
    assert collect_triangle_sums(corner) == [3, 0, 0, 0, 0]
