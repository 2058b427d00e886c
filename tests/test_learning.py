"""Evaluate models on held-out data and check their handling of edge cases and missing data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerweave.learning import anomalies, classification, fees, segments
from ledgerweave.queries import models
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.ledgers import timestamp_at, make_df, make_graph, read_rows, make_cycle_edges
from tests.runs import parametrize_runs


@parametrize_runs(models.classify_wallets, on=["medium_ledger"])
def test_classifier_beats_majority_class_baseline(run):
    held_out = [row for row in run.rows if row.held_out]
    correct_count = sum(row.known_tag == row.predicted_tag for row in held_out)
    majority_count = max(Counter(row.known_tag for row in held_out).values())
    assert (
        len(held_out) >= 100
        and (correct_count - majority_count) / len(held_out) >= 0.25
    )


@parametrize_runs(models.classify_wallets)
def test_classifier_covers_every_wallet(run):
    tags = defaultdict(set)
    for id_, tag in run.given("wallet_tags"):
        tags[id_] |= {tag} - {None}
    predictions = run.rows
    training_tags = {row.known_tag for row in predictions if not row.held_out} - {None}
    wallets = brute_force.vertices(run.given("transfers"))
    assert sorted(row.id for row in predictions) == sorted(wallets)
    for row in predictions:
        assert row.known_tag == (min(tags[row.id]) if len(tags[row.id]) == 1 else None)
        assert row.held_out == (row.known_tag is not None and row.id % 5 == 0)
        assert row.predicted_tag in training_tags and 0 <= row.confidence <= 1


def test_held_out_tags_do_not_affect_predictions(spark, small_ledger):
    transfers = make_df(spark, "transfers", read_rows(small_ledger, "transfers"))
    tags = read_rows(small_ledger, "wallet_tags")
    altered_tags = [(id_, tag if id_ % 5 else "other") for id_, tag in tags]
    original_df, altered_df = (
        classification.classify_wallets(
            transfers, make_df(spark, "wallet_tags", tag_rows)
        )
        for tag_rows in (tags, altered_tags)
    )
    assert_rows(
        original_df.drop("known_tag", "held_out"),
        collect_rows(altered_df.drop("known_tag", "held_out")),
    )


@pytest.mark.parametrize(
    "tags, predicted", [([(1, "bot")], "bot"), ([(5, "bot")], None)]
)
def test_classifier_handles_one_or_no_training_tags(spark, tags, predicted):
    transfers = make_df(spark, "transfers", [(1, 5)])
    result = classification.classify_wallets(
        transfers, make_df(spark, "wallet_tags", tags)
    )
    assert_rows(result.select("id", "predicted_tag"), [(1, predicted), (5, predicted)])


@parametrize_runs(models.segment_wallets)
def test_segments_are_compact_with_exact_centroid_distances(run):
    features = defaultdict(lambda: np.zeros(5))
    for src, dst, amount, fee, *_ in run.given("transfers"):
        features[src] += (max(amount or 0, 0), 0, max(fee or 0, 0), 1, 0)
        features[dst] += (0, max(amount or 0, 0), 0, 0, 1)
    result = run.table.to_pandas()
    assert sorted(result.id) == sorted(features) and set(result.segment) <= set(
        range(8)
    )
    if features:
        points = np.log1p([features[id_] for id_ in result.id])
        points = (points - points.mean(0)) / points.std(0)
        centroids = {
            segment: points[result.segment == segment].mean(0)
            for segment in set(result.segment)
        }
        distances = np.linalg.norm(
            points - [centroids[segment] for segment in result.segment], axis=1
        )
        min_distances = np.min(
            [
                np.linalg.norm(points - centroid, axis=1)
                for centroid in centroids.values()
            ],
            0,
        )
        assert list(result.distance) == pytest.approx(list(distances), abs=1e-9)
        assert np.mean(distances <= min_distances + 1e-9) >= 0.95
        assert np.sum(distances**2) <= 0.4 * np.sum(points**2)


def test_one_segment_per_wallet_when_fewer_wallets_than_segments(spark):
    result = segments.segment_wallets(make_df(spark, "transfers", [(1, 2, 1.0, None)]))
    assert_rows(result.select("segment", "distance"), [(0, 0.0), (1, 0.0)])


def test_identical_wallets_form_one_segment(spark):
    transfers = make_df(
        spark, "transfers", [(*edge, 0.1, 0.7) for edge in make_cycle_edges(range(7))]
    )
    assert_rows(
        segments.segment_wallets(transfers), [(id_, 0, 0.0) for id_ in range(7)]
    )


@parametrize_runs(models.wallet_embeddings, on=["medium_ledger"])
def test_neighbour_embeddings_are_more_similar_than_random_pairs(run):
    neighbours = brute_force.build_undirected_adjacency(run.given("transfers"))
    vectors = dict(run.rows)
    rng, ids = random.Random(5), list(vectors)
    neighbour_is_closer = [
        np.dot(vectors[a], vectors[b]) > np.dot(*map(vectors.get, rng.sample(ids, 2)))
        for a in neighbours
        for b in neighbours[a]
    ]
    assert np.mean(neighbour_is_closer) >= 0.9


@parametrize_runs(models.wallet_embeddings)
def test_every_connected_wallet_has_unit_norm_embedding(run):
    neighbours = brute_force.build_undirected_adjacency(run.given("transfers"))
    embeddings = run.rows
    dims_and_norms = [
        (id_, len(vector), float(np.linalg.norm(vector))) for id_, vector in embeddings
    ]
    assert_rows(dims_and_norms, [(id_, 32, 1.0) for id_ in neighbours])


@parametrize_runs(models.predict_payees, on=["medium_ledger"])
def test_predicted_payees_beat_popularity_baseline(run):
    known_payees = brute_force.build_directed_adjacency(run.given("transfers"))
    future_payees = brute_force.build_directed_adjacency(run.given("transfer_feed"))
    payer_counts = Counter(dst for payees in known_payees.values() for dst in payees)
    popular_payees = sorted(payer_counts, key=lambda id_: (-payer_counts[id_], id_))
    baseline_hits = 0
    for src, payees in known_payees.items():
        candidates = [
            dst
            for dst in popular_payees[: len(payees) + 11]
            if dst != src and dst not in payees
        ]
        baseline_hits += len(future_payees[src] & set(candidates[:10]))
    assert sum(row.hit for row in run.rows) > 1.5 * baseline_hits


@parametrize_runs(models.predict_payees)
def test_predicts_ten_new_payees_per_sender(run):
    known_payees = brute_force.build_directed_adjacency(run.given("transfers"))
    future_payees = brute_force.build_directed_adjacency(run.given("transfer_feed"))
    predictions = run.rows
    assert_rows(
        [row[:2] for row in predictions],
        [(src, n) for src in known_payees for n in range(1, 11)],
    )
    assert len({(src, dst) for src, _, dst, _ in predictions}) == len(predictions)
    for src, _, dst, hit in predictions:
        assert (
            dst != src
            and dst not in known_payees[src]
            and hit == (dst in future_payees[src])
        )


@parametrize_runs(models.predict_fees, on=["medium_ledger"])
def test_predicted_fees_beat_median_baseline(run):
    rows_with_fee = [
        row for row in set(run.given("transfer_feed")) if (row[3] or 0) > 0
    ]
    last_day = max(row[6] for row in rows_with_fee).date()
    held_out = {
        row[4]: row[3] for row in rows_with_fee if (last_day - row[6].date()).days < 3
    }
    median = np.median([row[3] for row in rows_with_fee if row[4] not in held_out])
    result = run.table.to_pandas()
    assert_rows(zip(result.tx_hash, result.fee), held_out.items())
    errors = [
        np.abs(np.log(prediction / result.fee)).mean()
        for prediction in (result.predicted_fee, median)
    ]
    assert errors[0] <= 0.5 * errors[1]


def test_fee_model_excludes_held_out_fees_and_handles_unseen_groups(spark):
    non_holdout_rows = [
        (1, 2, 1.0, 0.5, "0xa", "COIN", timestamp_at(0)),
        (1, 2, 1.0, 0.0, "0xb", "COIN", timestamp_at(9e6)),
    ]
    holdout_rows = [
        (1, 2, 1.0, 99.0, "0xc", "COIN", timestamp_at(3e5)),
        (7, 8, None, 1.0, "0xd", None, timestamp_at(1e5)),
    ]
    result = fees.predict_fees(
        make_df(spark, "transfer_feed", non_holdout_rows + holdout_rows)
    )
    assert_rows(result, [("0xc", 99.0, 0.5), ("0xd", 1.0, 0.5)])
    untrained_result = fees.predict_fees(make_df(spark, "transfer_feed", holdout_rows))
    assert_rows(untrained_result, [("0xc", 99.0, None), ("0xd", 1.0, None)])
    assert fees.predict_fees(make_df(spark, "transfer_feed", [])).isEmpty()


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(2)
    normal_rows = [
        (*rng.sample(range(300), 2), rng.random(), 0.01) for _ in range(2000)
    ]
    anomalous_rows = [(11, 12, 0.5, 5.0), *[(13, 13, 0.0, 0.01)] * 3]
    result = anomalies.score_wallet_anomalies(
        make_graph(spark, normal_rows + anomalous_rows, [(11, "0xAb11")])
    )
    top_df = result.where("position <= 2").selectExpr(
        "id", "address", "reason", "deviation > 0"
    )
    assert_rows(
        top_df,
        [(11, "0xAb11", "out_largest_fee", True), (13, None, "self_transfers", True)],
    )


@parametrize_runs(models.wallet_anomalies)
def test_all_active_wallets_are_ranked_by_score(run):
    wallets = brute_force.vertices(run.given("transfers"))
    result = run.table.sort_by("position").to_pandas()
    assert sorted(result.id) == sorted(wallets)
    assert list(result.position) == list(range(1, len(wallets) + 1))
    assert result.score.is_monotonic_decreasing
