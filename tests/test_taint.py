"""Compare FIFO taint propagation with a queue-based reference implementation."""

import random
from unittest.mock import Mock

import pytest

from ledgerweave.operators import taint
from ledgerweave.operators.taint import compute_taint_shares
from tests import brute_force
from tests.comparing import assert_rows
from tests.ledgers import timestamp_at, make_df


def test_taint_follows_fifo_order_and_is_not_retroactive(spark):
    transfers = [
        (1, 2, 4, 0),
        (9, 2, 6, 10),
        (2, 3, 1, 10),
        (2, 4, 5, 20),
        (4, 5, 10, 30),
        (4, 6, 1, 5),
    ]
    feed = [
        (*transfer[:3], 0, f"0x{n}", None, timestamp_at(transfer[3]))
        for n, transfer in enumerate(transfers)
    ]
    result = compute_taint_shares(
        make_df(spark, "transfer_feed", feed), make_df(spark, "id long", [(9,)])
    )
    assert_rows(
        result.filter("taint_share > 0").select("id", "tainted_held", "taint_share"),
        [(9, 0.0, 1.0), (2, 4.0, 0.6), (4, 0.0, 0.4), (5, 2.0, 0.2)],
    )


def test_repeated_round_trips_converge_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(taint, "measured", iteration_spy := Mock(wraps=taint.measured))
    edges = [(9, 0)] + [(n % 2, 1 - n % 2) for n in range(2_000)]
    feed = [
        (*edge, 1, 0, f"0x{n}", None, timestamp_at(n)) for n, edge in enumerate(edges)
    ]
    result = compute_taint_shares(
        make_df(spark, "transfer_feed", feed), make_df(spark, "id long", [(9,)])
    )
    assert_rows(
        result.select("id", "tainted_received"), [(9, 0.0), (0, 1_001.0), (1, 1_000.0)]
    )
    assert iteration_spy.call_count <= 13


def test_payments_spanning_many_receipts_match_reference(spark):
    rng = random.Random(8)
    amounts = [rng.choice([0.1] * 11 + [4]) * rng.random() for _ in range(400)]
    feed = [
        (
            *rng.sample(range(4), 2),
            amount,
            0,
            f"0x{n}",
            None,
            timestamp_at(n),
            timestamp_at(n),
        )
        for n, amount in enumerate(amounts)
    ]
    result = compute_taint_shares(
        make_df(spark, "transfer_feed", feed), make_df(spark, "id long", [(0,)])
    )
    expected = brute_force.compute_tainted_receipts(feed, {0})
    assert_rows(result.select("id", "tainted_received"), expected.items())
