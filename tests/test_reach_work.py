"""Check that pruning reachability sketch entries covered by hubs is lossless."""

import random

from ledgerweave.estimates import reach
from tests.comparing import assert_rows, collect_rows
from tests.ledgers import make_df, make_cycle_edges


def test_hub_pruning_shrinks_sketches_without_changing_estimates(
    spark, spy, monkeypatch
):
    rng = random.Random(4)
    sketch_updates = spy(reach, "_all_gains")
    edges = [
        edge for spoke in range(2, 900) for edge in make_cycle_edges([spoke % 2, spoke])
    ] + make_cycle_edges([0, 1])
    edges += [tuple(rng.sample(range(1_000), 2)) for _ in range(500)]
    transfers = make_df(spark, "transfers", edges)
    pruned_estimates = collect_rows(reach.estimate_wallets_by_distance(transfers, 7))
    monkeypatch.setattr(reach, "HUBS", 0)
    monkeypatch.setattr(reach, "REGISTERS_PER_BLOCK", 1 << 15)
    assert_rows(reach.estimate_wallets_by_distance(transfers, 7), pruned_estimates)
    pruned_size, unpruned_size = (
        df.selectExpr("sum(size(places))").first()[0] for df in sketch_updates
    )
    assert 10 * pruned_size < unpruned_size
