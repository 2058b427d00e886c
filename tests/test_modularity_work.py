"""Check that a Louvain sweep shuffles its candidate moves only once."""

import re

from ledgerweave.operators import modularity
from ledgerweave.plans.storage import store
from tests.comparing import assert_rows
from tests.ledgers import make_df, make_cycle_edges


def test_candidate_moves_are_shuffled_directly_by_node(spark, monkeypatch, capsys):
    def explain_and_store(df):
        df.explain()
        return store(df)

    monkeypatch.setattr(modularity, "store", explain_and_store)
    triangles = [
        edge
        for start in (0, 3, 6, 9)
        for edge in make_cycle_edges(range(start, start + 3))
    ]
    result = modularity.detect_modularity_communities(
        make_df(spark, "transfers", triangles)
    )
    assert_rows(result, [(id_, id_ - id_ % 3) for id_ in range(12)])
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", capsys.readouterr().out
    )
    assert shuffle_keys and not any("volume" in keys for keys in shuffle_keys)
