"""Check that the wallet similarity search does not generate unnecessary buckets."""

from ledgerweave.estimates import similarity
from tests.comparing import assert_rows
from tests.ledgers import make_df


def test_wallets_with_low_degree_neighbours_use_one_bucket_per_tree(spark, monkeypatch):
    original_orders, depths = similarity._orders, []

    def record_depth(*args):
        depths.append(original_orders(*args).selectExpr("max(size(order))").first()[0])
        return original_orders(*args)

    monkeypatch.setattr(similarity, "_orders", record_depth)
    edges = [
        (id_, 100 + (id_ + offset) % 40) for id_ in range(40) for offset in range(9)
    ]
    result = similarity.find_similar_wallets(make_df(spark, "transfers", edges))
    assert_rows(result.select("similarity"), [(0.8,)] * 80)
    assert set(depths) == {1}
