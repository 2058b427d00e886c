from ledgerweave.llm import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    filtered_df = df.filter(sieve.build_bloom_predicate(df.filter("id % 10 = 0")))
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 11_500
    assert df.filter(sieve.build_bloom_predicate(df.limit(0))).isEmpty()


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_WORDS", 2)
    df = spark.range(5_000)
    assert df.filter(sieve.build_bloom_predicate(df)).count() == 5_000
