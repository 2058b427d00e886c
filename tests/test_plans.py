"""Check that the plan helpers match standard Spark results while avoiding partition skew."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerweave.plans import adjacency, storage
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import with_running_aggregates, get_top_n_per_group
from ledgerweave.plans.sessions import create_child_session
from ledgerweave.plans.sizes import get_broadcast_threshold, shuffle_partitions
from ledgerweave.queries import tracing, wallets
from ledgerweave.sources import files
from tests.comparing import assert_rows, collect_rows

NUM_ROWS = 30_000


@pytest.fixture
def wide_spark(large_data_spark):
    return create_child_session(large_data_spark, {"spark.sql.shuffle.partitions": 12})


def make_skewed_df(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, NUM_ROWS, 1, 12).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1001) AS key"
    )


def get_max_partition_fraction(df):
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def capture_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_matches_standard_join(wide_spark, how):
    df = make_skewed_df(wide_spark).withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = wide_spark.range(900).selectExpr("id AS key", "-id AS value")
    lookup = Lookup(lookup_df, "key")
    assert not lookup.fits_in_memory
    assert_rows(
        lookup.attach(df, how=how), collect_rows(df.join(lookup_df, "key", how))
    )


def test_large_lookup_avoids_skew_on_hot_key(wide_spark):
    df = make_skewed_df(wide_spark)
    lookup_df = wide_spark.range(1001).toDF("key")
    assert get_max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert (
        get_max_partition_fraction(Lookup(lookup_df, "key").attach(df, how="inner"))
        < 0.15
    )


def test_lookup_is_broadcast_only_if_measured_size_fits_threshold(spark):
    session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}
    )
    assert get_broadcast_threshold(session) == 2048
    for length, should_fit in ((10, True), (1000, False)):
        lookup_df = session.range(10).withColumn("text", F.repeat(F.lit("x"), length))
        assert Lookup(lookup_df, "id").fits_in_memory == should_fit


def test_running_aggregates_split_skewed_group_across_partitions(
    wide_spark, monkeypatch
):
    monkeypatch.setattr(
        "ledgerweave.plans.ordered.fixed_partitions", shuffle_partitions
    )
    df = make_skewed_df(wide_spark)
    value = F.nullif(F.xxhash64("id") % 5000, F.lit(3))
    result = with_running_aggregates(
        df, ["key"], ["id"], sums={"total": value}, maxima={"peak": value}
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select(
        "*", F.zeroifnull(F.sum(value).over(window)), F.max(value).over(window)
    )
    assert_rows(result, collect_rows(expected))
    assert get_max_partition_fraction(storage.checkpoint(result)) < 0.15


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    plan = capture_query_plan(
        get_top_n_per_group(make_skewed_df(spark), ["key"], ["id"], 3), capsys
    )
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_hub_edges_are_distributed_across_partitions(wide_spark, monkeypatch):
    monkeypatch.setattr(adjacency, "SMALLEST_HUB", 1)
    monkeypatch.setattr(adjacency, "MOST_BYTES_PER_TASK", 16 * NUM_ROWS // 12)
    with adjacency.Adjacency(make_skewed_df(wide_spark).toDF("dst", "src")) as edges:
        joined_df = edges.follow(edges.enter(wide_spark.range(1001)))
        assert (
            joined_df.count() == NUM_ROWS
            and get_max_partition_fraction(joined_df) < 0.25
        )


@pytest.mark.parametrize("smallest_hub, shuffles_per_step", [(NUM_ROWS, 1), (1, 2)])
def test_iterations_do_not_reshuffle_edges(
    wide_spark, monkeypatch, capsys, smallest_hub, shuffles_per_step
):
    monkeypatch.setattr(adjacency, "SMALLEST_HUB", smallest_hub)
    with adjacency.Adjacency(make_skewed_df(wide_spark).toDF("dst", "src")) as edges:
        state = storage.checkpoint(edges.enter(wide_spark.range(9)).repartition("id"))
        for _ in range(3):
            state = edges.gather(state).count()
        plan = capture_query_plan(state, capsys)
    assert plan.count("InMemoryTableScan") == 3
    assert plan.count("ENSURE_REQUIREMENTS") == 3 * shuffles_per_step


def test_iterative_queries_preserve_session_config(spark, odd_ledger):
    original_conf = spark.conf.getAll
    result = tracing.watchlist_exposure(spark, odd_ledger)
    assert spark.conf.getAll == original_conf == result.sparkSession.conf.getAll


def test_scans_prune_unused_columns(spark, odd_ledger, capsys):
    plan = capture_query_plan(wallets.wallet_degrees(spark, odd_ledger), capsys)
    assert (
        "ReadSchema: struct<src:bigint,dst:bigint>" in plan
        and plan.count("Exchange") == 1
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with storage.scratch_scope(spark):
        file = Path(urlparse(storage.store(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_checkpoint_dir_falls_back_to_warehouse_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    spark = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/store"}
    )
    assert storage.get_shared_folder(spark) == "hdfs:/store/_checkpoints"


def test_partition_count_from_estimated_state_size_is_capped(spark):
    edge_stats = {"rows": 10**10, "bytes": 16 * 10**10, "receivers": 10**9}
    assert adjacency._choose_partition_count(spark, edge_stats, weight=4_000) == 1_193
    session = create_child_session(spark, {"spark.sql.shuffle.partitions": 20_000})
    assert (
        adjacency._choose_partition_count(session, edge_stats, weight=4_000) == 20_000
    )


def test_partially_published_output_is_quarantined_and_rebuilt(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "part-0").write_text("half")
    for should_publish in (True, False):
        write = spark.range(5).write.parquet
        assert files.publish_once(spark, f"{tmp_path}/result", write) == should_publish
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5
    assert [path.read_text() for path in tmp_path.glob("_incomplete-*/*")] == ["half"]


def test_failed_write_publishes_nothing(spark, tmp_path):
    def fail_mid_write(staging_dir):
        files.create_text(spark, f"{staging_dir}/part", "half")
        raise OSError("staged crash")

    with pytest.raises(OSError, match="staged crash"):
        files.publish_once(spark, f"{tmp_path}/result", fail_mid_write)
    assert list(tmp_path.iterdir()) == []
