"""Check that streaming jobs match batch results regardless of batching, restarts and crashes."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerweave.plans.sessions import create_child_session
from ledgerweave.queries import streams
from ledgerweave.sources.tables import stream_table
from ledgerweave.streaming import alerts, tables
from ledgerweave.streaming.heavy_receivers import HeavyHitterReceivers
from ledgerweave.streaming.landing import LandingJob
from ledgerweave.streaming.totals import HourlyVolume, WalletTotals
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.ledgers import timestamp_at, deliver, make_df, make_edge_case_tables
from tests.runs import check_concurrently, parametrize_runs

JOBS = {
    streams.stream_ingest: streams.LANDED_TRANSACTIONS_SQL,
    streams.stream_round_trips: streams.ROUND_TRIPS_SQL,
    streams.stream_wallet_totals: streams.FEED_TOTALS_SQL,
    streams.stream_hourly_volume: streams.HOURLY_VOLUME_SQL,
    streams.stream_daily_extremes: streams.DAILY_EXTREMES_SQL,
    streams.stream_sender_bursts: streams.SENDER_BURSTS_SQL,
    streams.stream_watchlist_alerts: streams.WATCHLIST_ALERTS_SQL,
    streams.stream_components: streams.JOINT_COMPONENTS_SQL,
}
FEED = make_edge_case_tables()["transfer_feed"]


def create_ledger_without_feed(ledger_dir: Path) -> Path:
    for name in ("wallets", "transfers", "watchlist"):
        deliver(ledger_dir, name, make_edge_case_tables()[name])
    return ledger_dir


@pytest.fixture
def spark(spark):
    """Use few shuffle partitions, since each has its own state stores, which are slow to open."""
    return create_child_session(spark, {"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def ledger(tmp_path) -> Path:
    return create_ledger_without_feed(tmp_path / "ledger")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Inject and expect a failure between batch write and commit for a given output directory."""
    original_append = tables.AppendTable.append
    dirs_to_fail = set()

    def append_and_crash(table, df, batch_id):
        original_append(table, df, batch_id)
        if (output_dir := str(Path(table.path).parent)) in dirs_to_fail:
            dirs_to_fail.remove(output_dir)
            raise OSError("staged crash")

    def expect_crash(output_dir):
        dirs_to_fail.add(output_dir)
        return pytest.raises(StreamingQueryException, match="staged crash")

    monkeypatch.setattr(tables.AppendTable, "append", append_and_crash)
    return expect_crash


def test_restarts_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def check(query):
        ledger = tmp_path / query.__name__
        for chunk in (FEED[:150], FEED[150:], FEED[:40]):
            deliver(ledger, "transfer_feed", chunk)
            result = query(spark, str(ledger), f"{ledger}/output")
            assert_matches_sql(result, JOBS[query], str(ledger))

    check_concurrently(
        spark, check, [streams.stream_ingest, streams.stream_round_trips]
    )


def test_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, crash_after_next_write, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)

    def check(query):
        ledger = create_ledger_without_feed(tmp_path / query.__name__)
        output = f"{ledger}/output"
        for chunk in (FEED[:50], FEED[50:110]):
            deliver(ledger, "transfer_feed", chunk)
            query(spark, str(ledger), output)
        deliver(ledger, "transfer_feed", FEED[110:220])
        with crash_after_next_write(output):
            query(spark, str(ledger), output)
        deliver(ledger, "transfer_feed", FEED[220:] + FEED[100:130])
        assert_matches_sql(query(spark, str(ledger), output), JOBS[query], str(ledger))

    check_concurrently(spark, check, JOBS)


def test_invalid_and_late_transactions_are_quarantined_once(spark, ledger, output):
    deliver(ledger, "transfer_feed", FEED)
    deliver(ledger, "transfer_feed", FEED[::2])
    landing_job = LandingJob(spark, f"{output}/landing")
    volume_job = HourlyVolume(spark, f"{output}/volume")
    for job in (landing_job, volume_job):
        job.catch_up(
            stream_table(spark, str(ledger), "transfer_feed", files_per_batch=1)
        )

    reasons = {row[4]: "bad_fee" for row in FEED if row[3] is None or row[3] < 0}
    reasons |= {row[4]: "bad_amount" for row in FEED if row[2] is None or row[2] < 0}
    assert_rows(landing_job.quarantined().select("tx_hash", "reason"), reasons.items())
    late_hashes = {
        (row[4],) for row in FEED if (row[7] - row[6]).total_seconds() > 3600
    }
    assert_rows(volume_job.too_late.read().select("tx_hash"), late_hashes)
    assert Path(output, "landing", "landed", "batch=0", "day=2024-02-29").is_dir()


def test_running_job_writes_only_changed_wallets(spark, ledger, output):
    deliver(ledger, "transfer_feed", FEED)
    job = WalletTotals(spark, output)
    feed = stream_table(spark, str(ledger), "transfer_feed")
    (query,) = job.start(feed, processingTime="0 seconds")
    query.processAllAvailable()
    deliver(
        ledger,
        "transfer_feed",
        [FEED[0], (1, 999, 1.0, 1.0, "0xnew", None, timestamp_at(0), timestamp_at(0))],
    )
    query.processAllAvailable()
    query.stop()
    assert_rows(job.totals.changes.read([1]).select("id"), [(1,), (999,)])
    assert_matches_sql(job.result(), streams.FEED_TOTALS_SQL, str(ledger))


def test_repeated_rows_are_deduplicated_before_shuffle(spark, ledger, output, capsys):
    deliver(ledger, "transfer_feed", FEED + FEED[:1] * 50_000)
    job = WalletTotals(spark, output)
    feed = stream_table(spark, str(ledger), "transfer_feed")
    (query,) = job.start(feed, availableNow=True)
    query.awaitTermination()
    operators = query.recentProgress[0].stateOperators
    assert (
        sum(op.customMetrics.get("numDroppedDuplicateRows", 0) for op in operators) < 10
    )
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.rpartition("Exchange")[2]
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert_matches_sql(job.result(), streams.FEED_TOTALS_SQL, str(ledger))


def test_late_transaction_merges_two_bursts(spark, ledger, output):
    def ingest_and_get_bursts(*times):
        rows = [
            (
                1,
                time,
                0.0,
                1.0,
                f"0x{time}",
                None,
                timestamp_at(time),
                timestamp_at(time),
            )
            for time in times
        ]
        deliver(ledger, "transfer_feed", rows)
        return streams.stream_sender_bursts(spark, str(ledger), output).select(
            "transfers", "fees"
        )

    assert_rows(
        ingest_and_get_bursts(0, 600, 1200, 2400, 3000, 3600), [(3, 3.0), (3, 3.0)]
    )
    assert_rows(ingest_and_get_bursts(1800), [(7, 7.0)])
    assert_rows(ingest_and_get_bursts(1800), [(7, 7.0)])


def assert_heavy_hitter_receivers(actual_rows, transfers):
    counts = Counter(row[1] for row in transfers)
    total = len(transfers)
    assert {id_ for id_ in counts if counts[id_] >= total / 100} <= {
        id_ for id_, *_ in actual_rows
    }
    for id_, estimate, reported_total in actual_rows:
        assert reported_total == total and counts[id_] >= total / 200
        assert abs(estimate - counts[id_]) <= total / 200


@parametrize_runs(streams.stream_heavy_receivers)
def test_heavy_hitter_receivers(run):
    actual_rows = run.rows
    assert_heavy_hitter_receivers(actual_rows, run.given("transfers"))


def test_heavy_hitters_meet_error_bounds_with_bounded_state(
    spark, tmp_path, output, crash_after_next_write
):
    rng, all_transfers = random.Random(4), []
    for injected_ids in ([-1] * 160, [-2] * 80, [-2] * 80 + [-3] * 79, [-4] * 160):
        random_ids = [rng.randrange(900) for _ in range(4000 - len(injected_ids))]
        all_transfers += (rows := [(0, dst) for dst in injected_ids + random_ids])
        deliver(tmp_path, "transfers", rows)
    job = HeavyHitterReceivers(spark, output)
    stream = stream_table(spark, str(tmp_path), "transfers", files_per_batch=1)
    with crash_after_next_write(output):
        job.catch_up(stream)
    assert_heavy_hitter_receivers(collect_rows(job.catch_up(stream)), all_transfers)
    assert job.summaries.read([3]).count() <= job.counters + 1


def test_upserts_are_consistent_across_snapshots_and_replays(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    table = tables.UpsertTable(spark, output, "id long, note string", ["id"])
    changes = [
        [(1, "a", False), (2, "b", False), (3, "c", False)],
        [(1, None, False), (2, None, True)],
        [(4, "d", False)],
        [(2, "again", False), (4, None, True)],
    ]
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(
            make_df(spark, "id long, note string, removed boolean", changes[batch_id]),
            batch_id,
        )
    assert_rows(table.read(), [(1, None), (2, "again"), (3, "c")])
    assert_rows(table.read(before=2), [(1, None), (3, "c")])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_run_removes_only_its_own_superseded_batches(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    for batch_ids in (range(1), range(1, 7)):
        table = tables.UpsertTable(
            spark, output, "id long, n long", ["id"], folds={"n": F.sum}
        )
        for batch_id in batch_ids:
            table.upsert(make_df(spark, "id long, n long", [(1, batch_id)]), batch_id)
    assert table.changes.batches() == [0, 4, 5, 6]
    assert_rows(table.read(), [(1, 21)])
    assert_rows(table.read(before=6), [(1, 15)])


def test_log_read_prunes_partitions_by_period(spark, output):
    log = tables.PeriodPartitionedLog(spark, output, "id long")
    for batch_id in (0, 1):
        log.append(spark.range(-30, 100).selectExpr("id", "id AS period"), batch_id)
    result = log.read([-1, 50, 500], before=1)
    assert_rows(result, [(-1, -1), (50, 50)])
    assert {Path(file).parent.name for file in result.inputFiles()} == {
        "span=-1",
        "span=2",
    }


def test_round_trips_match_sql_for_salted_hot_pair(spark, ledger, output, monkeypatch):
    monkeypatch.setattr(alerts, "HARMLESS_PER_PERIOD", 5)
    transfers = [
        (
            n % 2,
            1 - n % 2,
            1.0,
            1.0,
            f"0x{n}",
            None,
            timestamp_at(n * 40),
            timestamp_at(0),
        )
        for n in range(150)
    ]
    for chunk in (transfers[::3], transfers):
        deliver(ledger, "transfer_feed", chunk)
        result = streams.stream_round_trips(spark, str(ledger), output)
    assert_matches_sql(result, streams.ROUND_TRIPS_SQL, str(ledger))


def test_merging_two_large_components_writes_one_row(spark, ledger, output):
    deliver(
        ledger,
        "transfer_feed",
        [(5, -4, 1.0, 1.0, "0x", None, timestamp_at(0), timestamp_at(0))],
    )
    result = streams.stream_components(spark, str(ledger), output)
    assert_matches_sql(result, streams.JOINT_COMPONENTS_SQL, str(ledger))
    assert_rows(
        spark.read.parquet(f"{output}/merges").select("id", "component"), [(0, -4)]
    )
    assert not list(Path(output, "members", "batch=0").rglob("*.parquet"))
