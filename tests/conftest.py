from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from ledgerweave import build_session
from ledgerweave.plans.sessions import create_child_session
from tests import ledgers
from tests.runs import SESSION_FOR_LEDGER, Run

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": 8,
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_data_spark(spark):
    """Return a session that mimics large-input plans: no auto-broadcast or partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    return create_child_session(spark, settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample data"
    )


@pytest.fixture(scope="session")
def small_ledger(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_ledger(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_ledger(tmp_path_factory) -> str:
    return ledgers.write_ledger(
        tmp_path_factory.mktemp("odd"), ledgers.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_ledger(tmp_path_factory) -> str:
    return ledgers.write_ledger(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def all_runs(request):
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(query, session, ledger_dir):
        return Run(query, ledger_dir, query(session, ledger_dir).toArrow())

    cases = [
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    futures = {}
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        for query, ledger in dict.fromkeys(cases):
            with suppress(pytest.skip.Exception):
                inputs = map(
                    request.getfixturevalue, (SESSION_FOR_LEDGER[ledger], ledger)
                )
                futures[query, ledger] = pool.submit(run_query, query, *inputs)
    return futures


@pytest.fixture
def run(request, all_runs) -> Run:
    _, ledger = request.param
    request.getfixturevalue(ledger)
    return all_runs[request.param].result()


@pytest.fixture
def spy(monkeypatch):
    """Patch a module's function to record the return value of every call."""

    def install_spy(module, name) -> list:
        original, results = getattr(module, name), []

        def wrapper(*args, **kwargs):
            results.append(original(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return install_spy


@pytest.fixture
def count_reads(spark):
    """Wrap a DataFrame so that an accumulator counts its rows each time they are computed."""

    def wrap(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return wrap
