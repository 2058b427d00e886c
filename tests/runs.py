"""Helpers for running a query against each test ledger through the ``run`` fixture."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import Row, SparkSession

from ledgerweave.plans.sessions import run_concurrently
from tests.ledgers import read_rows

# Ledger fixture -> session fixture. odd_ledger uses the large-data plans to cover both plan types.
SESSION_FOR_LEDGER = {
    "odd_ledger": "large_data_spark",
    "small_ledger": "spark",
    "empty_ledger": "spark",
    "medium_ledger": "spark",
}


@dataclass(frozen=True)
class Run:
    query: Callable
    folder: str
    table: pa.Table

    @property
    def rows(self) -> list[Row]:
        return [Row(**record) for record in self.table.to_pylist()]

    def given(self, table_name: str) -> list[tuple]:
        """Return the rows of an input table."""
        return read_rows(self.folder, table_name)


def parametrize_runs(
    *queries: Callable, on=("odd_ledger", "small_ledger", "empty_ledger")
):
    cases = [(query, ledger) for ledger in on for query in queries]
    test_ids = [f"{query.__name__}-{ledger}" for query, ledger in cases]
    return pytest.mark.parametrize("run", cases, indirect=True, ids=test_ids)


def check_concurrently(spark: SparkSession, check: Callable, cases: Iterable) -> None:
    """Run ``check`` concurrently on slow, independent test cases."""
    run_concurrently(spark, *[partial(check, case) for case in cases])
