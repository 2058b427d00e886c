"""Command-line entry point: ``python -m ledgerweave.llm <query> <corpus folder> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerweave.llm import queries
from ledgerweave.plans.storage import scratch_scope
from ledgerweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        "ledgerweave.llm", description="Run a query on a text corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("corpus", help="folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        queries_by_name[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
