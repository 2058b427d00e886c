"""Jobs that clean and load a raw text export of wallets and transfers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.plans.sessions import run_concurrently
from ledgerweave.plans.storage import scratch_scope
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import read_table
from ledgerweave.sources.text import (
    ParsedLines,
    normalize_delimiters,
    parse_transfers,
    parse_wallets,
    read_lines,
)

log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """Raised in strict mode when a transfer line cannot be parsed."""


def restore_export(
    spark: SparkSession, folder: str, output: str | None, *tables: str
) -> list[str]:
    """Restore a ledger folder's tables of raw export lines to text files in ``output``.

    Returns the paths for a downstream job: one input path per table, then a results folder.
    """
    sink = OutputFolder.for_tables(spark, output, "restore_export", folder, *tables)
    steps = [
        partial(sink.lines, name, read_table(spark, folder, name)) for name in tables
    ]
    return [*run_concurrently(spark, *steps), sink.path_of("results")]


def normalize_export(
    spark: SparkSession, wallets_path: str, transfers_path: str, output_path: str
) -> dict[str, str]:
    """Copy both inputs with delimiters normalized to single tabs; return each output folder."""
    inputs = {"wallets": wallets_path, "transfers": transfers_path}
    output = OutputFolder(spark, output_path, "normalize_export", list(inputs.values()))
    return {
        name: output.lines(name, normalize_delimiters(read_lines(spark, path)))
        for name, path in inputs.items()
    }


def load_wallets(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Load ``id, address`` rows, quarantining bad lines in ``wallet_rejects`` without failing."""
    parsed = parse_wallets(read_lines(spark, path))
    output = OutputFolder(spark, output_path, "load_wallets", [path])
    if rejected_count := output.table("wallet_rejects", parsed.rejected).count():
        log.warning("%d wallet lines were set aside in %s", rejected_count, output_path)
    return parsed.accepted()


def load_transfers(
    spark: SparkSession, path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load transfers from files with no malformed lines; list the rest in ``refused_files``.

    With ``strict``, any rejected file raises ``MalformedLineError``.
    """
    parsed = parse_transfers(read_lines(spark, path))
    output = OutputFolder(spark, output_path, "load_transfers", [path])
    rejected_files = output.table("refused_files", parsed.refused_files)
    if strict:
        _raise_on_malformed_lines(rejected_files)
    if rejected_count := rejected_files.count():
        log.warning(
            "%d transfer files were refused; see %s", rejected_count, output_path
        )
    return parsed.outside(rejected_files)


def ingest_export(
    spark: SparkSession,
    wallets_path: str,
    transfers_path: str,
    output_path: str,
    strict: bool = False,
) -> TransferGraph:
    """Ingest an export into a ledger folder with ``wallets`` and ``transfers`` tables."""
    inputs = [wallets_path, transfers_path]
    output = OutputFolder(spark, output_path, "ingest_export", inputs, strict)
    return ingest_into(output, wallets_path, transfers_path, strict)


def ingest_into(
    output: OutputFolder, wallets_path: str, transfers_path: str, strict: bool
) -> TransferGraph:
    """Clean and parse both inputs, quarantine bad lines, and save the vertices and edges.

    With ``strict``, a bad transfer line raises ``MalformedLineError`` before any edge is saved.
    """
    spark = output.spark

    def parse_input(
        parser: Callable[..., ParsedLines], path: str, table: str
    ) -> ParsedLines:
        lines = parser(read_lines(spark, path), any_white_space=True)
        return lines if output.has_table(table) else lines.stored()

    def save_wallet_rejects() -> DataFrame:
        wallets = parse_input(parse_wallets, wallets_path, "wallets")
        output.table("wallet_rejects", wallets.rejected)
        return wallets.accepted()

    def save_transfers() -> DataFrame:
        transfers = parse_input(parse_transfers, transfers_path, "transfers")
        rejected_lines = output.table("transfer_rejects", transfers.rejected)
        if strict:
            _raise_on_malformed_lines(rejected_lines)
        return output.table("transfers", transfers.accepted)

    with scratch_scope(spark):
        valid_wallets, edges = run_concurrently(
            spark, save_wallet_rejects, save_transfers
        )
        vertices = TransferGraph(valid_wallets, edges).vertices.select("id", "address")
        return TransferGraph(output.table("wallets", lambda: vertices), edges)


def _raise_on_malformed_lines(rejected_lines: DataFrame) -> None:
    if row := rejected_lines.first():
        raise MalformedLineError(f"{row.reason} in {row.file_name}: {row.line!r}")
