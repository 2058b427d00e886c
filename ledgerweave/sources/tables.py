"""Schemas and readers for the ledger tables, stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GRAPH_TABLES = ("wallets", "transfers")
TRANSFER_COLUMNS = ("src", "dst", "amount", "fee", "tx_hash", "asset")
_TRANSFER_SCHEMA = (
    "src long, dst long, amount double, fee double, tx_hash string, asset string"
)

SCHEMAS = {
    "wallets": "id long, address string",
    "transfers": _TRANSFER_SCHEMA,
    "transfer_feed": f"{_TRANSFER_SCHEMA}, block_time timestamp, seen_at timestamp",
    "wallet_lines": "file_name string, line string",
    "transfer_lines": "file_name string, line string",
    "wallet_updates": (
        "update_id long, id long, address string, removed boolean, updated_at timestamp"
    ),
    "wallet_tags": "id long, tag string",
    "address_lookups": "lookup_id long, address string",
    "route_requests": "request_id long, src_address string, dst_address string",
    "watchlist": "entry_id long, address string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but a glob can match a file or a folder.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
