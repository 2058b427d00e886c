"""Text export queries. Those that read an export first restore its files from the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.jobs import exports, feed_export, report
from ledgerweave.jobs.exports import restore_export
from ledgerweave.jobs.settings import ReportSettings
from ledgerweave.operators.statistics import compute_wallet_totals
from ledgerweave.plans.iteration import union_all
from ledgerweave.queries import sql_parts as sql
from ledgerweave.queries.inputs import first_requested_pair
from ledgerweave.queries.ranks import TOP_DYNAMIC_RANKS_SQL, TOP_STATIC_RANKS_SQL
from ledgerweave.queries.routes import DIAMETER_SQL
from ledgerweave.queries.structure import GRAPH_COUNTS_SQL
from ledgerweave.queries.triangles import TRIANGLES_BY_ID_RANGE_SQL
from ledgerweave.queries.wallets import WALLET_EXTREMES_SQL
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import read_table
from ledgerweave.sources.text import parse_transfers, parse_wallets, read_lines

EXPORT_TABLES = ("wallet_lines", "transfer_lines")


def normalize_delimiters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write both inputs with delimiters normalized to single tabs and return the written lines."""
    paths = exports.normalize_export(
        spark, *restore_export(spark, folder, output, *EXPORT_TABLES)
    )
    return union_all(
        read_lines(spark, path).select(F.lit(source).alias("source"), "*")
        for source, path in paths.items()
    )


NORMALIZED_LINES_SQL = f"""
SELECT 'wallets' AS source, file_name, {sql.CLEAN_LINE} AS line FROM wallet_lines
UNION ALL SELECT 'transfers', file_name, {sql.CLEAN_LINE} FROM transfer_lines"""


def read_wallets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load wallets from valid tab-separated lines and quarantine malformed lines."""
    return exports.load_wallets(
        spark, *restore_export(spark, folder, output, "wallet_lines")
    )


GOOD_WALLETS_SQL = (
    f"SELECT id, address FROM ({sql.parsed_wallets_query('line')}) WHERE reason IS NULL"
)


def wallet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallet lines that fail validation, with their rejection reasons."""
    path, _ = restore_export(spark, folder, None, "wallet_lines")
    return parse_wallets(read_lines(spark, path)).rejected()


WALLET_REJECTS_SQL = f"""
SELECT file_name, line, reason FROM ({sql.parsed_wallets_query("line")}) WHERE reason IS NOT NULL"""


def read_transfers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load transfers from files with no malformed lines and write a list of the rejected files."""
    return exports.load_transfers(
        spark, *restore_export(spark, folder, output, "transfer_lines")
    )


STRICT_TRANSFERS_SQL = f"""
SELECT file_name, src, dst, amount, fee, tx_hash, asset FROM ({sql.parsed_transfers_query("line")})
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"""


def transfer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfer lines that would fail a strict load, with their rejection reasons."""
    path, _ = restore_export(spark, folder, None, "transfer_lines")
    return parse_transfers(read_lines(spark, path)).rejected()


TRANSFER_REJECTS_SQL = f"""
SELECT file_name, line, reason FROM ({sql.parsed_transfers_query("line")}) WHERE reason IS NOT NULL"""


def ingest_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the export into graph tables and return each vertex with its degrees and fees."""
    graph = exports.ingest_export(
        spark, *restore_export(spark, folder, output, *EXPORT_TABLES)
    )
    totals = compute_wallet_totals(graph.transfers).select(
        "id", "in_degree", "out_degree", "fees"
    )
    return graph.wallets.join(totals, "id", "left").fillna(0, totals.columns[1:])


_EXPORTED_GRAPH_CTE = f"""
wallets AS (
    SELECT id, min(address) AS address FROM ({sql.parsed_wallets_query(sql.CLEAN_LINE)})
    WHERE reason IS NULL GROUP BY id),
transfers AS (SELECT * FROM ({sql.parsed_transfers_query(sql.CLEAN_LINE)}) WHERE reason IS NULL)"""
INGESTED_VERTICES_SQL = f"""
WITH {_EXPORTED_GRAPH_CTE}, {sql.VERTICES}, {sql.TOTALS}
SELECT id, address, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
       coalesce(fees, 0) AS fees
FROM vertices LEFT JOIN totals USING (id)"""


def graph_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the full report on the export for the first route request and return its metrics."""
    settings = ReportSettings(*first_requested_pair(spark, folder))
    paths = restore_export(spark, folder, output, *EXPORT_TABLES)
    return report.run_graph_report(spark, *paths, settings)


REPORT_FACTS_SQL = f"""
WITH {_EXPORTED_GRAPH_CTE}, transfer_feed AS (SELECT * FROM transfers),
request AS (
    SELECT (SELECT min(id) FROM wallets WHERE address = src_address) AS source,
           (SELECT min(id) FROM wallets WHERE address = dst_address) AS id, dst_address
    FROM route_requests ORDER BY request_id LIMIT 1),
costs AS (
    WITH RECURSIVE {sql.distances("SELECT source AS id FROM request", "transfers")} FROM distances)
SELECT 'diameter' AS item, unnest([1, 2]) AS position, unnest([src_id, dst_id]) AS id,
       unnest([src_address, dst_address]) AS address, cost AS value
FROM ({DIAMETER_SQL})
UNION ALL SELECT 'route', 1, id, dst_address, cost FROM request LEFT JOIN costs USING (source, id)
          WHERE source IS NOT NULL AND id IS NOT NULL
UNION ALL SELECT unnest(['label_rows', 'components']), 1, NULL, NULL, unnest([vertices, components])
          FROM ({GRAPH_COUNTS_SQL})
UNION ALL SELECT measure, 1, id, address, value FROM ({WALLET_EXTREMES_SQL})
UNION ALL SELECT 'rank_dynamic', position, id, address, rank
          FROM ({TOP_DYNAMIC_RANKS_SQL}) WHERE side = 'highest'
UNION ALL SELECT 'rank_static', position, id, address, rank
          FROM ({TOP_STATIC_RANKS_SQL}) WHERE side = 'highest'
UNION ALL SELECT 'triangles', bucket + 1, NULL, NULL, vertex_triangle_sum
          FROM ({TRIANGLES_BY_ID_RANGE_SQL})"""


def export_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the feed as text with reassigned ids and return its transfers with addresses."""
    inputs = ("transfer_feed", "wallets")
    sink = OutputFolder.for_tables(spark, output, "export_feed", folder, *inputs)
    graph = feed_export.export_feed(
        *(read_table(spark, folder, name) for name in inputs), sink
    )
    return graph.with_addresses(graph.transfers, src_address="src", dst_address="dst")
