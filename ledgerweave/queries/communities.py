"""Community detection queries on the wallet graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.jobs.listings import save_communities
from ledgerweave.operators import communities, modularity, owners
from ledgerweave.queries import sql_parts as sql
from ledgerweave.queries.inputs import read_transactions
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import GRAPH_TABLES, read_table

_WITH_LABELS = f"WITH RECURSIVE {sql.VERTICES}, {sql.LABELS}"
_LABELLED_TRANSFERS_CTE = """
labelled AS (
    SELECT transfers.*, payer.label AS src_label, payee.label AS dst_label
    FROM transfers JOIN labels payer ON payer.id = src JOIN labels payee ON payee.id = dst)"""


def label_propagation(
    spark: SparkSession,
    folder: str,
    *,
    label_iterations: int = communities.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run fixed-iteration label propagation and return labels with wallet and label addresses."""
    return communities.community_table(
        TransferGraph.read(spark, folder), label_iterations
    )


def write_communities(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    label_iterations: int = communities.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Write the ``label_propagation`` result as a table and as ``communities.tsv``."""
    sink = OutputFolder.for_tables(
        spark,
        output,
        "write_communities",
        folder,
        *GRAPH_TABLES,
        settings=label_iterations,
    )
    return save_communities(
        TransferGraph.read(spark, folder), sink, label_iterations
    ).table


COMMUNITY_TABLE_SQL = f"""
{_WITH_LABELS}
SELECT labels.id, member.address, label, namesake.address AS label_address
FROM labels JOIN vertices member USING (id) JOIN vertices namesake ON namesake.id = label"""


def community_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each community's size, internal and external transfer counts, and modularity."""
    return communities.community_quality(TransferGraph.read(spark, folder))


COMMUNITY_QUALITY_SQL = f"""
{_WITH_LABELS}, {_LABELLED_TRANSFERS_CTE},
ends AS (
    SELECT unnest([src_label, dst_label]) AS label, src_label = dst_label AS inside FROM labelled),
tallies AS (
    SELECT label, size, count(*) FILTER (inside) // 2 AS inner_transfers,
           count(*) FILTER (NOT inside) AS crossing_transfers, count(inside) AS volume,
           (SELECT nullif(count(*), 0) FROM transfers) AS m
    FROM (SELECT label, count(*) AS size FROM labels GROUP BY label) LEFT JOIN ends USING (label)
    GROUP BY label, size)
SELECT * EXCLUDE (volume, m), crossing_transfers / nullif(volume, 0) AS leak,
       inner_transfers / m - pow(volume / (2 * m), 2) AS modularity
FROM tallies"""


def community_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transfers by source and destination community."""
    return communities.community_flows(read_table(spark, folder, "transfers"))


COMMUNITY_FLOWS_SQL = f"""
{_WITH_LABELS}, {_LABELLED_TRANSFERS_CTE}
SELECT src_label, dst_label, count(*) AS transfers, count(DISTINCT src) AS senders,
       sum(amount) AS amount, sum(fee) AS fees
FROM labelled GROUP BY src_label, dst_label"""


def community_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three wallets by PageRank in each community."""
    return communities.community_leaders(TransferGraph.read(spark, folder))


COMMUNITY_LEADERS_SQL = f"""
{_WITH_LABELS}, {sql.static_ranks_cte()}
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY round(rank, 9) DESC, id))::INTEGER
           AS position,
       count(*) OVER (PARTITION BY label) AS size, id, address, rank
FROM labels JOIN ranks USING (id) JOIN vertices USING (id) QUALIFY position <= 3"""


def modularity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stable communities by modularity optimization."""
    return modularity.detect_modularity_communities(
        read_table(spark, folder, "transfers")
    )


def community_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weekly communities in the feed and mark each as new, continued, merged or split."""
    return communities.community_evolution(read_transactions(spark, folder))


def deposit_owners(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster wallets by the exchange deposit wallets they pay into and write ``owners``."""
    sink = OutputFolder.for_tables(spark, output, "deposit_owners", folder, "transfers")
    transfers = read_table(spark, folder, "transfers")
    return sink.table("owners", lambda: owners.find_deposit_owners(transfers))
