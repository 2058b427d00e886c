"""Graph connectivity and subgraph extraction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.jobs.listings import save_components
from ledgerweave.operators import components, cores, relays, subgraphs
from ledgerweave.operators import strong_components as strong
from ledgerweave.queries import sql_parts as sql
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import GRAPH_TABLES, TRANSFER_COLUMNS, read_table

_WITH_COMPONENTS = f"WITH RECURSIVE {sql.VERTICES}, {sql.components_cte()}"


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each wallet with the minimum id in its connected component."""
    return components.connected_components(TransferGraph.read(spark, folder))


COMPONENTS_SQL = f"{_WITH_COMPONENTS} SELECT * FROM components"


def component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each component's size and its first and last address by wallet id."""
    return components.summarize_components(TransferGraph.read(spark, folder))


def write_components(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ``component_summary`` result as a table and its addresses as ``components.tsv``."""
    sink = OutputFolder.for_tables(
        spark, output, "write_components", folder, *GRAPH_TABLES
    )
    return save_components(TransferGraph.read(spark, folder), sink).table


COMPONENT_SUMMARY_SQL = f"""
{_WITH_COMPONENTS}
SELECT component, count(*) AS size,
       first(address ORDER BY id) AS first_address, last(address ORDER BY id) AS last_address
FROM components JOIN vertices USING (id) GROUP BY component"""


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the wallets, vertices, edges and components."""
    return components.compute_graph_counts(TransferGraph.read(spark, folder))


GRAPH_COUNTS_SQL = f"""
{_WITH_COMPONENTS}
SELECT count(address) AS wallets, count(*) AS vertices, (SELECT count(*) FROM transfers) AS edges,
       count(DISTINCT component) AS components, max(component) AS max_component
FROM components JOIN vertices USING (id)"""


def component_subgraph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the largest component as a standalone ledger folder and return its transfers."""
    sink = OutputFolder.for_tables(
        spark, output, "component_subgraph", folder, *GRAPH_TABLES
    )
    largest_component = subgraphs.extract_component_subgraph(
        TransferGraph.read(spark, folder)
    )
    sink.table("wallets", lambda: largest_component.wallets)
    return sink.table("transfers", lambda: largest_component.transfers)


LARGEST_COMPONENT_SQL = f"""
{_WITH_COMPONENTS}
SELECT component, transfers.* FROM transfers JOIN components ON id = src
WHERE component = (SELECT component FROM components GROUP BY component
                   ORDER BY count(*) DESC, component LIMIT 1)"""


def id_range_subgraph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the subgraphs of five id ranges, partitioned by ``bucket``, and return the edges."""
    sink = OutputFolder.for_tables(
        spark, output, "id_range_subgraph", folder, *GRAPH_TABLES
    )
    graph = TransferGraph.read(spark, folder)
    range_subgraphs = subgraphs.extract_id_range_subgraphs(
        graph, subgraphs.build_id_ranges(graph)
    )
    sink.table("wallets", lambda: range_subgraphs.wallets, ["bucket"])
    edges = sink.table("transfers", lambda: range_subgraphs.transfers, ["bucket"])
    return edges.select("bucket", *TRANSFER_COLUMNS)


ID_RANGE_EDGES_SQL = f"""
WITH {sql.ID_RANGES}
SELECT bucket, transfers.*
FROM ranges JOIN transfers ON src BETWEEN lo AND hi AND dst BETWEEN lo AND hi"""


def components_without_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components after removing wallets with more than 50 neighbours."""
    return components.find_components_without_hubs(TransferGraph.read(spark, folder))


COMPONENTS_WITHOUT_HUBS_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.NEIGHBOURS},
hub_ids AS (SELECT id FROM neighbour_counts WHERE neighbours > 50),
rest AS (SELECT id FROM vertices EXCEPT SELECT id FROM hub_ids),
kept AS (SELECT * FROM transfers WHERE src IN (FROM rest) AND dst IN (FROM rest)),
{sql.components_cte("rest", "kept")}
SELECT component, size, coalesce(inside, 0) AS inner_transfers, coalesce(near, 0) AS hubs
FROM (SELECT component, count(*) AS size FROM components GROUP BY component)
LEFT JOIN (SELECT component, count(*) AS inside FROM components JOIN kept ON src = id
           GROUP BY component) USING (component)
LEFT JOIN (SELECT component, count(DISTINCT dst) AS near FROM components JOIN neighbours ON src = id
           WHERE dst IN (FROM hub_ids) GROUP BY component) USING (component)"""


def asset_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, fees and connectivity of each asset's subgraph."""
    return components.summarize_asset_networks(read_table(spark, folder, "transfers"))


ASSET_NETWORKS_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT struct_pack(asset := coalesce(asset, 'unknown'), wallet := src) AS src,
           struct_pack(asset := coalesce(asset, 'unknown'), wallet := dst) AS dst, fee
    FROM transfers),
holders AS (
    SELECT id, count(*) AS degree FROM (SELECT unnest([src, dst]) AS id FROM edges) GROUP BY id),
{sql.components_cte("holders", "edges")},
sized AS (SELECT *, count(*) OVER (PARTITION BY component) AS size FROM components)
SELECT asset, transfers, count(*) AS wallets, fees, count(DISTINCT component) AS components,
       max(size) AS largest_component, first(id.wallet ORDER BY degree DESC, id) AS busiest_id
FROM sized JOIN holders USING (id)
JOIN (SELECT src.asset AS asset, count(*) AS transfers, sum(fee) AS fees FROM edges GROUP BY ALL)
  ON asset = id.asset
GROUP BY asset, transfers, fees"""


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each wallet to its strongly connected component."""
    return strong.strongly_connected_components(TransferGraph.read(spark, folder))


def bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each wallet by its bow-tie zone relative to the strongly connected core."""
    return strong.classify_bow_tie_zones(TransferGraph.read(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's core number in the k-core decomposition."""
    return cores.compute_core_numbers(TransferGraph.read(spark, folder))


CORE_NUMBERS_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.NEIGHBOURS},
peeling(k, src, dst) AS (
    SELECT 0::BIGINT, src, dst FROM neighbours
    UNION ALL
    SELECT greatest(k, min(at_src) OVER ()) AS deeper, src, dst
    FROM (SELECT *, count(*) OVER (PARTITION BY src) AS at_src,
                 count(*) OVER (PARTITION BY dst) AS at_dst
          FROM peeling)
    QUALIFY least(at_src, at_dst) > k)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(core, 0)::INTEGER AS core
FROM vertices LEFT JOIN neighbour_counts USING (id)
LEFT JOIN (SELECT src AS id, max(k) AS core FROM peeling GROUP BY src) USING (id)"""


def relay_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find chains of three or more wallets that each have exactly one payer and one payee."""
    return relays.find_relay_chains(read_table(spark, folder, "transfers"))


RELAY_CHAINS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT src, dst FROM transfers WHERE src <> dst),
relays AS (
    SELECT * FROM (SELECT dst AS id, min(src) AS payer FROM links GROUP BY dst HAVING count(*) = 1)
    JOIN (SELECT src AS id, min(dst) AS payee FROM links GROUP BY src HAVING count(*) = 1)
    USING (id) WHERE payer <> payee),
walks(first_id, last_id, relays, payer_id, payee_id) AS (
    SELECT id, id, 1::BIGINT, payer, payee FROM relays WHERE payer NOT IN (SELECT id FROM relays)
    UNION ALL
    SELECT first_id, id, walks.relays + 1, payer_id, payee FROM walks JOIN relays ON id = payee_id)
SELECT * FROM walks WHERE relays >= 3 AND payee_id NOT IN (SELECT id FROM relays)"""
