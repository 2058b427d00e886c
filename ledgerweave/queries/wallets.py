"""Wallet queries: address resolution and aggregate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.operators import addresses, audit, counterparties, profile, statistics
from ledgerweave.queries import sql_parts as sql
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import GRAPH_TABLES, read_table


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deduplicated vertex table from listed wallets and transfer endpoints."""
    return TransferGraph.read(spark, folder).vertices


VERTEX_TABLE_SQL = f"WITH {sql.VERTICES} SELECT * FROM vertices"


def resolve_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each submitted address to its wallet id, or null if the address is unknown."""
    lookups = read_table(spark, folder, "address_lookups")
    return addresses.resolve_ids(
        lookups, read_table(spark, folder, "wallets"), id="address"
    )


RESOLVED_IDS_SQL = """
SELECT lookup_id, address, min(id) AS id
FROM address_lookups LEFT JOIN wallets USING (address) GROUP BY lookup_id, address"""


def attach_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transfer with its sender and receiver addresses."""
    graph = TransferGraph.read(spark, folder)
    return graph.with_addresses(graph.transfers, src_address="src", dst_address="dst")


ADDRESSED_TRANSFERS_SQL = f"""
WITH {sql.VERTICES}
SELECT transfers.*, payer.address AS src_address, payee.address AS dst_address
FROM transfers JOIN vertices payer ON payer.id = src JOIN vertices payee ON payee.id = dst"""


def wallet_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's total amount sent, amount received and fees paid."""
    return statistics.compute_wallet_flows(read_table(spark, folder, "transfers"))


WALLET_FLOWS_SQL = f"WITH {sql.TOTALS} SELECT id, sent, received, fees FROM totals"


def wallet_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count each wallet's incoming and outgoing transfers."""
    return statistics.compute_wallet_degrees(read_table(spark, folder, "transfers"))


WALLET_DEGREES_SQL = f"""
WITH {sql.TOTALS} SELECT id, in_degree + out_degree AS degree, in_degree, out_degree FROM totals"""


def wallet_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-ranked wallet for each of the seven measures."""
    return statistics.get_wallet_extremes(TransferGraph.read(spark, folder))


WALLET_EXTREMES_SQL = f"""
WITH {sql.VERTICES},
entries(measure, id, value, sign) AS (
    SELECT 'top_spender', src, sum(amount), 1 FROM transfers GROUP BY src
    UNION ALL SELECT 'top_receiver', dst, sum(amount), 1 FROM transfers GROUP BY dst
    UNION ALL SELECT 'top_fee_payer', src, sum(fee), 1 FROM transfers GROUP BY src
    UNION ALL SELECT 'least_fee_payer', src, sum(fee), -1 FROM transfers GROUP BY src
    UNION ALL SELECT 'max_out_degree', src, count(*), 1 FROM transfers GROUP BY src
    UNION ALL SELECT 'max_in_degree', dst, count(*), 1 FROM transfers GROUP BY dst
    UNION ALL SELECT 'max_degree', id, count(*), 1
              FROM (SELECT unnest([src, dst]) AS id FROM transfers) GROUP BY id),
scored AS (SELECT *, max(sign * value) OVER (PARTITION BY measure) AS best FROM entries)
SELECT measure, id, address, value FROM scored JOIN vertices USING (id)
WHERE abs(sign * value - best) <= 1e-12 * abs(best)
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY id) = 1"""


def top_spender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallet with the highest total amount sent."""
    return _get_measure_leader(spark, folder, "top_spender", "value AS total")


def top_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallet with the highest total amount received."""
    return _get_measure_leader(spark, folder, "top_receiver", "value AS total")


def top_fee_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sender with the highest total fees."""
    return _get_measure_leader(spark, folder, "top_fee_payer", "value AS total")


def least_fee_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sender with the lowest total fees."""
    return _get_measure_leader(spark, folder, "least_fee_payer", "value AS total")


def max_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallet with the highest total degree (incoming plus outgoing transfers)."""
    return _get_measure_leader(spark, folder, "max_degree", "bigint(value) AS degree")


def max_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallet with the most incoming transfers."""
    return _get_measure_leader(
        spark, folder, "max_in_degree", "bigint(value) AS degree"
    )


def max_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallet with the most outgoing transfers."""
    return _get_measure_leader(
        spark, folder, "max_out_degree", "bigint(value) AS degree"
    )


def _get_measure_leader(
    spark: SparkSession, folder: str, measure: str, value_expr: str
) -> DataFrame:
    top_wallet = statistics.get_wallet_extremes(
        TransferGraph.read(spark, folder), [measure]
    )
    return top_wallet.selectExpr("id", "address", value_expr)


_TOTAL_LEADER = f"SELECT id, address, value AS total FROM ({WALLET_EXTREMES_SQL})"
_DEGREE_LEADER = (
    f"SELECT id, address, value::BIGINT AS degree FROM ({WALLET_EXTREMES_SQL})"
)
TOP_SPENDER_SQL = f"{_TOTAL_LEADER} WHERE measure = 'top_spender'"
TOP_RECEIVER_SQL = f"{_TOTAL_LEADER} WHERE measure = 'top_receiver'"
TOP_FEE_PAYER_SQL = f"{_TOTAL_LEADER} WHERE measure = 'top_fee_payer'"
LEAST_FEE_PAYER_SQL = f"{_TOTAL_LEADER} WHERE measure = 'least_fee_payer'"
MAX_DEGREE_SQL = f"{_DEGREE_LEADER} WHERE measure = 'max_degree'"
MAX_IN_DEGREE_SQL = f"{_DEGREE_LEADER} WHERE measure = 'max_in_degree'"
MAX_OUT_DEGREE_SQL = f"{_DEGREE_LEADER} WHERE measure = 'max_out_degree'"


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wallet count per degree and the share of wallets with at least that degree."""
    return statistics.compute_degree_distribution(TransferGraph.read(spark, folder))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.VERTICES}, {sql.TOTALS},
degrees AS (
    SELECT unnest(['in', 'out', 'both']) AS direction,
           unnest([in_degree, out_degree, in_degree + out_degree]) AS n
    FROM vertices LEFT JOIN totals USING (id))
SELECT direction, coalesce(n, 0) AS degree, count(*) AS wallets,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY coalesce(n, 0) DESC)
           / (SELECT count(*) FROM vertices) AS share_at_least
FROM degrees GROUP BY direction, coalesce(n, 0)"""


def flow_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Gini coefficient and top 1% share of wallet spending, income and fees."""
    return statistics.compute_flow_concentration(read_table(spark, folder, "transfers"))


FLOW_CONCENTRATION_SQL = """
WITH sums(measure, x) AS (
    SELECT 'sent', sum(amount) FROM transfers WHERE amount > 0 GROUP BY src
    UNION ALL SELECT 'received', sum(amount) FROM transfers WHERE amount > 0 GROUP BY dst
    UNION ALL SELECT 'fees', sum(fee) FROM transfers WHERE fee > 0 GROUP BY src),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY x) AS i,
           count(*) OVER (PARTITION BY measure) AS n
    FROM sums)
SELECT measure, n AS wallets, sum(x) AS total, sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini,
       sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share
FROM ranked GROUP BY measure, n"""


def pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transfers into one weighted edge per ordered wallet pair, with its reverse flow."""
    return counterparties.compute_pair_flows(read_table(spark, folder, "transfers"))


PAIR_FLOWS_SQL = """
WITH pairs AS (
    SELECT src, dst, count(*) AS transfers, sum(amount) AS amount, sum(fee) AS fees,
           min(fee) AS min_fee, count(DISTINCT asset) AS assets
    FROM transfers GROUP BY src, dst)
SELECT pairs.*, coalesce(back.transfers, 0) AS back_transfers, back.amount AS back_amount
FROM pairs LEFT JOIN pairs back ON back.src = pairs.dst AND back.dst = pairs.src"""


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wallet's three most frequent payees and payers."""
    return counterparties.get_top_counterparties(TransferGraph.read(spark, folder))


TOP_COUNTERPARTIES_SQL = f"""
WITH {sql.VERTICES},
contacts(id, direction, counterparty, transfers) AS (
    SELECT src, 'out', dst, count(*) FROM transfers WHERE src <> dst GROUP BY src, dst
    UNION ALL SELECT dst, 'in', src, count(*) FROM transfers WHERE src <> dst GROUP BY src, dst)
SELECT contacts.id, direction,
       (row_number() OVER (side ORDER BY transfers DESC, counterparty))::INTEGER AS position,
       counterparty, address, transfers, transfers / sum(transfers) OVER side AS share
FROM contacts JOIN vertices ON vertices.id = counterparty
WINDOW side AS (PARTITION BY contacts.id, direction) QUALIFY position <= 3"""


def graph_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of ten data quality checks on the wallet and transfer tables."""
    return audit.audit_integrity(TransferGraph.read(spark, folder))


INTEGRITY_AUDIT_SQL = f"""
WITH {sql.VERTICES},
ids AS (SELECT id, count(*) AS n, count(DISTINCT address) AS addresses FROM wallets GROUP BY id)
SELECT 'null_addresses' AS finding, count(*) AS n FROM wallets WHERE address IS NULL
UNION ALL SELECT 'repeated_ids', count(*) FROM ids WHERE n > 1
UNION ALL SELECT 'conflicting_ids', count(*) FROM ids WHERE addresses > 1
UNION ALL SELECT 'shared_addresses', count(address)
          FROM (SELECT address FROM wallets GROUP BY address HAVING count(DISTINCT id) > 1)
UNION ALL SELECT 'unlisted_endpoints', count(*) FROM vertices WHERE NOT listed
UNION ALL SELECT 'isolated_wallets', count(*)
          FROM ids WHERE id NOT IN (SELECT unnest([src, dst]) FROM transfers)
UNION ALL SELECT 'self_loops', count(*) FROM transfers WHERE src = dst
UNION ALL SELECT 'repeated_transfers', (SELECT count(*) FROM transfers) - count(*)
          FROM (SELECT DISTINCT * FROM transfers)
UNION ALL SELECT 'unusable_amounts', count(*)
          FROM transfers WHERE (amount >= 0 AND isfinite(amount)) IS NOT TRUE
UNION ALL SELECT 'unusable_fees', count(*)
          FROM transfers WHERE (fee >= 0 AND isfinite(fee)) IS NOT TRUE"""


def wallet_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ``profile`` with each wallet's flows, degrees, triangles, component, label and rank."""
    sink = OutputFolder.for_tables(
        spark, output, "wallet_profile", folder, *GRAPH_TABLES
    )
    return sink.table(
        "profile",
        lambda: profile.build_wallet_profile(TransferGraph.read(spark, folder)),
    )


WALLET_PROFILE_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.TOTALS}, {sql.NEIGHBOURS}, {sql.TRIANGLES},
{sql.components_cte()}, {sql.LABELS}, {sql.static_ranks_cte()}
SELECT id, address, sent, received, fees,
       coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree,
       coalesce(triangles, 0) AS triangles, component, label, rank
FROM vertices LEFT JOIN totals USING (id) LEFT JOIN triangle_counts USING (id)
JOIN components USING (id) JOIN labels USING (id) JOIN ranks USING (id)"""
