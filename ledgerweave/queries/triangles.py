"""Triangle queries on the wallet graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.operators import triangles
from ledgerweave.queries import sql_parts as sql
from ledgerweave.sources.tables import read_table


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the triangles that each wallet belongs to."""
    return triangles.count_triangles(TransferGraph.read(spark, folder))


TRIANGLE_COUNTS_SQL = f"""
WITH {sql.VERTICES}, {sql.NEIGHBOURS}, {sql.TRIANGLES}
SELECT id, coalesce(triangles, 0) AS triangles FROM vertices LEFT JOIN triangle_counts USING (id)"""


def triangles_by_id_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count the triangles within each of five consecutive wallet id ranges."""
    return triangles.count_triangles_by_id_range(TransferGraph.read(spark, folder))


TRIANGLES_BY_ID_RANGE_SQL = f"""
WITH {sql.ID_RANGES}, {sql.NEIGHBOURS}, {sql.TRIANGLES}
SELECT bucket, lo, hi, 3 * count(a) AS vertex_triangle_sum, count(a) AS triangles
FROM ranges LEFT JOIN triangles ON a >= lo AND c <= hi GROUP BY bucket, lo, hi"""


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the local clustering coefficient of each wallet."""
    return triangles.compute_clustering_coefficient(TransferGraph.read(spark, folder))


CLUSTERING_SQL = f"""
WITH {sql.VERTICES}, {sql.NEIGHBOURS}, {sql.TRIANGLES}
SELECT id, coalesce(neighbours, 0) AS neighbours,
       coalesce(triangles, 0) / nullif(neighbours * (neighbours - 1) / 2, 0) AS clustering
FROM vertices LEFT JOIN neighbour_counts USING (id) LEFT JOIN triangle_counts USING (id)"""


def link_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge's neighbourhood overlap, which distinguishes strong ties from bridges."""
    return triangles.compute_link_strength(read_table(spark, folder, "transfers"))


LINK_STRENGTH_SQL = f"""
WITH {sql.NEIGHBOURS}, {sql.TRIANGLES},
sides AS (SELECT unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst, 1 AS found FROM triangles)
SELECT src AS low_id, dst AS high_id, count(found) AS shared,
       count(found) / nullif(low.neighbours + high.neighbours - 2 - count(found), 0) AS overlap
FROM neighbours LEFT JOIN sides USING (src, dst)
JOIN neighbour_counts low ON low.id = src JOIN neighbour_counts high ON high.id = dst
WHERE src < dst GROUP BY src, dst, low.neighbours, high.neighbours"""


def payment_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find directed three-wallet cycles and the maximum amount that could have circulated."""
    return triangles.find_payment_cycles(read_table(spark, folder, "transfers"))


PAYMENT_CYCLES_SQL = """
WITH legs AS (
    SELECT src, dst, count(*) AS n, sum(coalesce(amount, 0)) AS total
    FROM transfers WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS a, y.src AS b, z.src AS c,
       least(x.n, y.n, z.n) AS laps, least(x.total, y.total, z.total) AS circulated
FROM legs x JOIN legs y ON y.src = x.dst JOIN legs z ON z.src = y.dst AND z.dst = x.src
WHERE x.src < y.src AND x.src < z.src"""


def incremental_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wallets that gain triangles when the feed is merged into the stored graph."""
    stored, feed = (
        read_table(spark, folder, name) for name in ("transfers", "transfer_feed")
    )
    return triangles.count_incremental_triangles(stored, feed)


_TRIANGLE_COUNTS_FRAGMENT = (
    f"{sql.NEIGHBOURS}, {sql.TRIANGLES} SELECT * FROM triangle_counts"
)
TRIANGLE_GAINS_SQL = f"""
WITH joint AS (SELECT src, dst FROM transfers UNION SELECT src, dst FROM transfer_feed)
SELECT id, coalesce(earlier.triangles, 0) AS triangles_before, later.triangles AS triangles_after
FROM (WITH transfers AS (SELECT * FROM joint), {_TRIANGLE_COUNTS_FRAGMENT}) later
LEFT JOIN (WITH {_TRIANGLE_COUNTS_FRAGMENT}) earlier USING (id)
WHERE triangles_after > triangles_before"""
