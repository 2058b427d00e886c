"""Queries that rank wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerweave.graph import TransferGraph
from ledgerweave.operators import ranking
from ledgerweave.queries import sql_parts as sql
from ledgerweave.queries.inputs import read_transactions, read_watched
from ledgerweave.sources.tables import read_table


def pagerank_static(
    spark: SparkSession,
    folder: str,
    *,
    rank_iterations: int = ranking.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Compute each wallet's PageRank with a fixed number of iterations."""
    return ranking.pagerank_static(TransferGraph.read(spark, folder), rank_iterations)


STATIC_RANKS_SQL = (
    f"WITH RECURSIVE {sql.VERTICES}, {sql.static_ranks_cte()} SELECT * FROM ranks"
)


def pagerank_dynamic(
    spark: SparkSession,
    folder: str,
    *,
    rank_tolerance: float = ranking.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute each wallet's PageRank, iterating until no pending delta exceeds the tolerance."""
    return ranking.pagerank_dynamic(TransferGraph.read(spark, folder), rank_tolerance)


DYNAMIC_RANKS_SQL = (
    f"WITH RECURSIVE {sql.VERTICES}, {sql.DYNAMIC_RANKS} SELECT * FROM ranks"
)


def top_rank_static(
    spark: SparkSession,
    folder: str,
    *,
    rank_iterations: int = ranking.DEFAULT_ITERATIONS,
    top: int = ranking.DEFAULT_TOP,
    direction: str | None = None,
) -> DataFrame:
    """Return the top and bottom wallets by ``pagerank_static``, or only the requested side."""
    ranks = pagerank_static(spark, folder, rank_iterations=rank_iterations)
    return _get_rank_extremes(TransferGraph.read(spark, folder), ranks, top, direction)


def top_rank_dynamic(
    spark: SparkSession,
    folder: str,
    *,
    rank_tolerance: float = ranking.DEFAULT_TOLERANCE,
    top: int = ranking.DEFAULT_TOP,
    direction: str | None = None,
) -> DataFrame:
    """Return the top and bottom wallets by ``pagerank_dynamic``, or only the requested side."""
    ranks = pagerank_dynamic(spark, folder, rank_tolerance=rank_tolerance)
    return _get_rank_extremes(TransferGraph.read(spark, folder), ranks, top, direction)


def _get_rank_extremes(
    graph: TransferGraph, ranks: DataFrame, top: int, direction: str | None
) -> DataFrame:
    return ranking.top_ranks(
        graph, ranks, top, [direction] if direction else ranking.SIDES
    )


_RANK_EXTREMES_SQL = """
SELECT side,
       (row_number() OVER (PARTITION BY side ORDER BY sign * round(rank, 9), id))::INTEGER
           AS position,
       id, address, rank
FROM (SELECT *, unnest(['highest', 'lowest']) AS side, unnest([-1, 1]) AS sign FROM ranks)
JOIN vertices USING (id) QUALIFY position <= 10"""
TOP_STATIC_RANKS_SQL = (
    f"WITH RECURSIVE {sql.VERTICES}, {sql.static_ranks_cte()} {_RANK_EXTREMES_SQL}"
)
TOP_DYNAMIC_RANKS_SQL = (
    f"WITH RECURSIVE {sql.VERTICES}, {sql.DYNAMIC_RANKS} {_RANK_EXTREMES_SQL}"
)


def pagerank_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with edges weighted by transfer amount."""
    return ranking.pagerank_by_amount(TransferGraph.read(spark, folder))


RANKS_BY_AMOUNT_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.static_ranks_cte("amount")} SELECT * FROM ranks"""


def pagerank_personalized(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank with the watchlist as the seed set."""
    transfers = read_table(spark, folder, "transfers")
    return ranking.pagerank_personalized(transfers, read_watched(spark, folder))


PERSONALIZED_RANKS_SQL = f"""
WITH RECURSIVE {sql.WATCHED},
shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share, 0 AS base FROM transfers
    UNION ALL SELECT id, id, 0, 1 FROM watched),
iterated(step, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM watched
    UNION ALL
    SELECT step + 1, dst, 0.15 * max(base) + 0.85 * sum(score * share)
    FROM iterated JOIN shares ON src = id WHERE step < 15 GROUP BY step, dst)
SELECT id, score / sum(score) OVER () AS score, id IN (SELECT id FROM watched) AS watched
FROM iterated WHERE step = 15"""


def pagerank_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's daily top ten wallets by PageRank, with their previous-day positions."""
    return ranking.pagerank_daily(read_transactions(spark, folder))


DAILY_RANKS_SQL = f"""
WITH RECURSIVE {sql.TRANSACTIONS},
edges AS (SELECT {sql.UTC_DAY} AS day, src, dst FROM transactions),
active AS (SELECT DISTINCT day, unnest([src, dst]) AS id FROM edges),
shares AS (
    SELECT day, src AS id, dst, 1 / count(*) OVER (PARTITION BY day, src) AS share FROM edges
    UNION ALL SELECT day, id, id, 0 FROM active),
iterated(step, day, id, rank) AS (
    SELECT 0, day, id, 1::DOUBLE FROM active
    UNION ALL
    SELECT step + 1, day, dst, 0.15 + 0.85 * sum(rank * share)
    FROM iterated JOIN shares USING (day, id) WHERE step < 15 GROUP BY step, day, dst),
ranks AS (
    SELECT day, id, rank / avg(rank) OVER (PARTITION BY day) AS rank FROM iterated WHERE step = 15),
best AS (
    SELECT day,
           (row_number() OVER (PARTITION BY day ORDER BY round(rank, 9) DESC, id))::INTEGER
               AS position,
           id, rank
    FROM ranks QUALIFY position <= 10)
SELECT best.*, earlier.position AS previous_position
FROM best LEFT JOIN best earlier ON earlier.id = best.id AND earlier.day = best.day - 1"""


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS hub (payer) and authority (payee) scores for each non-isolated wallet."""
    return ranking.hubs_and_authorities(read_table(spark, folder, "transfers"))


HUBS_AND_AUTHORITIES_SQL = """
WITH RECURSIVE links AS (
    SELECT 0 AS turn, src, dst FROM transfers WHERE src <> dst
    UNION SELECT 1, dst, src FROM transfers WHERE src <> dst),
iterated(step, id, score) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM iterated JOIN links ON src = id AND turn = step % 2 WHERE step < 30 GROUP BY step, dst)
SELECT id, coalesce(max(score) FILTER (step = 30), 0) AS hub,
       coalesce(max(score) FILTER (step = 29), 0) AS authority
FROM iterated GROUP BY id"""
