"""Shared CTEs for the queries' SQL definitions, for use in ``WITH RECURSIVE`` clauses."""

VERTICES = """
vertices AS (
    SELECT id, min(address) AS address, bool_or(listed) AS listed
    FROM (SELECT id, address, true AS listed FROM wallets
          UNION ALL SELECT unnest([src, dst]), NULL, false FROM transfers)
    GROUP BY id)"""

TRANSACTIONS = "transactions AS (SELECT DISTINCT * FROM transfer_feed)"

UTC_DAY = "make_timestamp(epoch_us(block_time))::DATE"

WATCHED = """
watched AS (
    SELECT DISTINCT min(id) AS id FROM wallets
    WHERE address IN (SELECT address FROM watchlist) GROUP BY address)"""

TOTALS = """
totals AS (
    SELECT id, sent, received, fees,
           coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree
    FROM (SELECT src AS id, sum(amount) AS sent, sum(fee) AS fees, count(*) AS out_degree
          FROM transfers GROUP BY src)
    FULL JOIN (SELECT dst AS id, sum(amount) AS received, count(*) AS in_degree
               FROM transfers GROUP BY dst) USING (id))"""

NEIGHBOURS = """
neighbours AS (
    SELECT src, dst FROM transfers WHERE src <> dst
    UNION SELECT dst, src FROM transfers WHERE src <> dst),
neighbour_counts AS (SELECT src AS id, count(*) AS neighbours FROM neighbours GROUP BY src)"""

TRIANGLES = """
triangles AS (
    SELECT x.src AS a, x.dst AS b, y.dst AS c
    FROM neighbours x
    JOIN neighbours y ON y.src = x.dst
    JOIN neighbours z ON z.src = x.src AND z.dst = y.dst
    WHERE x.src < x.dst AND y.src < y.dst),
triangle_counts AS (
    SELECT id, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS id FROM triangles)
    GROUP BY id)"""

ID_RANGES = """
ranges AS (
    SELECT bucket::INTEGER AS bucket, bucket * width AS lo, (bucket + 1) * width AS hi
    FROM (SELECT unnest(range(5)) AS bucket, count(DISTINCT id) // 5 AS width
          FROM wallets WHERE address IS NOT NULL))"""

LABELS = """
elections(step, id, label) AS (
    SELECT 0, id, id FROM vertices
    UNION ALL
    SELECT step + 1, dst, label
    FROM elections
    JOIN (SELECT src, dst, 1 AS votes FROM transfers
          UNION ALL SELECT dst, src, 1 FROM transfers
          UNION ALL SELECT id, id, 0 FROM vertices) ON src = id
    WHERE step < 7
    GROUP BY step, dst, label
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY sum(votes) DESC, label) = 1),
labels AS (SELECT id, label FROM elections WHERE step = 7)"""

DYNAMIC_RANKS = """
changes(id, change) AS (
    SELECT id, 0.15::DOUBLE FROM vertices
    UNION ALL
    SELECT dst, 0.85 * sum(change / out_degree)
    FROM changes
    JOIN (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM transfers)
      ON src = id
    WHERE change > 0.001 GROUP BY dst),
ranks AS (SELECT id, sum(change) / avg(sum(change)) OVER () AS rank FROM changes GROUP BY id)"""

CLEAN_LINE = r"trim(regexp_replace(line, '[\t-\r\x85\p{Z}]+', chr(9), 'g'), chr(9))"


def static_ranks_cte(weight: str = "1") -> str:
    """Build the ``ranks`` CTE: 15 PageRank iterations over transfers with a positive weight."""
    return f"""
shares AS (
    SELECT src, dst, {weight} / sum({weight}) OVER (PARTITION BY src) AS share
    FROM transfers WHERE {weight} > 0
    UNION ALL SELECT id, id, 0 FROM vertices),
iterated(step, id, rank) AS (
    SELECT 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(rank * share)
    FROM iterated JOIN shares ON src = id WHERE step < 15 GROUP BY step, dst),
ranks AS (SELECT id, rank / avg(rank) OVER () AS rank FROM iterated WHERE step = 15)"""


def components_cte(
    vertices: str = "vertices", edges: str = "transfers", name: str = "components"
) -> str:
    """Build a connected components CTE (``id, component``), labelling each by its minimum id."""
    return f"""
{name}(id, component) USING KEY (id) AS (
    SELECT id, id FROM {vertices}
    UNION ALL
    SELECT link.dst, min(changed.component)
    FROM {name} changed
    JOIN (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}) link
      ON link.src = changed.id
    JOIN recurring.{name} known ON known.id = link.dst
    WHERE changed.component < known.component GROUP BY link.dst)"""


def distances(sources_query: str, edges: str) -> str:
    """Build a fee-weighted shortest-path CTE (``source, id, cost``) from a query of source ids."""
    return f"""
distances(source, id, cost) USING KEY (source, id) AS (
    SELECT DISTINCT id, id, 0::DOUBLE FROM ({sources_query})
    UNION ALL
    SELECT changed.source, dst, min(changed.cost + fee)
    FROM distances changed
    JOIN {edges} ON src = changed.id AND fee >= 0 AND isfinite(fee)
    LEFT JOIN recurring.distances known ON known.source = changed.source AND known.id = dst
    WHERE known.cost IS NULL OR changed.cost + fee < known.cost
    GROUP BY changed.source, dst)"""


def parsed_wallets_query(line_expr: str) -> str:
    """Build a query that parses wallet lines and sets ``reason`` for invalid ones."""
    return f"""
SELECT file_name, line, {_try_cast_bigint("f[1]")} AS id, nullif(f[2], '') AS address,
       CASE WHEN id IS NULL THEN 'bad_id' WHEN address IS NULL THEN 'missing_address' END AS reason
FROM (SELECT *, string_split({line_expr}, chr(9)) AS f FROM wallet_lines)"""


def parsed_transfers_query(line_expr: str) -> str:
    """Build a query that parses transfer lines and sets ``reason`` for invalid ones."""
    return f"""
SELECT file_name, line, {_try_cast_bigint("f[1]")} AS src, {_try_cast_bigint("f[2]")} AS dst,
       {_try_cast_double("f[3]")} AS amount, {_try_cast_double("f[4]")} AS fee,
       nullif(f[5], '') AS tx_hash, nullif(f[6], '') AS asset,
       CASE WHEN src IS NULL THEN 'bad_src' WHEN dst IS NULL THEN 'bad_dst'
            WHEN amount IS NULL THEN 'bad_amount' WHEN fee IS NULL THEN 'bad_fee'
            WHEN tx_hash IS NULL THEN 'missing_hash' END AS reason
FROM (SELECT *, string_split({line_expr}, chr(9)) AS f FROM transfer_lines)"""


def _try_cast_bigint(expr: str) -> str:
    return (
        f"CASE WHEN {expr} SIMILAR TO '[+-]?[0-9]+' THEN try_cast({expr} AS BIGINT) END"
    )


def _try_cast_double(expr: str) -> str:
    return f"""CASE WHEN {expr} SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""
