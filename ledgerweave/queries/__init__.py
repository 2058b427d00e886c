"""Named queries over a ledger folder: functions of ``(spark, folder)`` that return a DataFrame.

Queries that write data also take an ``output`` folder, which defaults to a new scratch folder.
Where a result can be expressed in SQL, a ``..._SQL`` constant next to the query provides a DuckDB
reference implementation to test against.
"""

TOPICS = (
    "exports",
    "wallets",
    "routes",
    "ranks",
    "triangles",
    "structure",
    "communities",
    "tracing",
    "merges",
    "streams",
    "estimates",
    "models",
)
