"""The transfer graph and the edge transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.plans.lookup import Lookup
from ledgerweave.sources.tables import read_table


@dataclass(frozen=True, eq=False)
class TransferGraph:
    """A directed multigraph: wallets are the vertices, and every transfer row is an edge.

    ``wallets`` has ``id, address`` and may have duplicate or missing ids. ``transfers`` has ``src,
    dst, amount, fee, tx_hash, asset``. A wallet's address is the smallest one listed for its id.
    """

    wallets: DataFrame
    transfers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> TransferGraph:
        """Load the graph from the ``wallets`` and ``transfers`` tables in a ledger folder."""
        return cls(
            read_table(spark, folder, "wallets"), read_table(spark, folder, "transfers")
        )

    @property
    def spark(self) -> SparkSession:
        return self.transfers.sparkSession

    @cached_property
    def vertices(self) -> DataFrame:
        """``id, address, listed`` for every listed wallet and every transfer endpoint."""
        listed = self.wallets.select("id", "address", F.lit(True).alias("listed"))
        endpoints = (
            explode_endpoints(self.transfers)
            .distinct()
            .withColumn("listed", F.lit(False))
        )
        grouped = listed.unionByName(endpoints, allowMissingColumns=True).groupBy("id")
        return grouped.agg(
            F.min("address").alias("address"), F.max("listed").alias("listed")
        )

    @cached_property
    def vertex_ids(self) -> DataFrame:
        return (
            self.wallets.select("id")
            .unionByName(explode_endpoints(self.transfers))
            .distinct()
        )

    @cached_property
    def _address_book(self) -> Lookup:
        return Lookup(get_min_address_per_id(self.wallets), "id")

    def with_addresses(self, rows: DataFrame, **id_columns: str) -> DataFrame:
        """Join addresses to a DataFrame of any size, e.g. ``with_addresses(rows, payer="src")``."""
        enriched = self._address_book.attach_to_each(rows, list(id_columns.values()))
        addresses = [
            F.col(f"{column}_address").alias(name)
            for name, column in id_columns.items()
        ]
        return enriched.select(*rows.columns, *addresses)

    def with_few_addresses(self, rows: DataFrame, **id_columns: str) -> DataFrame:
        """Like ``with_addresses``, but prefilter wallets by broadcast semi join on small inputs."""
        lookup = Lookup(rows)
        if not lookup.fits_in_memory:
            return self.with_addresses(lookup.table, **id_columns)
        ids = lookup.table.select(F.explode(F.array(*id_columns.values())).alias("id"))
        addresses = get_min_address_per_id(
            self.wallets.join(F.broadcast(ids), "id", "left_semi")
        )
        enriched = lookup.table
        for name, id_column in id_columns.items():
            enriched = enriched.join(addresses.toDF(id_column, name), id_column, "left")
        return enriched.select(*rows.columns, *id_columns)


def get_min_address_per_id(wallets: DataFrame) -> DataFrame:
    """Deduplicate wallets to one ``id, address`` row per id, keeping the smallest address."""
    return wallets.groupBy("id").agg(F.min("address").alias("address"))


def stack_rows(*rows: dict[str, str | Column]) -> Column:
    """Return a generator column that expands each input row into several rows in a single scan."""

    def to_struct(row: dict[str, str | Column]) -> Column:
        return F.named_struct(
            *[arg for name in row for arg in (F.lit(name), row[name])]
        )

    return F.inline(F.array(*map(to_struct, rows)))


def explode_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two ``id`` rows, one per endpoint."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))


def directed_links(transfers: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs, excluding self-loops."""
    return transfers.filter("src != dst").select("src", "dst").distinct()


def canonicalize_edges(transfers: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Drop self-loops and orient each edge so that ``src < dst``."""
    low = F.least("src", "dst").alias("src")
    high = F.greatest("src", "dst").alias("dst")
    return transfers.filter("src != dst").select(*extra_columns, low, high)


def undirected_links(transfers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct undirected edges, with ``src < dst``."""
    return canonicalize_edges(transfers, *by).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``forward`` true) and its reverse (``forward`` false)."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    forward_edge = {"forward": F.lit(True), "src": "src", "dst": "dst"}
    reverse_edge = {"forward": F.lit(False), "src": "dst", "dst": "src"}
    return edges.select(stack_rows(forward_edge, reverse_edge), *other_columns)


def explode_directions(rows: DataFrame) -> DataFrame:
    """Emit each row with ``forward`` true and false, to seed ``add_reverse_edges`` traversals."""
    return rows.select(F.explode(F.lit([True, False])).alias("forward"), "*")


def count_neighbours(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the degree of each wallet in the undirected edges as ``id, neighbours``."""
    return (
        explode_endpoints(edges, by)
        .groupBy(*by, "id")
        .agg(F.count("*").alias("neighbours"))
    )
