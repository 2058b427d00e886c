"""Incrementally update connected components as new transfers arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerweave.graph import TransferGraph, explode_endpoints
from ledgerweave.operators.components import (
    connected_components,
    build_component_mapping,
    relabel,
    relabel_endpoints,
    with_component,
)
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import scratch_scope, store
from ledgerweave.streaming.job import StreamJob
from ledgerweave.streaming.tables import BEFORE_FIRST_BATCH, UpsertTable


class IncrementalComponents(StreamJob):
    """Maintains each wallet's connected component, bootstrapped from the ``stored`` graph.

    ``members`` is insert-only and records each wallet's component when it was first seen.
    ``merges`` maps each merged component to its current label. A micro-batch reads only the
    ``members`` buckets containing its wallets, runs connected components on the small contracted
    graph, and writes one row per new wallet and per merged component. ``buckets`` must not change
    for an existing folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stored: TransferGraph, buckets: int = 32
    ):
        super().__init__(spark, folder)
        self.stored = stored
        self._bucket = F.pmod(F.hash("id"), F.lit(buckets)).alias("bucket")
        schema = "id long, component long, stored_component long, bucket int"
        self.members = UpsertTable(
            spark, f"{folder}/members", schema, ["id"], ["bucket"]
        )
        self.merges = UpsertTable(
            spark, f"{folder}/merges", "id long, component long", ["id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.members.changes.batches():
            with scratch_scope(self.spark):
                initial = connected_components(self.stored)
                initial = initial.select(
                    "*", F.expr("component AS stored_component"), self._bucket
                )
                self.members.upsert(initial, BEFORE_FIRST_BATCH)
        return {
            "components": self.for_each_batch(stream.select("src", "dst"), self._merge)
        }

    def result(self) -> DataFrame:
        """Return ``id, component, stored_component`` for each wallet, with all merges applied."""
        merges = Lookup(self.merges.read(), "id")
        return relabel(merges, self.members.read(), "component").select(
            "id", "component", "stored_component"
        )

    def _merge(self, edges: DataFrame, batch: int) -> None:
        endpoints = Lookup(explode_endpoints(edges).distinct(), "id")
        members = self._components_of(endpoints, batch)
        mapping = build_component_mapping(relabel_endpoints(members, edges))

        # Labels only decrease, so a row whose label is still in use is the latest one for its id.
        stale_merges = self.merges.read(
            batch, partial(mapping.attach, on="component", how="left_semi")
        )
        roots = members.table.selectExpr("component AS id").distinct()
        changes = [
            relabel(mapping, stale_merges, "component"),
            roots.join(mapping.plain, "id"),
        ]
        self.merges.upsert(union_all(changes), batch)
        new_wallets = with_component(
            mapping, endpoints.table.join(members.plain, "id", "left_anti")
        )
        null_stored_component = F.expr("bigint(NULL) AS stored_component")
        self.members.upsert(
            new_wallets.select("*", null_stored_component, self._bucket), batch
        )

    def _components_of(self, wallets: Lookup, batch: int) -> Lookup:
        buckets = wallets.table.agg(F.collect_set(self._bucket)).first()[0]

        def filter_to_wallets(df: DataFrame) -> DataFrame:
            return wallets.attach(
                df.filter(F.col("bucket").isin(buckets)), how="left_semi"
            )

        members = store(
            self.members.read(batch, filter_to_wallets).select("id", "component")
        )
        roots = Lookup(members.selectExpr("component AS id").distinct(), "id")
        merges = Lookup(
            self.merges.read(batch, partial(roots.attach, how="left_semi")), "id"
        )
        return Lookup(relabel(merges, members, "component"), "id")
