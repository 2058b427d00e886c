"""End-to-end batch job: read two text inputs, run seven analyses, write listings and a report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.graph import TransferGraph, stack_rows
from ledgerweave.jobs.exports import ingest_into
from ledgerweave.jobs.listings import Listing, save_communities, save_components
from ledgerweave.jobs.report_text import report_text
from ledgerweave.jobs.settings import RANKINGS, ReportSettings
from ledgerweave.operators.diameter import compute_diameter
from ledgerweave.operators.statistics import get_wallet_extremes
from ledgerweave.operators.triangles import count_triangles_by_id_range
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.sessions import run_concurrently
from ledgerweave.plans.storage import scratch_scope
from ledgerweave.sources.sinks import OutputFolder


def run_graph_report(
    spark: SparkSession,
    wallets_path: str = "wallets.tsv",
    transfers_path: str = "transactions.tsv",
    output_path: str = "report",
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Run the report job and return its metrics as ``item, position, id, address, value``.

    Writes ``report.txt``, ``communities.tsv``, ``components.tsv``, the quarantined lines and the
    graph tables to ``output_path``; ``settings`` can override the paths of the first three.
    Rerunning an interrupted job builds only the missing outputs.
    """
    inputs = [wallets_path, transfers_path]
    output = OutputFolder(spark, output_path, "graph_report", inputs, settings)
    labels_output, components_output, report_output = map(
        output.or_at, settings.destinations
    )
    with scratch_scope(spark):
        graph = ingest_into(output, wallets_path, transfers_path, settings.strict)
        labels, components, route, metrics = run_concurrently(
            spark,
            lambda: save_communities(graph, labels_output, settings.label_iterations),
            lambda: save_components(graph, components_output),
            lambda: output.table("route", lambda: settings.route(graph)),
            lambda: output.table(
                "measures", lambda: _compute_graph_metrics(graph, settings)
            ),
        )

    def render_report() -> str:
        metric_rows = metrics.collect()
        return report_text(
            metric_rows, route.first(), labels, components, settings.direction
        )

    report_output.document("report.txt", render_report)

    route_metric = route.filter("status != 'unknown_address'").selectExpr(
        "'route' AS item", "target AS id", "dst_address AS address", "cost AS value"
    )
    counts = _build_row_counts(spark, label_rows=labels, components=components)
    return union_all([metrics, route_metric, counts]).fillna(1, "position")


def _compute_graph_metrics(graph: TransferGraph, settings: ReportSettings) -> DataFrame:
    """Compute the diameter, wallet statistics, triangle sums and both rankings as a small table."""

    def compute_diameter_endpoints() -> DataFrame:
        endpoints = stack_rows(
            {"position": F.lit(1), "id": "src_id", "address": "src_address"},
            {"position": F.lit(2), "id": "dst_id", "address": "dst_address"},
        )
        return compute_diameter(graph).select(
            F.expr("'diameter' AS item"), endpoints, F.expr("cost AS value")
        )

    def compute_triangle_sums() -> DataFrame:
        return count_triangles_by_id_range(graph).selectExpr(
            "'triangles' AS item",
            "bucket + 1 AS position",
            "double(vertex_triangle_sum) AS value",
        )

    results = run_concurrently(
        graph.spark,
        compute_diameter_endpoints,
        lambda: get_wallet_extremes(graph).withColumnRenamed("measure", "item"),
        *[partial(settings.rank_list, graph, ranking) for ranking in RANKINGS],
        compute_triangle_sums,
    )
    metrics = union_all(results).fillna(1, "position")
    return metrics.select("item", "position", "id", "address", "value")


def _build_row_counts(spark: SparkSession, **listings: Listing) -> DataFrame:
    rows = [
        {"item": F.lit(item), "value": F.lit(float(listing.rows))}
        for item, listing in listings.items()
    ]
    return spark.range(1).select(stack_rows(*rows))
