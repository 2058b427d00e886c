"""Fee-weighted diameter: the maximum shortest-path cost over all reachable pairs.

If few pairs are reachable, all their distances are computed. Otherwise most paths can pass through
a high-degree pivot, and one sweep (a forward and a backward search) finds the distances from and to
it. By the triangle inequality, these bound every pair with a path through the pivot without
enumerating the pairs. Any other pair has no path through the pivot's strongly connected component
(SCC), so its distance is computed with that component removed.
"""

from __future__ import annotations

from contextlib import ExitStack, suppress
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerweave.functions.values import TIE_TOLERANCE, is_close_to
from ledgerweave.graph import TransferGraph, add_reverse_edges, stack_rows
from ledgerweave.operators.eccentricity import MultiSourceSearch
from ledgerweave.operators.paths import priced_links
from ledgerweave.operators.strong_components import (
    count_two_hop_paths,
    spread_both_ways,
)
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import StateTooLargeError, spread_minimum, union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import get_top_n_per_group
from ledgerweave.plans.storage import (
    checkpoint,
    discard,
    measured,
    scratch_scope,
    store,
    store_and_count,
)

# Maximum reachable pairs materialized at once, per edge. Above this limit a pivot is removed or,
# once MOST_PIVOTS is reached, the sources are searched in batches.
PAIRS_PER_LINK = 32
MOST_PIVOTS = 8
FIRST_BATCH, LARGEST_BATCH = 2, 32


def compute_diameter(
    graph: TransferGraph, pairs_per_link: float = PAIRS_PER_LINK
) -> DataFrame:
    """Return the exact diameter as ``cost, src_id, dst_id, src_address, dst_address``.

    Ties are broken by the smallest ids. The result is empty if there are no transfers.
    """
    with _DiameterSearch(graph.transfers, pairs_per_link) as search:
        search.settle_the_rest()
        farthest_pair = search.winner()
    return graph.with_few_addresses(
        farthest_pair, src_address="src_id", dst_address="dst_id"
    )


def estimate_diameter(
    transfers: DataFrame, pairs_per_link: float = PAIRS_PER_LINK
) -> DataFrame:
    """Return ``cost, src_id, dst_id`` for a pair whose true distance is at least half the diameter.

    Regardless of graph size, this sweeps from the wallet on the most two-hop paths, then from the
    farthest wallet in each direction. That gives a 2-approximation for pairs with a path through
    the first wallet, so their exact searches are skipped. All other pairs are resolved exactly.
    """
    with _DiameterSearch(transfers, pairs_per_link) as search:
        pivot, _ = search.busiest()
        if pivot is not None:
            distances = _get_landmark_distances(search.remove_pivot(pivot))
            search.sweep(
                get_top_n_per_group(distances, ["is_source"], [F.desc("leg"), "id"], 1)
            )
        search.settle_the_rest()
        return search.winner()


class _DiameterSearch(ExitStack):
    """Tracks the farthest pairs so far and the edges left after removing pivot SCCs (``rest``)."""

    def __init__(self, transfers: DataFrame, pairs_per_link: float):
        super().__init__()
        self.links, num_links = store_and_count(priced_links(transfers))
        self.callback(discard, self.links)
        self.enter_context(scratch_scope(transfers.sparkSession))
        self.rest, self.pivots = self.links, []
        self.max_pairs = max(pairs_per_link * num_links, num_links + 1)
        smallest_id = transfers.selectExpr("min(least(src, dst)) AS id").dropna()
        self.longest = smallest_id.selectExpr("id AS source", "id", "0d AS cost")
        self.most = 0.0

    @cached_property
    def _adjacency(self) -> Adjacency:
        return self.enter_context(
            Adjacency(add_reverse_edges(self.links), ["forward"], 3 * FIRST_BATCH)
        )

    def winner(self) -> DataFrame:
        first_pair = self.longest.orderBy("source", "id").limit(1)
        return first_pair.select(F.lit(self.most), "source", "id").toDF(
            "cost", "src_id", "dst_id"
        )

    def busiest(self) -> Row:
        """Return the wallet on the most two-hop paths in ``rest``, if any, and the path total."""
        top_wallet_id = F.expr("min(struct(-crossings, id)).id")
        return (
            count_two_hop_paths(self.rest)
            .agg(top_wallet_id, F.sum("crossings"))
            .first()
        )

    def sweep(self, wallets: DataFrame) -> DataFrame:
        """Compute the distances from and to each wallet, and record the farthest pairs.

        Returns ``landmark, id, ahead, behind``, with a null distance where there is no path.
        """
        seeds = checkpoint(
            wallets.selectExpr("id AS landmark", "id", "0d AS best").distinct()
        )
        distances = store(spread_both_ways(self._adjacency, seeds, "best + fee"))
        outbound = dict(source="landmark", id="id", cost="ahead")
        self._note(
            distances.select(
                stack_rows(outbound, dict(source="id", id="landmark", cost="behind"))
            )
        )
        return distances

    def remove_pivot(self, pivot: int) -> DataFrame:
        pivot_distances = self.sweep(
            self.links.sparkSession.range(1).selectExpr(f"{pivot}L AS id")
        )
        pivot_scc = Lookup(pivot_distances.dropna().select("id"), "id")
        self.rest = store(pivot_scc.attach_to_each(self.rest, how="left_anti"))
        self.pivots.append(pivot_distances)
        return pivot_distances

    def settle_the_rest(self) -> None:
        """Find the farthest pair among those with no path through an already removed pivot."""
        num_prev_pivots = len(self.pivots)
        while (pivot := self._measure_or_name_pivot()) is not None:
            self.remove_pivot(pivot)
        for pivot_distances in self.pivots[num_prev_pivots:]:
            self._settle_pairs_through(pivot_distances)

    def _measure_or_name_pivot(self) -> int | None:
        pivot, num_two_hop_paths = self.busiest()
        if pivot is None or len(self.pivots) >= MOST_PIVOTS:
            with MultiSourceSearch(self.rest) as search:
                for pairs in search.in_batches(search.senders.table, self.max_pairs):
                    self._note(self._bypassing(pairs))
            return None
        if num_two_hop_paths <= self.max_pairs:
            with suppress(StateTooLargeError), MultiSourceSearch(self.rest) as search:
                self._note(self._bypassing(search.distances(max_pairs=self.max_pairs)))
                return None
        return pivot

    def _bypassing(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs with a path through a pivot, since their distances may be overestimated."""
        if not self.pivots:
            return pairs
        reachability = (
            union_all(self.pivots)
            .groupBy("id")
            .agg(
                F.expr(
                    "collect_list(landmark) FILTER (WHERE behind IS NOT NULL) AS reaches"
                ),
                F.expr(
                    "collect_list(landmark) FILTER (WHERE ahead IS NOT NULL) AS reached_by"
                ),
            )
        )
        joined = Lookup(reachability, "id").attach_to_each(pairs, ["source", "id"])
        pivot_free_pairs = joined.filter(
            "arrays_overlap(source_reaches, id_reached_by) IS NOT TRUE"
        )
        return pivot_free_pairs.select(*pairs.columns)

    def _settle_pairs_through(self, pivot_distances: DataFrame) -> None:
        """Prune candidate sources and targets using upper bounds (Takes and Kosters, 2011).

        One search from the source farthest from the pivot suffices if it attains its upper bound.
        Otherwise each round sweeps from the candidates with the highest bounds, which resolves
        them, and from the next hubs by two-hop path count. Every swept wallet in the pivot's SCC
        becomes a landmark that tightens the remaining bounds, as does pruning an endpoint.
        """
        pivot_scc = pivot_distances.dropna().select("id")
        hubs = (
            count_two_hop_paths(self.links)
            .join(pivot_scc, "id")
            .orderBy(F.desc("crossings"), "id")
        )
        distances = _get_landmark_distances(pivot_distances)
        ends = distances.selectExpr("is_source", "id", "double('inf') AS bound")
        farthest_source = (
            distances.filter("is_source").orderBy(F.desc("leg"), "id").first().id
        )
        self._search_from(farthest_source)
        ends = ends.filter(~F.col("is_source") | (F.col("id") != farthest_source))
        count_exprs = {"all": F.count("*"), "sources": F.count_if("is_source")}
        batch_size = FIRST_BATCH
        hub_offset = 1
        prev_count = float("inf")
        while True:
            candidates = _filter_candidate_endpoints(
                _tighten_upper_bounds(ends, distances), self.winner().first()
            )
            ends, counts = measured(store, candidates, **count_exprs)
            if counts["sources"] in (0, counts["all"]):
                return
            if 2 * counts["all"] > prev_count:
                top_candidates = get_top_n_per_group(
                    ends, ["is_source"], [F.desc("bound"), "id"], batch_size
                )
                seeds = union_all(
                    [top_candidates, hubs.offset(hub_offset).limit(batch_size)]
                )
                seeds = store(seeds.select("id").distinct())
                landmarks = F.broadcast(
                    pivot_scc.join(F.broadcast(seeds), "id").toDF("landmark")
                )
                sweep_result = self.sweep(seeds).join(
                    landmarks, "landmark", "left_semi"
                )
                distances = store(
                    _get_landmark_distances(pivot_distances.unionByName(sweep_result))
                )
                ends = ends.join(F.broadcast(seeds), "id", "left_anti")
                batch_size, hub_offset = (
                    min(2 * batch_size, LARGEST_BATCH),
                    hub_offset + batch_size,
                )
            prev_count = counts["all"]

    def _search_from(self, source: int) -> None:
        seed = self.links.sparkSession.range(1).selectExpr(f"{source}L AS id")
        seed = checkpoint(seed.selectExpr("true AS forward", "id", "0d AS best"))
        distances = spread_minimum(self._adjacency, seed, "best + fee")
        self._note(distances.selectExpr(f"{source}L AS source", "id", "best AS cost"))

    def _note(self, pairs: DataFrame) -> None:
        """Update the running maximum cost and keep the pairs that tie for it."""
        pairs = self.longest.unionByName(pairs)
        self.most = pairs.agg(F.zeroifnull(F.max("cost"))).first()[0]
        tied_pairs = pairs.withColumn("most", F.lit(self.most)).filter(
            is_close_to("cost", "most")
        )
        self.longest = checkpoint(tied_pairs.drop("most"))


def _get_landmark_distances(sweep_result: DataFrame) -> DataFrame:
    """Return each wallet's distance (``leg``) to a landmark as a source and from it as a target."""
    roles = dict(is_source=F.lit(True), leg="behind"), dict(
        is_source=F.lit(False), leg="ahead"
    )
    return sweep_result.select("landmark", "id", stack_rows(*roles)).dropna()


def _tighten_upper_bounds(ends: DataFrame, distances: DataFrame) -> DataFrame:
    """Bound each endpoint by its landmark distance plus the maximum among opposite endpoints."""
    distances = distances.join(ends, ["is_source", "id"])
    opposite_ends = distances.groupBy("landmark", F.expr("NOT is_source AS is_source"))
    max_distances = F.broadcast(
        opposite_ends.agg(F.max("leg").alias("farthest"))
    )  # Two rows per landmark.
    by_endpoint = distances.join(max_distances, ["landmark", "is_source"]).groupBy(
        "is_source", "id"
    )
    return by_endpoint.agg(F.expr("min(least(bound, leg + farthest)) AS bound"))


def _filter_candidate_endpoints(ends: DataFrame, best_pair: Row) -> DataFrame:
    # Bounds and searches sum the same fees in different orders, so allow for floating-point error.
    may_exceed = F.col("bound") > best_pair.cost * (1 + TIE_TOLERANCE / 10)
    may_tie = F.col("bound") >= best_pair.cost * (1 - 2 * TIE_TOLERANCE)
    return ends.filter(
        may_exceed
        | (may_tie & (~F.col("is_source") | (F.col("id") <= best_pair.src_id)))
    )
