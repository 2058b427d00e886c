"""Fee-weighted shortest path distances between wallets, and each wallet's eccentricity.

The cost scales with the number of reachable pairs. That suits a window of recent transfers, but not
a full history in which most wallets reach each other; in that case, pass specific ``sources``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.chance import uniform
from ledgerweave.functions.values import is_close_to
from ledgerweave.graph import explode_endpoints
from ledgerweave.operators.components import build_component_mapping, relabel
from ledgerweave.operators.paths import priced_links
from ledgerweave.operators.small_groups import compute_group_distances
from ledgerweave.plans.adjacency import Adjacency
from ledgerweave.plans.iteration import StateTooLargeError, spread_minimum, union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sizes import fixed_partitions
from ledgerweave.plans.storage import (
    checkpoint,
    discard,
    store,
    store_and_count,
    store_sequentially,
)

# The weight estimates how many wallets each source reaches. It only affects partition sizing.
MULTI_SOURCE_OPTIONS = {"weight": 32, "crowded": True}
BATCH_SHRINK_FACTOR = 4
SMALL_GROUP_LINKS = 20_000


def compute_eccentricity(
    transfers: DataFrame, sources: DataFrame | None = None, pairs_per_link: float = 64
) -> DataFrame:
    """Return ``id, farthest_id, cost, reached`` for ``sources`` or every wallet with a transfer.

    Unreachable wallets are ignored, so a wallet that never sends is its own farthest target, at
    cost 0. Sources are processed in batches of at most ``pairs_per_link`` reachable pairs per link,
    and each batch is aggregated and materialized before the next one starts.
    """
    sources = explode_endpoints(transfers) if sources is None else sources.select("id")
    links, link_count = store_and_count(priced_links(transfers))
    with MultiSourceSearch(links) as search:
        discard(links)
        batches = search.in_batches(
            sources.distinct(), max(pairs_per_link, 2) * link_count
        )
        return store_sequentially(map(_get_farthest_targets, batches))


def _get_farthest_targets(pairs: DataFrame) -> DataFrame:
    stats = pairs.groupBy("source").agg(
        F.max("cost").alias("most"), F.count("*").alias("reached")
    )
    candidates = (
        Lookup(stats, "source").attach(pairs).filter(is_close_to("cost", "most"))
    )
    farthest = candidates.groupBy("source", "most", "reached").agg(
        F.min("id").alias("farthest_id")
    )
    return farthest.selectExpr("source AS id", "farthest_id", "most AS cost", "reached")


class MultiSourceSearch(ExitStack):
    """Context manager that prepares links once for repeated multi-source shortest path searches.

    Wallets with no outgoing links, which include most high-degree receivers, can only end a path.
    They are excluded from the search and added in a final hop. Wallets with no incoming links can
    only start a path. The rest form connected components, and no path crosses two of them. Small
    components are searched in a single task and large ones by iterative joins, with equal results.
    """

    def __init__(self, links: DataFrame):
        super().__init__()
        self.senders = Lookup(
            links.selectExpr("src AS id", "true AS pays").distinct(), "id"
        )
        self._final = self._laid_out(self.senders.attach(links, "dst", "left_anti"))
        grouped, link_count = _group_sender_links(
            self.senders.attach(links, "dst", "left_semi")
        )
        self._spent: list[DataFrame] = []
        self.callback(lambda: discard(grouped, *self._spent))
        group_sizes = grouped.groupBy("group").count()
        large_groups = Lookup(
            group_sizes.filter(F.col("count") > SMALL_GROUP_LINKS), "group"
        )
        self._small, self._large = grouped, None
        if large_groups.counted:
            self._small = large_groups.attach(grouped, how="left_anti")
            self._large = self._laid_out(
                large_groups.attach(grouped, how="left_semi").drop("group")
            )
        self._blocks = 1 + 4 * link_count // SMALL_GROUP_LINKS

    def _laid_out(self, links: DataFrame) -> Adjacency:
        return self.enter_context(Adjacency(links, **MULTI_SOURCE_OPTIONS))

    def _among_senders(self, seeds: DataFrame, max_pairs: float) -> DataFrame:
        seed_lookup = Lookup(seeds.selectExpr("id", "true AS asked").distinct(), "id")
        links = seed_lookup.attach(self._small, "src").fillna(False, "asked")
        links = links.withColumn(
            "block", F.pmod(F.xxhash64("group"), F.lit(self._blocks))
        )
        links = links.repartition(
            min(self._blocks, fixed_partitions(links.sparkSession)), "block"
        )
        pairs, pair_count = store_and_count(compute_group_distances(links, max_pairs))
        discard(*self._spent)
        self._spent[:] = [pairs]
        if pair_count + seed_lookup.counted > max_pairs:
            raise StateTooLargeError(f"the search holds more than {max_pairs} pairs")
        if self._large:
            large_pairs = spread_minimum(
                self._large, seeds, "best + fee", max_rows=max_pairs - pair_count
            )
            return pairs.unionByName(large_pairs)
        return pairs.unionByName(seeds.distinct())

    def distances(
        self, sources: DataFrame | None = None, max_pairs: float = math.inf
    ) -> DataFrame:
        """Return ``source, id, cost`` for every wallet reachable from each source.

        ``sources`` defaults to all senders, and each source also reaches itself. Raises
        ``StateTooLargeError`` if ``max_pairs`` is exceeded. The result is only valid until the
        next search.
        """
        initial = self.senders.table
        sink_adj = self._final
        if sources is not None:
            initial = checkpoint(
                sources.select("id").join(self.senders.plain, "id", "left")
            )
        initial = initial.selectExpr("id AS source", "id", "0d AS best", "pays")
        seeds = initial.filter("pays").drop("pays")
        sender_pairs = self._among_senders(seeds, max_pairs)
        if (
            max_pairs < math.inf
            and _count_join_rows(sink_adj.enter(sender_pairs), sink_adj.edges)
            > max_pairs
        ):
            raise StateTooLargeError(
                f"the last step would add more than {max_pairs} pairs"
            )
        last_hops = sink_adj.follow(sink_adj.enter(sender_pairs)).groupBy(
            "source", F.col("dst").alias("id")
        )
        sink_pairs = sink_adj.leave(
            checkpoint(last_hops.agg(F.expr("min(best + fee) AS best")))
        )
        pairs = union_all([sender_pairs, sink_pairs, initial.filter("pays IS NULL")])
        return pairs.selectExpr("source", "id", "best AS cost")

    def in_batches(self, sources: DataFrame, max_pairs: float) -> Iterator[DataFrame]:
        """Yield ``distances`` for random batches of sources, shrinking a batch until it fits.

        A single source always fits if ``max_pairs`` exceeds the number of links.
        """
        offset, fraction = 0.0, 1.0
        while offset < 1:
            batch = sources.filter(
                (uniform("id") >= offset) & (uniform("id") < offset + fraction)
            )
            try:
                pairs = self.distances(batch, max_pairs)
            except StateTooLargeError:
                fraction /= BATCH_SHRINK_FACTOR
            else:
                offset += fraction
                yield pairs


def _group_sender_links(onward: DataFrame) -> tuple[DataFrame, int]:
    """Return sender-to-sender links labelled with the receiver's ``group``, and their row count."""
    onward = store(
        onward.selectExpr("bigint(src) src", "bigint(dst) dst", "double(fee) fee")
    )
    receivers = Lookup(onward.selectExpr("dst AS id").distinct(), "id")
    groups = build_component_mapping(receivers.attach(onward, "src", "left_semi"))
    result = store_and_count(
        relabel(groups, onward.withColumn("group", F.col("dst")), "group")
    )
    groups.discard()
    discard(onward)
    return result


def _count_join_rows(paths: DataFrame, links: DataFrame) -> float:
    combined = union_all(
        [paths.select("id", "source"), links.selectExpr("src AS id", "dst")]
    )
    rows_per_key = combined.groupBy("id").agg(
        F.expr("double(count(source)) * count(dst) AS rows")
    )
    return rows_per_key.selectExpr("zeroifnull(sum(rows))").first()[0]
