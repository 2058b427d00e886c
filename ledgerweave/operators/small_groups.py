"""Shortest paths within groups of links that are small enough to process in a single task."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RELAXATION_BATCH_SIZE = 1 << 20


def compute_group_distances(links: DataFrame, max_pairs: float) -> DataFrame:
    """Return ``source, id, best``: distances from each ``asked`` sender within its ``group``.

    Only other reachable wallets are included. Groups in the same ``block`` are searched together.
    A result with more than ``max_pairs`` rows may be truncated, so the caller must check the count.
    """

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_count = 0
        for pairs in _search_shortest_paths(pa.Table.from_batches(batches)):
            yield pairs
            if (pair_count := pair_count + len(pairs)) > max_pairs:
                return

    return links.groupBy("block").applyInArrow(
        search_block, "source long, id long, best double"
    )


def _search_shortest_paths(links: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield shortest path distances for batches of sources using vectorized Bellman-Ford.

    Each source has one distance slot per wallet in its group, and all frontiers in a batch are
    relaxed together.
    """
    links = links.sort_by([("group", "ascending"), ("src", "ascending")])
    ids, endpoints = np.unique(
        np.concatenate([links["src"], links["dst"]]), return_inverse=True
    )
    link_groups = np.unique(links["group"].to_numpy(), return_inverse=True)[1]
    nodes, endpoints = np.unique(
        np.tile(link_groups, 2) * len(ids) + endpoints, return_inverse=True
    )
    (src, dst), node_groups, node_ids = (
        endpoints.reshape(2, -1),
        nodes // len(ids),
        ids[nodes % len(ids)],
    )
    fees = links["fee"].to_numpy()
    link_offsets = np.searchsorted(src, np.arange(len(nodes) + 1))

    all_sources = np.unique(src[links["asked"].to_numpy()])
    batch_ids = (
        np.cumsum(np.bincount(link_groups)[node_groups[all_sources]])
        // RELAXATION_BATCH_SIZE
    )
    for sources in np.split(all_sources, np.flatnonzero(np.diff(batch_ids)) + 1):
        groups = node_groups[sources]
        source_idx, node_idx = _expand_ranges(
            *(np.searchsorted(node_groups, bound) for bound in (groups, groups + 1))
        )
        is_source = node_idx == sources[source_idx]
        distances = np.where(is_source, 0.0, np.nan)
        frontier = np.flatnonzero(is_source)
        while len(frontier):
            frontier_idx, link_idx = _expand_ranges(
                link_offsets[node_idx[frontier]], link_offsets[node_idx[frontier] + 1]
            )
            dst_slots = frontier[frontier_idx] + dst[link_idx] - src[link_idx]
            prev_distances = distances[dst_slots]
            np.fmin.at(
                distances, dst_slots, distances[frontier[frontier_idx]] + fees[link_idx]
            )
            frontier = np.sort(dst_slots[distances[dst_slots] != prev_distances])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        reached = ~(np.isnan(distances) | is_source)
        columns = (
            node_ids[sources[source_idx[reached]]],
            node_ids[node_idx[reached]],
            distances[reached],
        )
        yield pa.record_batch([*columns], ["source", "id", "best"])


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]
