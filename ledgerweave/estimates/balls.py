"""NumPy sketches of the wallets within a given number of hops, used by the tasks in ``reach``.

Each wallet has a dense random rank (stored in the ``places`` column), and ranks are assigned to
registers round-robin. A sketch keeps the minimum rank per register, so it is exact as long as there
are no more wallets than registers. Hub ``k`` also has the sentinel rank ``-1 - k`` in a dedicated
register, which represents everything reachable from that hub.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HubSketches:
    """Full sketches for a small set of hubs, indexed by ``[hops + 1, hub, register]``."""

    def __init__(self, wallets: int, registers: int, hub_ranks: list[int]):
        self.wallets = wallets
        self.registers = registers
        self.hubs = len(hub_ranks)
        # An empty register holds the first out-of-range rank that would be assigned to it.
        empty = wallets + (np.arange(registers + self.hubs) - wallets) % registers
        dtype = np.min_scalar_type(-(wallets + registers))
        self.sketches = np.tile(empty.astype(dtype), (1, self.hubs, 1))
        self.hops, self.legs = -1, []
        self.grow((hub, [rank]) for hub, rank in enumerate(hub_ranks))

    def grow(self, updates: Iterable[tuple[int, list[int]]] = ()) -> None:
        """Advance the sketches by one hop, applying that hop's ``(hub, ranks)`` updates."""
        self.hops += 1
        updated = self.sketches[-1].copy()
        for hub, ranks in updates:
            np.minimum.at(updated[hub], self._registers_of(np.array(ranks)), ranks)
            self.legs += [(hub, -1 - rank, self.hops) for rank in ranks if rank < 0]
        for hub, target_hub, distance in self.legs:
            updated[hub] = np.minimum(
                updated[hub], self.sketches[self._at(self.hops - distance), target_hub]
            )
        if (updated != self.sketches[-1]).any():
            history = self.sketches[self._at(np.arange(-1, self.hops))]
            self.sketches = np.concatenate([history, updated[None]])

    def finish(self) -> None:
        """Propagate updates between hubs until their sketches converge."""
        max_distance = max((distance for *_, distance in self.legs), default=0)
        while self.hops < len(self.sketches) + max_distance:
            self.grow()

    def sorted_gains(
        self, batches: Iterator[pa.RecordBatch], chunk_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Apply ``gains`` in chunks to rows sorted by ``id``, never splitting a wallet's rows."""
        pending = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                table = pa.Table.from_batches(
                    [*pending, batch[start : start + chunk_size]]
                )
                ids = table["id"].to_numpy()
                if boundary := np.searchsorted(ids, ids[-1]):
                    yield from self.gains(table[:boundary]).to_batches()
                pending = table[boundary:].to_batches()
        if pending:
            yield from self.gains(pa.Table.from_batches(pending)).to_batches()

    def gains(self, table: pa.Table) -> pa.Table:
        """Return the next hop's sketch updates as ``id, hops, places``.

        A rank is kept only if it is below the register's value in earlier rows and hub sketches.
        """
        next_hop = self.hops + 1
        ids, row_wallet_idx = np.unique(table["id"].to_numpy(), return_inverse=True)
        rank_lists = table["places"].combine_chunks()
        row_idx = pc.list_parent_indices(rank_lists).to_numpy()
        ranks = rank_lists.flatten().to_numpy()
        wallet_idx = row_wallet_idx[row_idx]
        distances = table["hops"].to_numpy()[row_idx]

        register_idx = self._registers_of(ranks)
        group_keys = wallet_idx * (self.registers + self.hubs) + register_idx
        order = np.argsort(group_keys)
        starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        packed_min = np.minimum.reduceat(
            (ranks * (next_hop + 1) + distances)[order], starts
        )
        ranks, distances = np.divmod(packed_min, next_hop + 1)
        wallet_idx = wallet_idx[order[starts]]
        register_idx = register_idx[order[starts]]

        layers = np.zeros((self.hubs, len(ids)), int)
        is_hub = ranks < 0
        layers[-1 - ranks[is_hub], wallet_idx[is_hub]] = self._at(
            next_hop - distances[is_hub]
        )
        new_idx = np.flatnonzero(distances == next_hop)
        for hub, layer in enumerate(layers):
            new_idx = new_idx[
                ranks[new_idx]
                < self.sketches[layer[wallet_idx[new_idx]], hub, register_idx[new_idx]]
            ]
        updated_wallets, offsets = np.unique(wallet_idx[new_idx], return_index=True)
        new_ranks = pa.ListArray.from_arrays(
            np.append(offsets, len(new_idx)).astype(np.int32), ranks[new_idx]
        )
        hops = np.full(len(updated_wallets), next_hop, np.int32)
        return pa.table({"id": ids[updated_wallets], "hops": hops, "places": new_ranks})

    def growth(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``id, wallets``, the estimated number of wallets at each distance.

        Each input row holds all of a wallet's ``places`` and their ``hops``. Consecutive rows with
        equal ``legs`` have the same distance to every hub, so their hub sketches are merged once.
        """
        hops = np.arange(self.hops + len(self.sketches))
        for batch in batches:
            group_keys = batch["legs"].dictionary_encode().indices.to_numpy()
            runs = pairwise(np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1)))
            sizes = np.concatenate(
                [self._sizes(batch[start:end], hops) for start, end in runs]
            )
            increments = np.diff(
                np.maximum.accumulate(sizes, axis=1), axis=1, prepend=0
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(hops)
            wallet_counts = pa.ListArray.from_arrays(offsets, increments.ravel())
            yield pa.record_batch({"id": batch["id"], "wallets": wallet_counts})

    def _sizes(self, group: pa.RecordBatch, all_hops: np.ndarray) -> np.ndarray:
        """Estimate neighbourhood sizes per hop for wallets with the same hub distances.

        The fraction of all wallets in a neighbourhood is estimated as the number of filled
        registers divided by the number of ranks probed.
        """
        ranks, distances = (
            group[name].flatten().to_numpy() for name in ("places", "hops")
        )
        wallet_idx = np.repeat(
            np.arange(len(group)), np.diff(group["places"].offsets.to_numpy())
        )
        hops = all_hops[: distances.max() + len(self.sketches)]
        is_hub = (ranks < 0) & (wallet_idx == 0)
        empty = (
            self.wallets + (np.arange(self.registers) - self.wallets) % self.registers
        )
        hub_union = np.tile(empty.astype(self.sketches.dtype), (len(hops), 1))
        for hub, distance in zip(-1 - ranks[is_hub], distances[is_hub]):
            np.minimum(
                hub_union,
                self.sketches[self._at(hops - distance), hub, : len(empty)],
                out=hub_union,
            )

        entry_idx = np.flatnonzero(ranks >= 0)
        entry_idx = entry_idx[
            np.lexsort(
                (
                    distances[entry_idx],
                    ranks[entry_idx] % self.registers,
                    wallet_idx[entry_idx],
                )
            )
        ]
        ranks = ranks[entry_idx]
        distances = distances[entry_idx]
        wallet_idx = wallet_idx[entry_idx]
        register_idx = ranks % self.registers
        has_previous = (
            np.diff(wallet_idx * self.registers + register_idx, prepend=-1) == 0
        )
        previous_ranks = np.where(has_previous, np.roll(ranks, 1), empty[register_idx])
        starts = np.flatnonzero(np.diff(wallet_idx, prepend=-1))

        sizes = []
        for hop_chunk in np.array_split(
            hops, min(len(hops), 1 + (len(hops) * len(ranks) >> 20))
        ):
            base = hub_union[hop_chunk]
            before = np.minimum(base[:, register_idx], previous_ranks)
            after = np.where(
                distances <= hop_chunk[:, None], np.minimum(before, ranks), before
            )
            newly_filled = (after < self.wallets) & (before >= self.wallets)
            num_filled = np.add.reduceat(newly_filled, starts, axis=1, dtype=int)
            num_filled += np.count_nonzero(base < self.wallets, axis=1, keepdims=True)
            rank_sums = np.add.reduceat(after - before, starts, axis=1) + base.sum(
                1, keepdims=True
            )
            num_misses = rank_sums / self.registers - (self.registers - 1) / 2
            sizes.append(np.rint(self.wallets * num_filled / (num_filled + num_misses)))
        return np.concatenate(sizes).astype(np.int64)[np.minimum(all_hops, hops[-1])].T

    def _at(self, hops: np.ndarray | int) -> np.ndarray:
        return np.clip(hops + 1, 0, len(self.sketches) - 1)

    def _registers_of(self, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks < 0, self.registers - 1 - ranks, ranks % self.registers)
