"""Compressed block encoding for shuffling large numbers of small records.

A Spark row takes tens of bytes, far more than an n-gram. To amortize that overhead, a block stores
all records from one batch for one target partition, as columns of 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import mix64, run_offsets, sum_by_key
from ledgerweave.llm.frames import Batches, Columns, map_groups

ROUTED_BLOCK_SCHEMA = "target long, block binary"
RECORDS_PER_BATCH = 1 << 20
FAN_OUT = 1 << 10

# A composite key packs two integers; the second occupies this many low bits.
LOW_BITS = 31
LOW_MASK = (1 << LOW_BITS) - 1

# Smaller blocks are compressed as one frame, since per-plane code tables cost more than they save.
MIN_RECORDS_FOR_PLANE_CODES = 256


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns. The first is delta-encoded, so it compresses best if sorted.

    Each column is split into byte planes. All-zero planes are omitted and the rest are compressed
    separately, so the size per record is about the same for small and large blocks.
    """
    table = np.stack([_delta_encode(columns[0]), *columns[1:]], dtype=np.int64)
    # Zigzag-encode so that small negative values also produce all-zero planes.
    table[1:] = table[1:] << 1 ^ table[1:] >> 63
    plane_mask = np.bitwise_or.reduce(table, axis=1).view(np.uint8).reshape(-1, 8) > 0
    planes = np.ascontiguousarray(_byte_planes(table)[plane_mask])
    chunks = (
        planes if table.shape[1] >= MIN_RECORDS_FOR_PLANE_CODES else [planes.ravel()]
    )
    frames = [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks]
    return b"".join(
        [np.array(table.shape).tobytes(), np.packbits(plane_mask).tobytes(), *frames]
    )


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block into a 2D array with one row per column passed to ``pack``."""
    num_columns, num_records = np.frombuffer(block, np.int64, 2)
    plane_mask = (
        np.unpackbits(np.frombuffer(block, np.uint8, num_columns, 16)).reshape(-1, 8)
        > 0
    )
    table = np.zeros((num_columns, num_records), np.int64)
    if plane_mask.any():
        planes = pa.decompress(
            block[16 + num_columns :], plane_mask.sum() * num_records, "zstd"
        )
        _byte_planes(table)[plane_mask] = np.frombuffer(planes, np.uint8).reshape(
            -1, num_records
        )
        table[0] = _delta_decode(table[0])
        table[1:] = (table[1:].view(np.uint64) >> 1).view(np.int64) ^ -(table[1:] & 1)
    return table


def _byte_planes(table: np.ndarray) -> np.ndarray:
    """Return a byte view of the table, indexed by column, byte position and record."""
    return table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode both key parts. Low-part deltas restart from 0 when the high part changes."""
    keys = np.asarray(keys, np.int64)
    high = np.diff(keys & ~LOW_MASK, prepend=0)
    return high | np.where(high, keys, np.diff(keys, prepend=0)) & LOW_MASK


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    high, low = deltas & ~LOW_MASK, deltas & LOW_MASK
    prefix_sums = np.cumsum(low)
    run_bases = np.maximum.accumulate(np.where(high, prefix_sums - low, 0))
    return np.cumsum(high) | (prefix_sums - run_bases) & LOW_MASK


def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack the ``block`` column of each batch and yield the records in bounded chunks."""
    tables, num_records = [], 0
    for block in (cell.as_py() for batch in batches for cell in batch["block"]):
        tables.append(unpack(block))
        num_records += tables[-1].shape[1]
        if num_records >= RECORDS_PER_BATCH:
            chunk = np.concatenate(tables, axis=1)
            tables = []
            num_records = 0
            yield chunk
    if tables:
        yield np.concatenate(tables, axis=1)


def totals(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sum block values by key incrementally, so memory scales with the number of distinct keys."""
    sums = np.empty(0, np.int64), np.empty(0, np.int64)
    for table in gather(batches):
        sums = sum_by_key(*np.concatenate([sums, table], axis=1))
    return sums


class BlockPartitioner(NamedTuple):
    """Hash-partitions records into ``targets`` by their first column, dropping ``ignored_bits``.

    Splitting a batch across millions of targets would produce single-record blocks. Instead it is
    split into at most ``FAN_OUT`` ranges of ``span`` targets, which later shuffles subdivide.
    """

    targets: int
    ignored_bits: int
    span: int

    @classmethod
    def to(cls, targets: int, ignored_bits: int = 0) -> BlockPartitioner:
        span = 1
        while span * FAN_OUT < targets:
            span *= FAN_OUT
        return cls(targets, ignored_bits, span)

    def deal(self, keys: np.ndarray, *values: np.ndarray) -> Columns:
        """Build first-stage ``ROUTED_BLOCK_SCHEMA`` columns, preserving order within each block."""
        buckets = (
            mix64((keys >> self.ignored_bits).view(np.uint64))
            % self.targets
            // self.span
        )
        targets = buckets.astype(np.min_scalar_type(self.targets // self.span))
        order = np.argsort(targets, kind="stable")
        run_starts = run_offsets(targets[order])[:-1]
        partitions = np.split(order, run_starts)[1:]
        blocks = [
            pack(*(column[indices] for column in (keys, *values)))
            for indices in partitions
        ]
        return targets[order[run_starts]], blocks

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition blocks until ``target`` is final, and add ``sender``, the source partition.

        A retried task produces the same records but may group them into different blocks. Any code
        that splits a target's blocks across tasks must therefore split by sender.
        """
        blocks_df = blocks_df.select(
            "target", "block", F.spark_partition_id().alias("sender")
        )
        if self.span == 1:
            return blocks_df
        next_stage = self._replace(span=self.span // FAN_OUT)

        def repartition_blocks(_: int, batches: Batches) -> Iterator[Columns]:
            for table in gather(batches):
                yield next_stage.deal(*table[:, np.argsort(table[0], kind="stable")])

        salted_key = F.col("target") * self.span + F.pmod(
            F.hash("sender"), F.lit(self.span)
        )
        return next_stage.deliver(
            map_groups(
                blocks_df.withColumn("at", salted_key),
                "at",
                ROUTED_BLOCK_SCHEMA,
                repartition_blocks,
            )
        )
