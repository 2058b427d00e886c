"""Shared DataFrame utilities for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerweave.llm.arrays import sizes_to_offsets, run_offsets
from ledgerweave.llm.sieve import build_bloom_predicate
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sessions import bind_to_session, create_child_session
from ledgerweave.plans.storage import discard, store

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

SLICE_SIZE = 1 << 19
MAX_ID = 2**63 - 1
DOCUMENT_KEY_COLUMNS = ["id", "version"]

WORK_SESSION_CONF = {
    # Split skewed partitions in joins between materialized tables, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Each step writes a table to shared storage, after which its shuffle files can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
}


def create_work_session(spark: SparkSession) -> SparkSession:
    """Create a child session for intermediate steps, leaving the caller's config unchanged."""
    return create_child_session(spark, WORK_SESSION_CONF)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes or list items each, to bound working memory.

    Structs are measured by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds) for bounds in pairwise(run_offsets(offsets // size).tolist())
    )


def make_batch_builder(schema: str | StructType) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to an Arrow batch with the given Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(arrays, arrow_schema.names)

    return build_batch


def map_partitions(
    df: DataFrame, schema: str, func: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """Apply ``func`` to each partition's batches and return the columns it yields as rows."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def flat_map(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch], Iterable[Columns]]
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` once per batch."""
    return map_partitions(
        df, schema, lambda batches: chain.from_iterable(map(func, batches))
    )


def map_rows(
    df: DataFrame, schema: str, func: Callable[[dict], Iterable[tuple]]
) -> DataFrame:
    """Like ``flat_map``, but per row. Rows are converted to Python in chunks to limit memory."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunk_size = max(1, len(batch) * SLICE_SIZE // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            rows = batch[start : start + chunk_size].to_pylist()
            if results := list(chain.from_iterable(map(func, rows))):
                yield list(zip(*results))

    return flat_map(df, schema, process_batch)


def map_groups(
    df: DataFrame,
    key: str,
    schema: str,
    func: Callable[[Any, Batches], Iterable[Columns]],
) -> DataFrame:
    """Group by ``key`` and call ``func`` with each key value and an iterator of its batches."""
    build_batch = make_batch_builder(schema)

    def process_group(keys: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield from map(build_batch, func(keys[0].as_py(), batches))

    return df.groupBy(key).applyInArrow(process_group, schema)


def sanitize_text(name: str) -> Column:
    """Convert a column to valid UTF-8, replace nulls with empty strings and alias it ``text``."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        "text"
    )


def alias_passthrough_columns(
    df: DataFrame, inputs: Sequence[Column], without: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Select ``inputs``, then the caller's columns aliased to avoid name collisions.

    Columns in ``without`` are dropped. Also returns a mapping from alias to original name.
    """
    excluded = {name.lower() for name in without}
    aliases = {f"carried_{index}": name for index, name in enumerate(df.columns)}
    renamed = df.select(*inputs, "*").toDF(*df.select(*inputs).columns, *aliases)
    passthrough = {
        alias: name for alias, name in aliases.items() if name.lower() not in excluded
    }
    return renamed.drop(*(aliases.keys() - passthrough.keys())), passthrough


def annotate(
    df: DataFrame,
    source: Column,
    schema: str,
    func: Callable[[pa.Array], Columns],
    slice_size: int = SLICE_SIZE,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``source``, without a shuffle.

    Other columns are passed through the task, except those listed in ``without``.
    """
    added_schema = StructType.fromDDL(schema)
    input_df, passthrough = alias_passthrough_columns(
        df, [source.alias("source")], [*without, *added_schema.names]
    )
    build_batch = make_batch_builder(added_schema)
    names = [*passthrough, *added_schema.names]

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["source"], slice_size):
                values, *other_columns = batch[row_slice].columns
                yield pa.RecordBatch.from_arrays(
                    other_columns + build_batch(func(values)).columns, names
                )

    result = input_df.mapInArrow(
        process_partition, StructType(input_df.schema.fields[1:] + added_schema.fields)
    )
    return result.toDF(*passthrough.values(), *added_schema.names)


def document_key(id_column: str, text: str) -> list[Column]:
    """Return the composite key ``id, version`` used to identify and sort documents.

    Ids may be null or duplicated; rows with the same id and text are one document. Null ids sort
    last, and a text hash breaks ties. Unlike a row number, this key is deterministic across reads.
    """
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID))
    return [doc_id.alias("id"), F.xxhash64(sanitize_text(text)).alias("version")]


def select_keyed_texts(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Select ``id, version, text`` and bind the result to a new work session."""
    projected = documents.select(*document_key(id_column, text), sanitize_text(text))
    return bind_to_session(create_work_session(documents.sparkSession), projected)


def join_results(
    documents: DataFrame,
    results: DataFrame,
    id_column: str,
    text: str,
    new_columns: Mapping[str, Column],
    sparse: bool = True,
) -> DataFrame:
    """Add columns computed from ``text`` and ``results``, a materialized table with unique keys.

    If results are ``sparse`` but too large to broadcast, a Bloom filter lets unmatched documents
    bypass the join.
    """
    inputs = [*document_key(id_column, text), F.col(text).alias("text")]
    df, passthrough = alias_passthrough_columns(documents, inputs, list(new_columns))
    lookup = Lookup(results, *DOCUMENT_KEY_COLUMNS, cut=store)
    if lookup.fits_in_memory or not sparse:
        joined = lookup.attach(df)
    else:
        might_match = build_bloom_predicate(results.select(*DOCUMENT_KEY_COLUMNS))
        joined = union_all(
            [lookup.attach(df.where(might_match)), df.where(~might_match)]
        )
    discard(results)
    return joined.select(*passthrough, *new_columns.values()).toDF(
        *passthrough.values(), *new_columns
    )
