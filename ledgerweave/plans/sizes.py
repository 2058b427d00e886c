"""Partition and broadcast settings, and the size estimates that guard broadcasts of growing data."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

WORD_BYTES = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that are never coalesced.

    The count is capped in local mode, where more partitions than cores bring no benefit.
    """
    configured = shuffle_partitions(spark)
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return min(configured, sc.defaultParallelism) if is_local else configured


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes.

    Supports numeric, string, binary, array and struct columns.
    """
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.zeroifnull(F.sum(F.lit(row_bytes)))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType):
        header_bytes = F.lit(2 * WORD_BYTES).cast("long")
        if isinstance(dtype.elementType, NumericType):
            return (
                header_bytes
                + F.zeroifnull(F.array_size(value)).cast("long") * WORD_BYTES
            )
        array_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return F.coalesce(array_bytes, header_bytes)
    if isinstance(dtype, (StringType, BinaryType)):
        return WORD_BYTES + F.zeroifnull(F.octet_length(value)).cast("long")
    return WORD_BYTES
