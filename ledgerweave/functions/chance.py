"""Pseudorandom numbers hashed from row values, so results are deterministic across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*cols: str | Column) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
