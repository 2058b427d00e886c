"""Validation and normalization rules for amounts, fees, assets and addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-12
UNKNOWN_ASSET = "unknown"


def is_valid_amount(value: str) -> Column:
    """Return whether an amount or fee is non-null, finite and non-negative. Never returns null."""
    return F.coalesce((F.col(value) >= 0) & (F.col(value) < float("inf")), F.lit(False))


def is_close_to(value: str, reference: str) -> Column:
    """Return whether two sums are equal up to floating-point error from summation order."""
    value, reference = F.col(value), F.col(reference)
    return (value == reference) | (
        F.abs(value - reference) <= TIE_TOLERANCE * F.abs(reference)
    )


def asset_name() -> Column:
    """Return ``asset`` with nulls replaced by ``UNKNOWN_ASSET``, so it can be used as a key."""
    return F.coalesce("asset", F.lit(UNKNOWN_ASSET)).alias("asset")


def normalize_address(address: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    normalized = F.translate(
        F.trim(address), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))
