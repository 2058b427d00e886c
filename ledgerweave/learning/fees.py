"""Predict a transfer's fee from its asset, receiver and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.clock import DAY_SECONDS, HOUR_SECONDS, period_number
from ledgerweave.functions.values import asset_name
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import measured, store

# Fitted in this order, from coarse to fine, each on the residuals of the previous factors.
FACTORS = (
    ("asset", "has_amount"),
    ("hour",),
    ("weekday",),
    ("dst", "has_amount"),
    ("dst", "asset", "has_amount"),
)

# Pseudocount of zero-effect transfers that shrinks each group's effect towards zero.
PRIOR_TRANSFERS = 2


def predict_fees(transactions: DataFrame, holdout_days: int = 3) -> DataFrame:
    """Return ``tx_hash, fee, predicted_fee`` for holdout transactions with a positive fee.

    A fee is modelled as the median fee times one effect for each of ``FACTORS``, fitted on all but
    the last ``holdout_days`` UTC days. Effects are medians, so they are robust to outliers. They
    are stored in lookup tables, which scale to one per receiver. Unseen groups get no effect.
    """
    day = period_number("block_time", DAY_SECONDS)
    fees = transactions.filter("fee > 0").select(
        "tx_hash",
        "fee",
        "dst",
        asset_name(),
        F.expr("zeroifnull(amount) > 0 AS has_amount"),
        day.alias("day"),
        F.pmod(day, F.lit(7)).alias("weekday"),
        F.pmod(period_number("block_time", HOUR_SECONDS), F.lit(24)).alias("hour"),
    )
    fees, latest = measured(store, fees, day=F.max("day"))
    is_train = F.col("day") + holdout_days <= latest["day"]

    median_log_fee = (
        fees.filter(is_train).agg(F.percentile_approx(F.log("fee"), 0.5)).first()[0]
    )
    fees = fees.withColumn("level", F.lit(median_log_fee).cast("double"))
    shrinkage = F.count("*") / (F.count("*") + PRIOR_TRANSFERS)
    effect = (
        shrinkage * F.percentile_approx(F.log("fee") - F.col("level"), 0.5)
    ).alias("effect")
    for factor in FACTORS:
        effects = Lookup(fees.filter(is_train).groupBy(*factor).agg(effect), *factor)
        fees = effects.attach(fees).withColumn(
            "level", F.col("level") + F.zeroifnull("effect")
        )
        fees = (
            fees.drop("effect")
            if effects.fits_in_memory
            else store(fees.drop("effect"))
        )
    return fees.filter(~is_train).select(
        "tx_hash", "fee", F.exp("level").alias("predicted_fee")
    )
