"""Account-level fine analysis: repeat offenders and refund matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import MONEY_TYPE, credit, debit, money_sum
from kickstand.operators.asof import asof_join_covering
from kickstand.operators.folds import total
from kickstand.operators.timeline import Timeline
from kickstand.plans.fines.selection import charges, fines
from kickstand.sources.scratch import materialize

THIRTY_DAYS = timedelta(days=30)


def find_repeat_offenders(
    payments: DataFrame, min_fines: int = 3, lookback: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Return accounts charged at least `min_fines` fines in a sliding `lookback` window, and when first flagged."""
    charges_df = charges(
        payments.filter(F.col("account_id").isNotNull()),
        "account_id",
        "vendor_code",
        "created_utc",
    )
    # Each charge emits a +1 event when it occurs and a -1 event when it leaves the window. Expiries sort first on ties.
    charge_event = F.struct(F.col("created_utc").alias("at"), F.lit(1).alias("step"))
    expiry_event = F.struct(
        (F.col("created_utc") + F.lit(lookback)).alias("at"), F.lit(-1).alias("step")
    )
    events = materialize(charges_df).select(
        "*", F.inline(F.array(charge_event, expiry_event))
    )
    running_counts = (
        Timeline.of(events, ["account_id"], ["at", "step"])
        .through(recent=total("step"))
        .rows
    )
    return (
        running_counts.filter(F.col("step") == 1)
        .groupBy("account_id")
        .agg(
            F.max("recent").alias("peak_count"),
            F.min(F.when(F.col("recent") >= min_fines, F.col("at"))).alias(
                "flagged_utc"
            ),
            F.count("*").alias("charges"),
            money_sum("debit").alias("fine"),
            F.count_distinct("vendor_code").alias("vendors"),
        )
        .filter(F.col("peak_count") >= min_fines)
    )


def match_refunds(payments: DataFrame, lookback: timedelta = THIRTY_DAYS) -> DataFrame:
    """Match each refund to the latest earlier charge for the same account and vendor that covers its amount."""
    join_keys = ("account_id", "vendor_code")
    amounts = (
        debit().cast(MONEY_TYPE).alias("debit"),
        credit().cast(MONEY_TYPE).alias("credit"),
    )
    transactions = materialize(fines(payments, *join_keys, "created_utc", *amounts))
    refunds_df = transactions.filter(F.col("credit") > 0).select(
        *join_keys, "payment_id", "created_utc", "credit"
    )
    charges_df = transactions.filter(F.col("debit") > 0).select(
        *join_keys, "payment_id", "created_utc", "debit"
    )
    matched = asof_join_covering(
        refunds_df.toDF(*join_keys, "refund_id", "refund_utc", "credit"),
        charges_df.toDF(*join_keys, "charge_id", "charge_utc", "charge_debit"),
        keys=join_keys,
        times=("refund_utc", "charge_utc"),
        amounts=("credit", "charge_debit"),
        take=["charge_utc", "charge_id", "charge_debit"],
    )
    # If the latest matching charge is outside the lookback window, all earlier ones are too.
    is_recent = F.col("charge_utc") >= F.col("refund_utc") - F.lit(lookback)
    charge_cols = [
        F.when(is_recent, F.col(name)).alias(name)
        for name in ("charge_id", "charge_utc", "charge_debit")
    ]
    match_type = (
        F.when(F.col("credit") == F.col("charge_debit"), "full")
        .when(F.col("credit") < F.col("charge_debit"), "partial")
        .otherwise("unmatched")
    )
    return matched.select("refund_id", "account_id", "credit", *charge_cols).withColumn(
        "kind", match_type
    )
