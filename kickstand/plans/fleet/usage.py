"""Ride concurrency and billing reconciliation, based on rides joined to their details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import ONE_MICROSECOND, day_start_utc, local_day
from kickstand.functions.money import MONEY_TYPE, debit
from kickstand.operators.folds import total
from kickstand.operators.frames import repartition_by_keys
from kickstand.operators.salting import lookup_join
from kickstand.operators.timeline import Timeline
from kickstand.plans.fines.selection import deduplicate_payments
from kickstand.sources.scratch import materialize
from kickstand.sources.warehouse import Tables


def join_ride_details(
    rides: DataFrame, ride_details: DataFrame, *detail_columns: str
) -> DataFrame:
    """Inner join rides to the given `ride_details` columns, deduplicating both sides."""
    selected_details = repartition_by_keys(
        ride_details.select("ride_id", *detail_columns), "ride_id"
    )
    return (
        repartition_by_keys(rides, "ride_id")
        .distinct()
        .join(selected_details.distinct(), "ride_id")
    )


def compute_peak_concurrency(rides: DataFrame, ride_details: DataFrame) -> DataFrame:
    """Compute the daily active ride count, peak concurrency and earliest peak time, per vendor and network-wide.

    A ride that ends exactly when another starts does not overlap it. A ride counts on every day it spans.
    """
    ride_intervals = join_ride_details(
        rides.select("ride_id", "created_utc"), ride_details, "vendor_code", "ended_utc"
    )
    active_days = F.sequence(
        local_day("created_utc"), local_day(F.col("ended_utc") - F.lit(ONE_MICROSECOND))
    )
    ride_days = ride_intervals.filter(
        F.col("ended_utc") > F.col("created_utc")
    ).withColumn("dt", F.explode(active_days))

    scopes = F.array(
        F.struct(F.lit("vendor").alias("level"), "vendor_code"),
        F.struct(
            F.lit("network").alias("level"),
            F.lit(None).cast("string").alias("vendor_code"),
        ),
    )
    # An end event on a later day sorts after all of this day's start events, so it cannot affect the peak.
    deltas = F.array(
        F.struct(
            F.greatest("created_utc", day_start_utc("dt")).alias("at"),
            F.lit(1).alias("step"),
        ),
        F.struct(F.col("ended_utc").alias("at"), F.lit(-1).alias("step")),
    )
    events = ride_days.withColumn("scope", F.explode(scopes)).select(
        "scope", "dt", F.inline(deltas)
    )
    net_deltas = events.groupBy("scope", "dt", "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts")
    )
    concurrency = (
        Timeline.of(materialize(net_deltas), ["scope", "dt"], ["at"])
        .through(under_way=total("step"))
        .rows
    )
    daily_groups = concurrency.groupBy("scope.level", "dt", "scope.vendor_code")
    return daily_groups.agg(
        F.sum("starts").alias("rides"),
        F.max("under_way").alias("peak"),
        F.min(F.struct(-F.col("under_way"), "at"))["at"].alias("peak_utc"),
    )


def find_billing_issues(tables: Tables) -> DataFrame:
    """Return rides whose fares do not sum to their price, and fares with no matching ride.

    Rides that predate the earliest payment in the warehouse are not reported as unbilled.
    """
    payments = tables["payments"]
    ride_payments = deduplicate_payments(
        tables["payment_details"].filter(F.col("payment_type") == "ride"), "ride_id"
    )
    payment_debits = deduplicate_payments(
        payments,
        local_day("created_utc").alias("local_day"),
        "vendor_code",
        debit().alias("charged"),
    )
    fares = materialize(payment_debits.join(ride_payments, "payment_id"))
    rides = tables["rides"].select("ride_id", "created_utc")
    priced_rides = materialize(
        join_ride_details(rides, tables["ride_details"], "vendor_code", "price")
    )

    fare_totals = fares.groupBy("ride_id").agg(
        F.count("*").alias("fares"), F.sum("charged").alias("charged")
    )
    ride_billing = priced_rides.join(fare_totals, "ride_id", "left").fillna(
        0, ["fares", "charged", "price"]
    )
    is_billable = F.col("created_utc") >= payments.agg(F.min("created_utc")).scalar()
    has_fares = F.col("fares") > 0
    difference = F.col("charged") - F.col("price")
    issue = (
        F.when(~has_fares, "unbilled")
        .when(difference > 0, "overcharged")
        .otherwise("undercharged")
    )
    misbilled_rides = ride_billing.filter((difference != 0) & (has_fares | is_billable))
    misbilled_rides = misbilled_rides.withColumns(
        {"issue": issue, "local_day": local_day("created_utc")}
    )

    joined_fares = lookup_join(
        fares, priced_rides.select("ride_id", "created_utc"), "ride_id", "left"
    )
    unmatched_fares = joined_fares.filter(F.col("created_utc").isNull())
    unmatched_fares = unmatched_fares.withColumns(
        {"issue": F.lit("no_ride"), "fares": F.lit(1), "price": F.lit(0)}
    )
    return misbilled_rides.unionByName(
        unmatched_fares, allowMissingColumns=True
    ).select(
        *("ride_id", "payment_id", "local_day", "vendor_code", "issue", "fares"),
        F.col("price").cast(MONEY_TYPE),
        F.col("charged").cast(MONEY_TYPE),
        difference.cast(MONEY_TYPE).alias("difference"),
    )
