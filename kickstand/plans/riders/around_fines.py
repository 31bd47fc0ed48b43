"""Ride activity before and after each of an account's payments.

Joining every fine to every ride of its account would be quadratic in the account's row count, so all metrics here
are computed from running aggregates over a single timeline of fines and rides.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import ONE_MICROSECOND
from kickstand.operators.folds import greatest, least, total
from kickstand.operators.salting import lookup_join
from kickstand.operators.timeline import Timeline
from kickstand.plans.fines.selection import charges, fines, deduplicate_payments
from kickstand.plans.riders.rides import filter_to_known_cities, with_latest_ride
from kickstand.sources.scratch import materialize

TWO_WEEKS = timedelta(days=14)


def match_payments_to_rides(
    payments: DataFrame, rides: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join each payment to its account's latest prior ride in a known city, dropping unmatched payments."""
    matched = with_latest_ride(
        deduplicate_payments(payments, "account_id", "created_utc"),
        filter_to_known_cities(rides, locations),
    )
    return lookup_join(matched, locations, "city_id").select(
        "payment_id", "account_id", "ride_id", "ride_utc", "city_id", "city"
    )


def summarize_prior_rides(payments: DataFrame, rides: DataFrame) -> DataFrame:
    """For each fine with prior rides, return their count, distinct city count, and first and last timestamps."""
    fine_payments = materialize(fines(payments, "account_id", "created_utc"))
    ride_events = _build_ride_events(rides).withColumn("ride_utc", F.col("created_utc"))
    # A running count of first visits gives the number of distinct cities.
    first_visits = (
        rides.dropna(subset=["account_id", "city_id"])
        .groupBy("account_id", "city_id")
        .agg(F.min("created_utc").alias("created_utc"), F.lit(1).alias("new_cities"))
    )
    timeline = _build_timeline(
        fine_payments, ride_events, materialize(first_visits)
    ).before(
        prior_rides=total("rides"),
        prior_cities=total("new_cities"),
        first_ride_utc=least("ride_utc"),
        last_ride_utc=greatest("ride_utc"),
    )
    return timeline.rows.filter(
        F.col("payment_id").isNotNull() & (F.col("prior_rides") > 0)
    ).select(
        "payment_id",
        "account_id",
        "prior_rides",
        "prior_cities",
        "first_ride_utc",
        "last_ride_utc",
    )


def compute_post_fine_retention(
    payments: DataFrame, rides: DataFrame, period: timedelta = TWO_WEEKS
) -> DataFrame:
    """For each charged fine, count the rides within `period` before and after it and find the next ride's timestamp."""
    charged_fines = charges(
        payments.filter(F.col("account_id").isNotNull()), "account_id", "created_utc"
    )
    # Emit four probe events per fine to read the account's cumulative ride count at each interval boundary.
    offsets = {
        "opens": -period,
        "fined": timedelta(0),
        "resumes": ONE_MICROSECOND,
        "closes": period + ONE_MICROSECOND,
    }
    probe_structs = [
        F.struct(
            F.lit(name).alias("moment"),
            (F.col("created_utc") + F.lit(offset)).alias("created_utc"),
        )
        for name, offset in offsets.items()
    ]
    probes = materialize(charged_fines).select(
        "payment_id", "account_id", "debit", F.inline(F.array(*probe_structs))
    )
    ride_time = F.when(F.col("rides").isNotNull(), F.col("created_utc"))
    timeline = (
        _build_timeline(probes, _build_ride_events(rides))
        .before(counter=total("rides"))
        .after(next_ride=least(ride_time))
    )

    def value_at(boundary: str, column: str) -> Column:
        return F.max(F.when(F.col("moment") == boundary, F.col(column)))

    return (
        timeline.rows.filter(F.col("payment_id").isNotNull())
        .groupBy("payment_id", "account_id", "debit")
        .agg(
            (value_at("fined", "counter") - value_at("opens", "counter")).alias(
                "rides_before"
            ),
            (value_at("closes", "counter") - value_at("resumes", "counter")).alias(
                "rides_after"
            ),
            value_at("resumes", "next_ride").alias("next_ride_utc"),
        )
    )


def _build_ride_events(rides: DataFrame) -> DataFrame:
    return (
        rides.select("ride_id", "account_id", "created_utc")
        .distinct()
        .withColumn("rides", F.lit(1))
    )


def _build_timeline(payments: DataFrame, *ride_events: DataFrame) -> Timeline:
    """Union payments and ride events into a per-account timeline. Payments sort before rides on timestamp ties."""
    events = payments.withColumn("is_ride", F.lit(False))
    for ride_df in ride_events:
        events = events.unionByName(
            ride_df.withColumn("is_ride", F.lit(True)), allowMissingColumns=True
        )
    return Timeline.of(
        events.filter(F.col("account_id").isNotNull()),
        ["account_id"],
        ["created_utc", "is_ride"],
    )
