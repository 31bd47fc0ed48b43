"""Detect inconsistencies between rides and the vehicle state log, which distort all metrics per working vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import ONE_MICROSECOND, local_day, seconds_between
from kickstand.functions.money import money_sum
from kickstand.operators.asof import asof_join
from kickstand.operators.folds import greatest
from kickstand.operators.timeline import Timeline
from kickstand.plans.fleet.states import CHANGE_ORDER
from kickstand.plans.fleet.usage import join_ride_details
from kickstand.sources.scratch import materialize


def count_unfit_vehicle_rides(
    rides: DataFrame, ride_details: DataFrame, vehicle_states: DataFrame
) -> DataFrame:
    """Count rides that started on a vehicle unavailable to the vendor, per day, vendor and `issue`.

    The first matching issue applies: `no_vehicle`, `not_logged` (no state logged yet), `other_vendor` (logged under
    another vendor) or `not_available`. A state change at the exact start time is treated as already in effect.
    """
    ride_starts = join_ride_details(
        rides.select("ride_id", "created_utc"),
        ride_details,
        "vendor_code",
        "vehicle_id",
        "price",
    )
    state_log = vehicle_states.withColumnRenamed("vendor_code", "logged_vendor")
    asof_time = F.col("created_utc") + F.lit(ONE_MICROSECOND)
    state_columns = [*CHANGE_ORDER, "logged_vendor", "state"]
    rides_with_state = asof_join(
        materialize(ride_starts),
        state_log,
        ["vehicle_id"],
        asof_time,
        "changed_utc",
        state_columns,
        "left",
    )
    issue = (
        F.when(F.col("vehicle_id").isNull(), "no_vehicle")
        .when(F.col("change_id").isNull(), "not_logged")
        .when(~F.col("logged_vendor").eqNullSafe(F.col("vendor_code")), "other_vendor")
        .when(~F.col("state").eqNullSafe("available"), "not_available")
    )
    flagged_rides = rides_with_state.withColumns(
        {"dt": local_day("created_utc"), "issue": issue}
    ).dropna(subset="issue")
    return flagged_rides.groupBy("dt", "vendor_code", "issue").agg(
        F.count("*").alias("rides"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        money_sum("price").alias("price"),
    )


def find_double_bookings(rides: DataFrame, ride_details: DataFrame) -> DataFrame:
    """Return rides that overlap an earlier ride on the same vehicle, each with the earlier ride that ends last.

    Overlaps are detected with a running maximum of end times per vehicle, which avoids a self-join.
    """
    ride_intervals = join_ride_details(
        rides.select("ride_id", "created_utc"), ride_details, "vehicle_id", "ended_utc"
    )
    valid_rides = materialize(
        ride_intervals.dropna(subset="vehicle_id").filter(
            F.col("ended_utc") > F.col("created_utc")
        )
    )
    timeline = Timeline.of(valid_rides, ["vehicle_id"], ["created_utc", "ride_id"])
    rides_with_prior = timeline.before(
        other=greatest(F.struct("ended_utc", "ride_id"))
    ).rows
    return rides_with_prior.filter(
        F.col("other.ended_utc") > F.col("created_utc")
    ).select(
        *("ride_id", "vehicle_id", "created_utc"),
        F.col("other.ride_id").alias("other_ride_id"),
        seconds_between("created_utc", F.least("ended_utc", "other.ended_utc")).alias(
            "overlap_seconds"
        ),
    )
