"""Vendor fleet metrics derived from the state change log. Each state is valid until the vehicle's next change."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import (
    ONE_DAY,
    ONE_MICROSECOND,
    DayRange,
    day_start_utc,
    local_day,
    microseconds_between,
)
from kickstand.functions.money import ratio
from kickstand.operators.folds import least
from kickstand.operators.frames import latest_per_key
from kickstand.operators.levels import sum_active_spans_by_day
from kickstand.operators.timeline import Timeline
from kickstand.sources.scratch import materialize

CHANGE_ORDER = ("changed_utc", "change_id")
OWNED_STATES = ("available", "discharged", "repair", "stored")
# Vehicle states included in each of the digest's fleet metrics.
FLEET_METRIC_STATES = {
    "fleet_total": OWNED_STATES,
    "fleet_work": ("available", "discharged"),
    "fleet_avail": ("available",),
}


def compute_state_hours(vehicle_states: DataFrame) -> DataFrame:
    """Compute the vehicle count, hours in each owned state and availability, per day and vendor.

    Availability is available time divided by available plus discharged time. A vehicle's latest state is carried
    forward to the end of the log's last day.
    """
    changes = vehicle_states.dropna(subset="vehicle_id").drop("loaded_utc")
    log_end = changes.agg(
        day_start_utc(F.date_add(local_day(F.max("changed_utc")), 1))
    ).scalar()
    timeline = Timeline.of(changes.distinct(), ["vehicle_id"], CHANGE_ORDER).after(
        until=least("changed_utc")
    )
    spans = timeline.rows.withColumn("until", F.coalesce("until", log_end)).drop(
        "change_id"
    )
    spans = materialize(
        spans.filter(
            F.col("state").isin(*OWNED_STATES) & (F.col("until") > F.col("changed_utc"))
        )
    )

    # Only a span's first and last day can be shared with another span of the same vehicle.
    first_day = local_day("changed_utc")
    last_day = local_day(F.col("until") - F.lit(ONE_MICROSECOND))
    boundary_days = spans.withColumn(
        "dt", F.explode(F.array_distinct(F.array(first_day, last_day)))
    )
    clipped_bounds = F.greatest("changed_utc", day_start_utc("dt")), F.least(
        "until", day_start_utc(F.date_add("dt", 1))
    )
    partial_days = boundary_days.withColumns(
        _pivot_duration_by_state(microseconds_between(*clipped_bounds))
    ).groupBy("vendor_code", "dt", "vehicle_id")
    partial_days = partial_days.agg(
        F.lit(1).alias("vehicles"),
        *(F.sum(state).alias(state) for state in OWNED_STATES),
    )
    metrics = ["vehicles", *OWNED_STATES]
    partial_days = partial_days.groupBy("vendor_code", "dt").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )

    full_day_columns = {
        "first_day": F.date_add(first_day, 1),
        "end_day": last_day,
        "vehicles": F.lit(1),
    }
    full_day_spans = spans.withColumns(
        {
            **full_day_columns,
            **_pivot_duration_by_state(F.lit(ONE_DAY // ONE_MICROSECOND)),
        }
    )
    daily_totals = sum_active_spans_by_day(
        full_day_spans, ["vendor_code"], metrics, partial_days
    )

    hours = (
        ratio(state, F.lit(timedelta(hours=1) // ONE_MICROSECOND)).alias(
            f"{state}_hours"
        )
        for state in OWNED_STATES
    )
    availability = ratio("available", F.col("available") + F.col("discharged")).alias(
        "availability"
    )
    return daily_totals.select("dt", "vendor_code", "vehicles", *hours, availability)


def compute_end_of_day_fleet(
    vehicle_states: DataFrame, days: DayRange, *daily_totals: DataFrame
) -> DataFrame:
    """Compute each vendor's end-of-day `FLEET_METRIC_STATES` counts over a bounded date range.

    A vehicle's latest state is carried forward regardless of age. Metrics in `daily_totals` are summed per `dt` and
    `vendor_code` and included as extra columns, defaulting to 0.
    """
    changes = vehicle_states.dropna(subset="vehicle_id").filter(
        DayRange(end=days.end).holds_instant("changed_utc")
    )
    dated_changes = changes.withColumn(
        "first_day", F.greatest(local_day("changed_utc"), F.lit(days.start))
    ).drop("loaded_utc")
    end_of_day_states = latest_per_key(
        dated_changes, ["vehicle_id", "first_day"], CHANGE_ORDER
    )
    next_change = F.lead("first_day").over(
        Window.partitionBy("vehicle_id").orderBy("first_day")
    )
    indicators = {
        name: F.when(F.col("state").isin(*states), 1).otherwise(0)
        for name, states in FLEET_METRIC_STATES.items()
    }
    spans = end_of_day_states.withColumns(
        {"end_day": F.coalesce(next_change, F.lit(days.end)), **indicators}
    )
    return sum_active_spans_by_day(
        spans.filter(F.col("fleet_total") > 0),
        ["vendor_code"],
        list(FLEET_METRIC_STATES),
        *daily_totals,
    )


def _pivot_duration_by_state(duration_us: Column) -> dict[str, Column]:
    """Pivot the duration into one column per state. Uses decimals, as a large fleet's microseconds overflow bigint."""
    return {
        state: F.when(F.col("state") == state, duration_us)
        .otherwise(0)
        .cast("decimal(18,0)")
        for state in OWNED_STATES
    }
