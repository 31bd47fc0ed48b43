"""Ride filters and joins shared by other jobs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from kickstand.operators.asof import asof_join
from kickstand.operators.salting import lookup_join

# Sort key for selecting the latest ride. Timestamp ties go to the highest city ID, then the highest ride ID.
RIDE_ORDER = ("ride_utc", "city_id", "ride_id")


def filter_to_known_cities(rides: DataFrame, locations: DataFrame) -> DataFrame:
    """Drop rides with a null or unknown city, so an as-of join can fall back to an older ride in a known city."""
    return lookup_join(rides, locations.select("city_id"), "city_id", "left_semi")


def with_latest_ride(
    payments: DataFrame, rides: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Add `ride_utc`, `city_id` and `ride_id` of the account's latest ride before each row's `created_utc`."""
    rides = rides.withColumnRenamed("created_utc", "ride_utc")
    return asof_join(
        payments, rides, ["account_id"], "created_utc", "ride_utc", RIDE_ORDER, how
    )
