"""Fleet reports built from a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.fleet import conflicts, states, usage
from kickstand.sources.warehouse import Warehouse, read_table


def fleet_state_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours vehicles spent available, discharged, in repair or stored, per vendor and day."""
    return states.compute_state_hours(read_table(spark, data_dir, "vehicle_states"))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent rides, per vendor and across the network."""
    tables = Warehouse(spark, data_dir)
    return usage.compute_peak_concurrency(tables["rides"], tables["ride_details"])


def ride_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unbilled, overcharged and undercharged rides, and fares with no matching ride."""
    return usage.find_billing_issues(Warehouse(spark, data_dir))


def rides_on_unfit_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides that started on a vehicle not logged as available to their vendor."""
    tables = Warehouse(spark, data_dir)
    return conflicts.count_unfit_vehicle_rides(
        tables["rides"], tables["ride_details"], tables["vehicle_states"]
    )


def vehicle_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that started before an earlier ride on the same vehicle ended."""
    tables = Warehouse(spark, data_dir)
    return conflicts.find_double_bookings(tables["rides"], tables["ride_details"])
