"""Rider analytics queries over a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.riders import around_fines, cities, wallets
from kickstand.sources.warehouse import Warehouse, read_table


def payments_asof_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its account's latest prior ride and that ride's city."""
    tables = Warehouse(spark, data_dir)
    return around_fines.match_payments_to_rides(
        tables["payments"], tables["rides"], tables["locations"]
    )


def fine_prior_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the account's ride history before each fine."""
    tables = Warehouse(spark, data_dir)
    return around_fines.summarize_prior_rides(tables["payments"], tables["rides"])


def rider_return_after_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rider retention by counting rides in the two weeks before and after each fine."""
    tables = Warehouse(spark, data_dir)
    return around_fines.compute_post_fine_retention(tables["payments"], tables["rides"])


def fine_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rides that result in a fine, per city and week."""
    tables = Warehouse(spark, data_dir)
    return cities.compute_fine_rate(
        tables["payments"], tables["rides"], tables["locations"]
    )


def city_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active rider counts per city."""
    tables = Warehouse(spark, data_dir)
    return cities.count_active_riders(tables["rides"], tables["locations"])


def city_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by PageRank over rider transitions between them."""
    tables = Warehouse(spark, data_dir)
    return cities.compute_city_pagerank(tables["rides"], tables["locations"])


def approx_city_rider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of riders shared by each pair of cities."""
    tables = Warehouse(spark, data_dir)
    return cities.estimate_rider_overlap(tables["rides"], tables["locations"])


def bonus_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose opening bonus balance differs from the previous payment's closing balance."""
    return wallets.find_balance_mismatches(read_table(spark, data_dir, "payments"))


def bonus_balance_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each bonus wallet without overdraft and compute how much of its fines the balance could cover."""
    return wallets.replay_balances(read_table(spark, data_dir, "payments"))
