"""Standalone steps that each run one warehouse reader, writer or period aggregation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.warehouse.payments import summarize_accounts, compute_period_totals
from kickstand.plans.warehouse.queries import EXAMPLE_ANCHORS
from kickstand.plans.warehouse.stored_queries import (
    METRICS_BY_TYPE,
    QueryParams,
    run_stored_query,
)
from kickstand.sources.cache import load_or_compute
from kickstand.sources.csv_files import read_csv, write_csv_if_not_empty
from kickstand.sources.scratch import create_scratch_path
from kickstand.sources.warehouse import Warehouse, read_table

_ALL_TIME = QueryParams(date(1970, 1, 1), date.max)


def all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments table with its declared schema."""
    return read_table(spark, data_dir, "payments")


def stored_metrics_query(
    spark: SparkSession, data_dir: str, params: QueryParams = _ALL_TIME
) -> DataFrame:
    """Run the stored metrics query once, by default for franchises across all dates."""
    return run_stored_query(spark, METRICS_BY_TYPE, Warehouse(spark, data_dir), params)


def exported_request_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the bot's request log to CSV and read it back. No files are written for an empty log."""
    requests = read_table(spark, data_dir, "bot_requests")
    location = location or create_scratch_path(spark, "requests")
    return (
        read_csv(spark, location, requests.schema)
        if write_csv_if_not_empty(requests, location)
        else requests
    )


def saved_account_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the payment count and total debit per account, computing them only if not cached at `location`."""

    def compute_summary() -> DataFrame:
        return summarize_accounts(read_table(spark, data_dir, "payments"))

    return load_or_compute(
        spark, compute_summary, location or create_scratch_path(spark, "accounts")
    ).rows


def this_month_totals(
    spark: SparkSession, data_dir: str, anchor: date = EXAMPLE_ANCHORS[-1]
) -> DataFrame:
    """Aggregate month-to-date payments by vendor as of the anchor date."""
    return compute_period_totals(
        read_table(spark, data_dir, "payments"), [anchor], ["this_month"]
    )


def last_month_totals(
    spark: SparkSession, data_dir: str, anchor: date = EXAMPLE_ANCHORS[-1]
) -> DataFrame:
    """Aggregate payments by vendor for the full calendar month before the anchor month."""
    return compute_period_totals(
        read_table(spark, data_dir, "payments"), [anchor], ["last_month"]
    )


def half_month_totals(
    spark: SparkSession, data_dir: str, anchor: date = EXAMPLE_ANCHORS[-1]
) -> DataFrame:
    """Aggregate payments by vendor for days 1 to 15 of the anchor month."""
    return compute_period_totals(
        read_table(spark, data_dir, "payments"), [anchor], ["half_month"]
    )
