"""Maintenance jobs for a warehouse directory. Jobs that write output use scratch storage by default."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.frames import create_small_df, union_all
from kickstand.operators.narrowing import downcast_numeric_columns
from kickstand.plans.warehouse.gaps import find_unmatched_keys
from kickstand.plans.warehouse.lateness import compute_arrival_profile
from kickstand.plans.warehouse.payments import compute_period_totals
from kickstand.plans.warehouse.requests import extract_url_parameters
from kickstand.plans.warehouse.stored_queries import (
    DAILY_EXTRACTS,
    METRICS_BY_TYPE,
    QueryParams,
    run_query_files,
    run_stored_query,
)
from kickstand.sources.csv_files import read_csv_inferred, write_csv_if_not_empty
from kickstand.sources.scratch import create_scratch_path
from kickstand.sources.warehouse import Warehouse, read_table, table_path

# One anchor date in each half of a month.
EXAMPLE_ANCHORS = (date(2024, 10, 10), date(2024, 11, 20))
# A single day, then three runs over a quarter: a duplicate company type, a type containing quotes, and no types.
EXAMPLE_METRIC_RUNS = (
    QueryParams(date(2024, 11, 15)),
    QueryParams(date(2024, 9, 1), date(2024, 12, 1), ["Franchise", "Own", "Own"]),
    QueryParams(date(2024, 9, 1), date(2024, 12, 1), ["Agent", "Own' OR '1'='1"]),
    QueryParams(date(2024, 9, 1), date(2024, 12, 1), []),
)
# Two days; the second is rerun with fewer company types.
EXAMPLE_EXTRACT_RUNS = (
    QueryParams(date(2024, 11, 14)),
    QueryParams(date(2024, 11, 15), company_types=["Franchise", "Own"]),
    QueryParams(date(2024, 11, 15)),
)
TABLES_TO_DOWNCAST = ("oper_metrics", "rides", "lineitem")


def dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail dimension lookups in the daily jobs, with the number of affected rows."""
    return find_unmatched_keys(Warehouse(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and rides by how many days late they arrive for their daily report."""
    tables = Warehouse(spark, data_dir)
    return compute_arrival_profile(tables["payments"], tables["rides"])


def month_period_totals(
    spark: SparkSession, data_dir: str, anchors: Collection[date] = EXAMPLE_ANCHORS
) -> DataFrame:
    """Aggregate payments by vendor for this month, last month and the half month, relative to each anchor date."""
    return compute_period_totals(read_table(spark, data_dir, "payments"), anchors)


def metrics_query_with_params(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[QueryParams] = EXAMPLE_METRIC_RUNS,
) -> DataFrame:
    """Return metrics by day and company type, running the stored query once per parameter set."""
    tables = Warehouse(spark, data_dir)
    return union_all(
        run_stored_query(spark, METRICS_BY_TYPE, tables, params).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, params in enumerate(runs, start=1)
    )


def sql_file_extracts(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[QueryParams] = EXAMPLE_EXTRACT_RUNS,
    location: str | None = None,
) -> DataFrame:
    """Run the daily SQL files once per parameter set and return the stored results."""
    location, output_tables = location or create_scratch_path(spark, "extracts"), {}
    for params in runs:
        output_tables = run_query_files(
            spark, DAILY_EXTRACTS, Warehouse(spark, data_dir), params, location
        )
    return union_all(
        table.read()
        .select(F.lit(name).alias("extract_name"), F.col("run_day").alias("dt"), "*")
        .drop("run_day")
        for name, table in output_tables.items()
    )


def split_url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged URL into its base URL and query parameters."""
    return extract_url_parameters(read_table(spark, data_dir, "bot_requests"))


def csv_typed_roundtrip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export payments to CSV and read them back with inferred numeric types."""
    payments = read_table(spark, data_dir, "payments")
    location = location or create_scratch_path(spark, "payments")
    expected_types = {
        name: "double" if dtype.startswith("decimal") else dtype
        for name, dtype in payments.dtypes
    }
    if write_csv_if_not_empty(payments, location):
        string_columns = [name for name, dtype in payments.dtypes if dtype == "string"]
        payments = read_csv_inferred(
            spark,
            location,
            timestamps=["created_utc", "loaded_utc"],
            texts=string_columns,
        )
    # Cast explicitly because the type of an all-null column cannot be inferred.
    return payments.select(
        *(F.col(name).cast(dtype) for name, dtype in expected_types.items())
    )


def narrow_numeric_types(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = TABLES_TO_DOWNCAST,
    location: str | None = None,
) -> DataFrame:
    """Write tables downcast to the smallest lossless numeric types, and return each column's old and new type."""
    location = location or create_scratch_path(spark, "narrowed")
    profiles = []
    for name in tables:
        downcast_result = downcast_numeric_columns(read_table(spark, data_dir, name))
        downcast_result.rows.write.parquet(table_path(location, name))
        profiles += [(name, *profile) for profile in downcast_result.columns]
    schema = "table_name string, column_name string, source_type string, narrow_type string, null_rows bigint"
    return create_small_df(spark, profiles, schema)
