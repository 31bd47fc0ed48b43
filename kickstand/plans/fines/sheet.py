"""Read and publish the user-facing report, a manually edited CSV sheet with one day appended each morning."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.numbers import SHEET_DIGITS, parse_amount, parse_count
from kickstand.operators.frames import (
    ColumnCountError,
    InputError,
    align_columns,
    collect_distinct_values,
    fill_missing,
    create_small_df,
)
from kickstand.plans.fines.report import (
    DEFAULT_REPORT_CONFIG,
    COUNT_COLUMNS,
    MONEY_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_SCHEMA,
    ReportConfig,
    build_validated_daily_report,
)
from kickstand.sources.csv_files import (
    read_csv,
    read_csv_as_text,
    read_csv_numbered,
    write_csv,
)
from kickstand.sources.editions import Editions, publish_parquet
from kickstand.sources.files import StoragePath
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables

log = logging.getLogger(__name__)

SheetStatus = Literal["added", "already_present"]

_PARSERS = (
    *(parse_count for _ in COUNT_COLUMNS),
    *(parse_amount for _ in MONEY_COLUMNS),
)


class NumberParseError(InputError):
    """Raised in strict mode when a sheet contains an unparseable numeric cell."""


def parse_numbers(sheet: DataFrame, digits: int | None = SHEET_DIGITS) -> DataFrame:
    """Parse the last five string columns as numbers. Unparseable cells become null and are counted in `bad_cells`."""
    return sheet.withColumns(
        {
            **_build_parse_exprs(sheet.columns, digits),
            "bad_cells": _count_bad_cells(sheet.columns, digits),
        }
    )


def find_unparseable_rows(
    sheet: DataFrame, digits: int | None = SHEET_DIGITS
) -> DataFrame:
    """Return rows containing an unparseable number, with their raw values."""
    return sheet.withColumn(
        "bad_cells", _count_bad_cells(sheet.columns, digits)
    ).filter(F.col("bad_cells") > 0)


def _build_parse_exprs(columns: Sequence[str], digits: int | None) -> dict[str, Column]:
    return {
        name: parse(name, digits)
        for name, parse in zip(columns[-len(_PARSERS) :], _PARSERS, strict=True)
    }


def _count_bad_cells(columns: Sequence[str], digits: int | None) -> Column:
    return sum(
        number.isNull().cast("int")
        for number in _build_parse_exprs(columns, digits).values()
    )


def _raise_if_unparseable(unparseable_rows: DataFrame) -> None:
    if example := unparseable_rows.first():
        raise NumberParseError(
            f"the sheet has unreadable numbers, for example in {example}"
        )


def load_sheet(
    sheet: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply `parse_numbers`. Unparseable rows are copied to `quarantine_path`, if set, and raise in strict mode."""
    unparseable_rows = find_unparseable_rows(sheet)
    if quarantine_path:
        unparseable_rows = publish_parquet(unparseable_rows, quarantine_path)
    if strict:
        _raise_if_unparseable(unparseable_rows)
    return parse_numbers(sheet)


def load_numbered_sheet(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a CSV copy of the sheet whose first column, `row_no`, records the row order."""
    sheet = load_sheet(read_csv_as_text(spark, path), quarantine_path, strict)
    return sheet.withColumn("row_no", F.col("row_no").cast("bigint"))


def to_report_schema(sheet: DataFrame) -> DataFrame:
    """Convert a sheet of string columns to the report schema, dropping `row_no` if present."""
    return parse_numbers(align_columns(sheet.drop("row_no"), REPORT_COLUMNS).rows).drop(
        "bad_cells"
    )


def read_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest published sheet as strings, falling back to manually added CSV files, then an empty DataFrame."""
    if published_path := Editions(spark, location).current():
        return read_csv_as_text(spark, published_path)
    if csv_paths := [
        f"{location}/{name}"
        for name in StoragePath(spark, location).entries()
        if name.endswith(".csv")
    ]:
        return read_csv_as_text(spark, csv_paths)
    return create_small_df(
        spark, [], ", ".join(f"{name} string" for name in REPORT_COLUMNS)
    )


def preview_alignment(spark: SparkSession, location: str) -> DataFrame:
    """Return the sheet's column alignment `action` and its row count per `Country` after alignment.

    City names in `Country` mean columns were reordered as well as renamed. A `rejected` sheet returns one row with a
    null country.
    """
    try:
        aligned_df, action = align_columns(read_sheet(spark, location), REPORT_COLUMNS)
    except ColumnCountError:
        return create_small_df(
            spark,
            [("rejected", None, 0)],
            "action string, Country string, sheet_rows bigint",
        )
    return aligned_df.groupBy(F.lit(action).alias("action"), "Country").agg(
        F.count("*").alias("sheet_rows")
    )


def export_report(report: DataFrame, location: str) -> None:
    """Publish `report` to `location`, replacing existing data and filling missing strings with `0`."""
    publish_sheet(fill_missing(report), location)


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the sheet or export at `location` using the report schema."""
    if published_path := Editions(spark, location).current():
        return read_csv(spark, published_path, REPORT_SCHEMA)
    return to_report_schema(read_sheet(spark, location))


def read_numbered_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the published report with each row's position as `line_no`."""
    published_path = Editions(spark, location).current()
    if published_path is None:
        raise FileNotFoundError(f"no report is published at {location}")
    return read_csv_numbered(spark, published_path, REPORT_SCHEMA)


def open_quarantine(spark: SparkSession, location: str) -> PartitionedTable:
    """Open the sheet's quarantine table of unparseable rows, partitioned by the latest date in each run's batch."""
    columns_ddl = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
    return PartitionedTable(
        spark,
        f"{location}/quarantine",
        f"{columns_ddl}, bad_cells int, run_day string",
        "run_day",
    )


def add_to_sheet(batch: DataFrame, location: str, strict: bool = False) -> SheetStatus:
    """Append `batch` and republish the sheet, unless it already contains any of the batch's dates.

    `batch` is read twice. Rows with unparseable numbers stay in the sheet with those cells blank, and their raw values
    are quarantined (see `open_quarantine`). Digits are limited only by the column type, so published values round-trip.
    """
    batch = align_columns(batch, REPORT_COLUMNS).rows
    sheet, action = align_columns(
        read_sheet(batch.sparkSession, location), REPORT_COLUMNS
    )
    if action == "by_position":
        log.warning(
            "the header of %s has unknown names, so its columns are taken by position",
            location,
        )
    batch_dates = collect_distinct_values(batch, "Date")
    if not sheet.filter(F.col("Date").isin(batch_dates)).isEmpty():
        log.info(
            "%s already has one of the dates %s; nothing was added",
            location,
            batch_dates,
        )
        return "already_present"
    sheet = materialize(sheet)
    unparseable_rows = find_unparseable_rows(sheet, digits=None)
    run_day = F.lit(max(batch_dates, default=""))
    open_quarantine(batch.sparkSession, location).replace(
        unparseable_rows.withColumn("run_day", run_day)
    )
    if strict:
        _raise_if_unparseable(unparseable_rows)
    publish_sheet(
        parse_numbers(sheet, digits=None)
        .drop("bad_cells")
        .unionByName(fill_missing(batch)),
        location,
    )
    return "added"


def run_daily(
    tables: Tables,
    day: date,
    location: str,
    config: ReportConfig = DEFAULT_REPORT_CONFIG,
    strict: bool = False,
) -> SheetStatus:
    """Append the report for `day` to the sheet. If feed validation fails, the job raises and publishes nothing."""
    return add_to_sheet(
        build_validated_daily_report(tables, day, config), location, strict
    )


def sort_sheet_rows(df: DataFrame) -> DataFrame:
    """Sort by date, then by the remaining key columns so a date with many rows can span multiple tasks and files."""
    return df.orderBy(*REPORT_KEY)


def publish_sheet(df: DataFrame, location: str) -> None:
    """Publish `df` as CSV in date order. Readers see the previous version until the write completes."""
    with Editions(df.sparkSession, location).publishing() as path:
        write_csv(sort_sheet_rows(df), path)
