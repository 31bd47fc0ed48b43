"""The report history as a table partitioned by date. Unlike the sheet, it is never rewritten to add a day."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import DayRange, local_day
from kickstand.functions.money import MONEY_TYPE, zero_if_null
from kickstand.operators.frames import (
    ColumnCountError,
    align_columns,
    fill_missing,
    create_small_df,
)
from kickstand.plans.fines.report import (
    DEFAULT_REPORT_CONFIG,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    ReportConfig,
    build_report,
    build_validated_daily_report,
)
from kickstand.plans.fines.sheet import to_report_schema
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables


class AppendResult(NamedTuple):
    batch_rows: int
    dates_present: int
    status: Literal["empty", "skipped", "appended"]


def open_history(spark: SparkSession, location: str) -> PartitionedTable:
    return PartitionedTable(spark, location, REPORT_SCHEMA, "Date")


def import_sheet(report_history: DataFrame, history: PartitionedTable) -> None:
    """Bootstrap the history table from the manually maintained sheet, skipping dates that are already stored."""
    report = to_report_schema(report_history)
    history.append(report.filter(~F.col("Date").isin(sorted(history.partitions()))))


def append_batch(
    batch: DataFrame,
    history: PartitionedTable,
    on_overlap: Literal["skip_batch", "missing_dates"] = "skip_batch",
) -> AppendResult:
    """Append report rows to the history without publishing any date twice. `batch` is evaluated twice.

    If some of its dates already exist, `skip_batch` appends nothing and `missing_dates` appends only the new dates.
    """
    if on_overlap not in ("skip_batch", "missing_dates"):
        raise ValueError(
            f"on_overlap must be 'skip_batch' or 'missing_dates', not {on_overlap!r}"
        )
    aligned = fill_missing(align_columns(batch, REPORT_COLUMNS).rows)
    counts_by_date = dict(aligned.groupBy("Date").count().collect())
    if not counts_by_date:
        return AppendResult(0, 0, "empty")

    existing_dates = history.partitions() & counts_by_date.keys()
    should_skip = (
        bool(existing_dates)
        if on_overlap == "skip_batch"
        else len(existing_dates) == len(counts_by_date)
    )
    if not should_skip:
        history.append(aligned.filter(~F.col("Date").isin(sorted(existing_dates))))
    return AppendResult(
        sum(counts_by_date.values()),
        len(existing_dates),
        "skipped" if should_skip else "appended",
    )


def append_batches(
    batches: Iterable[DataFrame], history: PartitionedTable
) -> DataFrame:
    """Append batches in order and return each batch's result with the history's row count after it."""
    results = [
        (batch_no, *append_batch(batch, history), history.read().count())
        for batch_no, batch in enumerate(batches, start=1)
    ]
    schema = "batch_no int, batch_rows bigint, dates_present bigint, status string, history_rows bigint"
    return create_small_df(history.spark, results, schema)


def append_day(
    tables: Tables,
    day: date,
    history: PartitionedTable,
    rules: ReportConfig = DEFAULT_REPORT_CONFIG,
) -> Literal["appended", "present"]:
    """Run the daily history load: fail on a broken feed, otherwise write only this day's partition if it is missing."""
    batch = build_validated_daily_report(tables, day, rules)
    if str(day) in history.partitions():
        return "present"
    if len(stored_columns := history.stored_columns()) != len(batch.columns):
        raise ColumnCountError(
            f"the history has the columns {stored_columns}, and the report {batch.columns}"
        )
    history.append(fill_missing(batch))
    return "appended"


def backfill(
    tables: Tables,
    history: PartitionedTable,
    days: DayRange,
    rules: ReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Backfill the days in the range that are missing from the history, in one pass over the warehouse.

    Returns one row per day with a `status` of `present`, `added` or `empty`, plus the row count and fine total added.
    """
    existing_dates = history.partitions()
    missing_days = [day for day in days.days() if str(day) not in existing_dates]
    if missing_days:
        payments = tables["payments"].filter(
            local_day("created_utc", rules.utc_offset).isin(missing_days)
        )
        report = build_report(
            ChainMap({"payments": payments}, tables),
            DayRange.spanning(missing_days),
            rules,
        )
        history.append(fill_missing(report))

    added_totals = (
        history.read(missing_days)
        .groupBy("Date")
        .agg(F.count("*").alias("rows"), F.sum("Fine").alias("fine"))
    )
    calendar = create_small_df(
        history.spark, [[str(day)] for day in days.days()], "Date string"
    )
    was_present = F.col("Date").isin(sorted(existing_dates))
    return calendar.join(added_totals, "Date", "left").select(
        "Date",
        F.when(was_present, "present")
        .when(F.col("rows") > 0, "added")
        .otherwise("empty")
        .alias("status"),
        zero_if_null("rows").alias("rows_added"),
        zero_if_null("fine").cast(MONEY_TYPE).alias("fine_added"),
    )
