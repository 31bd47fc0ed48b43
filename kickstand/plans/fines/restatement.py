"""Restate published reports for late-arriving payments and rides loaded after the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import (
    ONE_MICROSECOND,
    DayRange,
    day_start_utc,
    first_unpublished_day,
    local_day,
)
from kickstand.operators.frames import fill_missing, require_rows
from kickstand.plans.fines.report import (
    DEFAULT_REPORT_CONFIG,
    COUNT_COLUMNS,
    MONEY_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
    ReportConfig,
    build_report,
    counted_fines,
    place_fines,
    summarize_fines,
)
from kickstand.plans.riders.rides import filter_to_known_cities
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables

_METRIC_COLUMNS = (*COUNT_COLUMNS, *MONEY_COLUMNS)
_DIFF_OUTPUT_METRICS = ("Transactions", *MONEY_COLUMNS)


def build_original_reports(tables: Tables) -> DataFrame:
    """Rebuild every day's report as of its original daily run, in a single pass."""
    on_time_payments = tables["payments"].filter(
        first_unpublished_day("loaded_utc") <= local_day("created_utc")
    )
    fines = materialize(counted_fines(on_time_payments, tables["orgs"]))
    # A ride can match later fines, starting from the first day that was still unpublished when the ride was loaded.
    valid_after = F.greatest(
        "ride_utc",
        day_start_utc(first_unpublished_day("loaded_utc")) - F.lit(ONE_MICROSECOND),
    )
    return summarize_fines(
        place_fines(
            fines,
            filter_to_known_cities(tables["rides"], tables["locations"]),
            valid_after,
        ),
        tables,
    )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed report keys with their old and new metrics and a `change` of `insert`, `update` or `delete`."""
    combined = old.withColumn("side", F.lit("old")).unionByName(
        new.withColumn("side", F.lit("new"))
    )
    metrics = combined.groupBy(*REPORT_KEY).agg(
        *(
            F.struct(
                *(
                    F.sum(F.when(F.col("side") == side, F.col(name))).alias(name)
                    for name in _METRIC_COLUMNS
                )
            ).alias(side)
            for side in ("old", "new")
        )
    )
    change_type = (
        F.when(F.col("old.Transactions").isNull(), "insert")
        .when(F.col("new.Transactions").isNull(), "delete")
        .otherwise("update")
    )
    return metrics.filter(F.col("old") != F.col("new")).select(
        *REPORT_KEY,
        change_type.alias("change"),
        *(
            F.col(side)[name]
            .cast(new.schema[name].dataType)
            .alias(f"{side}_{name.lower()}")
            for name in _DIFF_OUTPUT_METRICS
            for side in ("old", "new")
        ),
    )


def restate(
    target: PartitionedTable, source: DataFrame, dates: list[str] | None = None
) -> DataFrame:
    """Merge changes from `source` into `target` for the given dates (all by default) and return the changes.

    Only changed partitions are rewritten, so a repeated call is a no-op.
    """
    target.recover()
    source = materialize(
        source.select(*REPORT_COLUMNS)
        if dates is None
        else source.filter(F.col("Date").isin(dates))
    )
    changes = materialize(diff_reports(target.read(dates), source))
    changed_keys = changes.select(F.struct(*REPORT_KEY).alias("key"), "change")
    updates = changed_keys.join(
        source.withColumn("key", F.struct(*REPORT_KEY)).drop(*REPORT_KEY), "key", "left"
    )
    target.merge(
        updates.select("key.*", "*"),
        REPORT_KEY,
        delete_where=F.col("change") == "delete",
    )
    return changes


def restate_history(
    tables: Tables,
    history: PartitionedTable,
    days: DayRange,
    rules: ReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Recompute the published days in a range and update the history. Unpublished days are skipped.

    Stored rows with no remaining source data are deleted, so the range must be within the warehouse's retention period.
    """
    require_rows(tables["vendor_docs"], "the vendor collection")
    require_rows(
        days.rows_in(tables["payments"], rules.utc_offset), "the range of payments"
    )
    return restate(
        history,
        fill_missing(build_report(tables, days, rules)),
        days.among(history.partitions()),
    )
