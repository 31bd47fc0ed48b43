"""Standalone stages of the fine report, in pipeline order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, DayRange, day_start_utc, local_day
from kickstand.functions.money import (
    MONEY_TYPE,
    covered_by_bonus,
    credit,
    currency,
    debit,
    money_sum,
    zero_if_null,
)
from kickstand.operators.frames import (
    align_columns,
    collect_distinct_values,
    fill_missing,
    require_rows,
)
from kickstand.operators.salting import lookup_join
from kickstand.plans.fines import history, report, sheet
from kickstand.plans.fines.selection import fines, is_fine
from kickstand.plans.riders.around_fines import summarize_prior_rides
from kickstand.plans.riders.rides import filter_to_known_cities, with_latest_ride
from kickstand.sources.documents import extract_tax_ids
from kickstand.sources.scratch import materialize, create_scratch_path
from kickstand.sources.warehouse import Warehouse, read_table

EXAMPLE_DAYS = DayRange.month_of(date(2024, 10, 1))


def payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local report date of each payment."""
    day = local_day("created_utc").cast("string").alias("local_date")
    return read_table(spark, data_dir, "payments").select(
        "payment_id", "created_utc", day
    )


def report_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC start and end of each local day with payments."""
    days = (
        read_table(spark, data_dir, "payments")
        .select(local_day("created_utc").alias("start_day"))
        .distinct()
    )
    days = days.withColumn("end_day", F.date_add("start_day", 1))
    return days.withColumns(
        {"start_utc": day_start_utc("start_day"), "end_utc": day_start_utc("end_day")}
    )


def payments_of_days(
    spark: SparkSession, data_dir: str, days: DayRange = EXAMPLE_DAYS
) -> DataFrame:
    """Return the payments within the report range `days`."""
    return days.rows_in(read_table(spark, data_dir, "payments"))


def rides_until(
    spark: SparkSession, data_dir: str, days: DayRange = EXAMPLE_DAYS
) -> DataFrame:
    """Return all rides before the end of the report range `days`, with no lower bound."""
    return DayRange(end=days.end).rows_in(read_table(spark, data_dir, "rides"))


def fine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment rows whose comment contains the fine keyword."""
    return read_table(spark, data_dir, "payments").filter(is_fine())


def days_with_fines(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count fine rows per calendar day. The daily job fails on any empty day; this fails only if all days are empty."""
    payments = days.rows_in(read_table(spark, data_dir, "payments"))
    day = local_day("created_utc")
    fine_counts = (
        require_rows(payments.filter(is_fine()), "the extract of fines")
        .groupBy(day.alias("local_day"))
        .count()
    )
    first_day = F.coalesce(F.lit(days.start), F.min(day))
    last_day = F.coalesce(F.date_sub(F.lit(days.end), 1), F.max(day))
    calendar = payments.agg(F.sequence(first_day, last_day).alias("span")).select(
        F.explode("span").alias("local_day")
    )
    daily_counts = calendar.join(fine_counts, "local_day", "left").select(
        "local_day", zero_if_null("count").alias("fine_rows")
    )
    return daily_counts.withColumn("has_fines", F.col("fine_rows") > 0)


def payment_keys_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payment keys to strings to match their format in sheets and documents."""
    keys = (
        F.col(name).cast("string")
        for name in ("payment_id", "account_id", "vendor_code")
    )
    return read_table(spark, data_dir, "payments").select(*keys)


def payment_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the culture code that identifies each payment's currency."""
    return read_table(spark, data_dir, "payments").select(
        "payment_id", currency().alias("culture")
    )


def payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's opening balance, debit and credit, treating nulls as 0."""
    amounts = {
        "bonus_before": zero_if_null("bonus_before"),
        "debit": debit(),
        "credit": credit(),
    }
    columns = (amount.cast(MONEY_TYPE).alias(name) for name, amount in amounts.items())
    return read_table(spark, data_dir, "payments").select("payment_id", *columns)


def fines_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fines to their vendor's company and document ID, dropping vendors missing from `orgs`."""
    tables = Warehouse(spark, data_dir)
    return lookup_join(
        fines(tables["payments"], "vendor_code"), tables["orgs"], "vendor_code"
    )


def fines_with_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fine with its currency's country code, or null if unknown."""
    tables = Warehouse(spark, data_dir)
    return lookup_join(
        fines(tables["payments"], currency().alias("culture")),
        tables["currencies"],
        "culture",
        "left",
    )


def fines_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fine with the country shown in the report."""
    tables = Warehouse(spark, data_dir)
    fines_df = fines(tables["payments"], currency().alias("culture"))
    return report.with_country(fines_df, tables["currencies"], tables["countries"])


def document_tax_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested tax ID from each vendor document."""
    return extract_tax_ids(read_table(spark, data_dir, "vendor_docs")).select(
        "vendor_oid", "inn"
    )


def fines_with_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fines to their vendor's tax ID, dropping vendors without a document."""
    return report.with_tax_id(
        fines_with_company(spark, data_dir), read_table(spark, data_dir, "vendor_docs")
    )


def rides_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides eligible for fine attribution, with their city name."""
    tables = Warehouse(spark, data_dir)
    return lookup_join(
        tables["rides"].drop("loaded_utc"), tables["locations"], "city_id"
    )


def candidate_rides_of_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fine's prior rides in known cities as a count and time range rather than fine-ride pairs."""
    tables = Warehouse(spark, data_dir)
    return summarize_prior_rides(
        tables["payments"], filter_to_known_cities(tables["rides"], tables["locations"])
    )


def fines_with_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fine to its latest prior ride in a known city, with nulls if there is none."""
    tables = Warehouse(spark, data_dir)
    fines_df = materialize(fines(tables["payments"], "account_id", "created_utc"))
    return with_latest_ride(
        fines_df, filter_to_known_cities(tables["rides"], tables["locations"]), "left"
    )


def last_fine_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fine eligible for the report per account and day."""
    tables = Warehouse(spark, data_dir)
    latest_fines = report.counted_fines(tables["payments"], tables["orgs"])
    return latest_fines.select("account_id", "local_day", "payment_id", "created_utc")


def counted_fine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report before aggregation, with one row per counted fine."""
    tables = Warehouse(spark, data_dir)
    one = F.lit(1).cast("bigint")
    amounts = {"fine": "debit", "gmv": "covered", "compensation": "credit"}
    metrics = {
        "transactions": one,
        "users": one,
        **{name: F.col(source).cast(MONEY_TYPE) for name, source in amounts.items()},
    }
    fine_rows = lookup_join(
        report.attribute_fines(tables), tables["locations"], "city_id"
    ).withColumns(metrics)
    return report.format_report(fine_rows, tables)


def placed_fine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report totals before vendors without a document are filtered out."""
    tables = Warehouse(spark, data_dir)
    return report.aggregate_fines(
        lookup_join(report.attribute_fines(tables), tables["locations"], "city_id")
    )


def daily_fined_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of fines and distinct fined accounts per day and vendor, before report filters."""
    day = local_day("created_utc").alias("local_day")
    fines_df = fines(
        read_table(spark, data_dir, "payments"), day, "vendor_code", "account_id"
    )
    return fines_df.groupBy("local_day", "vendor_code").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("account_id").alias("users"),
    )


def daily_bonus_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount that bonus balances could cover across all fines, per day and vendor."""
    day = local_day("created_utc").alias("local_day")
    fines_df = fines(
        read_table(spark, data_dir, "payments"),
        day,
        "vendor_code",
        covered_by_bonus().alias("covered"),
    )
    return fines_df.groupBy("local_day", "vendor_code").agg(
        money_sum("covered").alias("gmv")
    )


def report_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with missing strings filled with `0`."""
    return fill_missing(report.build_report(Warehouse(spark, data_dir)))


def report_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted in export order."""
    return sheet.sort_sheet_rows(report.build_report(Warehouse(spark, data_dir)))


def sheet_under_report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the warehouse copy of the sheet, which uses different column names, with the report columns."""
    return align_columns(
        read_table(spark, data_dir, "report_history").drop("row_no"),
        report.REPORT_COLUMNS,
    ).rows


def sheet_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sheet's numeric columns."""
    raw_sheet = read_table(spark, data_dir, "report_history")
    return sheet.parse_numbers(
        raw_sheet.select(
            "row_no", "n_transactions", "n_users", "fine", "gmv", "compensation"
        )
    )


def report_dates_in_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report dates already in the sheet, which the daily job would skip."""
    tables = Warehouse(spark, data_dir)
    published_dates = (
        tables["report_history"].select(F.col("report_date").alias("Date")).distinct()
    )
    return (
        report.build_report(tables)
        .select("Date")
        .distinct()
        .join(published_dates, "Date", "left_semi")
    )


def sheet_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sheet with the computed report."""
    published_rows = sheet.to_report_schema(
        read_table(spark, data_dir, "report_history")
    )
    return published_rows.unionByName(report_as_published(spark, data_dir))


def exported_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the report to CSV and read it back."""
    location = location or create_scratch_path(spark, "export")
    sheet.export_report(report.build_report(Warehouse(spark, data_dir)), location)
    return sheet.read_report(spark, location)


def sheet_brought_up_to_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the warehouse copy of the sheet, append all missing report dates, and read it back."""
    tables = Warehouse(spark, data_dir)
    location = location or create_scratch_path(spark, "sheet")
    published_rows = sheet_under_report_header(spark, data_dir)
    sheet.publish_sheet(published_rows, location)
    missing_rows = report.build_report(tables).join(
        published_rows.select("Date").distinct(), "Date", "left_anti"
    )
    sheet.add_to_sheet(materialize(missing_rows), location)
    return sheet.read_report(spark, location)


def appended_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Attempt to append the full report as one batch, then read the history table."""
    history_table = history.open_history(
        spark, location or create_scratch_path(spark, "history")
    )
    history.append_batch(
        materialize(report.build_report(Warehouse(spark, data_dir))), history_table
    )
    return history_table.read()


def backfilled_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the history from the first payment date to the last and return each day's outcome."""
    tables = Warehouse(spark, data_dir)
    days = collect_distinct_values(
        require_rows(tables["payments"], "the payments table"), local_day("created_utc")
    )
    history_table = history.open_history(
        spark, location or create_scratch_path(spark, "history")
    )
    return history.backfill(tables, history_table, DayRange.spanning(days))
