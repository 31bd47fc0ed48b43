"""Partner report queries over a warehouse directory. Jobs that write output default to a scratch location."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.operators.frames import collect_distinct_values
from kickstand.plans.fines.report import build_report
from kickstand.plans.partners import (
    facts,
    monthly,
    ownership,
    quality,
    recipients,
    trends,
)
from kickstand.plans.partners.kpis import FRANCHISE_TYPES, build_kpis
from kickstand.plans.partners.messages import render_messages
from kickstand.plans.partners.outbox import write_outbox, open_outbox, run_digest
from kickstand.sources.scratch import create_scratch_path
from kickstand.sources.warehouse import Warehouse, read_table

# Run two days against the live chats, then rerun the second day against the test chats.
EXAMPLE_DIGEST_RUNS = (
    (date(2024, 11, 14), "chat_id"),
    (date(2024, 11, 15), "chat_id"),
    (date(2024, 11, 15), "chat_id_test"),
)
# A full run followed by a single-day rerun.
EXAMPLE_DERIVED_RUNS = (ALL_DAYS, DayRange.single(date(2024, 11, 15)))


def partner_kpis(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    company_types: Collection[str] = FRANCHISE_TYPES,
) -> DataFrame:
    """Return daily fleet and revenue KPIs per company and vendor."""
    tables = Warehouse(spark, data_dir)
    return build_kpis(
        tables["oper_metrics"], tables["minute_pass"], days, company_types
    )


def partner_messages(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Render the digest message for each active vendor."""
    return render_messages(partner_kpis(spark, data_dir, days))


def partner_outbox(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    location: str | None = None,
) -> DataFrame:
    """Write the digests for `days` to the outbox, with recipients and send order, and return its contents."""
    outbox = open_outbox(spark, location or create_scratch_path(spark, "outbox"))
    write_outbox(Warehouse(spark, data_dir), outbox, days)
    return outbox.read()


def partner_digest_daily_run(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[date, recipients.ChatColumn]] = EXAMPLE_DIGEST_RUNS,
    location: str | None = None,
) -> DataFrame:
    """Run the daily digest for each (day, chat column) pair and return the outbox contents."""
    outbox = open_outbox(spark, location or create_scratch_path(spark, "outbox"))
    for day, chat_column in runs:
        run_digest(Warehouse(spark, data_dir), outbox, day, chat_column=chat_column)
    return outbox.read()


def recipients_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per day, the enabled companies that get no digest because their metrics are missing."""
    tables = Warehouse(spark, data_dir)
    days = collect_distinct_values(tables["oper_metrics"], "dt")
    return recipients.find_recipients_without_metrics(
        recipients.get_company_chats(tables["chat_directory"]),
        tables["oper_metrics"],
        days,
    )


def recipient_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enabled directory names that match no company, with suggested corrections."""
    tables = Warehouse(spark, data_dir)
    return recipients.find_misspelt_recipients(
        tables["chat_directory"], tables["oper_metrics"]
    )


def bot_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delivery status of bot requests to each enabled company's chat."""
    tables = Warehouse(spark, data_dir)
    return recipients.summarize_deliveries(
        recipients.get_company_chats(tables["chat_directory"]), tables["bot_requests"]
    )


def vendor_span_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's reporting date range and first-day metrics."""
    return trends.summarize_reporting_spans(partner_kpis(spark, data_dir))


def month_to_date_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with month-to-date, half-month and previous-month totals."""
    return trends.compute_month_to_date(partner_kpis(spark, data_dir))


def partner_kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day revenue and utilisation, with week-over-week revenue growth."""
    return trends.compute_weekly_trends(partner_kpis(spark, data_dir))


def idle_vendor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days in which a vendor had no revenue and therefore no digest."""
    return trends.find_idle_streaks(partner_kpis(spark, data_dir))


def vendor_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors each month by revenue per working vehicle, network-wide and within their company."""
    return monthly.rank_vendors(partner_kpis(spark, data_dir))


def partner_monthly_statement(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build a monthly statement per vendor from the daily KPI and fine reports."""
    tables = Warehouse(spark, data_dir)
    kpis = partner_kpis(spark, data_dir, days)
    return monthly.build_monthly_statement(
        kpis, build_report(tables, days), tables["orgs"], tables["vendor_docs"]
    )


def oper_metrics_validation(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    location: str | None = None,
) -> DataFrame:
    """Split the raw metrics into accepted and quarantined rows and return validation failures per day."""
    metrics = read_table(spark, data_dir, "oper_metrics")
    return quality.validate_metrics(
        metrics, location or create_scratch_path(spark, "metrics"), days
    )


def minute_pass_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pass revenue that the digest omits or double-counts."""
    tables = Warehouse(spark, data_dir)
    return quality.find_pass_leakage(tables["oper_metrics"], tables["minute_pass"])


def vendor_company_periods(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build each vendor's company ownership periods, merging one month at a time into a history table."""
    metrics = read_table(spark, data_dir, "oper_metrics")
    location = location or create_scratch_path(spark, "periods")
    periods = ownership.build_ownership_periods(metrics.limit(0))
    for month in collect_distinct_values(metrics, F.trunc("dt", "month")):
        periods = ownership.merge_month(metrics, month, location)
    return periods.select(*ownership.PERIOD_COLUMNS)


def partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve vendors into partner groups by shared companies, tax numbers and chats."""
    tables = Warehouse(spark, data_dir)
    return ownership.group_vendors(
        tables["orgs"], tables["vendor_docs"], tables["chat_directory"]
    )


def oper_metrics_from_facts(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Derive daily fleet, user and revenue metrics per vendor from vehicle states, rides and fares."""
    return facts.derive_metrics(Warehouse(spark, data_dir), days)


def minute_pass_from_facts(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Derive daily pass revenue per vendor from payments."""
    return facts.derive_pass_revenue(Warehouse(spark, data_dir), days)


def partner_digest_from_facts(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[DayRange] = EXAMPLE_DERIVED_RUNS,
    location: str | None = None,
) -> DataFrame:
    """Run the digest for each date range on metrics derived from the fact tables and return the outbox contents."""
    pipeline = facts.DerivedDigestPipeline(
        spark, location or create_scratch_path(spark, "digest")
    )
    for days in runs:
        pipeline.run(Warehouse(spark, data_dir), days)
    return pipeline.outbox.read()
