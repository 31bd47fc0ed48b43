"""Fine reports and analyses over a warehouse directory. Jobs that write data default to a scratch location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.plans.fines import (
    accounts,
    audit,
    comments,
    estimates,
    restatement,
    totals,
)
from kickstand.plans.fines.history import open_history
from kickstand.plans.fines.report import ALL_FINES_CONFIG, REPORT_COLUMNS, build_report
from kickstand.plans.fines.sheet import to_report_schema
from kickstand.sources.documents import load_tax_ids
from kickstand.sources.scratch import create_scratch_path
from kickstand.sources.warehouse import Warehouse, read_table


def fine_report(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate fines by day, city, vendor, currency and comment, using the published report's rules."""
    return build_report(Warehouse(spark, data_dir), days)


def fine_report_per_payment(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build the report from all fines, matched case-insensitively, rather than each account's latest per day."""
    return build_report(Warehouse(spark, data_dir), days, ALL_FINES_CONFIG)


def vendor_tax_ids(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Extract the tax ID from each vendor document. Unparseable documents are copied to `quarantine`."""
    documents = read_table(spark, data_dir, "vendor_docs")
    return load_tax_ids(
        documents, quarantine or create_scratch_path(spark, "invalid_documents")
    )


def fine_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fines excluded from the report by day and reason."""
    return audit.summarize_exclusions(Warehouse(spark, data_dir))


def fine_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published sheet with a recomputed report, by day and vendor."""
    tables = Warehouse(spark, data_dir)
    return audit.reconcile(
        to_report_schema(tables["report_history"]), build_report(tables)
    )


def report_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing days, misformatted dates and duplicate rows in the manually maintained sheet."""
    sheet = read_table(spark, data_dir, "report_history").drop("row_no")
    return audit.find_sheet_gaps(sheet.toDF(*REPORT_COLUMNS))


def fine_late_restatement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply and return changes from late-arriving data. An empty `location` is seeded with the original reports."""
    tables = Warehouse(spark, data_dir)
    history = open_history(spark, location or create_scratch_path(spark, "report"))
    history.recover()
    if not history.partitions():
        history.append(restatement.build_original_reports(tables))
    return restatement.restate(history, build_report(tables))


def fine_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fine totals by company and vendor, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return totals.build_monthly_rollup(tables["payments"], tables["orgs"])


def top_fine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fine reasons by amount for each company and month."""
    tables = Warehouse(spark, data_dir)
    return totals.get_top_fine_reasons(tables["payments"], tables["orgs"])


def fine_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fine refund to its most likely original charge."""
    return accounts.match_refunds(read_table(spark, data_dir, "payments"))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts fined three or more times within 30 days."""
    return accounts.find_repeat_offenders(read_table(spark, data_dir, "payments"))


def fine_comment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fine comment variant to its canonical spelling."""
    return comments.cluster_comments(read_table(spark, data_dir, "payments"))


def approx_fined_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct fined accounts per company and period from stored daily sketches."""
    tables = Warehouse(spark, data_dir)
    sketches = estimates.open_user_sketches(
        spark, location or create_scratch_path(spark, "user_sketches")
    )
    estimates.store_user_sketches(tables["payments"], tables["orgs"], sketches)
    return estimates.estimate_users_by_period(sketches.read())


def approx_fine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of fine amounts per month and currency."""
    return estimates.amount_quantiles(read_table(spark, data_dir, "payments"))


def approx_fine_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, vendors and comments with at least 1% of all fines."""
    return estimates.heavy_hitters(read_table(spark, data_dir, "payments"))


def fine_audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible random sample of up to ten fines per vendor and month."""
    return estimates.audit_sample(read_table(spark, data_dir, "payments"), seed=seed)
