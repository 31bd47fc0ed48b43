"""Standalone queries for each stage of the partner digest, in pipeline order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.numbers import format_thousands
from kickstand.plans.partners import kpis, outbox, recipients
from kickstand.plans.partners.kpis import AMOUNT_METRICS, KPI_KEY, RATIO_METRICS
from kickstand.plans.partners.messages import format_digest
from kickstand.plans.partners.queries import partner_kpis, vendor_span_first_day
from kickstand.sources.scratch import materialize, create_scratch_path
from kickstand.sources.warehouse import Warehouse, read_table


def franchise_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the franchise metric rows that feed the digest."""
    return read_table(spark, data_dir, "oper_metrics").filter(kpis.has_company_type())


def daily_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone-level metrics by day, company and vendor."""
    return kpis.aggregate_metrics(franchise_metrics(spark, data_dir))


def daily_pass_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pass revenue by day and vendor."""
    return kpis.aggregate_pass_revenue(read_table(spark, data_dir, "minute_pass"))


def metrics_with_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the metric totals with each vendor's pass revenue."""
    joined = kpis.with_pass_revenue(
        daily_metric_totals(spark, data_dir), daily_pass_totals(spark, data_dir)
    )
    return joined.select(*KPI_KEY, *kpis.COUNT_METRICS, *AMOUNT_METRICS, "gmv_pass")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ride, pass and total revenue."""
    return partner_kpis(spark, data_dir).select(
        *KPI_KEY, "gmv_rides", "gmv_pass", "gmv_total"
    )


def daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four ratio metrics before rounding."""
    return partner_kpis(spark, data_dir).select(*KPI_KEY, *RATIO_METRICS)


def active_vendor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active KPI rows, each of which produces a message."""
    return partner_kpis(spark, data_dir).filter(kpis.is_active())


def company_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (company, vendor) pairs in the metrics."""
    return (
        daily_metric_totals(spark, data_dir).select("company", "vendor_code").distinct()
    )


def vendor_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message heading for each vendor's full reporting date range."""
    return vendor_span_first_day(spark, data_dir).select(
        "company", "vendor_code", "date_label"
    )


def vendor_first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest KPI row for each company and vendor."""
    kpi_df = partner_kpis(spark, data_dir)
    return (
        kpi_df.groupBy("company", "vendor_code")
        .agg(F.min_by(F.struct("*"), "dt").alias("first"))
        .select("first.*")
    )


def whole_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each amount independently to an integer using half-even rounding, as the messages do."""
    rounded = (
        F.bround(name).cast("bigint").alias(name)
        for name in (*AMOUNT_METRICS, "gmv_pass", "gmv_total")
    )
    return partner_kpis(spark, data_dir).select(*KPI_KEY, *rounded)


def figures_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an amount, a count, a ratio and a percentage from each row as they appear in the messages."""
    return partner_kpis(spark, data_dir).select(
        *KPI_KEY,
        format_thousands("gmv_total").alias("gmv_total"),
        format_thousands("paid_rides").alias("paid_rides"),
        format_thousands("gmv_by_oper", decimals=2).alias("gmv_by_oper"),
        format_thousands(F.col("avail_by_oper") * 100, decimals=2).alias(
            "avail_percent"
        ),
    )


def message_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each vendor's message exactly as it would be sent, including for idle vendors."""
    return partner_kpis(spark, data_dir).select(
        *KPI_KEY, format_digest().alias("message")
    )


def company_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily messages with their send order, or one placeholder row if all vendors were idle."""
    kpi_df = materialize(partner_kpis(spark, data_dir))
    sequenced = outbox.with_send_sequence(kpi_df.filter(kpis.is_active()))
    messages = sequenced.select(
        "dt", "company", "seq", "vendor_code", format_digest().alias("message")
    )
    companies = kpi_df.groupBy("dt", "company").agg(
        F.bool_or(kpis.is_active()).alias("has_messages")
    )
    return messages.unionByName(
        companies.filter("NOT has_messages").drop("has_messages"),
        allowMissingColumns=True,
    )


def addressed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outbox rows without writing them."""
    chats = recipients.get_company_chats(read_table(spark, data_dir, "chat_directory"))
    return outbox.build_outbox_rows(partner_kpis(spark, data_dir), chats)


def enabled_directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled rows of the chat directory."""
    return recipients.filter_enabled_rows(
        read_table(spark, data_dir, "chat_directory")
    ).select("row_no", "company", "chat_id")


def live_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live digest chat for each enabled company."""
    return recipients.get_company_chats(read_table(spark, data_dir, "chat_directory"))


def rehearsal_outbox(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the outbox for all days, addressed to the test chats, and return its contents."""
    outbox_table = outbox.open_outbox(
        spark, location or create_scratch_path(spark, "outbox")
    )
    outbox.write_outbox(
        Warehouse(spark, data_dir), outbox_table, chat_column="chat_id_test"
    )
    return outbox_table.read()
