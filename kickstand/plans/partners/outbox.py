"""Digest job that writes ordered messages and their recipients to an outbox table for the chat bot to send."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.operators.folds import total
from kickstand.operators.frames import MISSING_TEXT
from kickstand.operators.salting import lookup_join
from kickstand.operators.timeline import Timeline
from kickstand.plans.partners.kpis import FRANCHISE_TYPES, build_kpis, is_active
from kickstand.plans.partners.messages import format_digest
from kickstand.plans.partners.recipients import (
    ChatColumn,
    get_company_chats,
    find_recipients_without_metrics,
)
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables

log = logging.getLogger(__name__)

OUTBOX_SCHEMA = "dt date, company string, seq int, vendor_code string, chat_id bigint, message string"


def open_outbox(spark: SparkSession, location: str) -> PartitionedTable:
    return PartitionedTable(spark, location, OUTBOX_SCHEMA, "dt")


def with_send_sequence(kpis: DataFrame) -> DataFrame:
    """Add `seq`, a 1-based row number per day and company, ordered by vendor code with missing codes last."""
    flagged = materialize(kpis).withColumn(
        "is_unnamed", F.col("vendor_code") == MISSING_TEXT
    )
    numbered = (
        Timeline.of(flagged, ["dt", "company"], ["is_unnamed", "vendor_code"])
        .through(seq=total(F.lit(1)))
        .rows
    )
    return numbered.withColumn("seq", F.col("seq").cast("int")).drop("is_unnamed")


def build_outbox_rows(
    kpis: DataFrame, chats: DataFrame, message_expr: Column | None = None
) -> DataFrame:
    """Build outbox rows for the active vendors of the companies in `chats`. Rows without a chat ID are kept."""
    # Render messages after numbering to keep the message text out of the shuffle.
    numbered = with_send_sequence(
        lookup_join(kpis.filter(is_active()), chats, "company")
    )
    message = format_digest() if message_expr is None else message_expr
    return numbered.select(
        "dt", "company", "seq", "vendor_code", "chat_id", message.alias("message")
    )


def write_outbox(
    tables: Tables,
    outbox: PartitionedTable,
    days: DayRange = ALL_DAYS,
    company_types: Collection[str] = FRANCHISE_TYPES,
    chat_column: ChatColumn = "chat_id",
) -> None:
    """Overwrite the outbox partitions for `days` with their digests, leaving other partitions unchanged."""
    kpis = build_kpis(
        tables["oper_metrics"], tables["minute_pass"], days, company_types
    )
    outbox.replace_days(
        build_outbox_rows(
            kpis, get_company_chats(tables["chat_directory"], chat_column)
        ),
        days,
    )


def run_digest(
    tables: Tables,
    outbox: PartitionedTable,
    day: date,
    company_types: Collection[str] = FRANCHISE_TYPES,
    chat_column: ChatColumn = "chat_id",
) -> DataFrame:
    """Run the morning digest job for one day. Return the enabled companies skipped because they have no metrics."""
    write_outbox(tables, outbox, DayRange.single(day), company_types, chat_column)
    return report_companies_without_metrics(tables, [day], company_types, chat_column)


def report_companies_without_metrics(
    tables: Tables,
    days: Sequence[date],
    company_types: Collection[str],
    chat_column: ChatColumn,
) -> DataFrame:
    """Return the enabled companies missing metrics on any of `days`, and log a warning if there are any."""
    chats = get_company_chats(tables["chat_directory"], chat_column)
    without_metrics = find_recipients_without_metrics(
        chats, tables["oper_metrics"], days, company_types
    )
    if count := without_metrics.count():
        log.warning(
            "%d digests from %s to %s are missing, since the company has no metrics",
            count,
            days[0],
            days[-1],
        )
    return without_metrics
