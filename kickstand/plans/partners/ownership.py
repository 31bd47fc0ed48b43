"""Vendor ownership history and partner group resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import DayRange
from kickstand.functions.money import zero_if_null
from kickstand.operators.folds import total
from kickstand.operators.graph import connected_components
from kickstand.operators.salting import with_group_totals
from kickstand.sources.documents import extract_tax_ids
from kickstand.sources.editions import publish_parquet
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable

PERIOD_COLUMNS = ("vendor_code", "valid_from", "valid_to", "company", "reported_days")
_MONTH_SCHEMA = "vendor_code string, company string, valid_from date, last_day date, reported_days bigint, month date"

# Prefixes prevent ID collisions between node types. Vendors sort first, so a group's minimum node ID is a vendor.
_NODE_PREFIXES = {"vendor_code": "a", "company": "b", "inn": "c", "chat_id": "d"}


def get_daily_owners(oper_metrics: DataFrame) -> DataFrame:
    """Return the company with the largest fleet per vendor and reported day. Both companies report during a handover."""
    fleet_sizes = (
        oper_metrics.dropna(subset=["vendor_code", "company"])
        .groupBy("vendor_code", "dt", "company")
        .agg(zero_if_null(F.sum("fleet_total")).alias("fleet"))
    )
    owner = F.min_by("company", F.struct(-F.col("fleet"), "company"))
    return fleet_sizes.groupBy("vendor_code", "dt").agg(owner.alias("company"))


def build_ownership_periods(oper_metrics: DataFrame) -> DataFrame:
    """Collapse each vendor's consecutive reported days with the same owner into periods, each with its `last_day`."""
    period_exprs = {
        "valid_from": F.col("dt"),
        "last_day": F.col("dt"),
        "reported_days": F.lit(1),
    }
    return _merge_consecutive_periods(
        get_daily_owners(oper_metrics).withColumns(period_exprs)
    )


def _merge_consecutive_periods(periods: DataFrame) -> DataFrame:
    """Merge each vendor's consecutive periods that have the same owner."""
    vendor_window = Window.partitionBy("vendor_code").orderBy("valid_from")
    return (
        periods.withColumn(
            "changes_hands",
            ~F.lag("company").over(vendor_window).eqNullSafe(F.col("company")),
        )
        .withColumn("period", F.count_if("changes_hands").over(vendor_window))
        .groupBy("vendor_code", "period", "company")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_day").alias("last_day"),
            F.sum("reported_days").alias("reported_days"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(vendor_window))
        .select(*PERIOD_COLUMNS, "last_day")
    )


def merge_month(oper_metrics: DataFrame, month: date, location: str) -> DataFrame:
    """Merge one month of metrics into the ownership periods published at `location` and return the result.

    Periods are also stored per month, and the published history is rebuilt from those partitions. Any month can
    therefore be reprocessed for late-arriving data by reading only that month's metrics.
    """
    days = DayRange.month_of(month)
    monthly_table = PartitionedTable(
        oper_metrics.sparkSession, f"{location}/months", _MONTH_SCHEMA, "month"
    )
    month_periods = build_ownership_periods(oper_metrics.filter(days.holds_day("dt")))
    monthly_table.replace(
        month_periods.withColumn("month", F.lit(days.start)), [days.start]
    )
    return publish_parquet(_merge_consecutive_periods(monthly_table.read()), location)


def group_vendors(
    orgs: DataFrame, vendor_docs: DataFrame, chat_directory: DataFrame
) -> DataFrame:
    """Group vendors connected by a shared company, tax ID or chat, using the minimum vendor code as the group ID.

    Shared attributes are modelled as graph nodes, so the edge count grows linearly with vendors, not quadratically.
    """
    vendor_tax_ids = orgs.join(
        extract_tax_ids(vendor_docs).filter(F.col("status") == "ok"), "vendor_oid"
    )
    edges = (
        orgs.select(_build_node_id("vendor_code"), _build_node_id("company"))
        .union(
            vendor_tax_ids.select(_build_node_id("vendor_code"), _build_node_id("inn"))
        )
        .union(
            chat_directory.select(_build_node_id("company"), _build_node_id("chat_id"))
        )
    )
    vendors = orgs.select("vendor_code", _build_node_id("vendor_code").alias("node"))
    group_id = F.coalesce(F.substr("component", F.lit(2)), "vendor_code").alias(
        "group_id"
    )
    grouped = vendors.join(connected_components(edges), "node", "left").select(
        "vendor_code", group_id
    )
    return with_group_totals(
        materialize(grouped), ["group_id"], group_size=total(F.lit(1))
    )


def _build_node_id(node_type: str) -> Column:
    return F.concat(F.lit(_NODE_PREFIXES[node_type]), F.col(node_type).cast("string"))
