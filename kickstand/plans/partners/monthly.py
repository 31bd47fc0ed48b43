"""Monthly vendor statements and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import MONEY_TYPE, money_sum, zero_if_null, ratio
from kickstand.operators.folds import total
from kickstand.operators.frames import MISSING_TEXT
from kickstand.operators.timeline import Timeline
from kickstand.sources.documents import extract_tax_ids
from kickstand.sources.scratch import materialize


def build_monthly_statement(
    kpis: DataFrame, fine_report: DataFrame, orgs: DataFrame, vendor_docs: DataFrame
) -> DataFrame:
    """Sum ride and pass revenue, fines and compensation per month and vendor. Missing metrics default to zero."""
    # Pass revenue is duplicated when a vendor is listed under two companies, so take the max to count it once.
    revenue = kpis.groupBy("dt", "vendor_code").agg(
        F.sum("paid_rides").alias("paid_rides"),
        money_sum("gmv_rides").alias("gmv_rides"),
        F.max("gmv_pass").alias("gmv_pass"),
    )
    fines = fine_report.select(
        F.col("Date").cast("date"),
        "Vendor",
        "Transactions",
        "Fine",
        "GMV",
        "Compensation",
    )
    fines = fines.toDF("dt", "vendor_code", "fines", "fine", "fine_gmv", "compensation")
    agg_exprs = {
        "paid_rides": zero_if_null(F.sum("paid_rides")),
        **{name: money_sum(name) for name in ("gmv_rides", "gmv_pass")},
        "fines": zero_if_null(F.sum("fines")),
        **{name: money_sum(name) for name in ("fine", "fine_gmv", "compensation")},
    }
    monthly_totals = (
        revenue.unionByName(fines, allowMissingColumns=True)
        .groupBy(F.trunc("dt", "month").alias("month_start"), "vendor_code")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    vendors = orgs.join(extract_tax_ids(vendor_docs), "vendor_oid", "left")
    return monthly_totals.join(vendors, "vendor_code", "left").select(
        "month_start", "vendor_code", "company", "inn", *agg_exprs
    )


def rank_vendors(kpis: DataFrame) -> DataFrame:
    """Rank vendors each month by revenue per working vehicle, excluding missing vendor codes. Ties share a rank."""
    # Spark rounds this decimal division to ten places, so truncate to thousandths first to avoid double rounding.
    thousandths = F.call_function(
        "div", F.col("gmv_total") * 1000, F.col("vehicle_days")
    ).cast("decimal(20,0)")
    monthly_totals = materialize(
        kpis.filter(F.col("vendor_code") != MISSING_TEXT)
        .groupBy(F.trunc("dt", "month").alias("month_start"), "company", "vendor_code")
        .agg(
            money_sum("gmv_total").alias("gmv_total"),
            F.sum("fleet_work").alias("vehicle_days"),
        )
        .filter(F.col("vehicle_days") > 0)
        .withColumn("gmv_by_oper", F.round(thousandths / 1000, 2).cast(MONEY_TYPE))
    )
    network_ranks = _compute_rank_counts(monthly_totals, ["month_start"]).select(
        *("month_start", "gmv_by_oper"),
        (F.col("above") + 1).alias("network_rank"),
        ratio("below", F.col("below") + F.col("level") + F.col("above")).alias(
            "share_below"
        ),
    )
    company_ranks = _compute_rank_counts(
        monthly_totals, ["month_start", "company"]
    ).select(
        "month_start",
        "company",
        "gmv_by_oper",
        (F.col("above") + 1).alias("company_rank"),
    )
    ranked = monthly_totals.join(network_ranks, ["month_start", "gmv_by_oper"]).join(
        company_ranks, ["month_start", "company", "gmv_by_oper"]
    )
    return ranked.select(
        *monthly_totals.columns, "network_rank", "company_rank", "share_below"
    )


def _compute_rank_counts(
    monthly_totals: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """For each `gmv_by_oper` value in a group, count the vendors `below` it, tied with it (`level`) and `above` it.

    Uses a `Timeline` for the running counts, since a window partitioned by month would put all vendors in one task.
    """
    value_counts = monthly_totals.groupBy(*group_keys, "gmv_by_oper").agg(
        F.count("*").alias("level")
    )
    return (
        Timeline.of(value_counts, group_keys, ["gmv_by_oper"])
        .before(below=total("level"))
        .after(above=total("level"))
        .rows
    )
