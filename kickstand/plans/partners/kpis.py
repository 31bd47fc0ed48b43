"""Daily fleet and revenue KPIs per company and vendor."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.functions.money import MONEY_TYPE, money_sum, zero_if_null, ratio
from kickstand.operators.frames import MISSING_TEXT, repartition_by_keys

FRANCHISE_TYPES = ("Franchise",)

KPI_KEY = ("dt", "company", "vendor_code")
COUNT_METRICS = (
    "fleet_total",
    "fleet_work",
    "fleet_avail",
    "active_users",
    "paid_rides",
)
AMOUNT_METRICS = ("gmv_rides", "cash", "paid_bonus", "free_bonus")
# Ratio name -> (numerator, denominator).
RATIO_METRICS = {
    "rides_by_oper": ("paid_rides", "fleet_work"),
    "rides_by_user": ("paid_rides", "active_users"),
    "gmv_by_oper": ("gmv_total", "fleet_work"),
    "avail_by_oper": ("fleet_avail", "fleet_work"),
}
KPI_TYPES = {
    "dt": "date",
    "company": "string",
    "vendor_code": "string",
    **dict.fromkeys(COUNT_METRICS, "bigint"),
    **dict.fromkeys((*AMOUNT_METRICS, "gmv_pass"), MONEY_TYPE),
    **dict.fromkeys(RATIO_METRICS, "double"),
    "gmv_total": MONEY_TYPE,
}


def build_kpis(
    oper_metrics: DataFrame,
    minute_pass: DataFrame,
    days: DayRange = ALL_DAYS,
    company_types: Collection[str] = FRANCHISE_TYPES,
) -> DataFrame:
    """Build one KPI row per day, company and vendor. A run over a range equals the union of its daily runs."""
    metrics = aggregate_metrics(
        oper_metrics.filter(days.holds_day("dt") & has_company_type(company_types))
    )
    return with_ratios(
        with_pass_revenue(
            metrics, aggregate_pass_revenue(minute_pass.filter(days.holds_day("dt")))
        )
    )


def has_company_type(company_types: Collection[str] = FRANCHISE_TYPES) -> Column:
    return F.col("company_type").isin(list(company_types))


def is_active() -> Column:
    """Check whether a vendor's daily ride or pass revenue is non-zero, even if the two net to zero."""
    return (F.col("gmv_rides") != 0) | (F.col("gmv_pass") != 0)


def build_metric_sum_exprs() -> list[Column]:
    return [
        *(zero_if_null(F.sum(name)).alias(name) for name in COUNT_METRICS),
        *(money_sum(name).alias(name) for name in AMOUNT_METRICS),
    ]


def aggregate_metrics(oper_metrics: DataFrame) -> DataFrame:
    """Sum metrics across each vendor's zones. A null company or vendor is replaced with `MISSING_TEXT`."""
    filled = oper_metrics.fillna(MISSING_TEXT, ["company", "vendor_code"])
    return (
        repartition_by_keys(filled, "dt", "vendor_code")
        .groupBy(*KPI_KEY)
        .agg(*build_metric_sum_exprs())
    )


def aggregate_pass_revenue(minute_pass: DataFrame) -> DataFrame:
    """Sum pass revenue per day and vendor. Sales with a null vendor cannot be attributed and are dropped."""
    sales = minute_pass.dropna(subset="vendor_code")
    return sales.groupBy("dt", "vendor_code").agg(
        money_sum("gmv_pass").alias("gmv_pass")
    )


def with_pass_revenue(metrics: DataFrame, pass_revenue: DataFrame) -> DataFrame:
    """Add `gmv_pass` and `gmv_total`. Pass sales have no company, so they repeat for each company listing the vendor."""
    joined = metrics.join(pass_revenue, ["dt", "vendor_code"], "left").withColumn(
        "gmv_pass", zero_if_null("gmv_pass").cast(MONEY_TYPE)
    )
    return joined.withColumn(
        "gmv_total", (F.col("gmv_rides") + F.col("gmv_pass")).cast(MONEY_TYPE)
    )


def with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: ratio(*operands) for name, operands in RATIO_METRICS.items()}
    ).select(*KPI_TYPES)


def aggregate_vendor_days(
    oper_metrics: DataFrame, company_types: Collection[str] = FRANCHISE_TYPES
) -> DataFrame:
    """Sum metrics across companies into at most one row per vendor and day. Rows with a null vendor are dropped."""
    vendor_metrics = oper_metrics.filter(has_company_type(company_types)).dropna(
        subset="vendor_code"
    )
    return vendor_metrics.groupBy("vendor_code", "dt").agg(*build_metric_sum_exprs())
