"""Vendor KPI trends over time.

The KPIs have one row per company, vendor and day, so every window here contains at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickstand.functions.clock import half_month, date_range_label
from kickstand.functions.money import MONEY_TYPE, zero_if_null, ratio
from kickstand.plans.partners.kpis import KPI_KEY, is_active

_VENDOR_KEY = ("company", "vendor_code")
_FIRST_DAY_METRICS = ("gmv_rides", "gmv_pass", "paid_rides", "fleet_work")


def summarize_reporting_spans(kpis: DataFrame) -> DataFrame:
    """Return the reporting date range and first-day metrics for each company and vendor."""
    spans = kpis.groupBy(*_VENDOR_KEY).agg(
        date_range_label("dt").alias("date_label"),
        F.count("*").alias("n_days"),
        *(F.min_by(name, "dt").alias(name) for name in _FIRST_DAY_METRICS),
    )
    return spans.withColumn("active", is_active())


def compute_month_to_date(kpis: DataFrame) -> DataFrame:
    """Return daily revenue with totals for the month to date, the first half of the month and the previous month."""
    by_month = Window.partitionBy(*_VENDOR_KEY).orderBy(
        F.year("dt") * 12 + F.month("dt")
    )
    within_month = Window.partitionBy(*_VENDOR_KEY, F.trunc("dt", "month")).orderBy(
        "dt"
    )

    def sum_revenue(amount: Column, window: WindowSpec) -> Column:
        return zero_if_null(F.sum(amount).over(window)).cast(MONEY_TYPE)

    gmv = F.col("gmv_total")
    # Apply the vendor-level windows first so that the month-to-date window can reuse their partitioning.
    with_totals = kpis.withColumns(
        {
            "gmv_half_month": sum_revenue(
                F.when(half_month("dt").holds("dt"), gmv), by_month.rangeBetween(0, 0)
            ),
            "gmv_last_month": sum_revenue(gmv, by_month.rangeBetween(-1, -1)),
        }
    ).withColumn("gmv_this_month", sum_revenue(gmv, within_month))
    return with_totals.select(
        *KPI_KEY,
        *("gmv_total", "gmv_this_month", "gmv_half_month", "gmv_last_month"),
        ratio("gmv_this_month", "gmv_last_month").alias("share_of_last_month"),
    )


def compute_weekly_trends(kpis: DataFrame) -> DataFrame:
    """Compute rolling revenue and utilisation over seven calendar days, with week-over-week revenue growth."""
    by_day = Window.partitionBy(*_VENDOR_KEY).orderBy(F.unix_date("dt"))
    current_week = by_day.rangeBetween(-6, 0)
    previous_week = by_day.rangeBetween(-13, -7)
    current_gmv = F.sum("gmv_total").over(current_week)
    previous_gmv = F.sum("gmv_total").over(previous_week)
    vehicle_days = F.sum("fleet_work").over(current_week)
    return kpis.select(
        *KPI_KEY,
        F.count("*").over(current_week).alias("days_7d"),
        current_gmv.cast(MONEY_TYPE).alias("gmv_7d"),
        previous_gmv.cast(MONEY_TYPE).alias("gmv_previous_7d"),
        ratio(F.sum("paid_rides").over(current_week), vehicle_days).alias(
            "rides_by_oper_7d"
        ),
        ratio(F.sum("fleet_avail").over(current_week), vehicle_days).alias(
            "avail_by_oper_7d"
        ),
    ).select(
        *KPI_KEY,
        *("days_7d", "gmv_7d", "gmv_previous_7d"),
        _growth_rate(F.col("gmv_7d"), F.col("gmv_previous_7d")).alias("growth"),
        *("rides_by_oper_7d", "avail_by_oper_7d"),
    )


def _growth_rate(current: Column, previous: Column) -> Column:
    return F.when(previous > 0, ratio(current - previous, previous))


def find_idle_streaks(kpis: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive days on which a vendor reported but had no revenue, with the date it resumed."""
    by_vendor = Window.partitionBy(*_VENDOR_KEY)
    next_active_day = F.min(F.when(is_active(), F.col("dt"))).over(
        by_vendor.orderBy(F.desc("dt"))
    )
    idle_days = kpis.withColumn("resumed_on", next_active_day).filter(~is_active())
    # Gaps and islands: the day number minus the row number is constant across consecutive idle days.
    streak_id = F.unix_date("dt") - F.row_number().over(by_vendor.orderBy("dt"))
    return (
        idle_days.withColumn("streak", streak_id)
        .groupBy(*_VENDOR_KEY, "streak")
        .agg(
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum("fleet_work").alias("vehicle_days"),
            F.min("resumed_on").alias("resumed_on"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("streak")
    )
