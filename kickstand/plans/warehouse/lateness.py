"""Profile late-arriving warehouse rows to determine the lookback window for restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import first_unpublished_day, local_day


def compute_arrival_profile(payments: DataFrame, rides: DataFrame) -> DataFrame:
    """Count distinct rows by table and `days_late` (morning runs missed), with the cumulative share of arrivals."""
    days_late = F.greatest(
        F.datediff(first_unpublished_day("loaded_utc"), local_day("created_utc")),
        F.lit(0),
    )
    arrivals = payments.select(F.lit("payments"), days_late, "payment_id").union(
        rides.select(F.lit("rides"), days_late, "ride_id")
    )
    grouped = arrivals.toDF("table_name", "days_late", "id").groupBy(
        "table_name", "days_late"
    )
    window = Window.partitionBy("table_name")
    cumulative_share = F.sum("arrived_rows").over(window.orderBy("days_late")) / F.sum(
        "arrived_rows"
    ).over(window)
    return grouped.agg(F.count_distinct("id").alias("arrived_rows")).withColumn(
        "share_arrived", cumulative_share
    )
