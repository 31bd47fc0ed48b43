"""Detect anomalies in each vendor's daily ride revenue for review before it is shared with partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_anomalies(
    vendor_days: DataFrame,
    lookback_days: int = 28,
    min_history: int = 14,
    mad_threshold: int = 6,
) -> DataFrame:
    """Return days with revenue more than `mad_threshold` median absolute deviations (MAD) from the rolling median.

    The window covers the previous `lookback_days` calendar days. Amounts are scaled to quarters of the minor currency
    unit: computing the MAD divides by two twice, so all values remain integers and the threshold comparison is exact.
    """
    scale_factor = 400
    lookback_window = (
        Window.partitionBy("vendor_code")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-lookback_days, -1)
    )
    residual = F.col("value") - F.col("centre")
    abs_deviations = F.sort_array(
        F.transform("history", lambda x: F.abs(x - F.col("centre")))
    )
    return (
        vendor_days.withColumn(
            "value", (F.col("gmv_rides") * scale_factor).cast("bigint")
        )
        .withColumn(
            "history", F.sort_array(F.collect_list("value").over(lookback_window))
        )
        .filter(F.size("history") >= min_history)
        .withColumn("centre", _median(F.col("history")))
        # Explode a single-element array to block pushdown of the filter below, which would repeat the sort.
        .withColumn("distances", F.explode(F.array(abs_deviations)))
        .withColumn("width", _median(F.col("distances")))
        .filter(F.abs(residual) > mad_threshold * F.nullif("width", F.lit(0)))
        .select(
            *("vendor_code", "dt", "gmv_rides"),
            F.size("history").cast("bigint").alias("history_days"),
            (F.col("centre") / scale_factor).alias("baseline"),
            (F.col("width") / scale_factor).alias("spread"),
            (residual / F.col("width")).alias("deviation"),
        )
    )


def _median(sorted_values: Column) -> Column:
    """Return the median of a sorted array of even integers."""
    size = F.size(sorted_values)
    return F.shiftright(
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1)),
        1,
    )
