"""Forecast next week's ride revenue per vendor from its recent level, weekly seasonality and the network trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.money import zero_if_null
from kickstand.sources.scratch import materialize

DAYS_PER_WEEK = 7
# Half-life of the exponential weights used to estimate a vendor's level.
HALF_LIFE_DAYS = 3
# Cap daily revenue at this multiple of the vendor's median to limit the impact of misplaced digits.
OUTLIER_FACTOR = 2


def forecast_revenue(vendor_days: DataFrame, last_known_day: date) -> DataFrame:
    """Return a `forecast` for the seven days after `last_known_day`, with the `actual` revenue where available.

    Only vendors that reported in the last known week are included. Trend and weekly seasonality are fitted on the
    full history, while the level is weighted towards recent days. Later rows are only used to populate `actual`.
    """
    daily = vendor_days.select(
        "vendor_code",
        "dt",
        "gmv_rides",
        F.datediff("dt", F.lit(last_known_day)).alias("day"),
    )
    daily = materialize(
        _with_clipped_revenue(
            daily.filter(
                F.col("dt") <= F.date_add(F.lit(last_known_day), DAYS_PER_WEEK)
            )
        )
    )
    history = daily.filter(F.col("day") <= 0)
    trend = _fit_network_trend(history)

    weight = F.when(F.col("revenue") > 0, F.pow(2.0, F.col("day") / HALF_LIFE_DAYS))
    level = F.try_divide(
        F.sum(weight * F.col("revenue") / (trend * F.col("habit"))), F.sum(weight)
    )
    seasonal_factors = (
        F.coalesce(F.max(F.when(_weekday() == day, F.col("habit"))), F.lit(1.0))
        for day in range(DAYS_PER_WEEK)
    )
    vendors = (
        _with_vendor_seasonality(history, trend)
        .groupBy("vendor_code")
        .agg(
            zero_if_null(level).alias("level"),
            F.array(*seasonal_factors).alias("habits"),
            (F.max_by("gmv_rides", "day") == 0).alias("is_idle"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("last_day") > -DAYS_PER_WEEK)
    )
    # Idle periods last for days, so forecast zero for vendors whose latest revenue is zero.
    forecast = F.when(F.col("is_idle"), 0.0).otherwise(
        F.col("level") * trend * F.get("habits", _weekday())
    )
    horizon = vendors.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK)))
    )
    return horizon.join(daily, ["vendor_code", "day"], "left").select(
        "vendor_code",
        F.date_add(F.lit(last_known_day), F.col("day")).alias("dt"),
        F.col("gmv_rides").alias("actual"),
        forecast.alias("forecast"),
    )


def _with_clipped_revenue(daily: DataFrame) -> DataFrame:
    """Add `typical`, the vendor's median positive historical revenue, and `revenue`, clipped from 0 to a multiple of it."""
    positive_revenue = F.when(
        (F.col("day") <= 0) & (F.col("gmv_rides") > 0),
        F.col("gmv_rides").cast("double"),
    )
    with_median = daily.withColumn(
        "typical", F.median(positive_revenue).over(Window.partitionBy("vendor_code"))
    )
    return with_median.withColumn(
        "revenue",
        F.least(zero_if_null(positive_revenue), OUTLIER_FACTOR * F.col("typical")),
    )


def _weekday() -> Column:
    return F.pmod("day", F.lit(DAYS_PER_WEEK))


def _with_vendor_seasonality(history: DataFrame, trend: Column) -> DataFrame:
    """Add `habit`, the vendor's weekday factor relative to the network. It is shrunk towards 1 for short histories."""
    vendor_window = Window.partitionBy("vendor_code")
    weekday_window = Window.partitionBy("vendor_code", _weekday())
    log_ratio = F.log(F.col("revenue") / trend)
    centred = history.withColumn(
        "departure", log_ratio - F.avg(log_ratio).over(vendor_window)
    )
    residual_sum = F.sum("departure").over(weekday_window)
    week_count = F.count("departure").over(weekday_window)
    return centred.withColumn(
        "habit", F.exp(zero_if_null(residual_sum) / (week_count + 1))
    )


def _fit_network_trend(history: DataFrame) -> Column:
    """Fit a log-linear trend with weekday effects and return the network's relative revenue as a function of `day`."""
    log_ratio = F.log(F.col("revenue") / F.col("typical"))
    weekday_stats = (
        history.filter(F.col("revenue") > 0)
        .groupBy(_weekday().alias("weekday"))
        .agg(
            F.avg(log_ratio).alias("lift"),
            F.avg("day").alias("day"),
            F.regr_sxy(log_ratio, "day").alias("sxy"),
            F.regr_sxx(log_ratio, "day").alias("sxx"),
        )
        .collect()
    )
    slope = sum(row["sxy"] for row in weekday_stats) / (
        sum(row["sxx"] for row in weekday_stats) or 1
    )
    intercepts = {
        row["weekday"]: row["lift"] - slope * row["day"] for row in weekday_stats
    }
    return F.exp(
        F.get(
            F.lit([intercepts.get(day, 0.0) for day in range(DAYS_PER_WEEK)]),
            _weekday(),
        )
        + slope * F.col("day")
    )
