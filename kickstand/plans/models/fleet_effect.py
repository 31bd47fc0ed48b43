"""Estimate the marginal effect of an additional available vehicle on each vendor's paid rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import ratio

_SATURDAY = 5


def fit_fleet_effect(vendor_days: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit paid_rides = intercept + per_vehicle * fleet_avail + weekend_lift * is_weekend per vendor by least squares.

    With a shared slope and separate weekday and weekend intercepts, the fit has a closed form based on per-group sums.
    The sums are exact, so vendors with zero variance in fleet size are detected and excluded.
    """
    x, y = (F.col(name).cast("decimal(14,0)") for name in ("fleet_avail", "paid_rides"))
    day_count = F.count("*")
    day_type_stats = (
        vendor_days.filter(F.col("paid_rides") > 0)
        .groupBy("vendor_code", (F.weekday("dt") >= _SATURDAY).alias("is_weekend"))
        .agg(
            day_count.alias("days"),
            ratio(F.sum(x), day_count).alias("mean_x"),
            ratio(F.sum(y), day_count).alias("mean_y"),
            ratio(day_count * F.sum(x * x) - F.sum(x) * F.sum(x), day_count).alias(
                "sxx"
            ),
            ratio(day_count * F.sum(x * y) - F.sum(x) * F.sum(y), day_count).alias(
                "sxy"
            ),
        )
    )
    slope = ratio(F.sum("sxy"), F.sum("sxx"))

    def compute_intercept(is_weekend: bool) -> Column:
        mean_x, mean_y = (
            F.max(F.when(F.col("is_weekend") == is_weekend, F.col(name)))
            for name in ("mean_x", "mean_y")
        )
        return mean_y - slope * mean_x

    coefficients = day_type_stats.groupBy("vendor_code").agg(
        F.sum("days").alias("n_days"),
        compute_intercept(False).alias("intercept"),
        slope.alias("per_vehicle"),
        (compute_intercept(True) - compute_intercept(False)).alias("weekend_lift"),
    )
    return coefficients.filter(
        (F.col("n_days") >= min_days) & F.col("weekend_lift").isNotNull()
    )
