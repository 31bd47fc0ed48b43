"""Cluster vendors into peer groups so that a partner's KPI ratios are compared with those of similar vendors."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import zero_if_null, ratio
from kickstand.plans.partners.kpis import has_company_type
from kickstand.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
# Ratio name -> (numerator, denominator).
PROFILE_RATIOS = {
    "rides_by_oper": ("paid_rides", "fleet_work"),
    "ride_gmv_by_oper": ("gmv_rides", "fleet_work"),
    "avail_by_oper": ("fleet_avail", "fleet_work"),
    "rides_by_user": ("paid_rides", "active_users"),
}


def build_vendor_profiles(oper_metrics: DataFrame) -> DataFrame:
    """Compute all-time ratios for each franchise vendor that has a non-null code and has had vehicles and users."""
    ratios = (
        ratio(zero_if_null(F.sum(num)), F.sum(denom)).alias(name)
        for name, (num, denom) in PROFILE_RATIOS.items()
    )
    has_operated = (F.sum("fleet_work") > 0) & (F.sum("active_users") > 0)
    by_vendor = (
        oper_metrics.filter(has_company_type())
        .dropna(subset="vendor_code")
        .groupBy("vendor_code")
    )
    return (
        by_vendor.agg(*ratios, has_operated.alias("has_operated"))
        .filter("has_operated")
        .drop("has_operated")
    )


def segment_vendors(
    oper_metrics: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each vendor profile a `segment` using k-means on standardised ratios, keeping the lowest-cost run."""
    profiles = materialize(build_vendor_profiles(oper_metrics))
    if profiles.select(*PROFILE_RATIOS).distinct().limit(2).count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(PROFILE_RATIOS), outputCol="ratios"
    ).transform(profiles)
    scaled = (
        StandardScaler(inputCol="ratios", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    k_means = KMeans(k=num_segments, maxIter=MAX_ITERATIONS, predictionCol="segment")
    models = (k_means.setSeed(seed).fit(scaled) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "the segments had not converged after %d iterations", MAX_ITERATIONS
        )
    return best_model.transform(scaled).select(*profiles.columns, "segment")
