"""Evaluate models on a holdout period and check that holdout data does not leak into training."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kickstand.definitions import expand_sql_references
from kickstand.functions.clock import DayRange
from kickstand.plans.models import queries
from kickstand.plans.models.fine_risk import predict_fine_risk
from kickstand.plans.models.fleet_effect import fit_fleet_effect
from kickstand.plans.models.forecast import forecast_revenue
from kickstand.plans.models.missed_fines import score_debits
from kickstand.plans.models.segments import PROFILE_RATIOS, segment_vendors
from kickstand.plans.partners.kpis import aggregate_vendor_days
from kickstand.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.rows import DEFAULT_DATE, make_metric, make_payment, make_ride, table

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)
SAMPLES = ["sf0.01", "sf0.1"]

RIDER_OUTCOMES_SQL = """
    SELECT account_id, count(DISTINCT ride_id) AS october_rides,
           (account_id IN (SELECT account_id FROM $charged_fines WHERE month_start = '2024-11-01')) IS TRUE AS fined
    FROM rides
    WHERE account_id IS NOT NULL AND strftime(created_utc + INTERVAL 3 HOUR, '%Y-%m') = '2024-10'
    GROUP BY account_id
"""
RECENT_DEBITS_SQL = """
    SELECT payment_id, debit, CASE WHEN trim(comment_text, ' ') <> '' THEN is_fine_in_any_case END AS has_keyword
    FROM $distinct_payments WHERE debit > 0 AND local_day >= DATE '2024-11-01'
"""
NEXT_WEEK_SQL = """
    WITH ahead AS (
        SELECT DISTINCT vendor_code, DATE '2024-11-24' + unnest(range(7))::INTEGER AS dt
        FROM $franchise_vendor_days WHERE dt BETWEEN '2024-11-17' AND '2024-11-23'
    )
    SELECT vendor_code, dt, gmv_rides AS actual FROM ahead LEFT JOIN $franchise_vendor_days USING (vendor_code, dt)
"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_fine_risk_meets_auc_and_calibration_thresholds(spark, data_root, sample):
    result_df = queries.fine_risk_model(spark, str(data_root / sample))
    assert_matches_sql(
        result_df.drop("risk"),
        expand_sql_references(RIDER_OUTCOMES_SQL),
        str(data_root / sample),
    )
    risks_pdf = result_df.toPandas()
    assert risks_pdf.risk.between(0, 1).all()
    assert compute_roc_auc(risks_pdf.fined, risks_pdf.risk) >= 0.60
    assert risks_pdf.risk.mean() == pytest.approx(risks_pdf.fined.mean(), abs=0.10)


def test_fine_risk_has_no_leakage_from_target_month(spark, awkward_dir):
    fact_dfs = [Warehouse(spark, awkward_dir)[name] for name in ("payments", "rides")]
    history_dfs = [
        df.where(DayRange(end=NOVEMBER).holds_instant("created_utc")) for df in fact_dfs
    ]
    result_df = predict_fine_risk(*fact_dfs, OCTOBER).withColumnRenamed(
        "rides", "october_rides"
    )
    assert_matches_sql(
        result_df.drop("risk"), expand_sql_references(RIDER_OUTCOMES_SQL), awkward_dir
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("fined")),
        collect_sorted_rows(predict_fine_risk(*history_dfs, OCTOBER).drop("fined")),
    )


def test_fine_risk_and_forecast_use_oldest_rows(spark, data_root):
    warehouse = Warehouse(spark, str(data_root / "sf0.01"))
    payments_df, rides_df, metrics_df = (
        warehouse[name] for name in ("payments", "rides", "oper_metrics")
    )
    later_rides_df = rides_df.where("created_utc > '2024-07-02'")
    later_metrics_df = metrics_df.where("dt > '2024-09-01'")
    risk_dfs = [
        predict_fine_risk(payments_df, df, OCTOBER) for df in (rides_df, later_rides_df)
    ]
    forecast_dfs = [
        forecast_revenue(aggregate_vendor_days(df), date(2024, 11, 23))
        for df in (metrics_df, later_metrics_df)
    ]
    for result_dfs in (risk_dfs, forecast_dfs):
        with_oldest, without_oldest = (
            [row[-1] for row in collect_sorted_rows(df)] for df in result_dfs
        )
        assert len(without_oldest) == len(
            with_oldest
        ) and without_oldest != pytest.approx(with_oldest, rel=1e-4)


@pytest.mark.parametrize(
    ("earlier_rides", "fines", "risk"),
    [
        ([], [], 0.5),
        (["2023-12-05 08:00"], [], 0.0),
        (["2023-12-05 08:00"], ["09:00"], 1.0),
    ],
    ids=["no_examples", "nobody_fined", "everybody_fined"],
)
def test_fine_risk_handles_empty_or_single_class_training_data(
    spark, caplog, earlier_rides, fines, risk
):
    rides_df = table(
        spark, "rides", [make_ride(time) for time in [*earlier_rides, "08:00"]]
    )
    payments_df = table(spark, "payments", [make_payment(time) for time in fines])
    assert collect_sorted_rows(
        predict_fine_risk(payments_df, rides_df, DEFAULT_DATE)
    ) == [(1, 1, False, risk)]
    assert ("no examples" in caplog.text) == (not earlier_rides)


@pytest.mark.parametrize("sample", SAMPLES)
def test_missed_fine_classifier_meets_auc_threshold(spark, data_root, sample):
    scored_pdf = queries.missed_fine_classifier(
        spark, str(data_root / sample)
    ).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="has_keyword")
    assert (
        compute_roc_auc(labelled_pdf.has_keyword.astype(bool), labelled_pdf.score)
        >= 0.88
    )


def test_debit_scores_have_no_leakage_from_holdout_comments(spark, awkward_dir):
    payments_df, rides_df = (
        Warehouse(spark, awkward_dir)[name] for name in ("payments", "rides")
    )
    is_before_cutoff = DayRange(end=NOVEMBER).holds_instant("created_utc")
    relabelled_df = payments_df.withColumn(
        "comment_text",
        F.when(is_before_cutoff, F.col("comment_text")).otherwise("штраф"),
    )
    scored_df, rescored_df = (
        score_debits(df, rides_df, NOVEMBER) for df in (payments_df, relabelled_df)
    )
    assert_matches_sql(
        scored_df.drop("score"), expand_sql_references(RECENT_DEBITS_SQL), awkward_dir
    )
    assert_same_rows(
        collect_sorted_rows(scored_df.drop("has_keyword")),
        collect_sorted_rows(rescored_df.drop("has_keyword")),
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_forecast_outperforms_mean_and_seasonal_naive_baselines(
    spark, data_root, sample
):
    data_dir = str(data_root / sample)
    result_df = queries.vendor_gmv_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast"), expand_sql_references(NEXT_WEEK_SQL), data_dir
    )
    with connect_duckdb(data_dir) as connection:
        connection.register("predicted", result_df.toArrow())
        errors_sql = """
            WITH days AS (SELECT * FROM $franchise_vendor_days WHERE dt <= '2024-11-23')
            SELECT sum(abs(actual - forecast)), sum(abs(actual - mean)), sum(abs(actual - coalesce(d.gmv_rides, 0))),
                   bool_and((isfinite(forecast) AND forecast >= 0) IS TRUE)
            FROM predicted AS p
            JOIN (SELECT vendor_code, avg(gmv_rides) AS mean FROM days GROUP BY ALL) USING (vendor_code)
            LEFT JOIN days AS d ON d.vendor_code = p.vendor_code AND d.dt = p.dt - 7
        """
        forecast_error, mean_baseline_error, seasonal_naive_error, all_valid = (
            connection.sql(expand_sql_references(errors_sql)).fetchall()[0]
        )
    assert all_valid
    assert forecast_error < min(mean_baseline_error, seasonal_naive_error)


def test_forecast_has_no_leakage_from_target_week(spark, awkward_dir):
    vendor_days_df = aggregate_vendor_days(
        Warehouse(spark, awkward_dir)["oper_metrics"]
    )
    cutoff = date(2024, 11, 10)
    forecasts = collect_sorted_rows(
        forecast_revenue(vendor_days_df, cutoff).drop("actual")
    )
    assert all(0 <= forecast < float("inf") for _, _, forecast in forecasts)
    assert_same_rows(
        forecasts,
        collect_sorted_rows(
            forecast_revenue(vendor_days_df.where(F.col("dt") <= cutoff), cutoff).drop(
                "actual"
            )
        ),
    )


def test_forecast_captures_weekly_seasonality(spark):
    days = [DEFAULT_DATE - timedelta(days=offset) for offset in range(28)]
    rows = [
        make_metric(dt=day, gmv_rides=150 if day.weekday() > 4 else 100) for day in days
    ]
    metrics_df = table(spark, "oper_metrics", rows)
    forecasts = [
        row[3]
        for row in collect_sorted_rows(
            forecast_revenue(aggregate_vendor_days(metrics_df), DEFAULT_DATE)
        )
    ]
    assert forecasts == pytest.approx([100, 100, 100, 150, 150, 100, 100])


@pytest.mark.parametrize("sample", SAMPLES)
def test_segments_have_low_within_cluster_variance(spark, data_root, sample):
    vendors_pdf = queries.vendor_segments(spark, str(data_root / sample)).toPandas()
    ratios = vendors_pdf[list(PROFILE_RATIOS)]
    scaled_features = (ratios - ratios.mean()) / ratios.std(ddof=0)
    centroids = scaled_features.groupby(vendors_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = np.square(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == vendors_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[vendors_pdf.index, vendors_pdf.segment].sum()
        <= np.square(scaled_features.to_numpy()).sum() / 2
    )


def test_segment_profiles(spark, awkward_dir):
    profiles_sql = """
        SELECT vendor_code, coalesce(sum(paid_rides), 0) / sum(fleet_work) AS rides_by_oper,
               coalesce(sum(gmv_rides), 0)::DOUBLE / sum(fleet_work) AS ride_gmv_by_oper,
               coalesce(sum(fleet_avail), 0) / sum(fleet_work) AS avail_by_oper,
               coalesce(sum(paid_rides), 0) / sum(active_users) AS rides_by_user
        FROM $franchise_metrics WHERE vendor_code IS NOT NULL
        GROUP BY vendor_code HAVING sum(fleet_work) > 0 AND sum(active_users) > 0
    """
    assert_matches_sql(
        queries.vendor_segments(spark, awkward_dir).drop("segment"),
        expand_sql_references(profiles_sql),
        awkward_dir,
    )


@pytest.mark.parametrize("vendors", [0, 1, 3])
def test_segmentation_handles_fewer_vendors_than_clusters(spark, vendors):
    rows = [
        make_metric(vendor_code=str(i), fleet_work=1, active_users=1)
        for i in range(vendors)
    ]
    assert (
        collect_sorted_rows(
            segment_vendors(table(spark, "oper_metrics", rows)).select("segment")
        )
        == [(0,)] * vendors
    )


def test_fleet_effect_recovers_exact_linear_coefficients(spark):
    def make_linear_metric(code, day, fleet_size):
        return make_metric(
            vendor_code=code,
            dt=day,
            fleet_avail=fleet_size,
            paid_rides=7 + 3 * fleet_size + 20 * (day.weekday() > 4),
        )

    days = [DEFAULT_DATE + timedelta(days=offset) for offset in range(14)]
    rows = [make_linear_metric("varied", day, 10**6 + day.day) for day in days] + [
        make_linear_metric("constant", day, 5) for day in days
    ]
    ((code, num_observations, *coefficients),) = collect_sorted_rows(
        fit_fleet_effect(aggregate_vendor_days(table(spark, "oper_metrics", rows)))
    )
    assert (code, num_observations, coefficients) == (
        "varied",
        14,
        pytest.approx([7, 3, 20]),
    )
