"""Entry points that fit and apply the models to the tables in a warehouse directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.models.anomalies import flag_anomalies
from kickstand.plans.models.fine_risk import predict_fine_risk
from kickstand.plans.models.fleet_effect import fit_fleet_effect
from kickstand.plans.models.forecast import forecast_revenue
from kickstand.plans.models.missed_fines import score_debits
from kickstand.plans.models.segments import segment_vendors
from kickstand.plans.partners.kpis import aggregate_vendor_days
from kickstand.sources.warehouse import Warehouse, read_table


def fine_risk_model(
    spark: SparkSession, data_dir: str, month: date = date(2024, 10, 1)
) -> DataFrame:
    """Return each rider in `month` with the predicted risk of a fine in the next month and the actual outcome."""
    tables = Warehouse(spark, data_dir)
    predictions = predict_fine_risk(tables["payments"], tables["rides"], month)
    return predictions.withColumnRenamed("rides", f"{month:%B}_rides".lower())


def missed_fine_classifier(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 11, 1)
) -> DataFrame:
    """Estimate the probability that each debit from `first_day` onwards is a fine, without using its comment."""
    tables = Warehouse(spark, data_dir)
    return score_debits(tables["payments"], tables["rides"], first_day)


def vendor_gmv_forecast(
    spark: SparkSession, data_dir: str, last_known_day: date = date(2024, 11, 23)
) -> DataFrame:
    """Return forecast and actual ride revenue per franchise vendor for the week after `last_known_day`."""
    return forecast_revenue(
        aggregate_vendor_days(read_table(spark, data_dir, "oper_metrics")),
        last_known_day,
    )


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster franchise vendors into four peer groups by their KPI ratios."""
    return segment_vendors(read_table(spark, data_dir, "oper_metrics"))


def fleet_ride_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's marginal paid rides per additional available vehicle, controlling for weekends."""
    return fit_fleet_effect(
        aggregate_vendor_days(read_table(spark, data_dir, "oper_metrics"))
    )


def vendor_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose ride revenue deviates sharply from the vendor's recent baseline."""
    return flag_anomalies(
        aggregate_vendor_days(read_table(spark, data_dir, "oper_metrics"))
    )
