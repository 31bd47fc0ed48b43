"""Predict which of a month's riders will be fined the following month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import DayRange, local_day, local_month, local_time
from kickstand.plans.fines.selection import charges
from kickstand.plans.models.logistic import with_probability
from kickstand.sources.scratch import materialize

_DAYTIME_HOURS = (6, 21)


def predict_fine_risk(payments: DataFrame, rides: DataFrame, month: date) -> DataFrame:
    """Return the ride count, next-month fine `risk` and actual `fined` label for each account that rode in `month`.

    The model trains on all earlier months whose following month has payment data, using features aggregated over each
    account's full history. Data after `month` never leaks into training or features; it only sets `fined` for evaluation.
    """
    current_month = DayRange.month_of(month)
    next_month = DayRange.month_of(month, 1)
    account_months = materialize(
        _aggregate_account_months(
            payments.filter(DayRange(end=next_month.end).holds_instant("created_utc")),
            rides.filter(DayRange(end=current_month.end).holds_instant("created_utc")),
            billed_since=payments.agg(
                F.least(F.min(local_month("created_utc")), F.lit(current_month.start))
            ).first()[0],
        )
    )
    training_df = account_months.filter(
        F.col("has_outcome") & (F.col("month") < F.lit(current_month.start))
    )
    scoring_df = account_months.filter(F.col("month") == F.lit(current_month.start))
    predictions = with_probability(
        scoring_df, training_df, _build_features(), label="fined", output="risk"
    )
    return predictions.select("account_id", "rides", "fined", "risk")


def _build_features() -> list[Column]:
    return [
        F.log("rides"),
        F.log(F.col("all_rides") / F.col("months_ridden")),
        F.log1p("charges"),
        # Per-ride rates, smoothed towards zero for accounts with few rides.
        F.col("all_charges") / (F.col("all_billed_rides") + 3),
        F.col("all_night_rides") / (F.col("all_rides") + 3),
        # The absence of fines is uninformative before payment data begins.
        F.col("billed_rides") > 0,
        F.log1p(F.datediff(F.last_day("month"), "last_ride_day")),
    ]


def _aggregate_account_months(
    payments: DataFrame, rides: DataFrame, billed_since: date
) -> DataFrame:
    """Compute monthly and cumulative activity and a next-month fine label for each account and month with rides."""
    unique_rides = (
        rides.select("ride_id", "account_id", "created_utc")
        .dropna(subset="account_id")
        .distinct()
    )
    monthly_rides = unique_rides.groupBy(
        "account_id", local_month("created_utc").alias("month")
    ).agg(
        F.count("*").alias("rides"),
        F.count_if(local_day("created_utc") >= F.lit(billed_since)).alias(
            "billed_rides"
        ),
        F.count_if(~F.hour(local_time("created_utc")).between(*_DAYTIME_HOURS)).alias(
            "night_rides"
        ),
        F.max(local_day("created_utc")).alias("last_ride_day"),
    )
    fine_charges = charges(
        payments, "account_id", local_month("created_utc").alias("month")
    )
    monthly_fines = fine_charges.groupBy("account_id", "month").agg(
        F.count("*").alias("charges")
    )
    count_columns = ["rides", "billed_rides", "night_rides", "charges"]
    account_months = monthly_rides.join(
        monthly_fines, ["account_id", "month"], "full"
    ).fillna(0, count_columns)

    account_window = Window.partitionBy("account_id").orderBy("month")
    next_month = F.add_months("month", 1)
    fined_next_month = (
        F.lead(F.when(F.col("charges") > 0, F.col("month")))
        .over(account_window)
        .eqNullSafe(next_month)
    )
    running_totals = {
        f"all_{name}": F.sum(name).over(account_window) for name in count_columns
    }
    running_totals["months_ridden"] = F.count("last_ride_day").over(account_window)
    outcomes = {
        "fined": fined_next_month,
        "has_outcome": next_month >= F.lit(billed_since),
    }
    return account_months.withColumns(running_totals | outcomes).filter(
        F.col("rides") > 0
    )
