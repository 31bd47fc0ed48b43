"""Classify debits by amount and timing to detect fines that keyword matching on the comment misses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import DayRange, seconds_between
from kickstand.functions.money import MONEY_TYPE, debit
from kickstand.operators.asof import asof_join
from kickstand.plans.fines.selection import is_fine, deduplicate_payments
from kickstand.plans.models.logistic import with_probability
from kickstand.sources.scratch import materialize

# Fines are round amounts from a fixed tariff, while fares are metered and pass prices end in 9.
ROUND_AMOUNT_DIVISORS = (1, 5, 25, 50, 100)
AMOUNT_THRESHOLDS = (100, 150, 200, 300, 600, 1500)
# Fares are charged within minutes of the ride start and fines within hours. Pass purchases are independent of rides.
MINUTES_AFTER_RIDE_THRESHOLDS = (2, 5, 15, 30, 60, 240, 1440)


def score_debits(payments: DataFrame, rides: DataFrame, first_day: date) -> DataFrame:
    """Return each debit from `first_day` onwards with a `score`, its probability of being a fine.

    The model is trained on earlier debits that have a comment, labelled by whether it mentions a fine. A high score
    where `has_keyword` is not true indicates a fine that the report probably misses.
    """
    has_keyword = F.when(F.trim("comment_text") != "", is_fine("unicode"))
    debits = deduplicate_payments(
        payments.filter(debit() > 0),
        *("account_id", "created_utc"),
        debit().cast(MONEY_TYPE).alias("debit"),
        has_keyword.alias("has_keyword"),
    )
    ride_starts = rides.select("account_id", F.col("created_utc").alias("ride_utc"))
    joined = asof_join(
        materialize(debits),
        ride_starts,
        ["account_id"],
        "created_utc",
        "ride_utc",
        ["ride_utc"],
        "left",
    )
    debits = materialize(joined)

    is_recent = DayRange(first_day).holds_instant("created_utc")
    train_df = debits.filter(~is_recent & F.col("has_keyword").isNotNull())
    scored = with_probability(
        debits.filter(is_recent),
        train_df,
        _build_features(),
        label="has_keyword",
        output="score",
    )
    return scored.select("payment_id", "debit", "has_keyword", "score")


def _build_features() -> list[Column]:
    amount = F.col("debit").cast("double")
    minutes_after_ride = F.coalesce(
        seconds_between("ride_utc", "created_utc") / 60, F.lit(float("inf"))
    )
    return [
        *(amount % divisor == 0 for divisor in ROUND_AMOUNT_DIVISORS),
        amount % 10 == 9,
        *(amount >= threshold for threshold in AMOUNT_THRESHOLDS),
        *(
            minutes_after_ride >= threshold
            for threshold in MINUTES_AFTER_RIDE_THRESHOLDS
        ),
    ]
