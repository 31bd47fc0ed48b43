"""Payment aggregations across all payment types."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import MONTH_PERIODS, day_start_utc, local_day
from kickstand.functions.money import credit, debit, money_sum, zero_if_null
from kickstand.plans.fines.selection import deduplicate_payments
from kickstand.sources.cache import load_or_compute


def summarize_accounts(payments: DataFrame) -> DataFrame:
    """Return the payment count and total debit for each account."""
    deduplicated = deduplicate_payments(
        payments.dropna(subset="account_id"), "account_id", debit().alias("debit")
    )
    return deduplicated.groupBy("account_id").agg(
        F.count("*").alias("payments"), money_sum("debit").alias("debit")
    )


def get_cached_summary_totals(
    payments: DataFrame, cache_path: str | None = None
) -> DataFrame:
    """Return the account summary's grand totals. `origin` shows whether it was computed or read from `cache_path`."""
    summary, origin = load_or_compute(
        payments.sparkSession, lambda: summarize_accounts(payments), cache_path
    )
    return summary.agg(
        F.lit(origin).alias("origin"),
        F.count("*").alias("accounts"),
        zero_if_null(F.sum("payments")).alias("payments"),
        money_sum("debit").alias("debit"),
    )


def compute_period_totals(
    payments: DataFrame,
    anchors: Collection[date],
    period_names: Collection[str] = tuple(MONTH_PERIODS),
) -> DataFrame:
    """Aggregate payments by vendor for this month, last month and the half month, relative to each anchor date."""
    if not anchors:
        raise ValueError("give at least one anchor day")
    periods = F.array(
        *(
            F.struct(F.lit(anchor), F.lit(name), *MONTH_PERIODS[name](F.lit(anchor)))
            for anchor in sorted(set(anchors))
            for name in period_names
        )
    ).cast(
        "array<struct<anchor: date, period_name: string, first_day: date, last_day: date>>"
    )
    start_utc = day_start_utc(F.array_min(periods["first_day"]))
    end_utc = day_start_utc(F.date_add(F.array_max(periods["last_day"]), 1))
    deduplicated = deduplicate_payments(
        payments.filter(
            (F.col("created_utc") >= start_utc) & (F.col("created_utc") < end_utc)
        ),
        *("account_id", "vendor_code"),
        local_day("created_utc").alias("day"),
        debit().alias("debit"),
        credit().alias("credit"),
    )
    return (
        deduplicated.select("*", F.inline(periods))
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("anchor", "period_name", "vendor_code", "first_day", "last_day")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("account_id").alias("accounts"),
            money_sum("debit").alias("debit"),
            money_sum("credit").alias("credit"),
        )
    )
