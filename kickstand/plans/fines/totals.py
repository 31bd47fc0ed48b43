"""Exact fine totals by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import local_month
from kickstand.functions.money import covered_by_bonus, credit, debit, money_sum, ratio
from kickstand.functions.text import normalize_comment
from kickstand.operators.salting import lookup_join
from kickstand.plans.fines.selection import (
    fines,
    is_normalized_fine,
    deduplicate_payments,
)
from kickstand.sources.scratch import materialize

_LEVELS = ("vendor", "company", "month", "total")


def build_monthly_rollup(payments: DataFrame, orgs: DataFrame) -> DataFrame:
    """Roll up fines by month, company and vendor, for vendors in `orgs`. `users` is exact at every level."""
    fines_df = fines(
        payments,
        *("account_id", "vendor_code"),
        local_month("created_utc").alias("month_start"),
        debit().alias("debit"),
        covered_by_bonus().alias("covered"),
        credit().alias("credit"),
    )
    group_keys = ("month_start", "company", "vendor_code")
    metrics = {
        "fines": F.count("*"),
        "users": F.count_distinct("account_id"),
        "fine": money_sum("debit"),
        "gmv": money_sum("covered"),
        "compensation": money_sum("credit"),
    }
    level = F.get(F.lit(list(_LEVELS)), F.bit_count(F.grouping_id()))
    return (
        lookup_join(fines_df, orgs.select("vendor_code", "company"), "vendor_code")
        .rollup(*group_keys)
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *group_keys, *metrics)
    )


def get_top_fine_reasons(
    payments: DataFrame, orgs: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` fine reasons by amount per company and month, with each reason's share of the total."""
    normalized_fines = deduplicate_payments(
        payments.filter(is_normalized_fine() & (debit() > 0)),
        "vendor_code",
        local_month("created_utc").alias("month_start"),
        normalize_comment("comment_text").alias("reason"),
        debit().alias("debit"),
    )
    reason_totals = (
        lookup_join(
            normalized_fines, orgs.select("vendor_code", "company"), "vendor_code"
        )
        .groupBy(F.struct("month_start", "company").alias("company_month"), "reason")
        .agg(F.count("*").alias("charges"), money_sum("debit").alias("fine"))
    )
    reason_totals = materialize(reason_totals)
    # With the rank as the only window function, Spark limits each task to `top_n` rows per group before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("company_month").orderBy(F.desc("fine"), "reason")
    )
    top_reasons = reason_totals.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    company_totals = reason_totals.groupBy("company_month").agg(
        F.sum("fine").alias("all_fines")
    )
    return top_reasons.join(company_totals, "company_month").select(
        "company_month.*",
        "place",
        "reason",
        "charges",
        "fine",
        ratio("fine", "all_fines").alias("share"),
    )
