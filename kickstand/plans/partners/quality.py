"""Data quality checks for the digest's inputs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.functions.money import MONEY_TYPE, money_sum, zero_if_null
from kickstand.plans.partners.kpis import (
    AMOUNT_METRICS,
    COUNT_METRICS,
    FRANCHISE_TYPES,
    has_company_type,
)
from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.tables import PartitionedTable


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Comparisons with null pass, but `parts_mismatch` treats null as 0."""
    return {
        "missing_key": F.col("company").isNull() | F.col("vendor_code").isNull(),
        "negative_value": (F.least(*COUNT_METRICS) < 0)
        | (F.least(*AMOUNT_METRICS) < 0),
        "fleet_order": (F.col("fleet_avail") > F.col("fleet_work"))
        | (F.col("fleet_work") > F.col("fleet_total")),
        "rides_without_users": (F.col("paid_rides") > 0) & (F.col("active_users") == 0),
        "parts_mismatch": zero_if_null("gmv_rides")
        != zero_if_null("cash")
        + zero_if_null("paid_bonus")
        + zero_if_null("free_bonus"),
    }


def validate_metrics(
    oper_metrics: DataFrame, location: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Split the rows in `days` into `accepted` and `quarantine` tables under `location`, and count violations per day.

    A quarantined row lists every rule it fails in `faults`. Revalidating a day overwrites it in both tables.
    """
    spark = oper_metrics.sparkSession
    rules = build_validation_rules()
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    validated = oper_metrics.filter(days.holds_day("dt")).withColumn(
        "faults", violations
    )
    is_rejected = F.greatest(*rules.values())

    accepted = PartitionedTable(
        spark, f"{location}/accepted", SCHEMAS["oper_metrics"], "dt"
    )
    quarantine = PartitionedTable(
        spark,
        f"{location}/quarantine",
        f"{SCHEMAS['oper_metrics']}, faults array<string>",
        "dt",
    )
    accepted.replace_days(validated.filter(~is_rejected), days)
    quarantine.replace_days(validated.filter(is_rejected), days)

    stored = (
        accepted.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .filter(days.holds_day("dt"))
    )
    return stored.groupBy("dt").agg(
        F.count_if(F.col("faults").isNull()).alias("accepted"),
        F.count("faults").alias("rejected"),
        *(F.count_if(F.array_contains("faults", name)).alias(name) for name in rules),
    )


def find_pass_leakage(
    oper_metrics: DataFrame,
    minute_pass: DataFrame,
    company_types: Collection[str] = FRANCHISE_TYPES,
) -> DataFrame:
    """Find vendor-days whose pass sales are missing from or duplicated in the digest, with the reason in `issue`."""
    sales = minute_pass.groupBy("dt", "vendor_code").agg(
        F.count("*").alias("sale_rows"), money_sum("gmv_pass").alias("sold")
    )
    # Wrap the company in a struct so that count_distinct also counts a null company.
    digest_company = F.when(has_company_type(company_types), F.struct("company"))
    listings = oper_metrics.groupBy("dt", "vendor_code").agg(
        F.count_distinct(digest_company).alias("listings")
    )
    company_count = zero_if_null("listings")
    issue = (
        F.when(company_count > 1, "repeated")
        .when(F.col("vendor_code").isNull(), "no_vendor")
        .when(F.col("listings").isNotNull(), "other_type")
        .otherwise("no_metrics")
    )
    return (
        sales.join(listings, ["dt", "vendor_code"], "left")
        .filter(company_count != 1)
        .select(
            *sales.columns,
            company_count.alias("companies"),
            (F.col("sold") * company_count).cast(MONEY_TYPE).alias("shown"),
            issue.alias("issue"),
        )
    )
