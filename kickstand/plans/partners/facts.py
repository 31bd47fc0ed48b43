"""Derive the digest's two inputs from warehouse facts, to fill in for missing vendor metrics or verify reported ones.

Amounts are attributed to the payment's day and vendor, so daily revenue depends only on that day's payments. Refunds
that have the same payment type as the original charge are subtracted.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, ONE_DAY, DayRange, local_day
from kickstand.functions.money import MONEY_TYPE, credit, debit, money_sum, zero_if_null
from kickstand.operators.frames import collect_distinct_values, repartition_by_keys
from kickstand.operators.salting import bloom_prefilter, lookup_join
from kickstand.plans.fines.selection import deduplicate_payments
from kickstand.plans.fleet.states import compute_end_of_day_fleet
from kickstand.plans.fleet.usage import join_ride_details
from kickstand.plans.partners.kpis import AMOUNT_METRICS, COUNT_METRICS, FRANCHISE_TYPES
from kickstand.plans.partners.outbox import (
    write_outbox,
    open_outbox,
    report_companies_without_metrics,
)
from kickstand.plans.partners.recipients import ChatColumn
from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables

PAYMENT_TYPES = ("ride", "pass", "top_up", "promo", "manual")

_VENDOR_DAY_KEY = ["dt", "vendor_code"]
_PAYMENT_AMOUNTS = ("debit_bonus", "debit_fiat", "credit_bonus", "credit_fiat")


def aggregate_payments(tables: Tables, days: DayRange, *extra_keys: str) -> DataFrame:
    """Aggregate fares, passes and debits of unknown type by day, vendor, `payment_type` and `extra_keys`."""
    payment_type = F.col("payment_type")
    is_debit = F.col("net") > 0
    is_untyped = ~F.coalesce(payment_type.isin(*PAYMENT_TYPES), F.lit(False)) & is_debit
    return (
        _enrich_payments(tables, days)
        .filter(payment_type.isin("ride", "pass") | is_untyped)
        .groupBy(*_VENDOR_DAY_KEY, "payment_type", *extra_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("net", "cash", "debit_granted")),
            F.count_if(is_debit).alias("debits"),
            F.count_if(F.col("net") < 0).alias("refunds"),
        )
    )


def derive_metrics(
    tables: Tables, days: DayRange = ALL_DAYS, totals: DataFrame | None = None
) -> DataFrame:
    """Derive the `oper_metrics` columns per day and vendor. Open bounds default to the first and last payment days.

    Fleet counts are end-of-day snapshots. User and ride counts come from the day's rides, where a paid ride is one
    with a positive price. Debits of unknown type may or may not be fares, so they are reported as `untyped_debits`
    and `untyped_amount`. Vendors missing from `orgs` are kept with a null company.

    Pass `totals` to reuse the output of `aggregate_payments` for the same days.
    """
    days = _resolve_range_bounds(days, tables["payments"])
    totals = aggregate_payments(tables, days) if totals is None else totals
    rides = days.rows_in(tables["rides"])
    rides = rides.select("ride_id", "account_id", local_day("created_utc").alias("dt"))
    rides = _materialize_if_single_day(rides, days)
    details = bloom_prefilter(tables["ride_details"], rides, "ride_id")
    ride_metrics = join_ride_details(rides, details, "vendor_code", "price").groupBy(
        *_VENDOR_DAY_KEY
    )
    ride_metrics = ride_metrics.agg(
        F.count_distinct("account_id").alias("active_users"),
        F.count_if(F.col("price") > 0).alias("paid_rides"),
    )

    is_fare, is_pass = (
        F.col("payment_type").eqNullSafe(payment_type)
        for payment_type in ("ride", "pass")
    )
    free_bonus = zero_if_null("debit_granted")
    amount_exprs = {
        "gmv_rides": F.col("net"),
        "cash": F.col("cash"),
        "free_bonus": free_bonus,
    }
    amount_exprs["paid_bonus"] = F.col("net") - F.col("cash") - free_bonus
    revenue = totals.filter(~is_pass).select(
        *_VENDOR_DAY_KEY,
        *(F.when(is_fare, expr).alias(name) for name, expr in amount_exprs.items()),
        F.when(~is_fare, F.col("debits")).alias("untyped_debits"),
        F.when(~is_fare, F.col("net")).alias("untyped_amount"),
    )

    metrics = compute_end_of_day_fleet(
        tables["vehicle_states"], days, ride_metrics, revenue
    )
    metrics = metrics.withColumns(
        {
            name: F.col(name).cast(MONEY_TYPE)
            for name in (*AMOUNT_METRICS, "untyped_amount")
        }
    )
    owners = lookup_join(
        tables["orgs"].select("vendor_code", "company"),
        tables["companies"],
        "company",
        "left",
    )
    return lookup_join(materialize(metrics), owners, "vendor_code", "left").select(
        "dt",
        "company",
        "vendor_code",
        "company_type",
        *COUNT_METRICS,
        *AMOUNT_METRICS,
        "untyped_debits",
        "untyped_amount",
    )


def derive_pass_revenue(
    tables: Tables, days: DayRange = ALL_DAYS, totals: DataFrame | None = None
) -> DataFrame:
    """Derive the `minute_pass` columns per day and vendor, along with sale, refund and buyer counts.

    See `derive_metrics` for `totals`. The `buyers` column is only included if `totals` is grouped by `account_id`.
    """
    totals = (
        aggregate_payments(tables, days, "account_id") if totals is None else totals
    )
    agg_exprs = [
        money_sum("net").alias("gmv_pass"),
        zero_if_null(F.sum("debits")).alias("passes_sold"),
        zero_if_null(F.sum("refunds")).alias("passes_refunded"),
    ]
    if "account_id" in totals.columns:
        agg_exprs.append(
            F.count(F.when(F.col("debits") > 0, F.col("account_id"))).alias("buyers")
        )
    return (
        totals.filter(F.col("payment_type") == "pass")
        .groupBy(*_VENDOR_DAY_KEY)
        .agg(*agg_exprs)
    )


class DerivedDigestPipeline:
    """Build the digest without vendor-reported metrics. Both derived tables and the outbox share one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.metrics, self.passes = (
            PartitionedTable(spark, f"{location}/{name}", SCHEMAS[name], "dt")
            for name in ("oper_metrics", "minute_pass")
        )
        self.outbox = open_outbox(spark, f"{location}/outbox")

    def run(
        self,
        tables: Tables,
        days: DayRange = ALL_DAYS,
        company_types: Collection[str] = FRANCHISE_TYPES,
        chat_column: ChatColumn = "chat_id",
    ) -> DataFrame:
        """Overwrite `days` in all three tables. Return the enabled companies missing metrics on any of those days."""
        totals = materialize(aggregate_payments(tables, days))
        self.metrics.replace_days(derive_metrics(tables, days, totals), days)
        self.passes.replace_days(derive_pass_revenue(tables, days, totals), days)
        derived_tables = ChainMap(
            {"oper_metrics": self.metrics.read(), "minute_pass": self.passes.read()},
            tables,
        )
        write_outbox(derived_tables, self.outbox, days, company_types, chat_column)
        stored_metrics = derived_tables["oper_metrics"].filter(days.holds_day("dt"))
        report_days = (
            days.days()
            if days.start and days.end
            else collect_distinct_values(stored_metrics, "dt")
        )
        return report_companies_without_metrics(
            derived_tables, report_days, company_types, chat_column
        )


def _enrich_payments(tables: Tables, days: DayRange) -> DataFrame:
    """Deduplicate the payments in `days`, left join their details, and add the `net` debit and its `cash` portion."""
    payments = days.rows_in(tables["payments"])
    columns = local_day("created_utc").alias("dt"), *(
        zero_if_null(name).alias(name) for name in _PAYMENT_AMOUNTS
    )
    payments = _materialize_if_single_day(
        payments.select("payment_id", "account_id", "vendor_code", *columns), days
    )
    details = repartition_by_keys(
        bloom_prefilter(tables["payment_details"], payments, "payment_id"), "payment_id"
    )
    deduped = deduplicate_payments(
        repartition_by_keys(payments, "payment_id"),
        "account_id",
        *_VENDOR_DAY_KEY,
        *_PAYMENT_AMOUNTS,
    )
    joined = deduped.join(
        deduplicate_payments(details, "payment_type", "debit_granted"),
        "payment_id",
        "left",
    )
    # Decimals with precision above 18 take three times the space, so combine the amounts only after the join.
    return joined.withColumns(
        {"net": debit() - credit(), "cash": F.col("debit_fiat") - F.col("credit_fiat")}
    )


def _materialize_if_single_day(facts: DataFrame, days: DayRange) -> DataFrame:
    """Materialize a single day's facts, which is cheaper than scanning all history for both the key filter and join."""
    return (
        materialize(facts)
        if days.start and days == DayRange.single(days.start)
        else facts
    )


def _resolve_range_bounds(days: DayRange, payments: DataFrame) -> DayRange:
    """Fill open bounds from the first and last payment days in the range. Return an empty range if there are none."""
    if days.start and days.end:
        return days
    day = local_day("created_utc")
    first_day, last_day = days.rows_in(payments).agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return DayRange(date.today(), date.today())
    return DayRange(days.start or first_day, days.end or last_day + ONE_DAY)
