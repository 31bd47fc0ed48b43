"""Data quality checks for the fine report: exclusions, plus completeness and reconciliation of the published sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import local_day
from kickstand.functions.money import MONEY_TYPE, debit, money_sum
from kickstand.operators.asof import asof_join
from kickstand.operators.folds import total
from kickstand.operators.salting import lookup_join, with_group_totals
from kickstand.plans.fines.selection import is_fine, deduplicate_payments
from kickstand.plans.riders.rides import filter_to_known_cities
from kickstand.sources.scratch import materialize
from kickstand.sources.warehouse import Tables

_ISO_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DOTTED_SHAPE = "[0-9]{2}[.][0-9]{2}[.][0-9]{4}"


def summarize_exclusions(tables: Tables) -> DataFrame:
    """Count and sum each day's fines by `outcome`: `reported`, or the first exclusion rule that applies."""
    flagged = _with_exclusion_reason(tables)
    # Group eligible fines by account and day to find the latest. Excluded fines only need totals.
    eligible_account = F.when(F.col("dropped_for").isNull(), F.col("account_id"))
    groups = flagged.groupBy("local_day", "dropped_for", eligible_account).agg(
        F.count("*").alias("payments"),
        F.sum("debit").alias("debit"),
        F.max(F.struct("created_utc", "payment_id", "debit", "has_document")).alias(
            "latest"
        ),
    )

    def build_outcome(outcome: Column, count: Column, amount: Column) -> Column:
        return F.struct(
            F.coalesce("dropped_for", outcome).alias("outcome"),
            count.alias("n"),
            amount.alias("sum"),
        )

    latest = build_outcome(
        F.when(F.col("latest.has_document"), "reported").otherwise("no_document"),
        F.lit(1),
        F.col("latest.debit"),
    )
    superseded = build_outcome(
        F.lit("later_fine"),
        F.col("payments") - 1,
        F.col("debit") - F.col("latest.debit"),
    )
    return (
        groups.select("local_day", F.inline(F.array(latest, superseded)))
        .filter(F.col("n") > 0)
        .groupBy("local_day", "outcome")
        .agg(F.sum("n").alias("payments"), money_sum("sum").alias("debit"))
    )


def _with_exclusion_reason(tables: Tables) -> DataFrame:
    """Return all fines, matched case-insensitively, with the first row-level rule each fails in `dropped_for`."""
    candidates = deduplicate_payments(
        tables["payments"].filter(is_fine("unicode")),
        *("account_id", "vendor_code", "created_utc"),
        is_fine().alias("matches_case"),
        debit().alias("debit"),
    )
    vendors = tables["orgs"].select(
        "vendor_code", "vendor_oid", F.lit(True).alias("is_listed")
    )
    documents = tables["vendor_docs"].select(
        F.col("doc_id").alias("vendor_oid"), F.lit(True).alias("has_document")
    )
    candidates = lookup_join(
        lookup_join(candidates, vendors, "vendor_code", "left"),
        documents,
        "vendor_oid",
        "left",
    )
    candidates = materialize(candidates.drop("vendor_code", "vendor_oid"))

    rides = filter_to_known_cities(tables["rides"], tables["locations"])
    first_rides = rides.groupBy("account_id").agg(
        F.min("created_utc").alias("ride_utc")
    )
    candidates = asof_join(
        candidates,
        first_rides,
        ["account_id"],
        "created_utc",
        "ride_utc",
        ["ride_utc"],
        "left",
    )
    exclusion_reason = (
        F.when(~F.col("matches_case"), "letter_case")
        .when(F.col("is_listed").isNull(), "unknown_vendor")
        .when(F.col("account_id").isNull(), "no_account")
        .when(F.col("ride_utc").isNull(), "no_earlier_ride")
    )
    return candidates.withColumns(
        {"local_day": local_day("created_utc"), "dropped_for": exclusion_reason}
    )


def reconcile(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare published and computed report rows by `Date` and `Vendor`, for dates present in both."""
    combined = published.select(
        "Date", "Vendor", "Fine", F.lit(True).alias("is_published")
    ).union(computed.select("Date", "Vendor", "Fine", F.lit(False)))
    is_published = F.col("is_published")
    vendor_totals = combined.groupBy("Date", "Vendor").agg(
        F.count_if(is_published).alias("published_rows"),
        F.count_if(is_published & F.col("Fine").isNull()).alias("unreadable_rows"),
        money_sum(F.when(is_published, F.col("Fine"))).alias("published_fine"),
        F.count_if(~is_published).alias("computed_rows"),
        money_sum(F.when(~is_published, F.col("Fine"))).alias("computed_fine"),
    )
    with_daily_counts = with_group_totals(
        materialize(vendor_totals),
        ["Date"],
        day_published=total("published_rows"),
        day_computed=total("computed_rows"),
    )
    difference = (F.col("computed_fine") - F.col("published_fine")).cast(MONEY_TYPE)
    status = (
        F.when(F.col("computed_rows") == 0, "only_published")
        .when(F.col("published_rows") == 0, "only_computed")
        .when((difference == 0) & (F.col("unreadable_rows") == 0), "equal")
        .otherwise("differs")
    )
    overlapping = with_daily_counts.filter(
        (F.col("day_published") > 0) & (F.col("day_computed") > 0)
    )
    return overlapping.select(
        *vendor_totals.columns, difference.alias("difference"), status.alias("status")
    )


def find_sheet_gaps(sheet: DataFrame) -> DataFrame:
    """Return the problem days within a string-typed sheet's date range, each with its highest-priority `issue`.

    A day is `missing`, has `misdated` rows formatted as dd.MM.yyyy, which the daily job does not recognise as
    published, or has `repeated` (duplicate) rows.
    """
    iso_date, dotted_date = (
        F.try_to_date("Date", date_format)
        for date_format in ("yyyy-MM-dd", "dd.MM.yyyy")
    )
    is_iso, is_dotted = (
        F.col("Date").rlike(rf"\A{pattern}\z")
        for pattern in (_ISO_SHAPE, _DOTTED_SHAPE)
    )
    daily_counts = materialize(
        sheet.groupBy(*sheet.columns)
        .count()
        .groupBy(F.when(is_iso, iso_date).when(is_dotted, dotted_date).alias("day"))
        .agg(
            F.sum("count").alias("sheet_rows"),
            F.sum(F.when(is_dotted, F.col("count"))).alias("misdated_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )
    calendar = daily_counts.agg(
        F.sequence(F.min("day"), F.max("day")).alias("span")
    ).select(F.explode("span").alias("day"))
    issue = (
        F.when(F.col("sheet_rows") == 0, "missing")
        .when(F.col("misdated_rows") > 0, "misdated")
        .when(F.col("repeated_rows") > 0, "repeated")
    )
    return (
        calendar.join(daily_counts, "day", "left")
        .fillna(0)
        .withColumn("issue", issue)
        .dropna(subset="issue")
    )
