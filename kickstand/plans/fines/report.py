"""The fine report: fines per day, city, vendor, currency and comment.

Payments have no location, so each fine is attributed to the city of its account's latest earlier ride.
Every step is keyed by day, so a run over a date range equals the union of its daily runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName
from kickstand.functions.clock import ALL_DAYS, UTC_OFFSET, DayRange, local_day
from kickstand.functions.money import (
    MONEY_TYPE,
    covered_by_bonus,
    credit,
    currency,
    debit,
    money_sum,
)
from kickstand.functions.text import CaseFold, contains_keyword
from kickstand.operators.asof import asof_join
from kickstand.operators.frames import EmptyInputError, latest_per_key, require_rows
from kickstand.operators.salting import fits_broadcast, bloom_prefilter, lookup_join
from kickstand.plans.fines.selection import FINE_KEYWORD
from kickstand.plans.riders.rides import filter_to_known_cities
from kickstand.sources.documents import extract_tax_ids
from kickstand.sources.scratch import materialize
from kickstand.sources.warehouse import Tables

TEXT_COLUMNS = (
    "Date",
    "Country",
    "City",
    "Vendor",
    "Company",
    "INN",
    "Currency",
    "Comment",
)
COUNT_COLUMNS = ("Transactions", "Users")
MONEY_COLUMNS = ("Fine", "GMV", "Compensation")
REPORT_COLUMNS = (*TEXT_COLUMNS, *COUNT_COLUMNS, *MONEY_COLUMNS)
REPORT_KEY = ("Date", "City", "Vendor", "Currency", "Comment")
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for names, data_type in (
        (TEXT_COLUMNS, "string"),
        (COUNT_COLUMNS, "bigint"),
        (MONEY_COLUMNS, MONEY_TYPE),
    )
    for name in names
)


@dataclass(frozen=True)
class ReportConfig:
    """Settings for selecting and counting fines. The defaults produce the published daily report.

    `fold="ascii"` misses a keyword that starts with a Cyrillic capital. `attribution="account"` counts only the
    latest fine per account and day, while `"payment"` counts every fine.
    """

    keyword: str = FINE_KEYWORD
    fold: CaseFold = "ascii"
    attribution: Literal["account", "payment"] = "account"
    utc_offset: timedelta = UTC_OFFSET
    unknown_country: str | None = ""

    def __post_init__(self) -> None:
        if self.attribution not in ("account", "payment"):
            raise ValueError(
                f"attribution must be 'account' or 'payment', not {self.attribution!r}"
            )


DEFAULT_REPORT_CONFIG = ReportConfig()
ALL_FINES_CONFIG = ReportConfig(fold="unicode", attribution="payment")


class NoVendorsError(EmptyInputError):
    """The vendor collection is empty, which would silently drop every fine."""


class NoFinesError(EmptyInputError):
    """An entire day has no fines, which indicates a broken payments or rides feed."""


def build_report(
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: ReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    return summarize_fines(attribute_fines(tables, days, rules), tables, rules)


def build_validated_daily_report(
    tables: Tables, day: date, rules: ReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Materialize one day's report. Raise if there are no vendors or fines, to avoid publishing from a broken feed."""
    require_rows(tables["vendor_docs"], "the vendor collection", NoVendorsError)
    report = materialize(build_report(tables, DayRange.single(day), rules))
    return require_rows(report, f"the fine report for {day}", NoFinesError)


def attribute_fines(
    tables: Tables,
    days: DayRange = ALL_DAYS,
    rules: ReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Return the reportable fines, each with the `city_id` of its matched ride."""
    # Materialize because scanning all comments is the most expensive step and its result is read several times.
    fines = materialize(counted_fines(tables["payments"], tables["orgs"], days, rules))
    rides = filter_to_known_cities(tables["rides"], tables["locations"])
    return place_fines(
        fines, _filter_candidate_rides(rides, fines, days, rules.utc_offset)
    )


def counted_fines(
    payments: DataFrame,
    orgs: DataFrame,
    days: DayRange = ALL_DAYS,
    rules: ReportConfig = DEFAULT_REPORT_CONFIG,
) -> DataFrame:
    """Return the deduplicated fines from known vendors that are reportable if they have an earlier ride."""
    is_eligible = (
        contains_keyword("comment_text", rules.keyword, rules.fold)
        & F.col("account_id").isNotNull()
    )
    candidates = days.rows_in(payments.filter(is_eligible), rules.utc_offset).select(
        "payment_id",
        "account_id",
        "created_utc",
        local_day("created_utc", rules.utc_offset).alias("local_day"),
        "vendor_code",
        currency().alias("culture"),
        "comment_text",
        debit().alias("debit"),
        covered_by_bonus().alias("covered"),
        credit().alias("credit"),
    )
    known_vendor_fines = lookup_join(
        candidates, orgs.select("vendor_code"), "vendor_code", "left_semi"
    )
    # If any of a day's fines has an earlier ride, so does the latest, so the rest can be dropped before reading rides.
    return (
        get_latest_daily_fines(known_vendor_fines)
        if rules.attribution == "account"
        else known_vendor_fines.distinct()
    )


def get_latest_daily_fines(fines: DataFrame) -> DataFrame:
    return latest_per_key(
        fines, ["account_id", "local_day"], ["created_utc", "payment_id"]
    )


def place_fines(
    fines: DataFrame, rides: DataFrame, valid_after: ColumnOrName = "ride_utc"
) -> DataFrame:
    """As-of join each fine to the latest ride valid at that time to add `city_id`. Unmatched fines are dropped."""
    rides = rides.withColumnRenamed("created_utc", "ride_utc")
    attributed = asof_join(
        fines,
        rides,
        ["account_id"],
        "created_utc",
        valid_after,
        take=["ride_utc", "city_id"],
    )
    return attributed.drop("ride_utc")


def _filter_candidate_rides(
    rides: DataFrame, fines: DataFrame, days: DayRange, offset: timedelta
) -> DataFrame:
    """Filter out rides that cannot match any fine in the date range.

    An account's latest ride can be arbitrarily old, so the full history is scanned. Few accounts are fined in a given
    range, however, so the other accounts' rides are dropped during the scan, before any shuffle.
    """
    candidates = (
        DayRange(end=days.end)
        .rows_in(rides, offset)
        .select("account_id", "created_utc", "city_id")
    )
    return (
        candidates
        if days.start is None
        else bloom_prefilter(candidates, fines, "account_id")
    )


def summarize_fines(
    attributed: DataFrame, tables: Tables, rules: ReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Aggregate city-attributed fines into report rows."""
    return format_report(
        aggregate_fines(lookup_join(attributed, tables["locations"], "city_id"), rules),
        tables,
        rules,
    )


def format_report(
    totals: DataFrame, tables: Tables, rules: ReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Add company, tax ID and country, then select the report columns. Vendors without a document are dropped."""
    # The vendor table is small without the raw documents, and materializing it gives the planner accurate size stats.
    vendors = materialize(with_tax_id(tables["orgs"], tables["vendor_docs"]))
    currencies = tables["currencies"]
    countries = tables["countries"]
    if not all(map(fits_broadcast, (vendors, currencies, countries))):
        # A non-broadcast lookup first scans the totals for hot keys, so materialize to avoid recomputing attribution.
        totals = materialize(totals)
    enriched = with_country(
        lookup_join(totals, vendors, "vendor_code"),
        currencies,
        countries,
        rules.unknown_country,
    )
    return enriched.select(
        F.col("local_day").cast("string"),
        *(
            "country_name",
            "city",
            "vendor_code",
            "company",
            "inn",
            "culture",
            "comment_text",
        ),
        *("transactions", "users", "fine", "gmv", "compensation"),
    ).toDF(*REPORT_COLUMNS)


def aggregate_fines(
    attributed: DataFrame, rules: ReportConfig = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    # With one fine per account and day, the row count equals the distinct account count, which saves a shuffle.
    user_count = (
        F.count("*")
        if rules.attribution == "account"
        else F.count_distinct("account_id")
    )
    return attributed.groupBy(
        "local_day", "city", "vendor_code", "culture", "comment_text"
    ).agg(
        F.count("*").alias("transactions"),
        user_count.alias("users"),
        money_sum("debit").alias("fine"),
        money_sum("covered").alias("gmv"),
        money_sum("credit").alias("compensation"),
    )


def with_tax_id(
    df: DataFrame, vendor_docs: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Replace `vendor_oid` with the tax ID (`inn`) from the vendor's document."""
    return lookup_join(
        df, extract_tax_ids(vendor_docs).select("vendor_oid", "inn"), "vendor_oid", how
    ).drop("vendor_oid")


def with_country(
    df: DataFrame, currencies: DataFrame, countries: DataFrame, default: str | None = ""
) -> DataFrame:
    """Look up `country_name` from each row's `culture`, falling back to `default`."""
    joined = lookup_join(
        lookup_join(df, currencies, "culture", "left"),
        countries,
        "country_code",
        "left",
    )
    return joined.withColumn(
        "country_name", F.coalesce("country_name", F.lit(default))
    ).drop("country_code")
