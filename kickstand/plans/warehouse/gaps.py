"""Referential integrity checks for the daily jobs, where an unmatched lookup key silently drops a fine or digest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import currency, ratio
from kickstand.operators.frames import union_all
from kickstand.operators.salting import lookup_join
from kickstand.plans.partners.kpis import has_company_type
from kickstand.sources.scratch import materialize
from kickstand.sources.warehouse import Tables


def find_unmatched_keys(tables: Tables) -> DataFrame:
    """Return each unmatched foreign key value with the count and share of affected rows. Nulls never match."""
    # Maps each relationship to its (foreign keys, referenced keys).
    relationships = {
        "payment_vendor": (
            tables["payments"].select("vendor_code"),
            tables["orgs"].select("vendor_code"),
        ),
        "payment_culture": (
            tables["payments"].select(currency()),
            tables["currencies"].select("culture"),
        ),
        "ride_city": (
            tables["rides"].select("city_id"),
            tables["locations"].select("city_id"),
        ),
        "org_document": (
            tables["orgs"].select("vendor_oid"),
            tables["vendor_docs"].select("doc_id"),
        ),
        "currency_country": (
            tables["currencies"].select("country_code"),
            tables["countries"].select("country_code"),
        ),
        "company_chat": (
            tables["oper_metrics"].filter(has_company_type()).select("company"),
            tables["chat_directory"].select("company").distinct(),
        ),
    }

    def label_keys(relationship: str, keys: DataFrame) -> DataFrame:
        return keys.toDF("value").select(
            F.lit(relationship).alias("link"), F.col("value").cast("string")
        )

    foreign_keys = union_all(
        label_keys(name, child) for name, (child, _) in relationships.items()
    )
    referenced_keys = union_all(
        label_keys(name, parent) for name, (_, parent) in relationships.items()
    )
    key_counts = materialize(
        foreign_keys.groupBy("link", "value").agg(F.count("*").alias("affected_rows"))
    )
    totals = key_counts.groupBy("link").agg(
        F.sum("affected_rows").alias("checked_rows")
    )
    return lookup_join(
        key_counts.join(referenced_keys, ["link", "value"], "left_anti"), totals, "link"
    ).select(
        "link",
        F.col("value").alias("missing_value"),
        "affected_rows",
        ratio("affected_rows", "checked_rows").alias("share"),
    )
