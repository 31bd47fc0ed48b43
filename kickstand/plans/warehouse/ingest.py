"""Ingest and deduplicate overlapping payment extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import local_day
from kickstand.functions.money import credit, debit, money_sum
from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.tables import PartitionedTable


class PaymentStore:
    """Two tables under one location, partitioned by local day: `payments`, and `quarantine` for invalid rows."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = f"{SCHEMAS['payments']}, local_day date"
        self._spark = spark
        self.payments = PartitionedTable(
            spark, f"{location}/payments", schema, "local_day"
        )
        self.quarantine = PartitionedTable(
            spark, f"{location}/quarantine", f"{schema}, reason string", "local_day"
        )

    def ingest(self, load_path: str) -> None:
        """Idempotently ingest a Parquet batch, inserting only payments that are not already stored.

        Duplicates share a day partition, so only IDs in the batch's partitions are read, and nothing is rewritten.
        """
        batch = self._spark.read.schema(SCHEMAS["payments"]).parquet(load_path)
        reason = F.when(F.col("account_id").isNull(), "no_account").when(
            F.col("vendor_code").isNull(), "no_vendor"
        )
        classified = batch.distinct().withColumns(
            {"local_day": local_day("created_utc"), "reason": reason}
        )
        self.payments.insert_missing(
            classified.filter(F.col("reason").isNull()), ["payment_id"]
        )
        self.quarantine.insert_missing(
            classified.filter(F.col("reason").isNotNull()), ["payment_id"]
        )

    def daily_totals(self) -> DataFrame:
        """Return daily counts of valid and quarantined payments, with debit and credit totals for the valid ones."""
        is_valid = F.col("reason").isNull()
        all_payments = self.payments.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_payments.groupBy("local_day").agg(
            F.count_if(is_valid).alias("stored"),
            F.count_if(~is_valid).alias("quarantined"),
            money_sum(F.when(is_valid, debit())).alias("debit"),
            money_sum(F.when(is_valid, credit())).alias("credit"),
        )
