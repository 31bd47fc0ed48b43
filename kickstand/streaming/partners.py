"""Streaming job that computes partner KPIs from operational metrics and pass sales."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import money_sum
from kickstand.operators.frames import MISSING_TEXT, collect_distinct_values
from kickstand.plans.partners.kpis import (
    AMOUNT_METRICS,
    COUNT_METRICS,
    KPI_KEY,
    KPI_TYPES,
    has_company_type,
    build_metric_sum_exprs,
    with_pass_revenue,
    with_ratios,
)
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables
from kickstand.streaming.base import StreamJob, is_batch_applied


class PartnerKpiStream(StreamJob):
    """Incrementally maintain the partner KPIs.

    Each batch is merged into a table of running totals. Pass sales are stored with a null company, since they may
    arrive before their vendor's metrics. KPIs for the batch's days are then derived from those totals. The table is
    the only state, so the cost of a batch does not grow with history.
    """

    feeds = ("oper_metrics", "minute_pass")

    @cached_property
    def sums(self) -> PartitionedTable:
        column_defs = [
            f"{name} {KPI_TYPES[name]}"
            for name in (*KPI_KEY, *COUNT_METRICS, *AMOUNT_METRICS, "gmv_pass")
        ]
        return self.table("sums", ", ".join([*column_defs, "batch_id bigint"]), "dt")

    @cached_property
    def kpis(self) -> PartitionedTable:
        return self.table(
            "kpis",
            ", ".join(f"{name} {dtype}" for name, dtype in KPI_TYPES.items()),
            "dt",
        )

    def prepare(self, streams: Tables) -> DataFrame:
        metrics = (
            streams["oper_metrics"]
            .filter(has_company_type())
            .fillna(MISSING_TEXT, ["company", "vendor_code"])
        )
        return metrics.unionByName(
            streams["minute_pass"].dropna(subset="vendor_code"),
            allowMissingColumns=True,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = collect_distinct_values(batch_df, "dt")
        self.sums.recover()
        existing_sums = self.sums.read(batch_days)
        if not is_batch_applied(existing_sums, batch_id):
            combined_df = existing_sums.unionByName(batch_df, allowMissingColumns=True)
            updated_sums = combined_df.groupBy(*KPI_KEY).agg(
                *build_metric_sum_exprs(), money_sum("gmv_pass").alias("gmv_pass")
            )
            self.sums.replace(updated_sums.withColumn("batch_id", F.lit(batch_id)))

        sums = self.sums.read(batch_days)
        metrics = sums.filter(F.col("company").isNotNull()).drop("gmv_pass")
        pass_sales = sums.filter(F.col("company").isNull()).select(
            "dt", "vendor_code", "gmv_pass"
        )
        self.kpis.replace(with_ratios(with_pass_revenue(metrics, pass_sales)))

    def result(self) -> DataFrame:
        return self.kpis.read()
