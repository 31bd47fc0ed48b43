"""Streaming job that derives vehicle outages from state changes."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import DayRange, local_day
from kickstand.operators.folds import least
from kickstand.operators.timeline import Timeline
from kickstand.plans.fleet.states import CHANGE_ORDER
from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables
from kickstand.streaming.base import StreamJob

DOWN_STATES = ("discharged", "repair")
# Sentinel partition value for outages that have not ended.
OPEN_OUTAGE_END_DATE = date(9999, 1, 1)


class VehicleOutages(StreamJob):
    """Track open and closed outages: maximal runs of state changes that leave a vehicle discharged or in repair.

    Changes are partitioned by day, and outages by end day. Each batch recomputes all days from its earliest change
    onward. Outages that were open at that point carry per-day counts, so older changes do not need to be read.
    """

    feeds = ("vehicle_states",)

    @cached_property
    def changes(self) -> PartitionedTable:
        return self.table("changes", f"{SCHEMAS['vehicle_states']}, day date", "day")

    @cached_property
    def outages(self) -> PartitionedTable:
        schema = """
            change_id bigint, vehicle_id bigint, vendor_code string, down_utc timestamp_ntz, up_utc timestamp_ntz,
            next_state string, changes bigint, needed_repair boolean,
            days array<struct<day: date, changes: bigint, needed_repair: boolean>>, up_day date
        """
        return self.table("outages", schema, "up_day")

    def prepare(self, streams: Tables) -> DataFrame:
        return (
            streams["vehicle_states"]
            .dropna(subset="vehicle_id")
            .withColumn("day", local_day("changed_utc"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self.changes.insert_missing(batch_df.distinct(), ["change_id"])
        if not batch_days:
            return
        recompute_range = DayRange(batch_days[0])
        self.outages.recover()
        affected_days = recompute_range.among(self.outages.partitions())
        daily_counts = self.outages.read(affected_days).select(
            "change_id",
            "vehicle_id",
            "vendor_code",
            F.col("down_utc").alias("changed_utc"),
            F.inline("days"),
        )
        metric_columns = {
            "changes": F.when(F.col("state").isin(*DOWN_STATES), 1),
            "needed_repair": F.col("state") == "repair",
        }
        changes = (
            self.changes.read(recompute_range.among(self.changes.partitions()))
            .withColumns(metric_columns)
            .drop("loaded_utc")
        )
        combined_df = changes.unionByName(
            daily_counts.filter(~recompute_range.holds_day("day")),
            allowMissingColumns=True,
        )
        self.outages.replace(_aggregate_outages(combined_df), affected_days)

    def result(self) -> DataFrame:
        return self.outages.read().drop("days", "up_day")


def _aggregate_outages(df: DataFrame) -> DataFrame:
    """Aggregate down-state rows (non-null `changes`) into outages, grouping by the vehicle's next non-down row."""
    is_up = F.col("changes").isNull()
    outage_end = least(F.when(is_up, F.struct(*CHANGE_ORDER, "state")))
    down_changes = (
        Timeline.of(df, ["vehicle_id"], CHANGE_ORDER)
        .after(ending=outage_end)
        .rows.filter(~is_up)
    )
    agg_exprs = [
        F.min("first").alias("first"),
        F.sum("changes").alias("changes"),
        F.bool_or("needed_repair").alias("needed_repair"),
    ]
    daily_groups = down_changes.withColumn(
        "first", F.struct(*CHANGE_ORDER, "vendor_code")
    ).groupBy("vehicle_id", "ending", "day")
    daily_breakdown = F.collect_list(F.struct("day", "changes", "needed_repair")).alias(
        "days"
    )
    outages = (
        daily_groups.agg(*agg_exprs)
        .groupBy("vehicle_id", "ending")
        .agg(*agg_exprs, daily_breakdown)
    )
    return outages.select(
        *(
            "first.change_id",
            "vehicle_id",
            "first.vendor_code",
            "changes",
            "needed_repair",
            "days",
        ),
        F.col("first.changed_utc").alias("down_utc"),
        F.col("ending.changed_utc").alias("up_utc"),
        F.col("ending.state").alias("next_state"),
        F.coalesce(local_day("ending.changed_utc"), F.lit(OPEN_OUTAGE_END_DATE)).alias(
            "up_day"
        ),
    )
