"""Streaming jobs that process fines as they are paid, rather than in a daily batch."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.clock import (
    ONE_DAY,
    DayRange,
    first_unpublished_day,
    local_day,
    local_time,
)
from kickstand.functions.money import (
    MONEY_TYPE,
    covered_by_bonus,
    credit,
    debit,
    money_sum,
)
from kickstand.operators.frames import collect_distinct_values
from kickstand.plans.fines.report import (
    REPORT_SCHEMA,
    counted_fines,
    get_latest_daily_fines,
    place_fines,
    summarize_fines,
)
from kickstand.plans.fines.selection import is_fine_charge, is_fine
from kickstand.plans.riders.rides import filter_to_known_cities
from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables
from kickstand.streaming.base import StreamJob
from kickstand.streaming.ride_index import RideIndex


class FineReportStream(StreamJob):
    """Incrementally maintain the fine report. Requires `rides` and the report's dimension tables in `tables`.

    A later fine supersedes the one counted for its account and day, and may belong to a different report row. The
    job therefore stores the counted fines and rebuilds the report only for the days present in each batch.
    """

    feeds = ("payments",)

    @cached_property
    def counted(self) -> PartitionedTable:
        schema = f"""
            payment_id bigint, account_id bigint, created_utc timestamp_ntz, local_day date, vendor_code string,
            culture string, comment_text string, debit {MONEY_TYPE}, covered {MONEY_TYPE}, credit {MONEY_TYPE}, city_id bigint
        """
        return self.table("counted_fines", schema, "local_day")

    @cached_property
    def report(self) -> PartitionedTable:
        return self.table("report", REPORT_SCHEMA, "Date")

    @cached_property
    def ride_index(self) -> RideIndex:
        return RideIndex(self.spark, f"{self.location}/ride_index")

    def prepare(self, streams: Tables) -> DataFrame:
        return streams["payments"].filter(is_fine())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = collect_distinct_values(batch_df, local_day("created_utc"))
        if not batch_days:
            return
        rides = filter_to_known_cities(self.tables["rides"], self.tables["locations"])
        self.ride_index.catch_up(rides)
        fines = materialize(counted_fines(batch_df, self.tables["orgs"]))
        fines_with_city = place_fines(
            fines,
            self.ride_index.rides_for(fines, rides, DayRange.spanning(batch_days)),
        )
        self.counted.recover()
        self.counted.replace(
            get_latest_daily_fines(
                self.counted.read(batch_days).unionByName(fines_with_city)
            )
        )
        self.report.replace(
            summarize_fines(self.counted.read(batch_days), self.tables), batch_days
        )

    def result(self) -> DataFrame:
        return self.report.read()


class LateFineRouting(StreamJob):
    """Route fines to on-time and late tables. A fine is late if it was loaded after its daily report was published."""

    feeds = ("payments",)

    @cached_property
    def on_time(self) -> PartitionedTable:
        return self.table(
            "on_time", f"{SCHEMAS['payments']}, local_day date", "local_day"
        )

    @cached_property
    def late(self) -> PartitionedTable:
        return self.table("late", f"{SCHEMAS['payments']}, local_day date", "local_day")

    def prepare(self, streams: Tables) -> DataFrame:
        return (
            streams["payments"]
            .filter(is_fine())
            .withColumn("local_day", local_day("created_utc"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate against the target tables, so no streaming state is needed and late fines are never dropped.
        is_late = first_unpublished_day("loaded_utc") > F.col("local_day")
        self.on_time.insert_missing(
            batch_df.filter(~is_late).distinct(), ["payment_id"]
        )
        self.late.insert_missing(batch_df.filter(is_late).distinct(), ["payment_id"])

    def result(self) -> DataFrame:
        def aggregate_daily(table: PartitionedTable, prefix: str) -> DataFrame:
            agg_exprs = (
                F.count("*").alias(f"{prefix}_fines"),
                money_sum(debit()).alias(f"{prefix}_debit"),
            )
            return table.read().groupBy("local_day").agg(*agg_exprs)

        return (
            aggregate_daily(self.on_time, "on_time")
            .join(aggregate_daily(self.late, "late"), "local_day", "full")
            .fillna(0)
        )


class HourlyFineTotals(StreamJob):
    """Aggregate fines by local hour and vendor. Each batch recomputes the totals for the day partitions it affects."""

    feeds = ("payments",)

    @cached_property
    def fines(self) -> PartitionedTable:
        schema = f"""
            payment_id bigint, local_time timestamp_ntz, vendor_code string,
            fine {MONEY_TYPE}, gmv {MONEY_TYPE}, compensation {MONEY_TYPE}, local_day date
        """
        return self.table("fines", schema, "local_day")

    @cached_property
    def totals(self) -> PartitionedTable:
        schema = f"""
            hour_start timestamp_ntz, vendor_code string, fines bigint, fine {MONEY_TYPE}, gmv {MONEY_TYPE},
            compensation {MONEY_TYPE}, local_day date
        """
        return self.table("hourly_totals", schema, "local_day")

    def prepare(self, streams: Tables) -> DataFrame:
        time_columns = {
            "local_time": local_time("created_utc"),
            "local_day": local_day("created_utc"),
        }
        amount_columns = {
            "fine": debit(),
            "gmv": covered_by_bonus(),
            "compensation": credit(),
        }
        return (
            streams["payments"]
            .filter(is_fine())
            .withColumns(time_columns | amount_columns)
            .select(*self.fines.schema.names)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self.fines.insert_missing(batch_df.distinct(), ["payment_id"])
        hourly_groups = self.fines.read(affected_days).groupBy(
            "local_day", F.window("local_time", "1 hour"), "vendor_code"
        )
        sum_exprs = (
            money_sum(name).alias(name) for name in ("fine", "gmv", "compensation")
        )
        totals = hourly_groups.agg(F.count("*").alias("fines"), *sum_exprs)
        self.totals.replace(totals.withColumn("hour_start", F.col("window.start")))

    def result(self) -> DataFrame:
        return self.totals.read().drop("local_day")


class FineBurstAlerts(StreamJob):
    """Flag accounts charged more than once within an hour. These may be double charges, which the daily report hides.

    Charges are partitioned by day. Each batch recomputes the sliding windows that start on or extend into its days.
    """

    feeds = ("payments",)

    @cached_property
    def charges(self) -> PartitionedTable:
        schema = f"payment_id bigint, account_id bigint, created_utc timestamp_ntz, debit {MONEY_TYPE}, utc_day date"
        return self.table("charges", schema, "utc_day")

    @cached_property
    def alerts(self) -> PartitionedTable:
        schema = f"""
            account_id bigint, window_start timestamp_ntz, charges bigint, fine {MONEY_TYPE}, largest {MONEY_TYPE}, utc_day date
        """
        return self.table("alerts", schema, "utc_day")

    def prepare(self, streams: Tables) -> DataFrame:
        charges = (
            streams["payments"].filter(is_fine_charge()).dropna(subset="account_id")
        )
        charges_with_day = charges.withColumns(
            {"debit": debit(), "utc_day": F.col("created_utc").cast("date")}
        )
        return charges_with_day.select(*self.charges.schema.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.charges.insert_missing(batch_df.distinct(), ["payment_id"])
        sliding_window = F.window("created_utc", "60 minutes", "15 minutes")
        start_day = F.col("window.start").cast("date")
        affected_days = collect_distinct_values(
            batch_df.select(sliding_window), start_day
        )
        candidate_charges = self.charges.read(
            [*affected_days, *(day + ONE_DAY for day in affected_days)]
        )
        window_totals = candidate_charges.groupBy("account_id", sliding_window).agg(
            F.count("*").alias("charges"),
            money_sum("debit").alias("fine"),
            F.max("debit").alias("largest"),
        )
        bursts = window_totals.filter(
            (F.col("charges") >= 2) & start_day.isin(affected_days)
        )
        self.alerts.replace(
            bursts.withColumns(
                {"window_start": F.col("window.start"), "utc_day": start_day}
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("utc_day")
