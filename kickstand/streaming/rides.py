"""Streaming jobs for the latest ride per account, ride sessionization and fine-to-ride attribution."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import ONE_DAY, DayRange, local_day, time_bucket
from kickstand.operators.frames import collect_distinct_values, latest_per_key
from kickstand.operators.salting import lookup_join
from kickstand.plans.fines.selection import is_fine, deduplicate_payments
from kickstand.plans.riders.rides import (
    RIDE_ORDER,
    filter_to_known_cities,
    with_latest_ride,
)
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables
from kickstand.streaming.base import StreamJob, is_batch_applied
from kickstand.streaming.ride_index import account_bucket

SESSION_GAP = timedelta(minutes=30)
# Compaction is not worthwhile until a bucket's updates reach this size.
MIN_COMPACTED_BYTES = 1 << 20


class LatestRides(StreamJob):
    """Maintain a lookup table of each account's latest ride in a known city. Requires `locations` in `tables`.

    Uses merge-on-read: each batch appends one update per account, and reads select the latest. A bucket is compacted
    once its updates are as large as its compacted data, which keeps amortized write amplification constant.
    """

    feeds = ("rides",)
    _SCHEMA = "account_id bigint, ride_id bigint, ride_utc timestamp_ntz, city_id bigint, city string, bucket int"

    @cached_property
    def compacted(self) -> PartitionedTable:
        return self.table("latest_rides", self._SCHEMA, "bucket")

    @cached_property
    def updates(self) -> PartitionedTable:
        return self.table("updates", self._SCHEMA, "bucket")

    def prepare(self, streams: Tables) -> DataFrame:
        rides = (
            streams["rides"]
            .dropna(subset="account_id")
            .withColumnRenamed("created_utc", "ride_utc")
        )
        return rides.select("account_id", *RIDE_ORDER, account_bucket())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        rides_with_city = lookup_join(batch_df, self.tables["locations"], "city_id")
        self.updates.append(latest_per_key(rides_with_city, ["account_id"], RIDE_ORDER))
        self.compacted.recover()
        thresholds = {
            bucket: max(size, MIN_COMPACTED_BYTES)
            for bucket, size in self.compacted.sizes().items()
        }
        if to_compact := [
            b
            for b, size in self.updates.sizes().items()
            if size >= thresholds.get(b, MIN_COMPACTED_BYTES)
        ]:
            self.compacted.replace(self._latest(to_compact))
            self.updates.replace(self.updates.read([]), to_compact)

    def result(self) -> DataFrame:
        return self._latest().drop("bucket")

    def _latest(self, buckets: list[str] | None = None) -> DataFrame:
        rides = self.compacted.read(buckets).union(self.updates.read(buckets))
        return latest_per_key(rides, ["account_id"], RIDE_ORDER)


class RideSessions(StreamJob):
    """Group each account's rides into sessions, where consecutive rides start at most `SESSION_GAP` apart.

    Spark's session windows would process an entire account in one task and require a watermark, so the sessions table
    serves as the state instead. It is partitioned by end day, so a batch rewrites only the partitions it can affect.
    """

    feeds = ("rides",)

    @cached_property
    def seen(self) -> PartitionedTable:
        return self.table("seen_rides", "ride_id bigint, local_day date", "local_day")

    @cached_property
    def sessions(self) -> PartitionedTable:
        schema = """
            account_id bigint, first_ride_utc timestamp_ntz, last_ride_utc timestamp_ntz, rides bigint,
            city_ids array<bigint>, batch_id bigint, last_day date
        """
        return self.table("sessions", schema, "last_day")

    def prepare(self, streams: Tables) -> DataFrame:
        rides = streams["rides"].dropna(subset="account_id").drop("loaded_utc")
        return rides.withColumn("local_day", local_day("created_utc"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = collect_distinct_values(batch_df, "local_day")
        if not batch_days:
            return
        self.seen.recover()
        self.sessions.recover()
        new_rides = materialize(
            batch_df.distinct().join(self.seen.read(batch_days), "ride_id", "left_anti")
        )
        affected_days = DayRange(batch_days[0] - ONE_DAY).among(
            self.sessions.partitions()
        )
        existing_sessions = self.sessions.read(affected_days).drop("last_day")
        if not is_batch_applied(existing_sessions, batch_id):
            partial_sessions = existing_sessions.unionByName(
                build_partial_sessions(new_rides).withColumn(
                    "batch_id", F.lit(batch_id)
                )
            )
            self.sessions.replace(
                merge_partial_sessions(partial_sessions).withColumn(
                    "last_day", local_day("last_ride_utc")
                ),
                affected_days,
            )
        self.seen.append(new_rides)

    def result(self) -> DataFrame:
        city_count = F.size("city_ids").cast("bigint").alias("cities")
        return self.sessions.read().select(
            "account_id", "first_ride_utc", "last_ride_utc", "rides", city_count
        )


def build_partial_sessions(rides: DataFrame) -> DataFrame:
    """Pre-aggregate rides by account and `SESSION_GAP`-sized time bucket. Each group always falls in one session."""
    partial_sessions = rides.groupBy(
        "account_id", time_bucket("created_utc", SESSION_GAP).alias("cell")
    ).agg(
        F.min("created_utc").alias("first_ride_utc"),
        F.max("created_utc").alias("last_ride_utc"),
        F.count("*").alias("rides"),
        F.collect_set("city_id").alias("city_ids"),
    )
    return partial_sessions.drop("cell")


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each account's partial sessions that overlap or are at most `SESSION_GAP` apart."""
    account_window = Window.partitionBy("account_id").orderBy("first_ride_utc")
    max_previous_end = F.max("last_ride_utc").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", F.col("first_ride_utc") > max_previous_end + F.lit(SESSION_GAP)
        )
        .withColumn("session", F.count_if("opens").over(account_window))
        .groupBy("account_id", "session")
        .agg(
            F.min("first_ride_utc").alias("first_ride_utc"),
            F.max("last_ride_utc").alias("last_ride_utc"),
            F.sum("rides").alias("rides"),
            F.array_distinct(F.flatten(F.collect_list("city_ids"))).alias("city_ids"),
            F.max("batch_id").alias("batch_id"),
        )
        .drop("session")
    )


class FineRideAttribution(StreamJob):
    """Attribute each fine to its account's latest ride in the preceding 24 hours. Requires `locations` in `tables`.

    A stream-stream join would pair every fine with every ride in that period. Instead, rides are partitioned by day,
    and each batch reruns the as-of join for the days that contain its fines or could be affected by its rides.
    """

    feeds = ("payments", "rides")

    @cached_property
    def rides(self) -> PartitionedTable:
        schema = "ride_id bigint, account_id bigint, created_utc timestamp_ntz, city_id bigint, local_day date"
        return self.table("rides", schema, "local_day")

    @cached_property
    def fines(self) -> PartitionedTable:
        schema = """
            payment_id bigint, account_id bigint, ride_id bigint, ride_utc timestamp_ntz, city string,
            created_utc timestamp_ntz, local_day date
        """
        return self.table("fines", schema, "local_day")

    def prepare(self, streams: Tables) -> DataFrame:
        fines = (
            streams["payments"]
            .filter(is_fine())
            .select("payment_id", "account_id", "created_utc")
        )
        rides = streams["rides"].dropna(subset="account_id").drop("loaded_utc")
        return fines.unionByName(rides, allowMissingColumns=True).withColumn(
            "local_day", local_day("created_utc")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rides = filter_to_known_cities(
            batch_df.dropna(subset="ride_id"), self.tables["locations"]
        ).distinct()
        self.rides.insert_missing(new_rides, ["ride_id"])

        batch_days = collect_distinct_values(batch_df, "local_day")
        fine_days = {*batch_days, *(day + ONE_DAY for day in batch_days)}
        ride_days = {*fine_days, *(day - ONE_DAY for day in batch_days)}
        self.fines.recover()
        fines = self.fines.read(fine_days).unionByName(
            batch_df.dropna(subset="payment_id"), allowMissingColumns=True
        )
        fines = materialize(
            deduplicate_payments(fines, "account_id", "created_utc", "local_day")
        )

        attributed_fines = with_latest_ride(fines, self.rides.read(ride_days), "left")
        is_recent = F.col("ride_utc") >= F.col("created_utc") - F.lit(ONE_DAY)
        attributed_fines = attributed_fines.withColumns(
            {name: F.when(is_recent, F.col(name)) for name in RIDE_ORDER}
        )
        self.fines.replace(
            lookup_join(attributed_fines, self.tables["locations"], "city_id", "left")
        )

    def result(self) -> DataFrame:
        return self.fines.read().drop("created_utc", "local_day")
