"""Look up candidate rides for a batch of fines without scanning the full ride history each time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import ONE_DAY, DayRange
from kickstand.operators.salting import bloom_prefilter
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable

# Determines the storage layout of tables bucketed by account. Changing it requires a new location.
ACCOUNT_BUCKETS = 16
# Maximum number of account IDs pushed down as an IN filter, which lets the scan skip other accounts' Parquet pages.
MAX_NAMED_ACCOUNTS = 20_000
RECENT_LOOKBACK = 2 * ONE_DAY

_COLUMNS = ("account_id", "created_utc", "city_id")


def account_bucket() -> Column:
    return F.pmod(F.hash("account_id"), F.lit(ACCOUNT_BUCKETS)).alias("bucket")


class RideIndex:
    """A copy of the rides table, bucketed and sorted by account.

    Most fines occur shortly after a ride, so they can be matched against recent rides. This includes the guest
    account's fines. The index is queried only for the remaining accounts.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = (
            "account_id bigint, created_utc timestamp_ntz, city_id bigint, bucket int"
        )
        self._by_account = PartitionedTable(
            spark, f"{location}/by_account", schema, "bucket", sort_by="account_id"
        )
        self._progress = PartitionedTable(
            spark, f"{location}/progress", "loaded_utc string, feed string", "feed"
        )

    def catch_up(self, rides: DataFrame) -> None:
        """Append rides loaded after the stored high-water mark. Duplicates caused by a restart are harmless."""
        if high_water_mark := self._progress.read().first():
            rides = rides.filter(
                F.col("loaded_utc")
                > F.lit(high_water_mark.loaded_utc).cast("timestamp_ntz")
            )
        progress = materialize(
            rides.agg(F.max("loaded_utc").alias("loaded_utc")).dropna()
        )
        if not progress.isEmpty():
            self._by_account.append(
                rides.dropna(subset="account_id").select(*_COLUMNS, account_bucket())
            )
            self._progress.replace(progress.withColumn("feed", F.lit("rides")))

    def rides_for(
        self, fines: DataFrame, rides: DataFrame, days: DayRange
    ) -> DataFrame:
        """Return a subset of `rides` that includes the latest ride before each of the `fines` in `days`."""
        lookback_range = DayRange(days.start - RECENT_LOOKBACK, days.end)
        recent_rides = materialize(
            bloom_prefilter(lookback_range.rows_in(rides), fines, "account_id").select(
                *_COLUMNS
            )
        )
        first_fines = fines.groupBy("account_id").agg(
            F.min("created_utc").alias("fine")
        )
        first_rides = recent_rides.groupBy("account_id").agg(
            F.min("created_utc").alias("ride")
        )
        first_timestamps = first_fines.join(first_rides, "account_id", "left")
        has_prior_ride = F.coalesce(F.col("ride") < F.col("fine"), F.lit(False))
        unmatched_accounts = materialize(
            first_timestamps.filter(~has_prior_ride).select(
                "account_id", account_bucket()
            )
        )

        lookup_keys = unmatched_accounts.take(MAX_NAMED_ACCOUNTS + 1)
        if not lookup_keys:
            return recent_rides
        if len(lookup_keys) > MAX_NAMED_ACCOUNTS:
            historical_rides = bloom_prefilter(
                self._by_account.read(), unmatched_accounts, "account_id"
            )
        else:
            account_ids, buckets = zip(*lookup_keys, strict=True)
            historical_rides = self._by_account.read(set(buckets)).filter(
                f"account_id IN ({', '.join(map(str, account_ids))})"
            )
        # Materialize because fine attribution reads these rides twice, and the lookup can scan most of the index.
        return recent_rides.unionByName(materialize(historical_rides.drop("bucket")))
