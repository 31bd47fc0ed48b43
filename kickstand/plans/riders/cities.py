"""City-level ride metrics: active riders, fine rates and rider movement between cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import local_day
from kickstand.functions.money import MONEY_TYPE, zero_if_null, ratio
from kickstand.operators.folds import greatest
from kickstand.operators.graph import page_rank
from kickstand.operators.salting import lookup_join
from kickstand.operators.timeline import Timeline
from kickstand.plans.fines.selection import charges
from kickstand.plans.riders.rides import filter_to_known_cities, with_latest_ride
from kickstand.sources.scratch import materialize

ACTIVITY_WINDOWS = (1, 7, 30)
# 2^13 hashes per city (about 64 KB): exact up to that many riders, with a standard error of 1.1% above that.
RIDER_SKETCH_BITS = 13
CITIES_PER_BLOCK = 64


def compute_fine_rate(
    payments: DataFrame, rides: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the share of rides with a charged fine attributed to them, per city and ride week."""

    def week_start(utc_column: str) -> Column:
        return F.trunc(local_day(utc_column), "week").alias("week_start")

    city_rides = filter_to_known_cities(rides, locations)
    ride_counts = city_rides.groupBy("city_id", week_start("created_utc")).agg(
        F.count_distinct("ride_id").alias("rides")
    )
    charged_fines = materialize(charges(payments, "account_id", "created_utc"))
    fine_totals = (
        with_latest_ride(charged_fines, city_rides)
        .groupBy("city_id", week_start("ride_utc"))
        .agg(
            F.count_distinct("ride_id").alias("fined"),
            F.count("*").alias("charges"),
            F.sum("debit").alias("fine"),
        )
    )
    return lookup_join(
        ride_counts.join(fine_totals, ["city_id", "week_start"], "left"),
        locations,
        "city_id",
    ).select(
        *("city_id", "week_start", "city", "rides"),
        zero_if_null("fined").alias("fined_rides"),
        zero_if_null("charges").alias("charges"),
        zero_if_null("fine").cast(MONEY_TYPE).alias("fine"),
        ratio(zero_if_null("fined"), "rides").alias("fined_share"),
    )


def count_active_riders(
    rides: DataFrame, locations: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Count exact distinct riders per city over the trailing `windows` (in days), for every day with a ride.

    Each ride day starts an active interval that ends when the window expires or the account rides in that city again.
    The intervals never overlap, so a running sum of +1/-1 deltas counts each account once without exploding by day.
    """
    rider_days = (
        filter_to_known_cities(rides, locations)
        .groupBy("city_id", "account_id", local_day("created_utc").alias("day"))
        .agg(F.count_distinct("ride_id").alias("trips"))
        .withColumn(
            "next_day",
            F.lead("day").over(
                Window.partitionBy("city_id", "account_id").orderBy("day")
            ),
        )
    )
    names = {length: f"riders_{length}d" for length in windows}
    has_account = F.col("account_id").isNotNull().cast("int")

    def build_event(day: Column, ride_count: Column, deltas: dict[int, int]) -> Column:
        delta_columns = (
            (has_account * deltas.get(length, 0)).alias(name)
            for length, name in names.items()
        )
        return F.struct(
            day.alias("local_day"), ride_count.alias("rides"), *delta_columns
        )

    start_event = build_event(F.col("day"), F.col("trips"), dict.fromkeys(windows, 1))
    end_events = [
        build_event(
            F.least("next_day", F.date_add("day", length)), F.lit(0), {length: -1}
        )
        for length in names
    ]
    daily_deltas = (
        rider_days.select("city_id", F.inline(F.array(start_event, *end_events)))
        .groupBy("city_id", "local_day")
        .agg(*(F.sum(name).alias(name) for name in ("rides", *names.values())))
    )
    by_day = Window.partitionBy("city_id").orderBy("local_day")
    counts = daily_deltas.withColumns(
        {name: F.sum(name).over(by_day) for name in names.values()}
    ).filter(F.col("rides") > 0)
    return lookup_join(counts, locations, "city_id").select(
        "city_id", "local_day", "city", "rides", *names.values()
    )


def count_city_transitions(rides: DataFrame, locations: DataFrame) -> DataFrame:
    """Count city changes between each account's consecutive rides, as (`source`, `target`, `weight`) edges."""
    events = filter_to_known_cities(rides, locations).select(
        "account_id", "created_utc", "ride_id", "city_id"
    )
    timeline = Timeline.of(
        events.dropna(subset="account_id").distinct(),
        ["account_id"],
        ["created_utc", "ride_id"],
    )
    return (
        timeline.before(
            previous=greatest(F.struct("created_utc", "ride_id", "city_id"))
        )
        .rows.filter(F.col("previous.city_id") != F.col("city_id"))
        .groupBy(
            F.col("previous.city_id").alias("source"), F.col("city_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def compute_city_pagerank(rides: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each city's inbound and outbound transition counts and its PageRank in the transition graph."""
    edges = materialize(count_city_transitions(rides, locations))
    scores = page_rank(locations.select(F.col("city_id").alias("node")), edges).toDF(
        "city_id", "score"
    )
    inbound = edges.groupBy(F.col("target").alias("city_id")).agg(
        F.sum("weight").alias("moves_in")
    )
    outbound = edges.groupBy(F.col("source").alias("city_id")).agg(
        F.sum("weight").alias("moves_out")
    )
    transition_counts = locations.join(inbound, "city_id", "left").join(
        outbound, "city_id", "left"
    )
    return transition_counts.fillna(0, ["moves_in", "moves_out"]).join(
        scores, "city_id"
    )


def estimate_rider_overlap(rides: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the rider sets for each pair of cities with riders.

    Rides are aggregated into one theta sketch per city, so accounts are never exploded into city pairs. The result
    has one row per pair, and its size depends only on `locations`. Pairs are generated within tasks, two blocks of
    cities at a time, so each sketch is shuffled once per block rather than once per pair.
    """
    sketches = materialize(
        filter_to_known_cities(rides.dropna(subset="account_id"), locations)
        .groupBy("city_id")
        .agg(F.theta_sketch_agg("account_id", RIDER_SKETCH_BITS).alias("sketch"))
        .withColumn("riders", F.theta_sketch_estimate("sketch"))
    )
    n_blocks = sketches.count() // CITIES_PER_BLOCK + 1
    block = F.pmod(F.hash("city_id"), F.lit(n_blocks))
    other_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    join_keys = ["block_a", "block_b"]
    left = sketches.select("*", block, other_block).toDF(
        "city_a", "sketch_a", "riders_a", *join_keys
    )
    right = sketches.select("*", other_block, block).toDF(
        "city_b", "sketch_b", "riders_b", *join_keys
    )
    city_pairs = left.join(right.hint("merge"), join_keys).filter(
        F.col("city_a") < F.col("city_b")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    overlaps = city_pairs.withColumn(
        "both_estimate", F.least(intersection_size, "riders_a", "riders_b")
    )
    union_size = F.col("riders_a") + F.col("riders_b") - F.col("both_estimate")
    return overlaps.select(
        "city_a", "city_b", union_size.alias("either_estimate"), "both_estimate"
    )
