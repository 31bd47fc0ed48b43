"""Test timelines and the as-of joins built on them against brute-force reference implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kickstand.operators.asof import asof_join, asof_join_covering
from kickstand.operators.folds import greatest, least, total
from kickstand.operators.frames import create_small_df
from kickstand.operators.timeline import Timeline
from tests.compare import sort_rows, collect_sorted_rows
from tests.harness import count_table_scans, session_settings

KEYS = [0, 0, 0, 0, 1, 2, 3, 4, 5]


def get_max_slice_size(timeline):
    return (
        timeline.sliced.groupBy(*timeline.keys, "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_sliced_aggregates_match_window_functions(spark, sliced):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), rng.choice("aбé🛴"), n, rng.choice([None, -3, 1, n]))
        for n in range(600)
    ]
    df = create_small_df(
        spark, [*rows, (9, "a", 0, None)], "key int, letter string, n int, value bigint"
    )
    timeline = Timeline.of(df, ["key"], ["letter", "n"])
    assert get_max_slice_size(timeline) < 60

    result_df = (
        timeline.through(sum=total("value"))
        .before(high=greatest("sum"))
        .after(low=least("value"))
        .rows
    )
    window = Window.partitionBy("key").orderBy("letter", "n")
    expected_df = df.withColumn(
        "sum", F.coalesce(F.sum("value").over(window), F.lit(0))
    ).withColumns(
        {
            "high": F.max("sum").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "low": F.min("value").over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert result_df.columns == expected_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "time",
    ["id", "0", "if(id < 10, id * 1000000000, id)"],
    ids=["even", "one_instant", "outliers"],
)
def test_skewed_key_is_split_across_slices(spark, time):
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 20) AS key", f"{time} AS at"
    )
    timeline = Timeline.of(df, ["key"], ["at"])
    assert get_max_slice_size(timeline) < num_rows / 10
    numbered_df = timeline.through(place=total(F.lit(1))).rows.filter("key = -1")
    assert tuple(
        numbered_df.agg(F.count_distinct("place"), F.max("place")).first()
    ) == (num_rows / 3, num_rows / 3)


def test_slice_size_decreases_with_more_shuffle_partitions(spark, sliced):
    num_rows = 200_000
    df = spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        timeline = Timeline.of(df, ["key"], ["id"])
    assert get_max_slice_size(timeline) < num_rows / 2000


@pytest.mark.parametrize(
    ("row", "expected"), [("id div 2", False), ("if(id % 3 = 0, -1, id)", True)]
)
def test_asof_join_deduplicates_only_to_avoid_oversized_slices(spark, row, expected):
    right_df = spark.range(300_000).selectExpr(f"{row} AS key", "0 AS since")
    left_df = create_small_df(spark, [(-1, 1), (1, 1)], "key bigint, at int")
    joined_df = asof_join(left_df, right_df, ["key"], "at", "since", ["since"])
    assert (
        "Deduplicate" in str(joined_df._jdf.queryExecution().analyzed())
    ) == expected
    assert joined_df.count() == (2 if expected else 1)


def test_chained_aggregates_scan_input_once_after_sampling(spark, sliced, awkward_dir):
    rides_df = spark.read.parquet(f"{awkward_dir}/rides.parquet").dropna()
    timeline = Timeline.of(rides_df, ["account_id"], ["created_utc", "ride_id"])
    result_df = (
        timeline.through(sum=total("city_id"))
        .before(high=greatest("sum"))
        .after(low=least("high"))
        .rows
    )
    assert timeline.in_large_key is not None
    assert (
        count_table_scans(result_df.filter("account_id < 20").select("low"), "rides")
        == 1
    )


def test_empty_input(spark):
    assert (
        Timeline.of(spark.range(0), ["id"], ["id"]).before(n=total("id")).rows.collect()
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_asof_join_matches_brute_force(spark, sliced, how):
    rng = random.Random(2)
    times = [None, *range(25)]
    left_rows = [
        (n // 2, rng.choice([*KEYS, 8, None]), rng.choice(times)) for n in range(300)
    ]
    right_rows = [
        (rng.choice([*KEYS, None]), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range(200)
    ]

    expected = []
    for n, key, left_time in left_rows:
        earlier_rows = [
            (t, tag)
            for k, t, tag in right_rows
            if None not in (key, left_time, t) and k == key and t < left_time
        ]
        if earlier_rows or how == "left":
            expected.append(
                (
                    n,
                    key,
                    left_time,
                    *max(
                        earlier_rows,
                        key=lambda r: (r[0], r[1] or 0),
                        default=(None, None),
                    ),
                )
            )

    input_dfs = create_small_df(
        spark, left_rows, "n int, key int, at int"
    ), create_small_df(spark, right_rows, "key int, since int, tag int")
    assert collect_sorted_rows(
        asof_join(*input_dfs, ["key"], "at", "since", ["since", "tag"], how)
    ) == sort_rows(expected)


@pytest.mark.parametrize("amounts", [1, 4, 200])
def test_asof_join_covering_matches_brute_force(spark, sliced, amounts):
    rng = random.Random(amounts)
    left_rows, right_rows = (
        [
            (
                n,
                rng.choice([*KEYS, None]),
                rng.randrange(40),
                rng.choice([None, *range(amounts)]),
            )
            for n in range(300)
        ]
        for _ in range(2)
    )

    def find_latest_match(key, left_time, required):
        earlier_rows = [
            (t, n, available)
            for n, k, t, available in right_rows
            if key is not None and k == key and t < left_time
        ]
        candidates = [
            (t, n)
            for t, n, available in earlier_rows
            if None not in (required, available) and available >= required
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join_covering(
        create_small_df(spark, left_rows, "n int, key int, at int, need int"),
        create_small_df(spark, right_rows, "m int, key int, since int, has int"),
        keys=["key"],
        times=("at", "since"),
        amounts=("need", "has"),
        take=["since", "m"],
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*row, *find_latest_match(*row[1:])) for row in left_rows
    )
