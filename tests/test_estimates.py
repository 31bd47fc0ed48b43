"""Validate sketch estimates and samples against exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kickstand.definitions import expand_sql_references
from kickstand.plans.fines import estimates
from kickstand.plans.fines import queries as fine_queries
from kickstand.plans.riders import cities
from kickstand.plans.riders.queries import approx_city_rider_overlap
from kickstand.sources.warehouse import Warehouse
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.rows import make_payment, table, tables


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def query_exact_results(data_dir, sql, num_key_columns=2):
    with connect_duckdb(data_dir) as connection:
        return {
            row[:num_key_columns]: row[num_key_columns:]
            for row in connection.sql(expand_sql_references(sql)).fetchall()
        }


def test_approx_fined_users_within_tolerance(spark, data_dir):
    exact_counts = query_exact_results(
        data_dir,
        """
        SELECT company, period, count(DISTINCT account_id)
        FROM (SELECT *, unnest([strftime(local_day, '%Y-%m'), 'all']) AS period FROM $distinct_fines)
        JOIN orgs USING (vendor_code) WHERE account_id IS NOT NULL GROUP BY ALL
        """,
    )
    rows = fine_queries.approx_fined_users(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    assert all(
        row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2) for row in rows
    )


def test_user_sketches_stay_small_and_count_returning_accounts_once(spark, tmp_path):
    warehouse = tables(
        spark,
        payments=[make_payment("2024-01-31 09:00"), make_payment("2024-02-01 09:00")],
    )
    payments_df = warehouse["payments"].withColumn(
        "account_id", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    sketch_table = estimates.open_user_sketches(spark, str(tmp_path))
    estimates.store_user_sketches(payments_df, warehouse["orgs"], sketch_table)
    assert all(len(row["accounts"]) < 20_000 for row in sketch_table.read().collect())
    user_counts = {
        period: count
        for _, period, count in estimates.estimate_users_by_period(
            sketch_table.read()
        ).collect()
    }
    assert user_counts == pytest.approx(
        dict.fromkeys(["2024-01", "2024-02", "all"], 100_000), rel=0.03
    )


def test_approx_quantiles_within_rank_error_tolerance(spark, data_dir):
    debits_by_group = query_exact_results(
        data_dir,
        "SELECT month_start, culture, list(debit ORDER BY debit) FROM $charged_fines GROUP BY ALL",
    )
    rows = fine_queries.approx_fine_quantiles(spark, data_dir).collect()
    assert len(rows) == len(debits_by_group)
    for row in rows:
        (debits,) = debits_by_group[row[:2]]
        assert row["charges"] == len(debits) and row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(debits, row[name]) + 1, bisect_right(debits, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(debits)) <= 0.005 * len(debits) + 1
                for rank in ranks
            )


def test_heavy_hitters_within_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        fines = connection.sql(
            expand_sql_references(
                "SELECT account_id::VARCHAR, vendor_code, comment_text FROM $distinct_fines"
            )
        )
        fines = fines.fetchall()
    pairs = (
        pair
        for fine in fines
        for pair in zip(estimates.HEAVY_HITTER_DIMENSIONS, fine, strict=True)
    )
    exact_counts = Counter(pair for pair in pairs if pair[1] is not None)
    approx_counts = {
        row[:2]: row[2]
        for row in fine_queries.approx_fine_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(fines)
    } <= approx_counts.keys()
    assert all(exact_counts[key] >= 0.005 * len(fines) for key in approx_counts)
    assert all(
        abs(count - exact_counts[key]) <= 0.002 * len(fines) + 1
        for key, count in approx_counts.items()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    payments_df = spark.range(200_000).selectExpr(
        "id AS payment_id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS account_id",
        "CAST(NULL AS STRING) AS vendor_code",
        "concat('штраф ', id) AS comment_text",
    )
    assert collect_sorted_rows(estimates.heavy_hitters(payments_df)) == [
        ("account_id", "-1", pytest.approx(2000, abs=400))
    ]


def test_heavy_hitters_without_fines(spark):
    assert estimates.heavy_hitters(table(spark, "payments", [])).collect() == []


def test_rider_overlap_within_tolerance(spark, data_dir):
    sql = "SELECT city_id, list(account_id) FROM $rides_in_known_cities WHERE account_id IS NOT NULL GROUP BY ALL"
    riders_by_city = {
        city: set(accounts)
        for (city,), (accounts,) in query_exact_results(data_dir, sql, 1).items()
    }
    rows = collect_sorted_rows(approx_city_rider_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (a, b) for a in riders_by_city for b in riders_by_city if a < b
    )
    for a, b, approx_union, approx_intersection in rows:
        exact_intersection = len(riders_by_city[a] & riders_by_city[b])
        exact_union = (
            len(riders_by_city[a]) + len(riders_by_city[b]) - exact_intersection
        )
        assert 0 <= approx_intersection <= approx_union
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, exact_intersection), abs=0.05 * exact_union + 2
        )


def test_rider_overlap_when_sketch_is_in_estimation_mode(spark):
    rides_df = spark.range(400_000).selectExpr(
        "id % 300000 AS account_id", "1 + id div 200000 AS city_id"
    )
    ((_, _, approx_union, approx_intersection),) = collect_sorted_rows(
        cities.estimate_rider_overlap(rides_df, tables(spark)["locations"])
    )
    assert (approx_union, approx_intersection) == pytest.approx(
        (300_000, 100_000), abs=15_000
    )


def test_audit_sample_is_uniform_with_correct_stratum_sizes_and_weights(
    spark, data_dir
):
    sql = """
        SELECT vendor_code, month_start, list(payment_id ORDER BY created_utc, payment_id)
        FROM $charged_fines GROUP BY ALL
    """
    strata = {key: ids for key, (ids,) in query_exact_results(data_dir, sql).items()}
    rows = fine_queries.fine_audit_sample(spark, data_dir).collect()
    assert len({row["payment_id"] for row in rows}) == len(rows)
    assert Counter(row[1:3] for row in rows) == {
        key: min(len(ids), 10) for key, ids in strata.items()
    }
    assert all(
        row[4:] == (len(strata[row[1:3]]), max(len(strata[row[1:3]]) / 10, 1))
        for row in rows
    )
    relative_ranks = [
        (strata[row[1:3]].index(row[0]) + 0.5) / row["stratum_size"]
        for row in rows
        if row["stratum_size"] > 10
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_audit_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    payments_df = Warehouse(spark, awkward_dir)["payments"]
    sample = collect_sorted_rows(estimates.audit_sample(payments_df))
    assert (
        collect_sorted_rows(
            estimates.audit_sample(payments_df.repartition(5, "comment_text"))
        )
        == sample
    )
    assert collect_sorted_rows(estimates.audit_sample(payments_df, seed=2)) != sample
