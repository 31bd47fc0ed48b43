"""Tests for daily span aggregation and downstream jobs, which can output far more days than they have input rows."""

from datetime import date, timedelta
from decimal import Decimal

from kickstand.operators.frames import create_small_df
from kickstand.operators.levels import sum_active_spans_by_day
from kickstand.plans.fleet.states import compute_state_hours
from kickstand.plans.partners import facts
from tests.harness import run_and_record_plans
from tests.rows import (
    DEFAULT_DATE,
    make_state_change,
    fare_of,
    make_payment,
    table,
    tables,
)


def day(offset: int) -> date:
    return DEFAULT_DATE + timedelta(days=offset)


def assert_no_buffering_after_date_expansion(plans: list[str]) -> None:
    """Assert that no operator that buffers rows in memory runs after the date sequence is exploded."""
    downstream_plans = [
        suffix
        for plan in plans
        if (suffix := plan.partition("explode(sequence(day")[2])
    ]
    assert downstream_plans
    assert not [
        operator
        for plan in downstream_plans
        for operator in ("Aggregate", "Sort", "Join")
        if operator in plan
    ]


def test_merges_daily_totals_inside_outside_and_without_spans(spark):
    spans = [("a", day(0), day(3), 2), (None, day(0), day(1), 7)]
    counts = [("a", day(1), 10), ("a", day(5), 0), (None, day(0), 1)]
    amounts = [
        ("a", day(1), Decimal("0.10")),
        ("a", day(2), Decimal("-0.25")),
        ("b", day(0), None),
    ]
    daily_totals_df = sum_active_spans_by_day(
        create_small_df(
            spark, spans, "key string, first_day date, end_day date, n int"
        ),
        ["key"],
        ["n"],
        create_small_df(spark, counts, "key string, dt date, n int"),
        create_small_df(spark, amounts, "key string, dt date, amount decimal(38,2)"),
    )
    assert daily_totals_df.columns == ["key", "dt", "n", "amount"]
    assert daily_totals_df.orderBy("key", "dt").collect() == [
        (None, day(0), 8, 0),
        ("a", day(0), 2, 0),
        ("a", day(1), 12, Decimal("0.10")),
        ("a", day(2), 2, Decimal("-0.25")),
        ("a", day(5), 0, 0),
        ("b", day(0), 0, 0),
    ]


def test_state_hours_does_not_buffer_exploded_dates_for_long_state(spark):
    state_changes = [
        make_state_change(f"{day(-1000)} 09:00", "available"),
        make_state_change("15:00", "discharged", vehicle_id=2),
    ]
    hours_df, plans = run_and_record_plans(
        lambda: compute_state_hours(table(spark, "vehicle_states", state_changes))
    )
    assert hours_df.orderBy("dt").collect() == [
        (day(-1000), "V_1", 1, 12, 0, 0, 0, 1),
        *((day(offset), "V_1", 1, 24, 0, 0, 0, 1) for offset in range(-999, 0)),
        (DEFAULT_DATE, "V_1", 2, 24, 6, 0, 0, 0.8),
    ]
    assert_no_buffering_after_date_expansion(plans)


def make_idle_vehicle_data(spark, num_days: int) -> dict:
    """Build tables with one vehicle that never changes state and a fare on the first and last day."""
    fares = [make_payment("09:00"), make_payment(f"{day(num_days - 1)} 09:00", 40)]
    return tables(
        spark,
        payments=fares,
        payment_details=list(map(fare_of, fares)),
        vehicle_states=[make_state_change("2020-01-01 00:00", "available")],
        companies=[{"company": "Co_1", "company_type": "Franchise"}],
    )


def test_derive_metrics_does_not_buffer_exploded_dates_for_idle_fleet(spark):
    metrics_df, plans = run_and_record_plans(
        lambda: facts.derive_metrics(make_idle_vehicle_data(spark, 1000))
    )
    assert metrics_df.orderBy("dt").select(
        "dt", "fleet_total", "active_users", "gmv_rides"
    ).collect() == [
        (day(offset), 1, 0, {0: 100, 999: 40}.get(offset, 0)) for offset in range(1000)
    ]
    assert_no_buffering_after_date_expansion(plans)


def test_derived_digest_does_not_buffer_exploded_dates_for_idle_fleet(spark, tmp_path):
    job = facts.DerivedDigestPipeline(spark, str(tmp_path))
    missing_metrics_df, plans = run_and_record_plans(
        lambda: job.run(make_idle_vehicle_data(spark, 4))
    )
    assert missing_metrics_df.isEmpty()
    assert job.metrics.read().orderBy("dt").select("dt", "fleet_total").collect() == [
        (day(n), 1) for n in range(4)
    ]
    assert job.outbox.read().orderBy("dt").select("dt", "seq").collect() == [
        (day(0), 1),
        (day(3), 1),
    ]
    assert_no_buffering_after_date_expansion(plans)
