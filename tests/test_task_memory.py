"""High-cardinality aggregations must not hold an entire file split in one task's memory."""

import re

from kickstand.plans.fleet.usage import join_ride_details
from kickstand.plans.partners.facts import derive_pass_revenue
from kickstand.plans.partners.kpis import build_kpis
from tests.harness import get_query_plan
from tests.rows import (
    fare_of,
    make_metric,
    make_payment,
    make_ride,
    make_sale,
    table,
    tables,
)


def assert_repartitioned_before_grouping(df, key: str, inputs: int) -> None:
    """Assert that the inputs are repartitioned by `key` across all shuffle partitions before the first aggregation."""
    plan = get_query_plan(df)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("Exchange") < operators.index("HashAggregate")
    assert len(re.findall(rf"{key}#\w+, \d+\), REPARTITION_BY_NUM", plan)) == inputs


def test_ride_deduplication_reuses_join_shuffle(spark, no_broadcasts):
    duplicate_ride = make_ride("09:00")
    unmatched_ride = make_ride("10:00")
    rides_df = table(
        spark, "rides", [duplicate_ride, unmatched_ride, duplicate_ride]
    ).select("ride_id", "account_id")
    details_df = table(
        spark, "ride_details", [{"ride_id": duplicate_ride["ride_id"], "price": 50}] * 3
    )
    joined_df = join_ride_details(rides_df, details_df, "price")
    assert_repartitioned_before_grouping(joined_df, "ride_id", inputs=2)
    assert get_query_plan(joined_df).count("hashpartitioning(") == 2
    assert joined_df.collect() == [(duplicate_ride["ride_id"], 1, 50)]


def test_payment_deduplication_reuses_join_shuffle(spark, no_broadcasts):
    sales = [make_payment("09:00", 30), make_payment("10:00", 12, account_id=None)]
    details = [fare_of(sale, payment_type="pass") for sale in sales]
    revenue_df = derive_pass_revenue(
        tables(spark, payments=sales * 2, payment_details=details * 3)
    )
    assert_repartitioned_before_grouping(revenue_df, "payment_id", inputs=2)
    assert get_query_plan(revenue_df).count("hashpartitioning(payment_id") == 2
    assert revenue_df.select("gmv_pass", "passes_sold", "buyers").collect() == [
        (42, 2, 1)
    ]


def test_zone_aggregation_reuses_join_shuffle(spark, no_broadcasts):
    zone_metrics = [
        make_metric(),
        make_metric(gmv_rides=5),
        make_metric(vendor_code=None),
        make_metric(vendor_code="0"),
    ]
    kpis_df = build_kpis(
        table(spark, "oper_metrics", zone_metrics),
        table(spark, "minute_pass", [make_sale(7)]),
    )
    assert_repartitioned_before_grouping(kpis_df, "vendor_code", inputs=1)
    assert get_query_plan(kpis_df).count("hashpartitioning(") == 2
    assert kpis_df.orderBy("vendor_code").select(
        "vendor_code", "gmv_total"
    ).collect() == [("0", 20), ("V_1", 22)]
