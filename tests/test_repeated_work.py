"""Check that jobs avoid redundant scans of large inputs and recomputation of expensive steps."""

import pytest

from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.operators import salting
from kickstand.plans.fines.queries import fine_history_reconciliation
from kickstand.plans.fines.report import build_report, place_fines
from kickstand.plans.partners import facts
from kickstand.sources.warehouse import Warehouse
from kickstand.streaming import ride_index
from tests.compare import collect_sorted_rows
from tests.harness import get_query_plan, run_and_record_plans, session_settings
from tests.rows import (
    DEFAULT_DATE,
    make_document,
    fare_of,
    make_payment,
    make_ride,
    make_sheet_row,
    table,
    tables,
    write_warehouse,
)

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def count_folder_scans(plans: list[str], folder: str) -> int:
    return sum(
        line.startswith("Location:") and folder in line
        for plan in plans
        for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    ("days", "scans"),
    [(ALL_DAYS, 2), (DayRange.single(DEFAULT_DATE), 1)],
    ids=["all days", "one day"],
)
def test_metrics_and_pass_extracts_share_one_payments_join(
    spark, tmp_path, days, scans
):
    ride_payment = make_payment("09:00", 100)
    pass_payment = make_payment("10:00", 30)
    details = [fare_of(ride_payment), fare_of(pass_payment, payment_type="pass")]
    payments = [ride_payment, pass_payment, make_payment("2024-01-05 09:00", 0)]
    warehouse_dir = write_warehouse(
        tmp_path, payments=payments, payment_details=details, rides=[make_ride("08:00")]
    )
    job = facts.DerivedDigestPipeline(spark, f"{tmp_path}/digest")
    with session_settings(spark, FULL_PATHS_CONF):
        _, plans = run_and_record_plans(
            lambda: job.run(Warehouse(spark, warehouse_dir), days)
        )
    assert count_folder_scans(plans, "/payment_details.parquet") == 1
    assert (
        count_folder_scans(plans, "/payments.parquet")
        == count_folder_scans(plans, "/rides.parquet")
        == scans
    )
    assert collect_sorted_rows(job.metrics.read().select("dt", "gmv_rides")) == [
        (DEFAULT_DATE, 100)
    ]
    assert collect_sorted_rows(job.passes.read()) == [(DEFAULT_DATE, "V_1", 30)]


def test_metrics_and_pass_extracts_handle_duplicate_untyped_and_incomplete_payments(
    spark, tmp_path
):
    payments_by_type = {
        "ride": [
            make_payment("09:00", 70, debit_bonus=30),
            make_payment("09:01", None, credit_fiat=10),
        ],
        "pass": [
            *(
                make_payment("10:00", 5),
                make_payment("10:01", 6),
                make_payment("10:02", 7, account_id=None),
            ),
            *(
                make_payment("10:03", -2, account_id=2),
                make_payment("10:04", 0, account_id=3),
            ),
            *(
                make_payment("10:05", 8, vendor_code=None),
                make_payment("10:06", 9, created_utc=None),
            ),
        ],
        "top_up": [make_payment("11:00", 500, vendor_code="V_2")],
        "unheard of": [
            make_payment("12:00", 1),
            make_payment("12:01", -1, vendor_code="V_2"),
        ],
        None: [
            make_payment("13:00", 2),
            make_payment("13:01", 3, vendor_code=None),
            make_payment("13:02", created_utc=None),
        ],
    }
    details = [
        fare_of(payment, payment_type=payment_type)
        for payment_type, rows in payments_by_type.items()
        for payment in rows
    ]
    details[0]["debit_granted"] = 12
    payments = [
        *(payment for rows in payments_by_type.values() for payment in rows),
        make_payment("14:00", 4),
    ]
    warehouse = tables(spark, payments=payments * 2, payment_details=details * 2)

    metrics_df = facts.derive_metrics(warehouse)
    metric_columns = (
        "gmv_rides",
        "cash",
        "paid_bonus",
        "free_bonus",
        "untyped_debits",
        "untyped_amount",
    )
    assert collect_sorted_rows(
        metrics_df.select("dt", "vendor_code", *metric_columns)
    ) == [
        (DEFAULT_DATE, None, 0, 0, 0, 0, 1, 3),
        (DEFAULT_DATE, "V_1", 90, 60, 18, 12, 3, 7),
    ]
    expected_passes = [
        (None, "V_1", 9, 1, 0, 1),
        (DEFAULT_DATE, None, 8, 1, 0, 1),
        (DEFAULT_DATE, "V_1", 16, 3, 1, 1),
    ]
    assert collect_sorted_rows(facts.derive_pass_revenue(warehouse)) == expected_passes

    job = facts.DerivedDigestPipeline(spark, str(tmp_path))
    job.run(warehouse)
    assert collect_sorted_rows(job.metrics.read()) == collect_sorted_rows(
        metrics_df.select(*job.metrics.schema.names)
    )
    assert collect_sorted_rows(job.passes.read()) == [
        row[:3] for row in expected_passes
    ]
    job.run(tables(spark), DayRange.single(DEFAULT_DATE))
    assert job.metrics.read().isEmpty() and job.passes.read([DEFAULT_DATE]).isEmpty()


def test_hot_key_detection_does_not_recompute_fine_to_ride_join(
    spark, tmp_path, monkeypatch
):
    hot_key_plans = []
    original_hot_keys = salting.hot_keys
    monkeypatch.setattr(
        salting,
        "hot_keys",
        lambda sizes_df: hot_key_plans.append(get_query_plan(sizes_df))
        or original_hot_keys(sizes_df),
    )
    warehouse_dir = write_warehouse(
        tmp_path,
        payments=[make_payment("09:00")],
        rides=[make_ride("08:00")],
        orgs=[
            {"vendor_code": f"V_{n}", "vendor_oid": f"doc{n}", "company": f"Co_{n}"}
            for n in range(2000)
        ],
        vendor_docs=[make_document(f"doc{n}", str(n)) for n in range(2000)],
        report_history=[make_sheet_row(str(DEFAULT_DATE), "100")],
    )
    # Cities, currencies and countries fit under this broadcast threshold; vendors do not.
    with session_settings(
        spark, {**FULL_PATHS_CONF, "spark.sql.autoBroadcastJoinThreshold": "4k"}
    ):
        reconciliation_df, plans = run_and_record_plans(
            lambda: fine_history_reconciliation(spark, warehouse_dir)
        )
    assert hot_key_plans and count_folder_scans(hot_key_plans, "/rides.parquet") == 0
    assert sum("/rides.parquet" in plan for plan in plans) == 1
    assert collect_sorted_rows(reconciliation_df) == [
        (str(DEFAULT_DATE), "V_1", 1, 0, 100, 1, 100, 0, "equal")
    ]


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_report_handles_null_and_duplicate_vendor_join_keys(spark, limit):
    vendors = [("V_1", "doc1", "Co_1"), ("V_1", "doc1", None), ("V_2", "doc2", "Co_2")]
    vendors += [
        ("V_3", None, "Co_3"),
        ("V_4", "absent", "Co_4"),
        (None, "doc1", "Co_5"),
    ]
    fine_vendor_codes = [None, "V_1", "V_2", "V_3", "V_4", "unlisted"]
    rows_by_table = {
        "payments": [
            make_payment("09:00", account_id=n, vendor_code=code)
            for n, code in enumerate(fine_vendor_codes)
        ]
        * 2,
        "rides": [
            make_ride("08:00", account_id=n) for n in range(len(fine_vendor_codes))
        ],
        "orgs": [
            {"vendor_code": code, "vendor_oid": oid, "company": company}
            for code, oid, company in vendors
        ],
    }
    documents = [
        make_document("doc1", "1"),
        make_document("doc2", "2"),
        {"doc_id": "doc2"},
        make_document(None, "3"),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        report_df = build_report(tables(spark, **rows_by_table, vendor_docs=documents))
        assert collect_sorted_rows(
            report_df.select("Vendor", "Company", "INN", "Fine")
        ) == [
            *[("V_1", None, "1", 100), ("V_1", "Co_1", "1", 100)],
            *[("V_2", "Co_2", None, 100), ("V_2", "Co_2", "2", 100)],
        ]
        assert build_report(tables(spark, **rows_by_table, vendor_docs=[])).isEmpty()


@pytest.mark.parametrize(
    "named_accounts", [0, 10], ids=["key filter", "named accounts"]
)
def test_batch_scans_ride_index_once(spark, tmp_path, monkeypatch, named_accounts):
    monkeypatch.setattr(ride_index, "MAX_NAMED_ACCOUNTS", named_accounts)
    old_rides = [
        make_ride("2020-01-01 08:00", 2, account_id=account) for account in (None, 1, 2)
    ]
    rides_df = table(
        spark,
        "rides",
        [
            *old_rides,
            *old_rides,
            make_ride("08:00"),
            make_ride("08:30", account_id=2, created_utc=None),
        ],
    )
    fines_df = table(
        spark,
        "payments",
        [make_payment("09:00", account_id=account) for account in (1, 2, 3)],
    )
    index = ride_index.RideIndex(spark, str(tmp_path))
    index.catch_up(rides_df)

    unmatched_fines_df = fines_df.filter("account_id = 3")
    assert place_fines(
        unmatched_fines_df,
        index.rides_for(unmatched_fines_df, rides_df, DayRange.single(DEFAULT_DATE)),
    ).isEmpty()
    with session_settings(spark, FULL_PATHS_CONF):
        candidate_rides_df, plans = run_and_record_plans(
            lambda: index.rides_for(fines_df, rides_df, DayRange.single(DEFAULT_DATE))
        )
    assert collect_sorted_rows(
        place_fines(fines_df, candidate_rides_df).select("account_id", "city_id")
    ) == [(1, 1), (2, 2)]
    assert count_folder_scans(plans[:-1], "/by_account") == 1
    assert count_folder_scans(plans[-1:], "/by_account") == 0
