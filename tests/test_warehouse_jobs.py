from uuid import uuid4

import pytest
from kickstand.plans.warehouse.ingest import PaymentStore
from kickstand.plans.warehouse.queries import narrow_numeric_types
from kickstand.plans.warehouse.stored_queries import (
    METRICS_BY_TYPE,
    QueryParams,
    run_stored_query,
)
from kickstand.sources.files import StoragePath
from kickstand.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.harness import get_file_mtimes, get_query_plan, stopped_at
from tests.rows import DEFAULT_DATE, make_payment, make_ride, table, tables


def test_ingests_payments_exactly_once_across_overlapping_interrupted_and_replayed_loads(
    spark, tmp_path
):
    duplicate_payment = make_payment("09:00", 1)
    orphan_payment = make_payment("10:00", account_id=None)
    loads = {
        "first": [duplicate_payment, duplicate_payment, orphan_payment],
        "second": [
            duplicate_payment,
            make_payment("11:00", 2),
            make_payment("21:00", vendor_code=None),
        ],
    }
    for name, rows in loads.items():
        table(spark, "payments", rows).write.parquet(f"{tmp_path}/{name}")

    store = PaymentStore(spark, f"{tmp_path}/store")
    store.ingest(f"{tmp_path}/first")
    with stopped_at(StoragePath, "move_to", call=2):
        store.ingest(f"{tmp_path}/second")
    store.ingest(f"{tmp_path}/second")
    mtimes_before_replay = get_file_mtimes(tmp_path / "store")
    store.ingest(f"{tmp_path}/first")

    assert get_file_mtimes(tmp_path / "store") == mtimes_before_replay
    assert [row[1:] for row in collect_sorted_rows(store.daily_totals())] == [
        (2, 1, 3, 0),
        (0, 1, 0, 0),
    ]
    assert collect_sorted_rows(store.quarantine.read().select("reason")) == [
        ("no_account",),
        ("no_vendor",),
    ]


def test_narrowing_numeric_types_preserves_rows(spark, awkward_dir, tmp_path):
    profile_df = narrow_numeric_types(spark, awkward_dir, ["rides"], str(tmp_path))
    expected_types = {
        "account_id": "tinyint",
        "city_id": "tinyint",
        "ride_id": "smallint",
    }
    assert (
        dict(collect_sorted_rows(profile_df.select("column_name", "narrow_type")))
        == expected_types
    )
    narrowed_df = spark.read.parquet(f"{tmp_path}/rides.parquet")
    assert expected_types.items() < dict(narrowed_df.dtypes).items()
    assert collect_sorted_rows(narrowed_df) == collect_sorted_rows(
        Warehouse(spark, awkward_dir)["rides"]
    )


@pytest.fixture(scope="module")
def live(spark):
    times = [
        "2024-01-01 20:59:59.999999",
        "2024-01-01 21:00",
        *(f"0{hour}:00:00.000001" for hour in range(8)),
        "21:00",
    ]
    return tables(
        spark,
        payments=[make_payment(time, 0.1) for time in times],
        rides=[make_ride(time) for time in times],
    )


def test_stored_query_pushes_down_company_type_filter(spark, awkward_dir):
    params = QueryParams(DEFAULT_DATE, company_types=["Agent", "Own"])
    assert "In(company_type, [Agent,Own])" in get_query_plan(
        run_stored_query(spark, METRICS_BY_TYPE, Warehouse(spark, awkward_dir), params)
    )
