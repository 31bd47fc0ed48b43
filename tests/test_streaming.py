"""Test streaming jobs with out-of-order rows, duplicates and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from kickstand.functions.clock import DayRange
from kickstand.sources.files import ManagedFolder
from kickstand.streaming import ride_index
from kickstand.streaming.fines import (
    FineBurstAlerts,
    FineReportStream,
    HourlyFineTotals,
    LateFineRouting,
)
from kickstand.streaming.partners import PartnerKpiStream
from kickstand.streaming.rides import FineRideAttribution, LatestRides, RideSessions
from kickstand.streaming.vehicles import VehicleOutages
from tests.compare import collect_sorted_rows
from tests.harness import get_file_mtimes, raising_at
from tests.rows import (
    DEFAULT_DATE,
    DEFAULT_ROWS,
    parse_utc_timestamp,
    make_state_change,
    make_metric,
    make_payment,
    make_ride,
    make_sale,
    table,
    tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input rows and run a job from its checkpoint. With `stop_after`, first inject a failure after that many table changes."""

    def run_job(job_type, static_tables=None, stop_after=None, **feeds):
        job = job_type(spark, f"{tmp_path}/job", tables(spark, **(static_tables or {})))
        for name in job.feeds:
            table(spark, name, feeds.get(name, [])).coalesce(1).write.parquet(
                f"{tmp_path}/in/{name}", mode="append"
            )
        if stop_after:
            # Only Exception subclasses propagate from a batch's Python code back to the JVM.
            with raising_at(
                ManagedFolder, "remove", stop_after, OSError
            ), pytest.raises(StreamingQueryException):
                job.catch_up(f"{tmp_path}/in")
        job.catch_up(f"{tmp_path}/in")
        return job.result()

    return run_job


def test_later_fine_replaces_reported_fine_and_can_leave_day_empty(deliver):
    static_tables = {
        "rides": [make_ride("08:00", 1), make_ride("10:00", 2)],
        "orgs": [*DEFAULT_ROWS["orgs"], {"vendor_code": "undocumented"}],
    }
    first_batch = [make_payment("09:00", 10), make_payment("2024-01-03 09:00", 20)]
    report_df = deliver(FineReportStream, static_tables, payments=first_batch)
    assert collect_sorted_rows(report_df.select("Date", "City", "Fine")) == [
        ("2024-01-02", "A", 10),
        ("2024-01-03", "B", 20),
    ]

    second_batch = [
        make_payment("11:00", 30),
        make_payment("08:30", 40),
        make_payment("2024-01-03 10:00", vendor_code="undocumented"),
    ]
    report_df = deliver(
        FineReportStream,
        static_tables,
        stop_after=1,
        payments=second_batch + first_batch,
    )
    assert collect_sorted_rows(report_df.select("Date", "City", "Fine")) == [
        ("2024-01-02", "B", 30)
    ]


def test_hourly_totals_count_each_fine_once_regardless_of_lateness(deliver):
    fine = make_payment("2024-10-05 23:30", 10, vendor_code=None)
    deliver(
        HourlyFineTotals, payments=[fine, fine, make_payment("2025-06-01 09:00", 1)]
    )
    totals_df = deliver(
        HourlyFineTotals,
        stop_after=1,
        payments=[fine, make_payment("2024-10-05 23:00", 5, vendor_code=None)],
    )
    assert collect_sorted_rows(
        totals_df.select("hour_start", "vendor_code", "fines", "fine")
    ) == [
        (parse_utc_timestamp("2024-10-06 02:00"), None, 2, 15),
        (parse_utc_timestamp("2025-06-01 12:00"), "V_1", 1, 1),
    ]


@pytest.mark.parametrize(
    "job_type",
    [FineReportStream, HourlyFineTotals, FineBurstAlerts, LatestRides, VehicleOutages],
)
def test_single_row_batch_does_not_rewrite_unrelated_files(deliver, tmp_path, job_type):
    def make_batch(time: str) -> dict:
        return {
            "payments": [make_payment(time)],
            "rides": [make_ride(time)],
            "vehicle_states": [make_state_change(time, "repair")],
        }

    static_tables = {"rides": [make_ride("08:00")]}
    first_batch = make_batch("09:00")
    first_batch["payments"] += [make_payment("09:01")]
    first_batch["vehicle_states"] += [make_state_change("10:00", "available")]
    deliver(job_type, static_tables, **first_batch)
    mtimes_before = get_file_mtimes(tmp_path / "job")
    deliver(job_type, static_tables, **make_batch("2024-03-01 09:00"))
    assert (
        mtimes_before
        and mtimes_before.items() < get_file_mtimes(tmp_path / "job").items()
    )


@pytest.mark.parametrize("named_accounts", [0, 10])
def test_index_lookup_is_limited_to_accounts_without_recent_rides(
    spark, tmp_path, monkeypatch, named_accounts
):
    monkeypatch.setattr(ride_index, "MAX_NAMED_ACCOUNTS", named_accounts)
    old_rides = [
        make_ride("2020-01-01 08:00", account_id=account) for account in (1, 2, 3)
    ]
    rides_df = table(
        spark,
        "rides",
        [
            *old_rides,
            make_ride("2021-01-01 08:00", 2, account_id=2),
            make_ride("08:00", 2),
        ],
    )
    index = ride_index.RideIndex(spark, str(tmp_path))
    for snapshot_df in (table(spark, "rides", old_rides), rides_df, rides_df):
        index.catch_up(snapshot_df)
    fines_df = table(
        spark,
        "payments",
        [make_payment("09:00", account_id=account) for account in (1, 2)],
    )
    matched_df = index.rides_for(fines_df, rides_df, DayRange.single(DEFAULT_DATE))
    assert collect_sorted_rows(matched_df.select("account_id", "city_id")) == [
        (1, 2),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("stop_after", [1, 2])
def test_late_state_changes_split_outage_and_update_its_start(deliver, stop_after):
    first_batch = [
        make_state_change("09:00", "repair"),
        make_state_change("2024-01-05 09:00", "discharged"),
        make_state_change("2024-01-09 09:00", "discharged"),
    ]
    deliver(VehicleOutages, vehicle_states=first_batch)
    outages_df = deliver(
        VehicleOutages,
        stop_after=stop_after,
        vehicle_states=[make_state_change("2024-01-07 09:00", None), first_batch[2]],
    )
    assert collect_sorted_rows(
        outages_df.select("down_utc", "up_utc", "changes", "needed_repair")
    ) == [
        (
            parse_utc_timestamp("09:00"),
            parse_utc_timestamp("2024-01-07 09:00"),
            2,
            True,
        ),
        (parse_utc_timestamp("2024-01-09 09:00"), None, 1, False),
    ]
    outages_df = deliver(
        VehicleOutages,
        vehicle_states=[
            make_state_change("2024-01-01 09:00", "discharged", vendor_code="V_2")
        ],
    )
    assert collect_sorted_rows(outages_df.select("vendor_code", "changes")) == [
        ("V_1", 1),
        ("V_2", 3),
    ]


def test_detects_fine_burst_across_batches(deliver):
    fine = make_payment("09:40", 10)
    assert deliver(
        FineBurstAlerts, payments=[fine, fine, make_payment("09:41", -5)]
    ).isEmpty()
    alerts_df = deliver(
        FineBurstAlerts,
        stop_after=1,
        payments=[fine, make_payment("09:00", 30), make_payment("10:40")],
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, parse_utc_timestamp("08:45"), 2, 40, 30),
        (1, parse_utc_timestamp("09:00"), 2, 40, 30),
    ]


def test_lateness_is_independent_of_processing_order(deliver):
    late_fine = make_payment(
        "09:00", 1, loaded_utc=parse_utc_timestamp("2024-01-03 05:00")
    )
    assert collect_sorted_rows(
        deliver(LateFineRouting, payments=[late_fine, late_fine])
    ) == [(DEFAULT_DATE, 0, 0, 1, 1)]
    on_time_fine = make_payment(
        "09:00", 2, loaded_utc=parse_utc_timestamp("2024-01-03 04:59:59")
    )
    assert collect_sorted_rows(
        deliver(LateFineRouting, stop_after=1, payments=[late_fine, on_time_fine])
    ) == [(DEFAULT_DATE, 1, 2, 1, 1)]


def test_late_ride_corrects_fine_attribution(deliver):
    fines = [make_payment("09:00", account_id=account) for account in (None, 1, 2, 3)]
    attributed_df = deliver(
        FineRideAttribution, payments=fines, rides=[make_ride("07:00", 1, account_id=3)]
    )
    assert collect_sorted_rows(attributed_df.select("account_id", "city")) == [
        (None, None),
        (1, None),
        (2, None),
        (3, "A"),
    ]

    rides = [
        make_ride("2024-01-01 09:00", account_id=1),
        make_ride("2024-01-01 08:59:59", account_id=2),
    ]
    rides += [
        make_ride(time, city, account_id=3)
        for time, city in (("08:00", 2), ("08:30", 99), ("09:00", 1))
    ]
    attributed_df = deliver(FineRideAttribution, stop_after=1, rides=rides)
    assert collect_sorted_rows(attributed_df.select("account_id", "city")) == [
        (None, None),
        (1, "A"),
        (2, None),
        (3, "B"),
    ]


@pytest.mark.parametrize(
    ("compacted_bytes", "stop_after"),
    [(10**9, 1), (1, 2)],
    ids=["appended", "compacted"],
)
def test_older_ride_does_not_overwrite_newer_ride(
    deliver, monkeypatch, tmp_path, compacted_bytes, stop_after
):
    monkeypatch.setattr(
        "kickstand.streaming.rides.MIN_COMPACTED_BYTES", compacted_bytes
    )
    deliver(
        LatestRides,
        rides=[
            make_ride("09:00", 1, account_id=account) for account in (1, 2, 3, None)
        ],
    )
    rides = [
        make_ride("08:00", 2, account_id=1),
        make_ride("10:00", 99, account_id=1),
        make_ride("09:00", 2, account_id=2),
    ]
    latest_df = deliver(LatestRides, stop_after=stop_after, rides=rides)
    assert bool(get_file_mtimes(tmp_path / "job/latest_rides")) == (
        compacted_bytes == 1
    )
    assert collect_sorted_rows(latest_df.select("account_id", "city")) == [
        (1, "A"),
        (2, "B"),
        (3, "A"),
    ]


@pytest.mark.parametrize("stop_after", [1, 2])
def test_late_ride_merges_sessions_across_midnight(deliver, stop_after):
    first_batch = [
        make_ride("20:20", 1),
        make_ride("21:20", None),
        make_ride("21:50:00.000001", 1),
    ]
    assert deliver(RideSessions, rides=first_batch).count() == 3
    sessions_df = deliver(
        RideSessions,
        stop_after=stop_after,
        rides=[make_ride("20:50", 2), first_batch[0]],
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, parse_utc_timestamp("20:20"), parse_utc_timestamp("21:20"), 3, 2),
        (
            1,
            parse_utc_timestamp("21:50:00.000001"),
            parse_utc_timestamp("21:50:00.000001"),
            1,
            1,
        ),
    ]


def test_partner_kpis_retain_sales_until_metrics_arrive_and_count_identical_rows(
    deliver,
):
    assert deliver(
        PartnerKpiStream, oper_metrics=[make_metric(company_type="Own")]
    ).isEmpty()
    assert deliver(PartnerKpiStream, minute_pass=[make_sale(5)]).isEmpty()
    deliver(PartnerKpiStream, oper_metrics=[make_metric(fleet_work=1)])
    kpis_df = deliver(
        PartnerKpiStream,
        stop_after=1,
        oper_metrics=[make_metric(fleet_work=1)],
        minute_pass=[make_sale(5)],
    )
    assert collect_sorted_rows(
        kpis_df.select("gmv_rides", "gmv_pass", "gmv_by_oper")
    ) == [(20, 10, 15.0)]
