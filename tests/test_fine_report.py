"""Tests for the fine report's business rules, using cases small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from kickstand.functions.clock import ALL_DAYS, DayRange, local_day
from kickstand.operators.frames import EmptyInputError
from kickstand.operators.timeline import Sample
from kickstand.plans.fines import report, restatement, steps
from kickstand.plans.fines.report import (
    ALL_FINES_CONFIG,
    ReportConfig,
    build_report,
    counted_fines,
)
from kickstand.sources.warehouse import Warehouse
from tests.compare import sort_rows, collect_sorted_rows
from tests.harness import (
    get_query_plan,
    run_and_record_plans,
    run_concurrently,
    count_table_scans,
)
from tests.rows import (
    DEFAULT_DATE,
    DEFAULT_ROWS,
    parse_utc_timestamp,
    make_payment,
    make_ride,
    tables,
    write_warehouse,
)


def collect_fines_by_city(spark, payments, rides, **options):
    return collect_sorted_rows(
        build_report(tables(spark, payments=payments, rides=rides), **options).select(
            "City", "Fine"
        )
    )


def test_report_populates_all_columns(spark):
    fine = make_payment(
        "09:00", debit=70, debit_bonus=30, bonus_before=45, credit_fiat=5
    )
    report_df = build_report(
        tables(spark, payments=[fine, fine], rides=[make_ride("08:00")])
    )
    assert collect_sorted_rows(report_df) == [
        (
            "2024-01-02",
            "Land",
            "A",
            "V_1",
            "Co_1",
            "007",
            "ru-XA",
            "штраф",
            1,
            1,
            100,
            45,
            5,
        )
    ]


def test_counts_only_latest_fine_per_day_unless_configured_for_all(spark):
    rides = [make_ride("08:00", 1), make_ride("10:00", 2)]
    payments = [make_payment("09:00", 100), make_payment("11:00", 50)]
    assert collect_fines_by_city(spark, payments, rides) == [("B", 50)]
    assert collect_fines_by_city(spark, payments, rides, rules=ALL_FINES_CONFIG) == [
        ("A", 100),
        ("B", 50),
    ]


@pytest.mark.parametrize(
    ("rides", "expected"),
    [
        pytest.param([("08:00", 1), ("09:00", 2)], [("A", 100)], id="strictly_earlier"),
        pytest.param(
            [("08:00", 1), ("08:30", 99), ("08:40", None)],
            [("A", 100)],
            id="unknown_city_is_skipped",
        ),
        pytest.param(
            [("08:00", 2), ("08:00", 1)],
            [("B", 100)],
            id="tie_goes_to_the_greater_city",
        ),
        pytest.param(
            [("2019-05-05 08:00", 1), ("2020-05-05 08:00", 2)],
            [("B", 100)],
            id="however_old",
        ),
        pytest.param([("10:00", 1)], [], id="no_earlier_ride"),
    ],
)
def test_fine_is_attributed_to_city_of_latest_prior_ride(spark, rides, expected):
    rides = [make_ride(*ride_args) for ride_args in rides]
    assert (
        collect_fines_by_city(
            spark, [make_payment("09:00")], rides, days=DayRange.single(DEFAULT_DATE)
        )
        == expected
    )


def test_undocumented_vendor_supersedes_earlier_fine_but_unknown_vendor_does_not(spark):
    orgs = [*DEFAULT_ROWS["orgs"], {"vendor_code": "undocumented"}]
    payments = [
        *(
            make_payment("09:00", 10, account_id=1),
            make_payment("10:00", account_id=1, vendor_code="undocumented"),
        ),
        *(
            make_payment("09:00", 20, account_id=2),
            make_payment("10:00", account_id=2, vendor_code="unlisted"),
        ),
    ]
    rides = [make_ride("08:00", account_id=account_id) for account_id in (1, 2)]
    assert collect_sorted_rows(
        build_report(tables(spark, payments=payments, rides=rides, orgs=orgs)).select(
            "Fine"
        )
    ) == [(20,)]


def test_keyword_utc_offset_and_unknown_country_are_configurable(spark):
    config = ReportConfig(
        keyword="penalty", utc_offset=timedelta(hours=-10), unknown_country=None
    )
    payments = [
        make_payment("09:00", comment_text="A Penalty", debit_culture=None),
        make_payment("09:30"),
    ]
    report_df = build_report(
        tables(spark, payments=payments, rides=[make_ride("08:00")]), rules=config
    )
    assert collect_sorted_rows(report_df.select("Date", "Country", "Comment")) == [
        ("2024-01-01", None, "A Penalty")
    ]


def test_date_range_report_equals_union_of_daily_reports(spark, awkward_dir, sliced):
    warehouse = Warehouse(spark, awkward_dir)
    days = DayRange.inclusive(date(2024, 9, 30), date(2024, 10, 2))
    single_days = [DayRange.single(day) for day in days.days()]
    futures = run_concurrently(
        lambda day_range: collect_sorted_rows(build_report(warehouse, day_range)),
        [*single_days, days, ALL_DAYS],
    )
    daily_rows = sort_rows(row for day in single_days for row in futures[day].result())
    assert len(daily_rows) > 10
    assert futures[days].result() == daily_rows
    assert [
        row
        for row in futures[ALL_DAYS].result()
        if "2024-09-30" <= row[0] <= "2024-10-02"
    ] == daily_rows


def test_date_and_keyword_filters_are_pushed_down(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    plan = get_query_plan(
        counted_fines(
            warehouse["payments"], warehouse["orgs"], DayRange.single(DEFAULT_DATE)
        )
    )
    assert "GreaterThanOrEqual(created_utc,2024-01-01T21:00)" in plan
    assert "LessThan(created_utc,2024-01-02T21:00)" in plan
    assert "StringContains(comment_text,штраф)" in plan
    assert "loaded_utc" not in plan


@pytest.mark.parametrize(
    "days", [ALL_DAYS, DayRange.single(date(2024, 11, 15))], ids=["all days", "one day"]
)
def test_rides_are_scanned_once_each_for_sample_and_shuffle_and_never_materialized(
    spark, awkward_dir, sliced, monkeypatch, days
):
    sampled_dfs, original_draw = [], Sample.draw
    monkeypatch.setattr(
        Sample,
        "draw",
        lambda *args: sampled_dfs.append(args[0]) or original_draw(*args),
    )
    report_df, plans = run_and_record_plans(
        lambda: build_report(Warehouse(spark, awkward_dir), days)
    )
    assert [count_table_scans(df, "rides") for df in (*sampled_dfs, report_df)] == [
        1,
        1,
    ]
    assert not [plan for plan in plans[:-1] if "city_id" in plan]


def test_daily_run_filters_rides_to_fined_accounts(spark, monkeypatch):
    monkeypatch.setattr(report, "place_fines", lambda fines, rides: rides)
    payments = [make_payment("09:00"), make_payment("2024-01-01 09:00", account_id=2)]
    rides = [
        make_ride("2020-01-01 08:00", account_id=account_id) for account_id in (1, 2, 3)
    ]
    filtered_rides_df = report.attribute_fines(
        tables(spark, payments=payments, rides=rides), DayRange.single(DEFAULT_DATE)
    )
    assert collect_sorted_rows(filtered_rides_df.select("account_id")) == [(1,)]


@pytest.mark.parametrize(("hours", "fine"), [(3, 20), (0, 30), (12, 10)])
def test_daily_run_prunes_date_partitions(spark, tmp_path, hours, fine):
    payments = [
        make_payment("2024-01-01 13:00", 10),
        make_payment("20:59:59", 20),
        make_payment("21:00", 30),
    ]
    warehouse = tables(spark, payments=payments, rides=[make_ride("2020-01-01 08:00")])
    for name, pruned_day in (("payments", "2023-12-31"), ("rides", "2024-01-04")):
        table_dir = tmp_path / f"{name}.parquet"
        dated_df = warehouse[name].withColumn("local_day", local_day("created_utc"))
        dated_df.write.partitionBy("local_day").parquet(str(table_dir))
        # Write a corrupt file so the run fails unless this partition is pruned.
        (table_dir / f"local_day={pruned_day}").mkdir()
        (table_dir / f"local_day={pruned_day}" / "part-0.parquet").write_text(
            "no Parquet"
        )
        warehouse[name] = Warehouse(spark, str(tmp_path))[name]
    report_df = build_report(
        warehouse,
        DayRange.single(DEFAULT_DATE),
        ReportConfig(utc_offset=timedelta(hours=hours)),
    )
    assert collect_sorted_rows(report_df.select("Date", "Fine")) == [
        ("2024-01-02", fine)
    ]


def test_extract_without_fines_fails(spark, tmp_path):
    with pytest.raises(EmptyInputError, match="fines"):
        steps.days_with_fines(
            spark,
            write_warehouse(
                tmp_path, payments=[make_payment("09:00", comment_text="other")]
            ),
        )


def test_original_report_includes_only_rows_loaded_before_morning_cutoff(spark):
    rides = [
        make_ride("07:00", 1),
        make_ride("08:00", 2, loaded_utc=parse_utc_timestamp("2024-01-03 05:00")),
    ]
    payments = [
        make_payment(
            "09:00", 10, loaded_utc=parse_utc_timestamp("2024-01-03 04:59:59")
        ),
        make_payment("10:00", 20, loaded_utc=parse_utc_timestamp("2024-01-03 05:00")),
        make_payment("21:00", 30),
    ]
    original_df = restatement.build_original_reports(
        tables(spark, payments=payments, rides=rides)
    )
    assert collect_sorted_rows(original_df.select("Date", "City", "Fine")) == [
        ("2024-01-02", "A", 10),
        ("2024-01-03", "B", 30),
    ]
