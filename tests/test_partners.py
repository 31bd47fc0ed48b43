from datetime import date

import pytest

from kickstand.functions.clock import DayRange
from kickstand.plans.partners import facts, outbox, ownership, quality, recipients
from kickstand.plans.partners.kpis import build_kpis
from kickstand.plans.partners.messages import render_messages
from kickstand.sources.files import StoragePath
from kickstand.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.harness import get_file_mtimes, get_query_plan, stopped_at
from tests.rows import (
    DEFAULT_DATE,
    make_state_change,
    make_document,
    fare_of,
    make_metric,
    make_payment,
    make_recipient,
    make_sale,
    table,
    tables,
)

NEXT_DAY = date(2024, 1, 3)

EXPECTED_MESSAGE = """
<b>V 1</b>
<b>2024-01-02</b>

GMV Total: <b>1 234 567 руб</b>
⟶ GMV MinutePass: <b>-0 руб</b>
⟶ GMV Rides: <b>1 234 568 руб</b>
    ⤷ Cash: <b>2 руб</b>
    ⤷ PaidBonus: <b>4 руб</b>
    ⤷ FreeBonus: <b>0 руб</b>
Rides: <b>1 001</b>
Общий парк: <b>10</b>
Операционный парк: <b>8</b>
Доступный парк: <b>7</b>
Платных поездок на самокат (от опер парка): <b>125.12</b>
GMV на 1 самокат (от опер парка): <b>154 320.89</b>
Платных поездок на активного пользователя: <b>0.00</b>
Доступность (от опер парка): <b>87.50%</b>

Co 1, <&>
"""


def build_kpis_from_rows(spark, metrics, sales=()):
    return build_kpis(
        table(spark, "oper_metrics", metrics), table(spark, "minute_pass", sales)
    )


def test_renders_full_message(spark):
    metric_values = {
        "fleet_total": 10,
        "fleet_work": 8,
        "fleet_avail": 7,
        "paid_rides": 1001,
        "cash": 2.5,
        "paid_bonus": 3.5,
    }
    kpis_df = build_kpis_from_rows(
        spark,
        [make_metric(company="Co_1, <&>", gmv_rides=1234567.5, **metric_values)],
        [make_sale(-0.4)],
    )
    assert kpis_df.first()["rides_by_user"] is None
    assert render_messages(kpis_df).first()["message"] == EXPECTED_MESSAGE


def test_pass_revenue_is_joined_to_every_company_of_a_vendor(spark):
    metrics = [
        make_metric(),
        make_metric(),
        make_metric(company=None),
        make_metric(vendor_code=None),
    ]
    kpis_df = build_kpis_from_rows(
        spark,
        metrics,
        [
            make_sale(3),
            make_sale(3),
            make_sale(100, vendor_code=None),
            make_sale(100, dt=NEXT_DAY),
        ],
    )
    assert collect_sorted_rows(
        kpis_df.select("company", "vendor_code", "gmv_rides", "gmv_pass")
    ) == [
        ("0", "V_1", 10, 6),
        ("Co_1", "0", 10, 0),
        ("Co_1", "V_1", 20, 6),
    ]


def test_skips_only_vendors_with_zero_ride_and_pass_revenue(spark):
    revenue = {"idle": (0, 0), "passes": (0, 5), "cancels": (5, -5)}
    metrics = [
        make_metric(vendor_code=code, gmv_rides=ride_revenue)
        for code, (ride_revenue, _) in revenue.items()
    ]
    sales = [
        make_sale(pass_revenue, vendor_code=code)
        for code, (_, pass_revenue) in revenue.items()
    ]
    assert collect_sorted_rows(
        render_messages(build_kpis_from_rows(spark, metrics, sales)).select(
            "vendor_code"
        )
    ) == [("cancels",), ("passes",)]


def test_date_and_company_type_filters_are_pushed_down(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    plan = get_query_plan(
        build_kpis(
            warehouse["oper_metrics"],
            warehouse["minute_pass"],
            DayRange.single(DEFAULT_DATE),
            ["Own"],
        )
    )
    assert plan.count("GreaterThanOrEqual(dt,2024-01-02), LessThan(dt,2024-01-03)") == 2
    assert "EqualTo(company_type,Own)" in plan


def test_company_chats_use_last_enabled_row_even_if_chat_id_is_null(spark):
    rows = [
        make_recipient(2, -2),
        make_recipient(1, -1),
        make_recipient(3, -3, in_bot=0),
        make_recipient(4, -4, company=None),
    ]
    rows += [
        make_recipient(5, -5, company="Co_2"),
        make_recipient(6, None, company="Co_2"),
    ]
    assert collect_sorted_rows(
        recipients.get_company_chats(table(spark, "chat_directory", rows))
    ) == [("Co_1", -2), ("Co_2", None)]


class TestDigestJob:
    @pytest.fixture
    def warehouse(self, spark):
        metrics = [make_metric(vendor_code=code) for code in (None, "b", "B", "!")]
        metrics += [
            make_metric(dt=NEXT_DAY),
            make_metric(company="Idle", gmv_rides=0),
            make_metric(company="Unlisted"),
        ]
        recipient_rows = [
            make_recipient(1, -1),
            make_recipient(2, -2, company="Idle"),
            make_recipient(3, -3, company="Silent"),
        ]
        return tables(spark, oper_metrics=metrics, chat_directory=recipient_rows)

    @pytest.fixture
    def stored(self, spark, tmp_path):
        return outbox.open_outbox(spark, str(tmp_path))

    def test_orders_messages_and_reports_companies_without_metrics(
        self, warehouse, stored
    ):
        assert collect_sorted_rows(
            outbox.run_digest(warehouse, stored, DEFAULT_DATE)
        ) == [(DEFAULT_DATE, "Silent", -3)]
        assert collect_sorted_rows(stored.read().select("seq", "vendor_code")) == [
            (1, "!"),
            (2, "B"),
            (3, "b"),
            (4, "0"),
        ]

    def test_retry_after_interruption_overwrites_only_target_partition(
        self, warehouse, stored, tmp_path
    ):
        outbox.write_outbox(warehouse, stored)
        other_day_mtimes = get_file_mtimes(tmp_path / f"dt={NEXT_DAY}")
        with stopped_at(StoragePath, "move_to"):
            outbox.run_digest(
                warehouse, stored, DEFAULT_DATE, chat_column="chat_id_test"
            )
        outbox.run_digest(warehouse, stored, DEFAULT_DATE, chat_column="chat_id_test")
        assert collect_sorted_rows(stored.read().select("dt", "chat_id")) == [
            *[(DEFAULT_DATE, -900)] * 4,
            (NEXT_DAY, -1),
        ]
        assert get_file_mtimes(tmp_path / f"dt={NEXT_DAY}") == other_day_mtimes

    def test_rerun_without_messages_clears_partition(self, warehouse, stored):
        outbox.write_outbox(warehouse, stored)
        outbox.run_digest(warehouse, stored, DEFAULT_DATE, company_types=["Own"])
        assert collect_sorted_rows(stored.read().select("dt")) == [(NEXT_DAY,)]


def test_quarantine_lists_all_failed_checks_and_clears_after_correction(
    spark, tmp_path
):
    valid_row = make_metric(cash=10, fleet_avail=3)
    invalid_row = make_metric(company=None, fleet_avail=3, fleet_work=2)
    counts_df = quality.validate_metrics(
        table(spark, "oper_metrics", [valid_row, invalid_row]), str(tmp_path)
    )
    assert collect_sorted_rows(counts_df) == [(DEFAULT_DATE, 1, 1, 1, 0, 1, 0, 1)]
    quarantined_row = spark.read.parquet(f"{tmp_path}/quarantine").first()
    assert quarantined_row["faults"] == ["missing_key", "fleet_order", "parts_mismatch"]
    counts_df = quality.validate_metrics(
        table(spark, "oper_metrics", [valid_row, valid_row]), str(tmp_path)
    )
    assert collect_sorted_rows(counts_df) == [(DEFAULT_DATE, 2, 0, 0, 0, 0, 0, 0)]


def test_monthly_ownership_merge_is_idempotent(spark, tmp_path):
    reports = [
        ("01-30", "A", 5),
        ("02-02", "A", 5),
        ("02-03", "A", 1),
        ("02-03", "B", 4),
        ("02-09", "A", 5),
    ]
    rows = [
        make_metric(dt=date.fromisoformat(f"2024-{day}"), company=name, fleet_total=n)
        for day, name, n in reports
    ]
    for month in (1, 2, 2):
        periods_df = ownership.merge_month(
            table(spark, "oper_metrics", rows), date(2024, month, 15), str(tmp_path)
        )
    assert collect_sorted_rows(
        periods_df.select("valid_from", "valid_to", "company", "reported_days")
    ) == [
        (date(2024, 1, 30), date(2024, 2, 3), "A", 2),
        (date(2024, 2, 3), date(2024, 2, 9), "B", 1),
        (date(2024, 2, 9), None, "A", 1),
    ]


def test_remerging_month_includes_late_arriving_row(spark, tmp_path):
    rows = [
        make_metric(dt=day, company="A")
        for day in (date(2024, 1, 1), date(2024, 1, 3), date(2024, 2, 1))
    ]
    for month in (1, 2):
        ownership.merge_month(
            table(spark, "oper_metrics", rows), date(2024, month, 1), str(tmp_path)
        )
    with_late_row_df = table(spark, "oper_metrics", [*rows, make_metric(company="B")])
    periods = collect_sorted_rows(
        ownership.merge_month(with_late_row_df, DEFAULT_DATE, str(tmp_path))
    )
    assert len(periods) == 3 and periods == collect_sorted_rows(
        ownership.build_ownership_periods(with_late_row_df)
    )


def test_vendor_grouping_is_transitive_and_never_matches_across_identifier_types(spark):
    vendors = [("b", "X", None), ("a", "Z", "d1"), ("c", None, "d2")]
    vendors += [("d", "7", "d3"), ("X", None, "d4"), ("e", "T", None)]
    orgs = [
        {"vendor_code": code, "company": name, "vendor_oid": oid}
        for code, name, oid in vendors
    ]
    tax_ids = {"d1": '"7"', "d2": "7", "d3": '""', "d4": '""'}
    chats = [
        ("X", -1),
        ("No vendors", -1),
        ("No vendors", -2),
        ("Z", -2),
        ("T", None),
        ("7", None),
        (None, -1),
    ]
    groups_df = ownership.group_vendors(
        table(spark, "orgs", orgs),
        table(
            spark,
            "vendor_docs",
            [make_document(doc_id, inn) for doc_id, inn in tax_ids.items()],
        ),
        table(
            spark,
            "chat_directory",
            [
                make_recipient(n, chat_id, company=name)
                for n, (name, chat_id) in enumerate(chats)
            ],
        ),
    )
    assert collect_sorted_rows(groups_df) == [
        ("X", "X", 1),
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_derived_digest_retry_after_interruption_overwrites_only_target_partition(
    spark, tmp_path
):
    fares = [make_payment("09:00"), make_payment("2024-01-03 09:00")]
    warehouse = tables(
        spark,
        payments=fares,
        payment_details=list(map(fare_of, fares)),
        vehicle_states=[make_state_change("2020-01-01 00:00", "available")],
        companies=[{"company": "Co_1", "company_type": "Franchise"}],
        chat_directory=[make_recipient(1, -1), make_recipient(2, -2, company="Silent")],
    )
    job = facts.DerivedDigestPipeline(spark, str(tmp_path))
    job.run(warehouse)
    messages = collect_sorted_rows(job.outbox.read())
    other_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if f"dt={DEFAULT_DATE}" in path.parts
    }
    with stopped_at(StoragePath, "move_to", call=3):
        job.run(warehouse, DayRange.single(NEXT_DAY))
    assert collect_sorted_rows(job.run(warehouse, DayRange.single(NEXT_DAY))) == [
        (NEXT_DAY, "Silent", -2)
    ]
    assert (
        collect_sorted_rows(job.outbox.read()) == messages
        and ["Общий парк: <b>1</b>" in row[-1] for row in messages] == [True] * 2
    )
    assert (
        len(other_day_mtimes) == 2
        and other_day_mtimes.items() < get_file_mtimes(tmp_path).items()
    )
