"""Test report edge cases on small synthetic datasets. All expected rows were calculated by hand."""

from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from kickstand.catalog import QUERIES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.harness import run_concurrently, get_selected_names
from tests.rows import (
    DEFAULT_DATE,
    DEFAULT_ROWS,
    parse_utc_timestamp,
    make_state_change,
    fare_of,
    make_metric,
    make_payment,
    make_recipient,
    make_ride,
    make_sale,
    make_sheet_row,
    write_warehouse,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def make_january_date(day: int) -> date:
    return JANUARY + timedelta(days=day - 1)


def duplicate_row(row: dict) -> list[dict]:
    return [row, row]


def bonus_balance_replay() -> Case:
    """Balances are floored at zero, debits are capped at the available balance, and negative debits deduct nothing."""
    payments = [
        make_payment("09:00", 10, bonus_before=-50, credit_bonus=20),
        *duplicate_row(
            make_payment(
                "10:00", 30, bonus_before=999, credit_bonus=100, comment_text=None
            )
        ),
        make_payment("10:00", 90),
        make_payment("11:00", -5, credit_bonus=8),
        make_payment("11:00", 7, account_id=None, bonus_before=7),
    ]
    return Case({"payments": payments}, "*", [(1, 4, 8, 100, 70)])


def bonus_ledger_breaks() -> Case:
    """A null balance is not compared with either adjacent row, and payment ID breaks timestamp ties."""
    balances = [(1, 100, 30), (2, 70, None), (3, None, None), (4, 5, 2), (5, 4, None)]
    payments = [
        make_payment("09:00", payment_id=n, bonus_before=balance, debit_bonus=debit)
        for n, balance, debit in balances
    ]
    return Case({"payments": payments[::-1] + payments}, "*", [(5, 1, 4, 4, 3, 1)])


def repeat_offenders() -> Case:
    """The window excludes a charge exactly 30 days earlier. Charges with the same timestamp all count."""
    times = {1: "2024-02-01 09:00", 2: "2024-02-01 08:59:59.999999"}
    payments = [
        make_payment(time, 10, account_id=n)
        for n, last_time in times.items()
        for time in ("09:00", "10:00", last_time)
    ]
    payments += [
        make_payment("09:00", 1, account_id=3, vendor_code=code)
        for code in ("a", "b", None, "a")
    ]
    payments += [
        *duplicate_row(make_payment("09:00", account_id=4)),
        make_payment("09:00", account_id=4),
        make_payment("09:00", 0, account_id=4),
    ]
    return Case(
        {"payments": payments},
        "*",
        [
            (2, 3, parse_utc_timestamp(times[2]), 3, 30, 1),
            (3, 4, parse_utc_timestamp("09:00"), 4, 4, 2),
        ],
    )


def rider_return_after_fine() -> Case:
    """The 14-day bounds are inclusive, and a ride at the fine's timestamp counts as neither before nor after."""
    times = [
        "2023-12-19 08:59:59",
        "2023-12-19 09:00",
        "09:00",
        "2024-01-16 09:00",
        "2024-01-16 09:00:01",
    ]
    tables = {
        "payments": [make_payment("09:00"), make_payment("09:00", account_id=2)],
        "rides": [make_ride(t, None) for t in times] * 2,
    }
    return Case(
        tables,
        "account_id rides_before rides_after next_ride_utc",
        [(1, 1, 1, parse_utc_timestamp(times[3])), (2, 0, 0, None)],
    )


def fine_prior_rides() -> Case:
    """The city count includes unknown IDs but not nulls. Fines without an earlier ride are omitted."""
    rides = [
        *duplicate_row(make_ride("07:00", 1)),
        make_ride("08:00", 99),
        make_ride("08:00", None),
        make_ride("09:00", 2),
    ]
    tables = {
        "payments": [make_payment("09:00", payment_id=1), make_payment("07:00")],
        "rides": rides,
    }
    return Case(
        tables,
        "*",
        [(1, 1, 3, 2, parse_utc_timestamp("07:00"), parse_utc_timestamp("08:00"))],
    )


def fine_rate_by_city() -> Case:
    """Weeks start at local midnight, and a charge is attributed to its ride's week."""
    rides = [
        make_ride("2024-01-07 20:59"),
        make_ride("08:00", account_id=None),
        make_ride("2024-01-07 21:00", account_id=2),
    ]
    payments = [
        make_payment("2024-01-20 09:00", 10),
        make_payment("2024-01-21 09:00", 5),
        make_payment("09:00", account_id=2),
    ]
    expected = [
        (1, JANUARY, "A", 2, 1, 2, 15, 0.5),
        (1, make_january_date(8), "A", 1, 0, 0, 0, 0.0),
    ]
    return Case({"payments": payments, "rides": rides}, "*", expected)


def city_active_riders() -> Case:
    """A rider counts on the 7th and 30th day of the rolling windows, but not on the 8th and 31st."""
    rides = [
        make_ride(f"{make_january_date(day)} 09:00", account_id=n)
        for day, n in ((1, 1), (7, 2), (8, 2), (30, None), (31, 3))
    ]
    expected = [(1, 1, 1, 1), (7, 1, 2, 2), (8, 1, 1, 2), (30, 0, 0, 2), (31, 1, 1, 2)]
    return Case(
        {"rides": rides * 2}, "day(local_day) riders_1d riders_7d riders_30d", expected
    )


def fine_exclusion_audit() -> Case:
    """Each fine is assigned the first matching outcome."""
    payments = [
        make_payment("12:00", 1, comment_text="Штраф", vendor_code=None),
        make_payment("12:00", 2, vendor_code="gone", account_id=None),
        make_payment("12:00", 3, account_id=None),
        make_payment("08:00", 4),
        make_payment("09:00", 5, vendor_code="undocumented"),
        make_payment("09:00", 6, vendor_code="undocumented", account_id=2),
        *duplicate_row(make_payment("09:00", 7)),
    ]
    rides = [make_ride("08:00"), make_ride("08:00", account_id=2)]
    orgs = [*DEFAULT_ROWS["orgs"], {"vendor_code": "undocumented"}]
    outcomes = "letter_case unknown_vendor no_account no_earlier_ride later_fine no_document reported".split()
    expected = [
        (DEFAULT_DATE, outcome, 1, debit)
        for debit, outcome in enumerate(outcomes, start=1)
    ]
    return Case({"payments": payments, "rides": rides, "orgs": orgs}, "*", expected)


def fine_history_reconciliation() -> Case:
    """An unparseable cell causes a mismatch even if the totals agree. Dates in only one source are not compared."""
    sheet_rows = [
        *duplicate_row(make_sheet_row("2024-01-02", "50,0")),
        make_sheet_row("2024-01-02", "9", vendor="v_1"),
    ]
    sheet_rows += [
        make_sheet_row("2024-01-03", "100"),
        make_sheet_row("2024-01-03", "#REF!"),
        make_sheet_row("2024-01-09", "1"),
    ]
    payments = [make_payment(f"2024-01-0{day} 09:00") for day in (2, 3, 4)]
    expected = [
        ("2024-01-02", "V_1", 0, "equal"),
        ("2024-01-02", "v_1", -9, "only_published"),
    ]
    tables = {
        "report_history": sheet_rows,
        "payments": payments,
        "rides": [make_ride("08:00")],
    }
    return Case(
        tables,
        "Date Vendor difference status",
        [*expected, ("2024-01-03", "V_1", 0, "differs")],
    )


def fine_monthly_rollup() -> Case:
    """A null company forms its own group, and each account counts once at every rollup level."""
    payments = [
        *duplicate_row(make_payment("09:00", 10, bonus_before=4)),
        make_payment("2024-01-31 21:00", 20, vendor_code="V_2"),
    ]
    expected = [
        ("vendor", JANUARY, "Co_1", "V_1"),
        ("company", JANUARY, "Co_1", None),
        ("month", JANUARY, None, None),
    ]
    expected = [(*key, 1, 1, 10, 4, 0) for key in expected] + [
        ("total", None, None, None, 2, 1, 30, 4, 0)
    ]
    vendor_by_level = {"vendor": "V_2", "company": None, "month": None}
    expected += [
        (level, FEBRUARY, None, vendor, 1, 1, 20, 0, 0)
        for level, vendor in vendor_by_level.items()
    ]
    return Case(
        {"payments": payments, "orgs": [*DEFAULT_ROWS["orgs"], {"vendor_code": "V_2"}]},
        "*",
        expected,
    )


def top_fine_reasons() -> Case:
    """Comments are grouped after normalization, ties are broken by text, and share denominators include the sixth reason."""
    payments = [
        make_payment("09:00", 10, comment_text=f"штраф {letter}") for letter in "edcba"
    ]
    payments += [
        make_payment("09:00", 25, comment_text=comment)
        for comment in (" ШТРАФ 12\tz", "шт1раф z")
    ]
    expected = [
        (1, "штраф z", 2, 0.5),
        *(
            (rank, f"штраф {letter}", 1, 0.1)
            for rank, letter in enumerate("abcd", start=2)
        ),
    ]
    return Case({"payments": payments}, "place reason charges share", expected)


def vendor_monthly_ranking() -> Case:
    """Vendors with the same rounded value share a rank. Vendors with a null code or no fleet are excluded."""
    vendor_stats = [
        ("a", "X", "10.01", 2),
        ("b", "Y", "5.01", 1),
        ("c", "X", 1, 1),
        ("d", "X", 9, 0),
        (None, "X", 99, 1),
    ]
    metrics = [
        make_metric(
            vendor_code=code, company=name, gmv_rides=gmv, fleet_work=fleet_size
        )
        for code, name, gmv, fleet_size in vendor_stats
    ]
    expected = [
        ("a", Decimal("5.01"), 1, 1, 1 / 3),
        ("b", Decimal("5.01"), 1, 1, 1 / 3),
        ("c", 1, 3, 2, 0.0),
    ]
    return Case(
        {"oper_metrics": metrics},
        "vendor_code gmv_by_oper network_rank company_rank share_below",
        expected,
    )


def vendor_day_anomalies() -> Case:
    """An anomaly requires 14 days of history and a deviation of more than 6 times the historical spread."""
    scenarios = {
        "exactly six": (14, 16),
        "over six": (14, "16.01"),
        "too new": (13, 999),
    }
    metrics = [
        make_metric(
            vendor_code=code,
            dt=make_january_date(day + 1),
            gmv_rides=last_gmv if day == history_days else 9 + day % 2 * 2,
        )
        for code, (history_days, last_gmv) in scenarios.items()
        for day in range(history_days + 1)
    ]
    return Case(
        {"oper_metrics": metrics},
        "*",
        [("over six", make_january_date(15), Decimal("16.01"), 14, 10.0, 1.0, 6.01)],
    )


def idle_vendor_streaks() -> Case:
    """A missing day ends a streak, and a day with offsetting amounts is not idle."""
    metrics = [
        make_metric(
            dt=make_january_date(day), gmv_rides=5 if day == 7 else 0, fleet_work=2
        )
        for day in (1, 2, 3, 5, 6, 7, 8, 9, 10)
    ]
    expected = [
        (JANUARY, make_january_date(3), 3, 6, make_january_date(7)),
        (make_january_date(8), make_january_date(10), 3, 6, None),
    ]
    tables = {
        "oper_metrics": metrics,
        "minute_pass": [make_sale(-5, dt=make_january_date(7))],
    }
    return Case(tables, "first_day last_day n_days vehicle_days resumed_on", expected)


def partner_kpi_trends() -> Case:
    """Window frames are measured in calendar days rather than rows."""
    metrics = [
        make_metric(dt=make_january_date(day), gmv_rides=gmv)
        for day, gmv in ((1, 10), (7, 20), (8, 40), (15, 30))
    ]
    expected = [
        (1, 1, 10, None, None),
        (7, 2, 30, None, None),
        (8, 2, 60, 10, 5.0),
        (15, 1, 30, 60, -0.5),
    ]
    return Case(
        {"oper_metrics": metrics},
        "day(dt) days_7d gmv_7d gmv_previous_7d growth",
        expected,
    )


def month_to_date_kpis() -> Case:
    """The half-month total looks ahead to the 15th, and the previous-month total crosses the year boundary."""
    metrics = [
        make_metric(dt=make_january_date(day), gmv_rides=gmv)
        for day, gmv in ((0, 10), (1, 1), (15, 4), (16, 20))
    ]
    expected = [
        (31, 10, 0, 0, None),
        (1, 1, 5, 10, 0.1),
        (15, 5, 5, 10, 0.5),
        (16, 25, 5, 10, 2.5),
    ]
    columns = "day(dt) gmv_this_month gmv_half_month gmv_last_month share_of_last_month"
    return Case({"oper_metrics": metrics}, columns, expected)


def vendor_span_first_day() -> Case:
    metrics = [
        make_metric(dt=make_january_date(9)),
        make_metric(gmv_rides=0, paid_rides=3),
        make_metric(vendor_code=None),
    ]
    expected = [
        ("0", "2024-01-02", 1, 0, True),
        ("V_1", "2024-01-02 - 2024-01-09", 2, 3, False),
    ]
    return Case(
        {"oper_metrics": metrics},
        "vendor_code date_label n_days paid_rides active",
        expected,
    )


def partner_monthly_statement() -> Case:
    """Pass revenue counts once for a vendor under two companies, and a month may have only revenue or only fines."""
    tables = {
        "oper_metrics": [make_metric(), make_metric(company="Other")],
        "minute_pass": [make_sale(5)],
        "rides": [make_ride("08:00")],
    }
    expected = [
        (JANUARY, "V_1", "Co_1", "007", 0, 20, 5, 0, 0, 0, 0),
        (FEBRUARY, "V_1", "Co_1", "007", 0, 0, 0, 1, 7, 0, 0),
    ]
    return Case(
        tables | {"payments": [make_payment("2024-01-31 21:00", 7)]}, "*", expected
    )


def minute_pass_leakage() -> Case:
    """A null company counts as a distinct company, and a null vendor never matches in the join."""
    metrics = [
        make_metric(),
        make_metric(company=None),
        make_metric(vendor_code=None),
        make_metric(vendor_code="own", company_type="Own"),
    ]
    sales = [
        make_sale(5, vendor_code=code)
        for code in ("V_1", "V_1", None, "own", "v_1", "sound")
    ]
    expected = [
        ("V_1", 2, 20, "repeated"),
        (None, 0, 0, "no_vendor"),
        ("own", 0, 0, "other_type"),
    ]
    tables = {
        "oper_metrics": [*metrics, make_metric(vendor_code="sound")],
        "minute_pass": sales,
    }
    return Case(
        tables,
        "vendor_code companies shown issue",
        [*expected, ("v_1", 0, 0, "no_metrics")],
    )


def minute_pass_from_facts() -> Case:
    """Pass sales are identified by payment type rather than comment, and refunds are subtracted."""
    payments = [
        make_payment("09:00", 30),
        make_payment("10:00", 30),
        make_payment("11:00", None, credit_fiat=20),
        make_payment("12:00"),
    ]
    details = [fare_of(payment, payment_type="pass") for payment in payments[:3]] + [
        fare_of(payments[3], payment_type="Pass")
    ]
    return Case(
        {"payments": payments * 2, "payment_details": details * 2},
        "*",
        [(DEFAULT_DATE, "V_1", 40, 2, 1, 1)],
    )


def oper_metrics_from_facts() -> Case:
    """States carry forward, a change at midnight belongs to the next day, and debits without a payment type are reported."""
    rides = [make_ride("08:00"), make_ride("09:00")]
    payment = make_payment("20:00", 50, debit_bonus=30)
    states = [
        make_state_change("2023-01-01 00:00", state, vehicle_id=n)
        for n, state in enumerate(["available"] * 2 + ["stored", None])
    ]
    tables = {
        "rides": rides * 2,
        "ride_details": [
            {**ride, "vendor_code": "V_1", "price": price}
            for ride, price in zip(rides, (80, 0), strict=True)
        ],
        "payments": [payment, payment, make_payment("10:00", 7)],
        "payment_details": [fare_of(payment, debit_granted=10)],
        "vehicle_states": [
            *states,
            make_state_change("20:59", "discharged"),
            make_state_change("21:00", "repair", vehicle_id=0),
        ],
        "companies": [{"company": "Co_1", "company_type": "Own"}],
    }
    return Case(
        tables,
        "*",
        [(DEFAULT_DATE, "Co_1", "V_1", "Own", 3, 2, 1, 1, 1, 80, 50, 20, 10, 1, 7)],
    )


def bot_delivery_summary() -> Case:
    """Failures since the last delivery exclude those at the same timestamp, and a shared chat counts for both companies."""
    calls = [
        ("09:00", "-1", 200),
        ("09:00", "-1", 429),
        ("10:00", "-1", None),
        ("11:00", "-01", 200),
        ("12:00", "-1&", 200),
    ]
    request_log = [
        {
            "request_id": n,
            "sent_utc": parse_utc_timestamp(time),
            "url": f"x?chat_id={chat_id}",
            "http_status": status,
        }
        for n, (time, chat_id, status) in enumerate(calls)
    ]
    recipients = [
        make_recipient(1, -1),
        make_recipient(2, -1, company="Co_2"),
        make_recipient(3, None, company="Co_3"),
    ]
    expected = [
        (name, -1, 3, 1, parse_utc_timestamp("09:00"), 1) for name in ("Co_1", "Co_2")
    ] + [("Co_3", None, 0, 0, None, 0)]
    return Case(
        {"bot_requests": request_log * 2, "chat_directory": recipients}, "*", expected
    )


def dimension_gaps() -> Case:
    """Duplicate rows are counted, null keys are reported as missing, and disabled recipients are treated as present."""
    tables = {
        "payments": [
            make_payment("09:00"),
            *duplicate_row(make_payment("09:00", vendor_code="v_1")),
            make_payment("09:00", debit_culture=None),
        ],
        "rides": [make_ride("08:00", 99)],
        "oper_metrics": [
            make_metric(),
            make_metric(company="Unlisted", company_type="Own"),
        ],
        "chat_directory": [make_recipient(1, -1, in_bot=0)],
    }
    return Case(
        tables,
        "*",
        [
            ("payment_vendor", "v_1", 2, 0.5),
            ("payment_culture", None, 1, 0.25),
            ("ride_city", "99", 1, 1.0),
        ],
    )


def month_period_totals() -> Case:
    """Each period runs through the end of its last day in local time."""
    debit_by_time = {
        "2024-10-10 20:59": 1,
        "2024-10-10 21:00": 2,
        "2024-10-15 21:00": 4,
    }
    payments = [
        make_payment(time, debit, vendor_code=None)
        for time, debit in debit_by_time.items()
    ]
    expected = [
        (10, "this_month", 1, 1),
        (10, "half_month", 1, 3),
        (11, "last_month", 1, 7),
    ]
    return Case(
        {"payments": payments * 2}, "month(anchor) period_name accounts debit", expected
    )


def metrics_query_with_params() -> Case:
    """Quotes in a company type are treated literally, repeated types do not duplicate rows, and the end date is exclusive."""
    day_type_pairs = [
        (15, "Franchise"),
        (16, "Franchise"),
        (16, "Own"),
        (16, "Own' OR '1'='1"),
        (16, None),
    ]
    metrics = [
        make_metric(dt=date(2024, 11, day), company_type=company_type)
        for day, company_type in day_type_pairs
    ] + [make_metric(dt=date(2024, 12, 1))]
    expected = [
        (1, *day_type_pairs[0], 1),
        *((2, *pair, 1) for pair in day_type_pairs[:3]),
        (3, *day_type_pairs[3], 1),
    ]
    return Case(
        {"oper_metrics": metrics}, "run_no day(dt) company_type metric_rows", expected
    )


def report_history_gaps() -> Case:
    sheet_rows = [
        make_sheet_row(day)
        for day in (
            "2024-01-01",
            "03.01.2024",
            "2024-01-04",
            "2024-01-04",
            "",
            "2024-02-30",
        )
    ]
    return Case(
        {"report_history": sheet_rows},
        "day(day) issue",
        [(2, "missing"), (3, "misdated"), (4, "repeated")],
    )


def recipient_name_suggestions() -> Case:
    """When two companies have the same normalized name, the one with more rows is suggested."""
    names = [("Co_1", 1), ("co 1", 1), ("Nobody", 1), ("CO1", 0)]
    recipients = [
        make_recipient(n, -1, company=name, in_bot=enabled)
        for n, (name, enabled) in enumerate(names)
    ]
    tables = {
        "chat_directory": recipients,
        "oper_metrics": [*duplicate_row(make_metric()), make_metric(company="CO-1")],
    }
    return Case(tables, "company suggestion", [("co 1", "Co_1"), ("Nobody", None)])


def late_arrival_profile() -> Case:
    """Rows loaded at or after the morning run are late, and rows loaded before their event time are on time."""
    load_times = [
        "2024-01-01 00:00",
        "2024-01-03 04:59:59",
        "2024-01-03 05:00",
        "2024-01-05 05:00",
    ]
    payments = [
        make_payment("09:00", loaded_utc=parse_utc_timestamp(load_time))
        for load_time in load_times
    ]
    return Case(
        {"payments": payments * 2},
        "days_late arrived_rows share_arrived",
        [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)],
    )


def days_with_fines() -> Case:
    """Days without payments are included."""
    payments = [
        make_payment("2024-01-01 09:00"),
        make_payment("2024-01-03 09:00", comment_text=None),
    ]
    return Case(
        {"payments": payments},
        "*",
        [
            (JANUARY, 1, True),
            (DEFAULT_DATE, 0, False),
            (make_january_date(3), 0, False),
        ],
    )


def message_previews() -> Case:
    """Names are not HTML-escaped."""
    columns = "contains(message,'<b>A&B<</b>') contains(message,'<C&D>')"
    return Case(
        {"oper_metrics": [make_metric(vendor_code="A&B<", company="<C&D>")]},
        columns,
        [(True, True)],
    )


def csv_typed_roundtrip() -> Case:
    """Strings that look like numbers or booleans are preserved."""
    payments = [
        make_payment(
            "09:00", vendor_code="007", comment_text="1e3", debit_culture="TRUE"
        )
    ]
    return Case(
        {"payments": payments},
        "vendor_code comment_text debit_culture debit_fiat",
        [("007", "1e3", "TRUE", 100.0)],
    )


def fleet_state_hours() -> Case:
    """A state carries over days without events, a misspelled state ends it, and each vehicle counts once per day."""
    states = [
        ("09:00", "available"),
        ("2024-01-04 03:00", "discharged"),
        ("2024-01-04 05:00", "Repair"),
    ]
    changes = [make_state_change(*state) for state in states] + [
        make_state_change("2024-01-04 20:00", "stored", vendor_code=None)
    ]
    expected = [
        (DEFAULT_DATE, "V_1", 1, 12.0, 0.0, 0.0, 0.0, 1.0),
        (make_january_date(3), "V_1", 1, 24.0, 0.0, 0.0, 0.0, 1.0),
    ]
    expected += [
        (make_january_date(4), "V_1", 1, 6.0, 2.0, 0.0, 0.0, 0.75),
        (make_january_date(4), None, 1, 0.0, 0.0, 0.0, 1.0, None),
    ]
    return Case({"vehicle_states": changes * 2}, "*", expected)


def peak_concurrent_rides() -> Case:
    """Back-to-back rides do not overlap, and a ride spanning midnight also counts from the start of the next day."""
    ride_specs = [
        ("a", "08:00", "09:00"),
        ("a", "09:00", "21:00"),
        (None, "20:00", "22:00"),
        ("a", "20:30", "20:30"),
    ]
    rides = [
        make_ride(start, vendor_code=code, ended_utc=parse_utc_timestamp(end))
        for code, start, end in ride_specs
    ]
    expected = [
        ("vendor", DEFAULT_DATE, "a", 2, 1, parse_utc_timestamp("08:00")),
        ("vendor", DEFAULT_DATE, None, 1, 1, parse_utc_timestamp("20:00")),
    ]
    expected += [("network", DEFAULT_DATE, None, 3, 2, parse_utc_timestamp("20:00"))]
    expected += [
        (level, make_january_date(3), None, 1, 1, parse_utc_timestamp("21:00"))
        for level in ("vendor", "network")
    ]
    return Case({"rides": rides * 2, "ride_details": rides * 2}, "*", expected)


def ride_billing_reconciliation() -> Case:
    """Fares are summed per ride, and a ride that predates all payments is reported only if it has a fare."""
    rides = [
        make_ride(time, ride_id=n, price=50)
        for n, time in enumerate(["08:59", "08:59", "09:00", "09:00", "09:00"])
    ]
    payments = [
        make_payment("09:00", debit, ride_id=n)
        for n, debit in ((1, 40), (3, 20), (3, 30), (4, 60), (9, 5), (None, 6))
    ]
    expected = [
        (1, "undercharged", -10),
        (2, "unbilled", -50),
        (4, "overcharged", 10),
        (9, "no_ride", 5),
        (None, "no_ride", 6),
    ]
    tables = {
        "rides": rides,
        "ride_details": rides * 2,
        "payments": payments * 2,
        "payment_details": list(map(fare_of, payments)),
    }
    return Case(tables, "ride_id issue difference", expected)


def rides_on_unfit_vehicles() -> Case:
    """A state change at the ride's timestamp applies to that ride. If two changes tie, the later record is used."""
    changes = [
        make_state_change("09:00", "repair"),
        make_state_change("09:00", "available"),
        make_state_change("10:00", None),
    ]
    ride_specs = [
        ("08:59", 1, "V_1"),
        ("09:00", 1, "V_1"),
        ("10:00", 1, "V_1"),
        ("10:00", 1, None),
        ("09:00", None, "V_1"),
    ]
    rides = [
        make_ride(time, vehicle_id=vehicle, vendor_code=code, price=5)
        for time, vehicle, code in ride_specs
    ]
    issues = [
        ("V_1", "not_logged"),
        ("V_1", "not_available"),
        (None, "other_vendor"),
        ("V_1", "no_vehicle"),
    ]
    tables = {"rides": rides * 2, "ride_details": rides, "vehicle_states": changes}
    return Case(
        tables, "vendor_code issue rides price", [(*issue, 1, 5) for issue in issues]
    )


def vehicle_double_bookings() -> Case:
    """A long ride can overlap several later rides, but not one that starts exactly at its end time."""
    intervals = [
        ("08:00", "09:00"),
        ("08:10", "08:11"),
        ("08:58", "09:00"),
        ("09:00", "09:10"),
    ]
    rides = [
        make_ride(start, ride_id=n, vehicle_id=1, ended_utc=parse_utc_timestamp(end))
        for n, (start, end) in enumerate(intervals)
    ]
    tables = {"rides": rides * 2, "ride_details": rides * 2}
    return Case(
        tables, "ride_id other_ride_id overlap_seconds", [(1, 0, 60), (2, 0, 120)]
    )


# Each case builder above is named after the query it tests.
CASES = {name: case for name, case in dict(globals()).items() if name in QUERIES}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, request):
    cases = {name: CASES[name]() for name in get_selected_names(request)}
    warehouse_dirs = {
        name: write_warehouse(tmp_path_factory.mktemp(name), **case.tables)
        for name, case in cases.items()
    }

    def check_case(name):
        result_df = QUERIES[name](spark, warehouse_dirs[name]).selectExpr(
            *cases[name].columns.split()
        )
        assert_same_rows(collect_sorted_rows(result_df), cases[name].expected)

    return run_concurrently(check_case, cases)


@pytest.mark.parametrize("name", CASES)
def test_worked_example(outcomes, name):
    outcomes[name].result()
