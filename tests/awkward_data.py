"""Generate a small synthetic warehouse dense in edge cases. Much of the data is deliberately malformed.

The data is skewed: one account and one vendor hold a third of the rows. Timestamps are coarse-grained, so they
coincide with each other, with local midnight and with window boundaries. Most nullable columns contain nulls.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kickstand.sources.schemas import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
VENDORS = ["V_1"] * 5 + ["V_2", "V_3", "v_1", "V 4", "0", "!first", "Я_6"]
VENDORS += ["\N{FULLWIDTH TILDE}7", "🛴8", "unlisted", None]
COMPANIES = ["Co_1"] * 4 + ['ООО "Б", <&>', "Co_3", "Co_3 ", "0", None]
CULTURES = ["ru-XA", "ru-XA", "kk-XB", "xx-XX", "no-code", "", None]
COMMENTS = [
    *["штраф за парковку"] * 8,
    *(
        "штраф за паркоку",
        "штраф за парковкy",
        "штраф за паркок",
        "штраф за пакровку",
        "штраф 🛴",
        "штраф 🛵",
        "штраф",
    ),
    *(
        "Штраф за скорость",
        "ШТРАФ",
        "шт1раф",
        "штpаф",
        f" штраф{NBSP}\t№12\r\n",
        'штраф, "стоп" \\',
        "возврат штрафа",
    ),
    *(
        "оплата поездки",
        "Оплата поездки (группа)",
        "пакет минут",
        "продление пакета минут",
        "\\N",
        " ",
        "",
        None,
    ),
]
AMOUNTS = [
    None,
    None,
    "0",
    "0.5",
    "1.5",
    "10",
    "50",
    "50",
    "100",
    "250.25",
    "1234567.5",
    "-5",
]
NUMBER_CELLS = [
    *(
        "0",
        "7",
        "7",
        "7,0",
        "7,5",
        "-0,005",
        "2.675",
        f"1{NBSP}234,5",
        "999999999999999,995",
        "1000000000000000",
    ),
    *("", " 7", "7\n", "1 500", "1.200,50", "#REF!", "+7", "7,", "1e3", "٧"),
]
URL_ENDS = [
    *(
        "?chat_id=-1&text=a",
        "?chat_id=-1",
        "?chat_id=-2&chat_id=-1",
        "?chat_id=-2&text=x=y#z\n",
        "?chat_id=-01",
        "?=",
    ),
    *(
        "?Chat_id=-1&=a&=b",
        "?chat_id=-3&text=",
        "",
        "?",
        "?chat_id=-1&",
        "?chat_id=-1&text=a?b=c",
        "?chat_id",
    ),
]
# Dates exactly 1, 14 and 30 days apart, clustered around month ends and the dates used in the examples.
SAMPLE_DAYS = [
    date(2024, 9, 1) + timedelta(days=offset)
    for offset in (0, 29, 30, 34, 35, 44, 49, 51, 60, 61, 74, 75, 90)
]
SAMPLE_MINUTES = [0, 150, 300, 330, 360, 375, 1230, 1260, 1290]


def write_edge_case_warehouse(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        **_generate_dimensions(rng),
        **_generate_facts(rng),
        **_generate_metrics(rng),
        **_generate_manual_tables(rng),
        **_generate_detail_tables(rng),
    }
    with duckdb.connect() as connection:
        for name, rows in rows_by_table.items():
            connection.sql(
                f"CREATE TABLE {name} ({SCHEMAS[name].replace('timestamp_ntz', 'timestamp')})"
            )
            schema = connection.table(name).to_arrow_table().schema
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
    return str(output_dir)


def _random_amount(rng: random.Random) -> Decimal | None:
    amount = rng.choice(AMOUNTS)
    return amount and Decimal(amount)


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        minutes=rng.choice(SAMPLE_MINUTES), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return datetime.combine(rng.choice(SAMPLE_DAYS), datetime.min.time()) + offset


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_facts(rng: random.Random) -> dict[str, list[tuple]]:
    account_ids = [7] * 14 + [*range(10, 38), None]

    def random_load_time(created_utc: datetime) -> datetime:
        return created_utc + timedelta(
            hours=rng.choice([0, 0, 0, 0, -1, 8, 24, 32, 24 * 14])
        )

    payments, rides = [], []
    for i in range(900):
        created_utc, account_and_vendor = _random_timestamp(rng), (
            rng.choice(account_ids),
            rng.choice(VENDORS),
        )
        comment = rng.choice(COMMENTS) if i else COMMENTS[0]
        monetary_fields = (
            *rng.choices(CULTURES, k=2),
            *(_random_amount(rng) for _ in range(5)),
        )
        payments.append(
            (
                i,
                *account_and_vendor,
                created_utc,
                comment,
                *monetary_fields,
                random_load_time(created_utc),
            )
        )
    for i in range(500):
        created_utc, city_id = _random_timestamp(rng), rng.choice(
            [1, 1, 2, 3, 4, 99, None]
        )
        rides.append(
            (
                i,
                rng.choice(account_ids),
                created_utc,
                city_id,
                random_load_time(created_utc),
            )
        )
    urls = [*(f"https://bot.example/send{suffix}" for suffix in URL_ENDS), None]
    bot_requests = [
        (i, _random_timestamp(rng), rng.choice(urls), rng.choice([200, 429, None]))
        for i in range(120)
    ]
    return {
        "payments": _with_duplicates(rng, payments),
        "rides": _with_duplicates(rng, rides),
        "bot_requests": _with_duplicates(rng, bot_requests),
    }


def _generate_dimensions(rng: random.Random) -> dict[str, list[tuple]]:
    receipt_systems = [
        {"Inn": "007"},
        {"Inn": "007"},
        {"Inn": 42},
        {"Inn": ""},
        {"inn": "1"},
        None,
    ]
    documents = [
        json.dumps(
            {
                "_id": {"$oid": f"d{i}"},
                "Agent": {"Inn": "9"},
                "ReceiptSystem": receipt_system,
            }
        )
        for i, receipt_system in enumerate(receipt_systems)
    ]
    documents += [documents[0][:-1], documents[0] + "}", f"[{documents[0]}]"]
    vendor_codes = sorted(set(VENDORS) - {"unlisted", None})
    document_ids = ["d5", "d2", "gone", "d0", "d1", None, "d6", "d3", "d3", "d4"]
    return {
        "orgs": [
            (code, oid, rng.choice(COMPANIES))
            for code, oid in zip(vendor_codes, document_ids, strict=True)
        ],
        "vendor_docs": [(f"d{i}", document) for i, document in enumerate(documents)],
        "locations": [(1, "A"), (2, "B"), (3, "A"), (4, None), (5, "Quiet")],
        "currencies": [("ru-XA", 1), ("kk-XB", 2), ("no-code", None), ("", 404)],
        "countries": [(1, "Land"), (2, None)],
    }


def _generate_metrics(rng: random.Random) -> dict[str, list[tuple]]:
    metrics, pass_sales = [], []
    for vendor in VENDORS[3:]:
        company, is_idle = rng.choice(COMPANIES), False
        for day in (date(2024, 9, 25) + timedelta(days=offset) for offset in range(60)):
            company = rng.choice(COMPANIES) if rng.random() < 0.05 else company
            is_idle = is_idle != (rng.random() < (0.2 if is_idle else 0.05))
            counts = rng.choices([None, 0, 1, 8, 8, 40, 200, 1600, -8], k=5)
            amounts = (
                [Decimal(0)] * 4 if is_idle else [_random_amount(rng) for _ in range(4)]
            )
            company_type = rng.choice(
                ["Franchise"] * 20 + ["Own", "Agent", "franchise", None]
            )
            metrics += [
                (day, company, vendor, company_type, *counts, *amounts)
            ] * rng.choice([0, *[1] * 12, 2])
            if rng.random() < 0.3:
                pass_sales.append(
                    (
                        day,
                        vendor,
                        rng.choice(
                            [_random_amount(rng), Decimal("-0.4"), -(amounts[0] or 0)]
                        ),
                    )
                )
    return {"oper_metrics": metrics, "minute_pass": pass_sales + pass_sales[:10]}


def _generate_manual_tables(rng: random.Random) -> dict[str, list[tuple]]:
    chat_ids = [-1, -2, -3, -4, -5, None]
    flags = [1, 1, 1, 0, 2, None]
    chat_directory = [
        (
            3 * i,
            rng.choice([*COMPANIES, "No data"]),
            rng.choice(flags),
            *rng.choices(chat_ids, k=2),
        )
        for i in range(16)
    ]
    dates = ["2024-09-30", "2024-10-01", "2024-10-05", "2024-10-20"]
    dates += ["15.11.2024", "31.11.2024", "2024-02-30", " 2024-11-15", "1/2=3%", ""]
    texts = [text for text in (*COMMENTS[7:], "0", "007") if text is not None]
    report_history = [
        (
            i,
            rng.choice(dates),
            *rng.choices(texts, k=2),
            rng.choice(VENDORS[:-1]),
            *rng.choices(texts, k=4),
        )
        + tuple(rng.choices(NUMBER_CELLS, k=5))
        for i in range(120)
    ]
    chat_directory += [(100, "CO 3", 1, -6, None), (101, "ооо б", 1, -7, None)]
    report_history += [(200 + i, *cells) for i, *cells in report_history[:8]]
    return {"chat_directory": chat_directory, "report_history": report_history}


def _generate_detail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    vehicle_ids = [1] * 8 + [*range(2, 16), None]
    states = ["available", "discharged", "repair"] * 3 + [
        "stored",
        "written_off",
        "Repair",
        None,
    ]
    payment_types = ["ride"] * 5 + ["pass", "pass", "top_up", "Ride", None]
    state_changes = [
        (
            i,
            rng.choice(vehicle_ids),
            rng.choice(VENDORS),
            rng.choice(states),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for i in range(400)
    ]
    rides = [
        (
            i,
            rng.choice(VENDORS),
            rng.choice(vehicle_ids),
            _random_timestamp(rng),
            _random_amount(rng),
        )
        for i in range(30, 520)
    ]
    rides += [(i, "V_1", None, None, None) for i in range(10)]
    ride_ids = [None] * 50 + [77] * 250 + [*range(530)]
    payments = [
        (i, rng.choice(payment_types), rng.choice(ride_ids), _random_amount(rng))
        for i in range(40, 920)
    ]
    return {
        "vehicle_states": _with_duplicates(rng, state_changes),
        "ride_details": _with_duplicates(rng, rides),
        "payment_details": _with_duplicates(rng, payments),
        "companies": [
            (name, "Own" if name == "Co_3 " else "Franchise")
            for name in COMPANIES[3:-2]
        ],
    }
