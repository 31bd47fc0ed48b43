"""Factories for test rows and small tables. All names, numbers and comments in the data are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from kickstand.sources.schemas import SCHEMAS

DEFAULT_DATE = date(2024, 1, 2)

_id_counter = count(1)


def parse_utc_timestamp(text: str) -> datetime:
    """Parse a UTC timestamp, using `DEFAULT_DATE` if the text has no date part."""
    return datetime.fromisoformat(text if "-" in text else f"{DEFAULT_DATE} {text}")


def make_payment(timestamp: str, debit=100, **fields) -> dict:
    defaults = {
        "account_id": 1,
        "vendor_code": "V_1",
        "comment_text": "штраф",
        "debit_culture": "ru-XA",
    }
    timestamps = {
        "created_utc": parse_utc_timestamp(timestamp),
        "loaded_utc": parse_utc_timestamp(timestamp),
    }
    return {
        "payment_id": next(_id_counter),
        "debit_fiat": debit,
        **timestamps,
        **defaults,
        **fields,
    }


def make_ride(timestamp: str, city_id=1, **fields) -> dict:
    timestamps = {
        "created_utc": parse_utc_timestamp(timestamp),
        "loaded_utc": parse_utc_timestamp(timestamp),
    }
    return {
        "ride_id": next(_id_counter),
        "account_id": 1,
        "city_id": city_id,
        **timestamps,
        **fields,
    }


def fare_of(paid: dict, **fields) -> dict:
    """Build the payment details row for the given payment."""
    return {
        "payment_id": paid["payment_id"],
        "payment_type": "ride",
        "ride_id": paid.get("ride_id"),
        **fields,
    }


def make_state_change(timestamp: str, state: str | None, **fields) -> dict:
    timestamps = {
        "changed_utc": parse_utc_timestamp(timestamp),
        "loaded_utc": parse_utc_timestamp(timestamp),
    }
    return {
        "change_id": next(_id_counter),
        "vehicle_id": 1,
        "vendor_code": "V_1",
        "state": state,
        **timestamps,
        **fields,
    }


def make_sheet_row(day: str, fine: str = "1", **fields) -> dict:
    return {
        "row_no": next(_id_counter),
        "report_date": day,
        "vendor": "V_1",
        "fine": fine,
        **fields,
    }


def make_metric(**fields) -> dict:
    return {
        "dt": DEFAULT_DATE,
        "company": "Co_1",
        "vendor_code": "V_1",
        "company_type": "Franchise",
        "gmv_rides": 10,
        **fields,
    }


def make_sale(amount, **fields) -> dict:
    return {"dt": DEFAULT_DATE, "vendor_code": "V_1", "gmv_pass": amount, **fields}


def make_recipient(row_no: int, chat_id, **fields) -> dict:
    return {
        "row_no": row_no,
        "company": "Co_1",
        "in_bot": 1,
        "chat_id": chat_id,
        "chat_id_test": -900,
        **fields,
    }


def make_document(doc_id: str, inn_json: str) -> dict:
    return {"doc_id": doc_id, "doc": f'{{"ReceiptSystem": {{"Inn": {inn_json}}}}}'}


DEFAULT_ROWS = {
    "orgs": [{"vendor_code": "V_1", "vendor_oid": "doc1", "company": "Co_1"}],
    "vendor_docs": [make_document("doc1", '"007"')],
    "locations": [{"city_id": 1, "city": "A"}, {"city_id": 2, "city": "B"}],
    "currencies": [{"culture": "ru-XA", "country_code": 1}],
    "countries": [{"country_code": 1, "country_name": "Land"}],
    "chat_directory": [make_recipient(1, -1)],
}


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for a warehouse table from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        _build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def _build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = StructType.fromDDL(SCHEMAS[table_name])

    def coerce_value(row: dict, field):
        value = row.get(field.name)
        return (
            Decimal(str(value))
            if value is not None and isinstance(field.dataType, DecimalType)
            else value
        )

    return pa.Table.from_pylist(
        [{field.name: coerce_value(row, field) for field in schema} for row in rows],
        to_arrow_schema(schema),
    )


def write_warehouse(warehouse_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every warehouse table as Parquet, with the same defaults as `tables`, and return the directory."""
    for name in SCHEMAS:
        pq.write_table(
            _build_arrow_table(
                name, rows_by_table.get(name, DEFAULT_ROWS.get(name, []))
            ),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def tables(spark: SparkSession, **rows_by_table: list[dict]) -> dict[str, DataFrame]:
    """Create every warehouse table from the given rows, defaulting to one vendor, two cities and one recipient."""
    return {
        name: table(spark, name, rows_by_table.get(name, DEFAULT_ROWS.get(name, [])))
        for name in SCHEMAS
    }
