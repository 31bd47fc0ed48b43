"""Tests for sheet and history publishing: reruns, interrupted writes and manual edits. All sheets are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from kickstand.functions.clock import DayRange
from kickstand.operators.frames import (
    ColumnCountError,
    EmptyInputError,
    create_small_df,
)
from kickstand.plans.fines import history, restatement, sheet
from kickstand.plans.fines.report import REPORT_COLUMNS, REPORT_SCHEMA
from kickstand.sources.files import StoragePath
from tests.compare import collect_sorted_rows
from tests.harness import get_file_mtimes, stopped_at
from tests.rows import DEFAULT_DATE, make_payment, make_ride, tables

HEADER = ",".join(REPORT_COLUMNS)
TYPED_ROWS = '2024-01-05,,A,V_1,Co_1,007,0," a\n""b""",1,"1,0","1\N{NO-BREAK SPACE}200,5",#REF!,0\n'
FOUR_DAY_RANGE = DayRange.inclusive(date(2024, 1, 1), date(2024, 1, 4))


def make_report_batch(spark, *dates):
    amounts = [Decimal(5)] * 3
    rows = [
        (day, "", None, "V_1", "Co_1", "007", None, "штраф", 1, 1, *amounts)
        for day in dates
    ]
    return create_small_df(spark, rows, REPORT_SCHEMA)


@pytest.fixture
def warehouse(spark):
    """Return a warehouse with fines on January 1, 2 and 4."""
    payments = [make_payment(f"2024-01-0{day} 09:00", 10 * day) for day in (1, 2, 4)]
    return tables(spark, payments=payments, rides=[make_ride("2023-12-31 08:00")])


@pytest.fixture
def location(tmp_path):
    (tmp_path / "sheet.csv").write_text(f"{HEADER}\n{TYPED_ROWS}", encoding="utf-8")
    return str(tmp_path)


def test_daily_job_is_idempotent(spark, warehouse, location, tmp_path):
    assert sheet.run_daily(warehouse, DEFAULT_DATE, location) == "added"
    assert collect_sorted_rows(sheet.read_numbered_report(spark, location)) == [
        (
            1,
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
            20,
            0,
            0,
        ),
        (
            2,
            "2024-01-05",
            "",
            "A",
            "V_1",
            "Co_1",
            "007",
            "0",
            ' a\n"b"',
            1,
            1,
            Decimal("1200.5"),
            None,
            0,
        ),
    ]
    assert collect_sorted_rows(
        sheet.open_quarantine(spark, location).read().select("GMV", "bad_cells")
    ) == [("#REF!", 1)]

    mtimes_before = get_file_mtimes(tmp_path)
    assert sheet.run_daily(warehouse, DEFAULT_DATE, location) == "already_present"
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_next_daily_run_preserves_quarantined_text_and_large_numbers(spark, tmp_path):
    manual_row = "2024-01-05,,A,V_1,Co_1,007,0,x,1,1,1 200 руб,999999999999999.995,0"
    (tmp_path / "sheet.csv").write_text(f"{HEADER}\n{manual_row}\n", encoding="utf-8")
    for day in ("2024-01-06", "2024-01-07"):
        sheet.add_to_sheet(make_report_batch(spark, day), str(tmp_path))
    quarantined_df = sheet.open_quarantine(spark, str(tmp_path)).read()
    assert collect_sorted_rows(quarantined_df.select("run_day", "Fine")) == [
        ("2024-01-06", "1 200 руб"),
        ("2024-01-07", ""),
    ]
    assert collect_sorted_rows(
        sheet.read_report(spark, str(tmp_path)).select("GMV")
    ) == [(5,), (5,), (10**15,)]


def test_daily_job_fails_without_publishing_on_empty_input(
    warehouse, location, tmp_path
):
    with pytest.raises(EmptyInputError, match="2024-01-03"):
        sheet.run_daily(warehouse, date(2024, 1, 3), location)
    with pytest.raises(EmptyInputError, match="vendor"):
        sheet.run_daily(
            {**warehouse, "vendor_docs": warehouse["vendor_docs"].limit(0)},
            DEFAULT_DATE,
            location,
        )
    assert get_file_mtimes(tmp_path) == {}


def test_strict_load_fails_on_unparseable_number(spark, location):
    with pytest.raises(sheet.NumberParseError, match="#REF!"):
        sheet.add_to_sheet(
            make_report_batch(spark, "2024-01-02"), location, strict=True
        )
    assert sheet.read_sheet(spark, location).count() == 1


def test_sheet_accepts_renamed_column_and_rejects_missing_column(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(HEADER.replace("INN,", "") + "\n")
    with pytest.raises(ColumnCountError):
        sheet.add_to_sheet(make_report_batch(spark, "2024-01-02"), str(tmp_path))
    (tmp_path / "sheet.csv").write_text(
        f"{HEADER.replace('INN', 'Tax no.')}\n{TYPED_ROWS}", encoding="utf-8"
    )
    sheet.add_to_sheet(make_report_batch(spark, "2024-01-02"), str(tmp_path))
    assert collect_sorted_rows(
        sheet.read_report(spark, str(tmp_path)).select("INN")
    ) == [("007",), ("007",)]


def test_overlapping_batch_is_skipped_unless_appending_missing_dates(spark, tmp_path):
    history_table = history.open_history(spark, str(tmp_path))
    overlapping_df = make_report_batch(spark, "2024-01-01", "2024-01-02")
    assert history.append_batch(make_report_batch(spark), history_table) == (
        0,
        0,
        "empty",
    )
    assert history.append_batch(
        make_report_batch(spark, "2024-01-01"), history_table
    ) == (1, 0, "appended")
    mtimes_before = get_file_mtimes(tmp_path)
    assert history.append_batch(overlapping_df, history_table) == (2, 1, "skipped")
    assert history.append_batch(overlapping_df, history_table, "missing_dates") == (
        2,
        1,
        "appended",
    )
    assert history.append_batch(overlapping_df, history_table, "missing_dates") == (
        2,
        2,
        "skipped",
    )
    with pytest.raises(ColumnCountError):
        history.append_batch(
            make_report_batch(spark, "2024-01-03").drop("INN"), history_table
        )
    assert collect_sorted_rows(history_table.read().select("Date", "City")) == [
        ("2024-01-01", "0"),
        ("2024-01-02", "0"),
    ]
    assert get_file_mtimes(tmp_path / "Date=2024-01-01") == mtimes_before


def test_interrupted_batch_commits_no_partitions_and_retry_appends_all(spark, tmp_path):
    batch_df = make_report_batch(spark, "2024-01-01", "2024-01-02", "2024-01-03")
    with stopped_at(StoragePath, "move_to", call=3):
        history.append_batch(batch_df, history.open_history(spark, str(tmp_path)))
    reopened_table = history.open_history(spark, str(tmp_path))
    assert reopened_table.partitions() == set()
    assert history.append_batch(batch_df, reopened_table) == (3, 0, "appended")


def test_append_day_writes_only_target_partition(spark, warehouse, tmp_path):
    history_table = history.open_history(spark, str(tmp_path))
    assert history.append_day(warehouse, date(2024, 1, 1), history_table) == "appended"
    mtimes_before = get_file_mtimes(tmp_path)
    with stopped_at(StoragePath, "move_to", call=3):
        history.append_day(warehouse, DEFAULT_DATE, history_table)
    assert history_table.partitions() == {"2024-01-01"}
    assert [
        history.append_day(warehouse, DEFAULT_DATE, history_table) for _ in range(2)
    ] == ["appended", "present"]
    assert get_file_mtimes(tmp_path / "Date=2024-01-01") == mtimes_before


def test_append_day_rejects_history_schema_mismatch(spark, warehouse, tmp_path):
    make_report_batch(spark, "2024-01-01").drop("INN").write.partitionBy(
        "Date"
    ).parquet(f"{tmp_path}/history")
    with pytest.raises(ColumnCountError):
        history.append_day(
            warehouse, DEFAULT_DATE, history.open_history(spark, f"{tmp_path}/history")
        )


def test_backfill_adds_only_missing_partitions(spark, warehouse, tmp_path):
    history_table = history.open_history(spark, str(tmp_path))
    history.append_batch(make_report_batch(spark, "2024-01-02"), history_table)
    assert collect_sorted_rows(
        history.backfill(warehouse, history_table, FOUR_DAY_RANGE)
    ) == [
        ("2024-01-01", "added", 1, 10),
        ("2024-01-02", "present", 0, 0),
        ("2024-01-03", "empty", 0, 0),
        ("2024-01-04", "added", 1, 40),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    history.backfill(warehouse, history_table, FOUR_DAY_RANGE)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("step", "call"), [("write", 1), ("move_to", 2)], ids=["staging", "moving_in"]
)
def test_interrupted_backfill_recovers_on_retry(spark, warehouse, tmp_path, step, call):
    history_table = history.open_history(spark, str(tmp_path))
    with stopped_at(StoragePath, step, call):
        history.backfill(warehouse, history_table, FOUR_DAY_RANGE)
    history.backfill(warehouse, history_table, FOUR_DAY_RANGE)
    assert collect_sorted_rows(history_table.read().select("Date", "Fine")) == [
        ("2024-01-01", 10),
        ("2024-01-02", 20),
        ("2024-01-04", 40),
    ]


def test_restatement_rewrites_only_published_partitions_that_changed(
    spark, warehouse, tmp_path
):
    history_table = history.open_history(spark, str(tmp_path))
    history.backfill(warehouse, history_table, FOUR_DAY_RANGE)
    mtimes_before = get_file_mtimes(tmp_path / "Date=2024-01-01")
    late_fines = [make_payment("10:00", 25), make_payment("2024-01-03 10:00")]
    late_arrivals = tables(
        spark, payments=late_fines, rides=[make_ride("2024-01-04 08:00", 2)]
    )
    updated_warehouse = {
        **warehouse,
        **{
            name: warehouse[name].union(late_arrivals[name])
            for name in ("payments", "rides")
        },
    }

    changes_df = restatement.restate_history(
        updated_warehouse, history_table, FOUR_DAY_RANGE
    )
    assert collect_sorted_rows(
        changes_df.select("Date", "City", "change", "old_fine", "new_fine")
    ) == [
        ("2024-01-02", "A", "update", 20, 25),
        ("2024-01-04", "A", "delete", 40, None),
        ("2024-01-04", "B", "insert", None, 40),
    ]
    restated_df = history_table.read().select("City", "INN", "Fine")
    assert collect_sorted_rows(restated_df) == [
        ("A", "007", 10),
        ("A", "007", 25),
        ("B", "007", 40),
    ]
    assert get_file_mtimes(tmp_path / "Date=2024-01-01") == mtimes_before
    assert restatement.restate_history(
        updated_warehouse, history_table, FOUR_DAY_RANGE
    ).isEmpty()
