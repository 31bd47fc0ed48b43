from datetime import date

import pytest

from kickstand.cli import main
from kickstand.definitions import expand_sql_references
from kickstand.plans.fines.history import open_history
from kickstand.plans.fines.sheet import read_report
from kickstand.plans.partners.outbox import open_outbox
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir):
    return lambda command: main([*command.split(), "--warehouse", awkward_dir], spark)


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "fine_report " in capsys.readouterr().out


def test_fine_daily_creates_sheet_and_is_idempotent(
    spark, run, awkward_dir, tmp_path, capsys
):
    for _ in range(2):
        assert run(f"fine-daily --day 2024-11-15 --location {tmp_path}") == 0
    assert capsys.readouterr().out.split() == ["added", "already_present"]
    expected_sql = expand_sql_references(
        """SELECT * FROM $report_as_published WHERE "Date" = '2024-11-15'"""
    )
    assert_matches_sql(read_report(spark, str(tmp_path)), expected_sql, awkward_dir)


def test_fine_daily_exits_with_error_when_day_has_no_fines(run, tmp_path, caplog):
    assert run(f"fine-daily --day 2024-09-10 --location {tmp_path}") == 1
    assert "2024-09-10 has no rows" in caplog.text


def test_fine_daily_history_appends_only_new_non_empty_partitions(
    spark, run, tmp_path, capsys
):
    days = ("2024-11-15", "2024-09-10", "2024-11-15")
    assert [
        run(f"fine-daily --history --day {day} --location {tmp_path}") for day in days
    ] == [0, 1, 0]
    assert capsys.readouterr().out.split() == ["appended", "present"]
    assert open_history(spark, str(tmp_path)).partitions() == {"2024-11-15"}


def test_backfill_date_range_is_inclusive(spark, run, tmp_path):
    assert (
        run(
            f"fine-backfill --from 2024-09-30 --to 2024-10-01 --every-fine --location {tmp_path}"
        )
        == 0
    )
    assert open_history(spark, str(tmp_path)).partitions() == {
        "2024-09-30",
        "2024-10-01",
    }


def test_digest_reads_chat_directory_from_csv(spark, run, tmp_path):
    (tmp_path / "chats.csv").write_text(
        "row_no,company,in_bot,chat_id,chat_id_test\n1,Co_1,1,-77,-88\n"
    )
    options = f"--directory {tmp_path}/chats.csv --chat-column chat_id_test --location {tmp_path}/outbox"
    assert run(f"digest --day 2024-09-26 {options}") == 0
    messages_df = open_outbox(spark, f"{tmp_path}/outbox").read()
    assert collect_sorted_rows(messages_df.select("company", "chat_id").distinct()) == [
        ("Co_1", -88)
    ]


def test_digest_from_facts_accepts_csv_without_row_numbers(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text(
        'ChatId,Note,in bot,CompanyName\n-1,"a\nb",1,Co_1\n-2,,1,Co_1\n'
    )
    (tmp_path / "b.csv").write_text(
        "company,in_bot,chatid,chat_id\nCo_1,1.0,x,-3\nCo_1,0,x,-4\n"
    )
    assert (
        run(
            f"digest-from-facts --from 2024-11-15 --to 2024-11-15 --directory {tmp_path} --location {tmp_path}/job"
        )
        == 0
    )
    messages_df = open_outbox(spark, f"{tmp_path}/job/outbox").read()
    assert collect_sorted_rows(messages_df.select("company", "chat_id").distinct()) == [
        ("Co_1", -3)
    ]

    assert (
        main(
            [
                "check-directory",
                "--directory",
                str(tmp_path),
                "--output",
                f"{tmp_path}/rows",
            ],
            spark,
        )
        == 0
    )
    outcomes_df = spark.read.parquet(f"{tmp_path}/rows").select(
        "row_no", "chat_id", "outcome"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, -1, "superseded"),
        (2, -2, "superseded"),
        (3, -3, "used"),
        (4, -4, "disabled"),
    ]
    assert (
        main(
            [
                "check-directory",
                "--directory",
                str(tmp_path),
                "--chat-column",
                "chat_id_test",
            ],
            spark,
        )
        == 1
    )


def test_run_sql_binds_date_and_company_type_parameters(spark, run, tmp_path):
    (tmp_path / "kinds.sql").write_text("""
        SELECT DISTINCT dt, company_type, size(:company_types) FROM {oper_metrics}
        WHERE dt >= :start_day AND dt < :end_day AND company_type in (:company_types) AND company RLIKE '.{2}'
    """)
    for company_types in ("Franchise Own Agent", "Franchise none"):
        assert (
            run(
                f"run-sql {tmp_path}/kinds.sql --company-types {company_types} --day 2024-09-26 --location {tmp_path}"
            )
            == 0
        )
    day = date(2024, 9, 26)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/kinds")) == [
        (day, "Franchise", 2, day)
    ]


def test_query_writes_result_to_parquet(spark, run, awkward_dir, tmp_path):
    assert run(f"query partner_kpis --from 2024-11-01 --output {tmp_path}/out") == 0
    expected_sql = expand_sql_references(
        "SELECT * FROM $partner_kpis WHERE dt >= '2024-11-01'"
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), expected_sql, awkward_dir)


def test_query_rejects_unsupported_or_invalid_date_range(run):
    assert run("query partner_groups --from 2024-11-01") == 1
    assert run("query partner_kpis --from 2024-11-02 --to 2024-11-01") == 1
