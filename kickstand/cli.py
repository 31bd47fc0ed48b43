"""Run the back-office jobs. A scheduler calls these commands; every one of them is safe to run again."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kickstand import catalog
from kickstand.functions.clock import ALL_DAYS, DayRange
from kickstand.operators.frames import InputError
from kickstand.plans.fines import history, restatement, sheet
from kickstand.plans.fines.report import (
    DEFAULT_REPORT_CONFIG,
    ALL_FINES_CONFIG,
    build_report,
)
from kickstand.plans.partners import facts, outbox, ownership, quality
from kickstand.plans.partners.kpis import FRANCHISE_TYPES
from kickstand.plans.partners.recipients import read_directory, classify_directory_rows
from kickstand.plans.warehouse import extract
from kickstand.plans.warehouse.ingest import PaymentStore
from kickstand.plans.warehouse.stored_queries import QueryParams, run_query_files
from kickstand.session import build_session, local_session
from kickstand.sources.documents import read_document_lines
from kickstand.sources.jdbc import Database
from kickstand.sources.warehouse import Tables, Warehouse
from kickstand.streaming.fines import (
    FineBurstAlerts,
    FineReportStream,
    HourlyFineTotals,
    LateFineRouting,
)
from kickstand.streaming.partners import PartnerKpiStream
from kickstand.streaming.rides import FineRideAttribution, LatestRides, RideSessions
from kickstand.streaming.vehicles import VehicleOutages

log = logging.getLogger(__name__)

STREAMS = {
    "fine-report": FineReportStream,
    "hourly-fine-totals": HourlyFineTotals,
    "late-fine-routing": LateFineRouting,
    "fine-burst-alerts": FineBurstAlerts,
    "fine-ride-attribution": FineRideAttribution,
    "latest-rides": LatestRides,
    "ride-sessions": RideSessions,
    "partner-kpis": PartnerKpiStream,
    "vehicle-outages": VehicleOutages,
}

CommandResult = DataFrame | str


def fine_daily(spark: SparkSession, args: Namespace) -> CommandResult:
    """Add one day of the fine report to the published sheet, or to the history table."""
    if args.history:
        stored = history.open_history(spark, args.location)
        return history.append_day(
            _load_tables(spark, args), args.day, stored, args.rules
        )
    return sheet.run_daily(
        _load_tables(spark, args), args.day, args.location, args.rules, args.strict
    )


def fine_export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Replace the published CSV with a fresh export of the fine report."""
    sheet.export_report(
        build_report(_load_tables(spark, args), _parse_day_range(args), args.rules),
        args.location,
    )
    return "exported"


def fine_backfill(spark: SparkSession, args: Namespace) -> CommandResult:
    """Add every day of a range that the report history lacks."""
    tables = _load_tables(spark, args)
    stored = history.open_history(spark, args.location)
    if args.import_sheet:
        history.import_sheet(tables["report_history"], stored)
    return history.backfill(tables, stored, _parse_day_range(args), args.rules)


def fine_restate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Correct published days of the report history for late rows, and list what changed."""
    stored = history.open_history(spark, args.location)
    return restatement.restate_history(
        _load_tables(spark, args), stored, _parse_day_range(args), args.rules
    )


def digest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Put one day's partner messages into the outbox, and list the companies that have no metrics."""
    stored = outbox.open_outbox(spark, args.location)
    return outbox.run_digest(
        _load_tables(spark, args),
        stored,
        args.day,
        args.company_types,
        args.chat_column,
    )


def digest_from_facts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Derive the digest's figures from the warehouse's facts, fill the outbox, and list companies without metrics."""
    job = facts.DerivedDigestPipeline(spark, args.location)
    return job.run(
        _load_tables(spark, args),
        _parse_day_range(args),
        args.company_types,
        args.chat_column,
    )


def check_directory(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show what the digest makes of each row of a recipient sheet."""
    return classify_directory_rows(
        read_directory(spark, args.directory, args.chat_column)
    )


def run_sql(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run SQL files for one day, and store each result under its file's name."""
    params = QueryParams(args.day, company_types=args.company_types)
    return "stored " + ", ".join(
        run_query_files(
            spark, args.files, _load_tables(spark, args), params, args.location
        )
    )


def validate_metrics(spark: SparkSession, args: Namespace) -> CommandResult:
    """Sort fleet metrics into accepted and quarantined rows, and count the faults."""
    return quality.validate_metrics(
        _load_tables(spark, args)["oper_metrics"], args.location, _parse_day_range(args)
    )


def merge_owners(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge the month of a day into the history of which company ran each vendor."""
    return ownership.merge_month(
        _load_tables(spark, args)["oper_metrics"], args.day, args.location
    )


def extract_warehouse(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy payments, rides and dimensions from the live database into a warehouse folder."""
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    folder = extract.extract(
        spark,
        Database(args.url, options, args.connections),
        args.location,
        _parse_day_range(args),
    )
    log.info("the extract is in %s", folder)
    return extract.manifest(spark, folder)


def ingest_payments(spark: SparkSession, args: Namespace) -> CommandResult:
    """Land Parquet loads of payments in a table by day, each payment once."""
    store = PaymentStore(spark, args.location)
    for load in args.loads:
        store.ingest(load)
    return "ingested"


def stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Keep a table current from the files that arrive in a landing folder."""
    job = STREAMS[args.name](spark, args.location, _load_tables(spark, args))
    job.start(args.landing, args.every, args.files_per_batch).awaitTermination()
    return "caught up"


def query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a report, or one step of a job, by the name that `list` shows."""
    function = catalog.QUERIES[args.name]
    days = _parse_day_range(args)
    if days == ALL_DAYS:
        return function(spark, args.warehouse)
    if "days" not in inspect.signature(function).parameters:
        raise InputError(f"{args.name} does not take a range of days")
    return function(spark, args.warehouse, days=days)


def _load_tables(spark: SparkSession, args: Namespace) -> Tables:
    exports = {}
    if getattr(args, "documents", None):
        exports["vendor_docs"] = read_document_lines(spark, args.documents)
    if getattr(args, "directory", None):
        exports["chat_directory"] = read_directory(
            spark, args.directory, args.chat_column
        )
    return ChainMap(exports, Warehouse(spark, args.warehouse))


def _parse_day_range(args: Namespace) -> DayRange:
    if args.first_day and args.last_day and args.last_day < args.first_day:
        raise InputError(f"--to {args.last_day} is before --from {args.first_day}")
    return DayRange.inclusive(args.first_day, args.last_day)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kickstand", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries that can be run by name.")

    def command(
        run: Callable[[SparkSession, Namespace], CommandResult], *option_sets: Callable
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.add_argument(
            "--output",
            help="write the resulting rows to this new Parquet folder, not the screen",
        )
        options.set_defaults(run=run)
        for add_options in option_sets:
            add_options(options)
        return options

    options = command(fine_daily, _warehouse, _location, _one_day, _report_rules)
    target = options.add_mutually_exclusive_group()
    target.add_argument(
        "--strict",
        action="store_true",
        help="fail if the sheet has an unreadable number",
    )
    target.add_argument(
        "--history",
        action="store_true",
        help="write only this day, to the history table",
    )

    command(fine_export, _warehouse, _location, _any_days, _report_rules)

    options = command(fine_backfill, _warehouse, _location, _given_days, _report_rules)
    options.add_argument(
        "--import-sheet",
        action="store_true",
        help="first copy in the table report_history",
    )

    command(fine_restate, _warehouse, _location, _given_days, _report_rules)

    command(digest, _warehouse, _location, _one_day, _company_types, _recipients)
    command(
        digest_from_facts, _warehouse, _location, _any_days, _company_types, _recipients
    )
    _recipients(command(check_directory), required=True)

    options = command(run_sql, _warehouse, _location, _one_day, _company_types)
    options.add_argument(
        "files",
        nargs="+",
        type=Path,
        help="may use {table}, :start_day, :end_day, :company_types",
    )

    command(validate_metrics, _warehouse, _location, _any_days)
    command(merge_owners, _warehouse, _location, _one_day)

    options = command(extract_warehouse, _location, _any_days)
    options.add_argument("--url", required=True, help="the database's JDBC URL")
    options.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of reader options, such as user and password",
    )
    options.add_argument(
        "--connections", type=int, default=Database.connections, help="per fact table"
    )

    command(ingest_payments, _location).add_argument("loads", nargs="+")

    options = command(stream, _warehouse, _location)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--landing",
        required=True,
        help="a folder with a sub-folder of Parquet files per feed",
    )
    options.add_argument(
        "--every",
        help='run a batch at this interval, such as "15 minutes", and do not stop',
    )
    options.add_argument("--files-per-batch", type=int)

    command(query, _warehouse, _any_days).add_argument(
        "name", choices=catalog.QUERIES, metavar="name"
    )
    return parser


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="the folder that holds <table>.parquet"
    )


def _location(options: ArgumentParser) -> None:
    options.add_argument(
        "--location",
        required=True,
        help="the folder in which this job keeps what it maintains",
    )


def _one_day(options: ArgumentParser) -> None:
    options.add_argument(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="a local day, as YYYY-MM-DD",
    )


def _any_days(options: ArgumentParser, required: bool = False) -> None:
    options.add_argument(
        "--from",
        dest="first_day",
        type=date.fromisoformat,
        required=required,
        help="the first day",
    )
    options.add_argument(
        "--to",
        dest="last_day",
        type=date.fromisoformat,
        required=required,
        help="the last day",
    )


def _given_days(options: ArgumentParser) -> None:
    _any_days(options, required=True)


def _company_types(options: ArgumentParser) -> None:
    options.add_argument("--company-types", nargs="+", default=FRANCHISE_TYPES)


def _recipients(options: ArgumentParser, required: bool = False) -> None:
    options.add_argument(
        "--chat-column", choices=["chat_id", "chat_id_test"], default="chat_id"
    )
    options.add_argument(
        "--directory",
        required=required,
        help="a CSV sheet to use in place of chat_directory",
    )


def _report_rules(options: ArgumentParser) -> None:
    options.add_argument(
        "--documents",
        help="a JSON-lines export of the vendors, used in place of vendor_docs",
    )
    options.add_argument(
        "--every-fine",
        dest="rules",
        action="store_const",
        const=ALL_FINES_CONFIG,
        default=DEFAULT_REPORT_CONFIG,
        help="count every fine in any letter case, and not only each account's last of the day",
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in catalog.QUERIES.items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    if spark is None:
        spark = local_session(args.local) if args.local else build_session()
    try:
        outcome = args.run(spark, args)
    except InputError as problem:
        log.error("%s", problem)
        return 1

    if isinstance(outcome, str):
        print(outcome)
    elif args.output:
        outcome.write.parquet(args.output)
    else:
        outcome.show(100, truncate=60)
    return 0
