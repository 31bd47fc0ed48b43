"""Read and validate the manually maintained directory that maps companies to their digest chats."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kickstand.functions.money import zero_if_null
from kickstand.functions.numbers import parse_count
from kickstand.functions.urls import url_param
from kickstand.operators.folds import greatest
from kickstand.operators.frames import InputError, union_all
from kickstand.operators.salting import lookup_join, with_group_totals
from kickstand.plans.partners.kpis import FRANCHISE_TYPES, has_company_type
from kickstand.sources.csv_files import (
    list_csv_files,
    assign_line_numbers,
    read_csv_cells,
    with_file_position,
)
from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.scratch import materialize

ChatColumn = Literal["chat_id", "chat_id_test"]

# Maps directory column names to their headers in the manually maintained spreadsheet.
SHEET_HEADERS = {
    "company": "CompanyName",
    "in_bot": "in bot",
    "chat_id": "ChatId",
    "chat_id_test": "ChatId_TEST",
}

_HTTP_OK = 200


def read_directory(
    spark: SparkSession, path: str, chat_column: ChatColumn = "chat_id"
) -> DataFrame:
    """Read the chat directory from a CSV file or folder, matching columns by name and ignoring extra columns.

    Headers may use the table's column names or their aliases in `SHEET_HEADERS`. `company`, `in_bot` and `chat_column`
    are required. Unless every file has `row_no`, rows are numbered by file name and line order. Empty cells and
    unparseable numbers become null.
    """
    sheets = {file: read_csv_cells(spark, file) for file in list_csv_files(spark, path)}
    if not sheets:
        raise InputError(f"{path} holds no CSV file")
    schema = StructType.fromDDL(SCHEMAS["chat_directory"])
    dfs = []
    for file, (header, cells) in sheets.items():
        indices = {name: header.index(name) for name in schema.names if name in header}
        indices |= {
            name: header.index(alias)
            for name, alias in SHEET_HEADERS.items()
            if alias in header
        }
        if missing := [
            SHEET_HEADERS[name]
            for name in ("company", "in_bot", chat_column)
            if name not in indices
        ]:
            raise InputError(f"the header of {file} lacks {missing}")
        columns = (
            _cast_cell(
                F.col(f"_c{indices[f.name]}") if f.name in indices else F.lit(""), f
            )
            for f in schema
        )
        dfs.append(with_file_position(cells).select(*columns, "_file", "_id"))
    if all("row_no" in header for header, _ in sheets.values()):
        return union_all(dfs).select(*schema.names)
    return assign_line_numbers(union_all(dfs).drop("row_no")).withColumnRenamed(
        "line_no", "row_no"
    )


def _cast_cell(cell: Column, field: StructField) -> Column:
    value = (
        F.nullif(cell, F.lit(""))
        if isinstance(field.dataType, StringType)
        else parse_count(F.trim(cell), None)
    )
    return value.try_cast(field.dataType).alias(field.name)


def classify_directory_rows(directory: DataFrame) -> DataFrame:
    """Add an `outcome` column: `disabled`, `no_company`, `superseded` (by a later enabled row) or `used`."""
    latest_rows = (
        filter_enabled_rows(directory)
        .groupBy("company")
        .agg(F.max("row_no").alias("row_no"))
    )
    outcome = (
        F.when(~F.col("in_bot").eqNullSafe(1), "disabled")
        .when(F.col("company").isNull(), "no_company")
        .when(F.col("wins"), "used")
        .otherwise("superseded")
    )
    flagged = directory.join(
        latest_rows.select("row_no", F.lit(True).alias("wins")), "row_no", "left"
    )
    return flagged.select(*directory.columns, outcome.alias("outcome"))


def filter_enabled_rows(directory: DataFrame) -> DataFrame:
    return directory.filter((F.col("in_bot") == 1) & F.col("company").isNotNull())


def resolve_recipients(directory: DataFrame) -> DataFrame:
    """Return each company's last enabled row, even if its chat IDs are null. Disabled rows never override it."""
    return (
        filter_enabled_rows(directory)
        .groupBy("company")
        .agg(
            F.max("row_no").alias("row_no"),
            *(
                F.max_by(chat_column, "row_no").alias(chat_column)
                for chat_column in get_args(ChatColumn)
            ),
            F.count("*").alias("enabled_rows"),
        )
    )


def get_company_chats(
    directory: DataFrame, chat_column: ChatColumn = "chat_id"
) -> DataFrame:
    """Return each enabled `company` with its live or test chat as `chat_id`."""
    if chat_column not in get_args(ChatColumn):
        raise ValueError(
            f"the chat column must be one of {get_args(ChatColumn)}, not {chat_column!r}"
        )
    return resolve_recipients(directory).select(
        "company", F.col(chat_column).alias("chat_id")
    )


def find_recipients_without_metrics(
    chats: DataFrame,
    oper_metrics: DataFrame,
    days: Sequence[date],
    company_types: Collection[str] = FRANCHISE_TYPES,
) -> DataFrame:
    """Return the days on which each recipient has no metric rows. Rows from idle vendors still count as reported."""
    reported_days = (
        oper_metrics.filter(
            has_company_type(company_types) & F.col("dt").isin(list(days))
        )
        .groupBy("company")
        .agg(F.collect_set("dt").alias("reported"))
    )
    expected_days = F.lit(list(days)).cast("array<date>")
    gaps = F.array_except(expected_days, F.coalesce("reported", F.array()))
    return chats.join(reported_days, "company", "left").select(
        F.explode(gaps).alias("dt"), "company", "chat_id"
    )


def find_misspelt_recipients(
    directory: DataFrame, oper_metrics: DataFrame
) -> DataFrame:
    """Return enabled company names missing from the metrics, with the best match as `suggestion` (null if none).

    Names are matched after lowercasing and removing non-alphanumeric characters. If several companies match, the
    one with the most metric rows is suggested.
    """
    match_key = F.regexp_replace(F.lower("company"), r"[^\p{L}\p{N}]+", "").alias(
        "letters"
    )
    companies = materialize(
        oper_metrics.dropna(subset="company").groupBy("company").count()
    )
    best_match = F.min_by("company", F.struct(-F.col("count"), "company")).alias(
        "suggestion"
    )
    unmatched = (
        resolve_recipients(directory)
        .join(companies, "company", "left_anti")
        .select("row_no", "company", match_key)
    )
    return unmatched.join(
        companies.groupBy(match_key).agg(best_match), "letters", "left"
    ).drop("letters")


def summarize_deliveries(chats: DataFrame, bot_requests: DataFrame) -> DataFrame:
    """Count bot requests, successful deliveries and failures since the last success for each recipient."""
    delivered_utc = F.when(F.col("http_status") == _HTTP_OK, F.col("sent_utc"))
    requests = bot_requests.select(
        "request_id",
        "sent_utc",
        url_param("url", "chat_id").alias("chat"),
        delivered_utc.alias("delivered_utc"),
    )
    requests = with_group_totals(
        materialize(requests.distinct()),
        ["chat"],
        last_delivered=greatest("delivered_utc"),
    )
    is_after_last_delivery = F.col("last_delivered").isNull() | (
        F.col("sent_utc") > F.col("last_delivered")
    )
    chat_stats = requests.groupBy("chat").agg(
        F.count("*").alias("requests"),
        F.count("delivered_utc").alias("delivered"),
        F.max("delivered_utc").alias("last_delivered_utc"),
        F.count_if(is_after_last_delivery).alias("failures_since"),
    )
    return lookup_join(
        chats.withColumn("chat", F.col("chat_id").cast("string")),
        chat_stats,
        "chat",
        "left",
    ).select(
        *("company", "chat_id"),
        zero_if_null("requests").alias("requests"),
        zero_if_null("delivered").alias("delivered"),
        "last_delivered_utc",
        zero_if_null("failures_since").alias("failures_since"),
    )
