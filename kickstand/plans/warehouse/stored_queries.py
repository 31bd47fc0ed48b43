"""Run stored Spark SQL queries. Values are bound as parameters, never interpolated into the SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.clock import ONE_DAY
from kickstand.operators.frames import InputError
from kickstand.plans.partners.kpis import FRANCHISE_TYPES
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables

DAILY_EXTRACTS = tuple(
    Path(__file__).parent / "extracts" / f"{name}.sql"
    for name in ("metrics", "passes", "fines")
)

METRICS_BY_TYPE = """
    SELECT dt,
           company_type,
           count(*) AS metric_rows,
           coalesce(sum(paid_rides), 0) AS paid_rides,
           CAST(coalesce(sum(gmv_rides), 0) AS DECIMAL(28, 2)) AS gmv_rides
    FROM {oper_metrics}
    WHERE dt >= :start_day AND dt < :end_day AND company_type IN (:company_types)
    GROUP BY dt, company_type
"""


class QueryParams(NamedTuple):
    """Stored query parameters. `end_day` is exclusive; if omitted, the query covers only `start_day`."""

    start_day: date
    end_day: date | None = None
    company_types: Sequence[str] = FRANCHISE_TYPES


def run_stored_query(
    spark: SparkSession, sql: str, tables: Tables, params: QueryParams
) -> DataFrame:
    """Run SQL that references tables as `{table}` and may use `:start_day`, `:end_day` and `:company_types`.

    `:company_types` is an array. In `IN (:company_types)`, each value is bound separately to allow predicate pushdown.
    """
    type_args = {
        f"company_type_{index}": value
        for index, value in enumerate(params.company_types)
    }
    in_list = ", ".join(f":{name}" for name in type_args) or "SELECT '' WHERE false"
    sql = re.sub(r"(?i)\bIN\s*\(\s*:company_types\s*\)", f"IN ({in_list})", sql)
    sources = {
        name: tables[name] for name in set(re.findall(r"{(\w+)}", sql)) & set(tables)
    }
    # Escape all braces except table placeholders, so that those in a regular expression, for example, stay literal.
    sql = re.sub(
        r"{{(\w+)}}",
        lambda m: m[0][1:-1] if m[1] in sources else m[0],
        re.sub(r"[{}]", r"\g<0>\g<0>", sql),
    )
    query_args = {
        "start_day": params.start_day,
        "end_day": params.end_day or params.start_day + ONE_DAY,
        "company_types": list(params.company_types),
    }
    return spark.sql(
        sql if sources else sql.format(), args=query_args | type_args, **sources
    )


def run_query_files(
    spark: SparkSession,
    files: Sequence[Path],
    tables: Tables,
    params: QueryParams,
    location: str,
) -> dict[str, PartitionedTable]:
    """Run each SQL file and overwrite the start day's `run_day` partition in `<location>/<file stem>` with the result.

    All files are parsed before any is executed, so an invalid query leaves all stored results unchanged.
    """
    results = {
        file.stem: run_stored_query(
            spark, file.read_text(encoding="utf-8"), tables, params
        )
        for file in files
    }
    if len(results) < len(files):
        raise InputError(
            "two query files have the same name, and would replace each other's result"
        )
    output_tables = {}
    for name, result in results.items():
        output_df = result.withColumn("run_day", F.lit(params.start_day))
        output_tables[name] = PartitionedTable(
            spark, f"{location}/{name}", output_df.schema, "run_day"
        )
        output_tables[name].replace(output_df, [params.start_day])
    return output_tables
