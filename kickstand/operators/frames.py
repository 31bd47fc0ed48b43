"""DataFrame utilities shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.functions import ColumnOrName

# Placeholder shown in reports for a missing name, code or tax number.
MISSING_TEXT = "0"


class InputError(ValueError):
    """A job received invalid input and must stop."""


class EmptyInputError(InputError):
    """A required input has no rows."""


class ColumnCountError(InputError):
    """A DataFrame has too many or too few columns to be merged with another."""


def require_rows(
    df: DataFrame, input_name: str, error: type[EmptyInputError] = EmptyInputError
) -> DataFrame:
    if df.isEmpty():
        raise error(f"{input_name} has no rows")
    return df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job status. Using Arrow keeps Python workers out of the plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions.

    Use this before an explode, where Spark would otherwise size partitions by the unexploded data. Also use it before
    an aggregation whose grouping includes `keys` and keeps nearly every row, where partial aggregation would hold
    each file split's millions of rows in one task. A subsequent join on `keys` needs no further shuffle.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def collect_distinct_values(df: DataFrame, column: ColumnOrName) -> list:
    """Collect the sorted distinct non-null values of a column whose cardinality stays low at scale, such as a date."""
    return sorted(
        row[0] for row in df.select(column).toDF("value").dropna().distinct().collect()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Uses an aggregate, so every task reduces a key to one row before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other`, treating nulls as equal."""
    other_keys = other.select(*(F.col(key).alias(f"_taken_{key}") for key in keys))
    return df.join(
        other_keys,
        [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0 and missing strings with `MISSING_TEXT`."""
    return df.fillna(0).fillna(MISSING_TEXT)


class AlignmentResult(NamedTuple):
    rows: DataFrame
    action: Literal["by_name", "by_position"]


def align_columns(df: DataFrame, expected: Sequence[str]) -> AlignmentResult:
    """Align `df` to the expected column names and order.

    If only the order differs, columns are matched by name. If any name is unknown, the header is not trusted
    and all columns are renamed by position.
    """
    if len(df.columns) != len(expected):
        raise ColumnCountError(
            f"expected the {len(expected)} columns {list(expected)}, found {df.columns}"
        )
    if set(df.columns) == set(expected):
        return AlignmentResult(df.select(*expected), "by_name")
    return AlignmentResult(df.toDF(*expected), "by_position")
