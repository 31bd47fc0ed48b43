"""CSV I/O that preserves free text: quotes are doubled, an empty field is null and `""` is an empty string."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kickstand.sources.files import StoragePath

log = logging.getLogger(__name__)

# Cap the file size because multiline CSV files cannot be split across tasks.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with a header."""
    options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**_CSV_OPTIONS, **options).csv(path)


def write_csv_if_not_empty(df: DataFrame, path: str) -> bool:
    """Write `df` unless it is empty, and return whether it was written."""
    if df.isEmpty():
        log.info("there are no rows, so nothing is written to %s", path)
        return False
    write_csv(df, path)
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a value of the wrong type."""
    return _build_reader(spark).schema(schema).option("enforceSchema", False).csv(path)


def read_csv_as_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV as string columns named by the header, with blank fields as empty strings."""
    raw_df = _build_reader(spark).csv(path)
    positional_df = raw_df.toDF(*map(str, range(len(raw_df.columns))))
    return positional_df.fillna("").toDF(*raw_df.columns)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    timestamps: Collection[str] = (),
    texts: Collection[str] = (),
) -> DataFrame:
    """Read CSV with a schema inferred from all rows. Only the columns in `timestamps` are parsed as timestamps.

    Integers are always read as bigint, so that a column's type stays stable as its values grow. The columns in
    `texts` are read verbatim as strings, even if all their values look numeric.
    """
    inferred = _build_reader(spark).option("inferSchema", True).csv(path).schema
    missing_columns = {*timestamps, *texts} - set(inferred.names)
    if missing_columns:
        raise ValueError(f"{path} has no columns named {sorted(missing_columns)}")

    def resolve_type(field: StructField) -> DataType:
        if field.name in timestamps:
            return TimestampNTZType()
        if field.name in texts or isinstance(field.dataType, _TIME_TYPES):
            return StringType()
        return LongType() if isinstance(field.dataType, IntegerType) else field.dataType

    return read_csv(
        spark,
        path,
        StructType(
            [StructField(field.name, resolve_type(field)) for field in inferred]
        ),
    )


def read_csv_numbered(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read like `read_csv`, adding a 1-based `line_no` that continues across files in name order."""
    return assign_line_numbers(with_file_position(read_csv(spark, path, schema)))


def list_csv_files(spark: SparkSession, path: str) -> list[str]:
    """List the CSV files in `path` sorted by name, or return `[path]` if it is not a directory."""
    if not StoragePath(spark, path).is_folder():
        return [path]
    return [
        f"{path}/{name}"
        for name in StoragePath(spark, path).entries()
        if name.lower().endswith(".csv")
    ]


def read_csv_cells(spark: SparkSession, file: str) -> tuple[list[str], DataFrame]:
    """Return a file's raw header, and its data rows as string columns named `_c0`, `_c1` and so on."""
    header = list(
        _build_reader(spark).options(header=False, mode="PERMISSIVE").csv(file).first()
        or ()
    )
    schema = StructType(
        [StructField(f"_c{index}", StringType()) for index in range(len(header))]
    )
    return header, _build_reader(spark).option("mode", "PERMISSIVE").schema(schema).csv(
        file
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `_file` and `_id` to a DataFrame read directly from CSV files, for use by `assign_line_numbers`."""
    # Each file is read sequentially by a single task, so the IDs increase in line order.
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_id"),
    )


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Replace `_file` and `_id` with `line_no`: the row number within a file plus the row count of preceding files."""
    counts = df.groupBy("_file").count()
    offsets = counts.select(
        "_file",
        (F.sum("count").over(Window.orderBy("_file")) - F.col("count")).alias("_shift"),
    )
    numbered_df = df.withColumn(
        "_id", F.row_number().over(Window.partitionBy("_file").orderBy("_id"))
    )
    line_no = (F.col("_shift") + F.col("_id")).alias("line_no")
    return (
        numbered_df.join(offsets, "_file")
        .select(line_no, "*")
        .drop("_file", "_id", "_shift")
    )


def _build_reader(spark: SparkSession) -> DataFrameReader:
    # Spark fills unquoted empty fields with `nullValue`. A sentinel that appears in no file keeps `""` an empty string.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
