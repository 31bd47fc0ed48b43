"""Training corpus table schemas and helpers shared by the operators that compare rows."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.sources.scratch import create_scratch_path, scratch_scope
from kickstand.sources.warehouse import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, including any extra columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss."""
    return run_step(df.sparkSession, lambda: df)


def run_step(
    spark: SparkSession, step: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Run a step, write its result to shared storage as Parquet, and read it back.

    The step's temporary files and the result's shuffle files are deleted immediately, so a multi-step job only needs
    enough disk space for its largest step rather than for all steps combined.
    """
    path = create_scratch_path(spark, "rows")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    with scratch_scope():
        result = step(*args)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            result.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(result.schema).parquet(path)


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with null IDs and deduplicate by ID, keeping the row with the maximum `content_column` value.

    Only the ID column is shuffled unless duplicates are found.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if (
        non_null_df.select(F.col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    max_row = F.max_by(F.struct("*"), F.struct(content_column)).alias("row")
    return non_null_df.groupBy(id_column).agg(max_row).select("row.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
