"""Downcast numeric columns to the smallest lossless types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.money import zero_if_null

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_FLOATING = ("float", "double")


class ColumnProfile(NamedTuple):
    column_name: str
    source_type: str
    narrow_type: str
    null_rows: int


class DowncastResult(NamedTuple):
    rows: DataFrame
    columns: list[ColumnProfile]


def downcast_numeric_columns(df: DataFrame) -> DowncastResult:
    """Profile all integer and floating-point columns in one pass and downcast them. Other columns are unchanged."""
    numeric_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in _INTEGER_BITS or dtype in _FLOATING
    }
    if not numeric_types:
        return DowncastResult(df, [])

    def profile_column(name: str) -> Column:
        infer_type = (
            _narrowest_float if numeric_types[name] in _FLOATING else _narrowest_integer
        )
        return F.struct(infer_type(F.col(name)), F.count_if(F.col(name).isNull()))

    column_stats = df.agg(*map(profile_column, numeric_types)).first()
    profiles = [
        ColumnProfile(*column, *stats)
        for column, stats in zip(numeric_types.items(), column_stats, strict=True)
    ]
    casts = {
        profile.column_name: F.col(profile.column_name).cast(profile.narrow_type)
        for profile in profiles
    }
    return DowncastResult(df.withColumns(casts), profiles)


def _narrowest_integer(value: Column) -> Column:
    min_value = zero_if_null(F.min(value))
    max_value = zero_if_null(F.max(value))
    limits = {dtype: 2 ** (bits - 1) for dtype, bits in _INTEGER_BITS.items()}
    return F.coalesce(
        *(
            F.when((min_value >= -limit) & (max_value <= limit - 1), dtype)
            for dtype, limit in limits.items()
        )
    )


def _narrowest_float(value: Column) -> Column:
    """Choose float or double, never an integer type. Spark treats NaN as equal to itself, so NaN fits either."""
    return F.when(
        F.bool_or(value.cast("float").cast("double") != value), "double"
    ).otherwise("float")
