"""Column expressions that use only built-in Spark functions and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
