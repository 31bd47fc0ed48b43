"""Aggregates with mergeable partial results, which allow a group to be split across partitions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName
from kickstand.functions.money import zero_if_null


class Fold(NamedTuple):
    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


def total(value: ColumnOrName) -> Fold:
    """Build a fold for the sum of the non-null values, or 0 if there are none."""
    return Fold(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def greatest(value: ColumnOrName) -> Fold:
    """Build a fold for the maximum non-null value, or null if there is none."""
    return Fold(value, F.max, F.greatest)


def least(value: ColumnOrName) -> Fold:
    """Build a fold for the minimum non-null value, or null if there is none."""
    return Fold(value, F.min, F.least)
