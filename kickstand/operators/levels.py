"""Daily totals over date spans, computed without exploding each span into one row per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.money import zero_if_null
from kickstand.operators.frames import repartition_by_keys


def sum_active_spans_by_day(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *daily_totals: DataFrame,
) -> DataFrame:
    """Sum each integer or decimal measure over the active spans, for each key and `dt` covered by a span.

    A span runs from `first_day` (inclusive) to `end_day` (exclusive). Its measures become a positive delta at the start
    and a negative one at the end, so each key is reduced to one row per day before any window runs. Null is a valid key.

    Each DataFrame in `daily_totals` has at most a few rows per key and `dt`, which are treated as one-day spans. Its
    other columns are existing or additional measures, and missing measures default to 0. These are merged before the
    days are exploded. Aggregating them with the result instead would hold all exploded days in memory, even for few spans.
    """
    span_deltas = _span_boundary_deltas(spans, keys, measures)
    daily_deltas = span_deltas.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in ("spans", *measures))
    )
    for totals in daily_totals:
        one_day_spans = totals.withColumns(
            {"first_day": F.col("dt"), "end_day": F.date_add("dt", 1)}
        )
        daily_deltas = daily_deltas.unionByName(
            _span_boundary_deltas(
                one_day_spans, keys, totals.drop(*keys, "dt").columns
            ),
            allowMissingColumns=True,
        )
    measures = daily_deltas.drop(*keys, "day", "spans").columns

    window = Window.partitionBy(*keys).orderBy("day")
    running_totals = {
        name: zero_if_null(F.sum(name).over(window)) for name in ("spans", *measures)
    }
    intervals = repartition_by_keys(daily_deltas, *keys).withColumns(
        {**running_totals, "last_day": F.date_sub(F.lead("day").over(window), 1)}
    )
    # When a day has several delta rows, only the last one has a non-empty interval.
    active_intervals = intervals.filter(
        (F.col("spans") > 0) & (F.col("day") <= F.col("last_day"))
    )
    return active_intervals.select(
        *keys, F.explode(F.sequence("day", "last_day")).alias("dt"), *measures
    )


def _span_boundary_deltas(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return a start and an end row per span, with the `day` and deltas to the active `spans` count and each measure."""
    boundaries = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("spans")),
        F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("spans")),
    )
    boundary_rows = spans.filter(F.col("first_day") < F.col("end_day")).select(
        *keys, *measures, F.inline(boundaries)
    )
    return boundary_rows.withColumns(
        {name: F.col("spans") * F.col(name) for name in measures}
    )
