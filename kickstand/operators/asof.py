"""As-of joins that match each row to the latest earlier row of another table without generating candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName, to_column
from kickstand.operators.folds import greatest, total
from kickstand.operators.timeline import Sample, Timeline, select_sample_candidates
from kickstand.sources.scratch import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    take: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add the `take` columns from one right row with the same keys and a strictly earlier time.

    If several rows match, the one with the greatest `take` values is used, so list the time first, then tie-breakers.
    Null keys and times never match. Both sides are unioned into a `Timeline`, where a running maximum carries the
    best right row forward. Each side is read twice: once for sampling and once for the shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right_rows = right.select(*keys, to_column(right_time).alias("_at"), *take).dropna(
        subset=[*keys, "_at"]
    )
    right_rows = right_rows.select(
        *keys, "_at", F.lit(True).alias("_is_offer"), F.struct(*take).alias("_offer")
    )
    left_rows = left.withColumns(
        {"_at": to_column(left_time), "_is_offer": F.lit(False)}
    )

    # Left rows sort first on equal timestamps, so only strictly earlier right rows match.
    order_by = ["_at", "_is_offer"]
    candidates = select_sample_candidates(left_rows).unionByName(
        select_sample_candidates(right_rows, with_copies=True), allowMissingColumns=True
    )
    sample = Sample.draw(candidates, keys, order_by)
    # Right-side duplicates do not affect the result, so deduplicating is only worth a shuffle if they would skew a slice.
    if sample.has_swamping_copies:
        right_rows = right_rows.distinct()
    timeline = Timeline.of(
        left_rows.unionByName(right_rows, allowMissingColumns=True),
        keys,
        order_by,
        sample,
    )
    joined = timeline.before(_match=greatest("_offer")).rows.filter(~F.col("_is_offer"))
    if how == "inner":
        joined = joined.filter(F.col("_match").isNotNull())
    return joined.select(*left.columns, "_match.*")


def asof_join_covering(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    amounts: tuple[str, str],
    take: Sequence[str],
) -> DataFrame:
    """Run a left `asof_join` restricted to right rows whose amount is at least the left row's.

    `times` and `amounts` are (left, right) pairs of column names. Left rows must be distinct.

    The inequality is rewritten as equi-join keys. Rank each key's distinct left amounts from 0. A right row whose
    amount reaches `m` of them covers a left row of rank `n` if and only if `m > n`, that is, the two numbers share a
    binary prefix followed by a 1 in `m` and a 0 in `n`. Right rows are therefore exploded on their 1 bits and left
    rows on their 0 bits, and a regular as-of join runs within each (bit position, prefix) bucket. A row is
    replicated at most log2(distinct amounts of its key) + 1 times, and once for a key with a single amount.
    """
    left_time, right_time = times
    left_amount, right_amount = amounts
    left_rows = left.select(
        *keys,
        F.col(left_amount).alias("_amount"),
        F.struct(*left.columns).alias("_left"),
    )
    thresholds = left_rows.select(*keys, "_amount").dropna().distinct()
    right_rows = right.select(
        *keys,
        F.col(right_amount).alias("_amount"),
        F.col(right_time).alias("_since"),
        *take,
    )
    left_role, threshold_role, right_role = range(3)
    combined = (
        left_rows.withColumn("_role", F.lit(left_role))
        .unionByName(
            thresholds.withColumn("_role", F.lit(threshold_role)),
            allowMissingColumns=True,
        )
        .unionByName(
            right_rows.dropna(subset=keys).withColumn("_role", F.lit(right_role)),
            allowMissingColumns=True,
        )
    )
    threshold_count = total((F.col("_role") == threshold_role).cast("bigint"))
    ranked = (
        Timeline.of(combined, keys, ["_amount", "_role"])
        .before(_number=threshold_count)
        .after(_above=threshold_count)
    )
    ranked = materialize(
        ranked.rows.filter((F.col("_role") == left_role) | (F.col("_number") > 0))
    )

    right_exploded = ranked.filter(F.col("_role") == right_role).select(
        *keys, "_since", *take, F.inline(_bit_prefixes(bit_value=1))
    )
    left_prefixes = F.when(F.col("_amount").isNotNull(), _bit_prefixes(bit_value=0))
    left_exploded = ranked.filter(F.col("_role") == left_role).select(
        "_left.*", F.inline_outer(left_prefixes)
    )
    joined = asof_join(
        left_exploded,
        right_exploded,
        [*keys, "_bit", "_high_bits"],
        left_time,
        "_since",
        [*take, "_since"],
        "left",
    )
    best_match = F.max(F.when(F.col("_since").isNotNull(), F.struct(*take)))
    return (
        joined.groupBy(*left.columns)
        .agg(best_match.alias("_best"))
        .select(*left.columns, "_best.*")
    )


def _bit_prefixes(bit_value: int) -> Column:
    """Return the position and higher-order bits for each bit of `_number` that equals `bit_value`."""
    rank = F.col("_number")

    def shift_right(num_bits: Column) -> Column:
        return F.call_function("shiftright", rank, num_bits)

    positions = F.sequence(F.lit(0), F.length(F.bin(rank + F.col("_above"))) - 1)
    matching_positions = F.filter(
        positions, lambda bit: shift_right(bit).bitwiseAND(1) == bit_value
    )
    return F.transform(
        matching_positions,
        lambda bit: F.struct(
            bit.alias("_bit"), shift_right(bit + 1).alias("_high_bits")
        ),
    )
