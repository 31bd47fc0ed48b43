"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by account sorts all rows of the shared guest account in one task. A `Timeline` gives the same
results as that window, but splits hot keys into slices of roughly equal size:

1. A fixed-size sample identifies the hot keys. Some of their sampled rows become the slice boundaries.
2. The window runs within each slice. Other keys are a single slice each, so most rows are shuffled only once.
3. For hot keys only, each slice is aggregated to one row, and a window over those partial aggregates computes each
   slice's carry-over from preceding slices. This reuses the shuffle from step 2 instead of rescanning the input.

The input is therefore read twice, regardless of the number of aggregates. The sample only affects how the work is
distributed: any choice of boundaries gives the same results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.folds import Fold
from kickstand.operators.frames import shuffle_partitions

# Fraction of rows eligible for sampling. They are selected by a hash filter, which Spark applies before any shuffle.
CANDIDATE_SHARE = 1 / 128
SAMPLES_PER_PARTITION = 32
MAX_SAMPLES = 65_536
# A key sampled this many times fills about a quarter of a shuffle partition and is sliced as a hot key.
LARGE_KEY_MIN_SAMPLES = 8
SAMPLES_PER_SLICE = 4

_SLICE = "_slice"
_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Sample:
    """A uniform sample of at most `MAX_SAMPLES` rows, stored as sorted (key hash, JSON sort position) pairs."""

    points: list[tuple[int, str]]

    @classmethod
    def draw(
        cls, candidates: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sample:
        """Sample from `candidates`, a `CANDIDATE_SHARE` fraction of the timeline's rows. Triggers one Spark job."""
        size = min(
            SAMPLES_PER_PARTITION * shuffle_partitions(candidates.sparkSession),
            MAX_SAMPLES,
        )
        randomized = candidates.select(
            (F.rand(0) * size).alias("lot"),
            _position(candidates, keys, order).alias("position"),
        )
        sampled = randomized.groupBy(F.floor("lot")).agg(
            F.min_by("position", "lot").alias("position")
        )
        ordered = (
            sampled.orderBy("position")
            .limit(size)
            .select("position._key", F.to_json("position", _JSON_TIMES))
        )
        return cls([tuple(row) for row in ordered.collect()])

    @property
    def has_swamping_copies(self) -> bool:
        """Whether one row's duplicates reach the hot-key threshold. Duplicates cannot be split across slices."""
        return max(Counter(self.points).values(), default=0) >= LARGE_KEY_MIN_SAMPLES


def select_sample_candidates(df: DataFrame, with_copies: bool = False) -> DataFrame:
    """Return the rows eligible for sampling. Duplicates are kept or dropped together unless `with_copies` is set."""
    if with_copies:
        return df.sample(float(CANDIDATE_SHARE), seed=1)
    return df.filter(
        F.xxhash64(F.xxhash64(*df.columns)) <= int(2**64 * CANDIDATE_SHARE) - 2**63 - 1
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. Keys must not be null, and ties are ordered arbitrarily.

    Exact duplicates always land in the same slice, so deduplicate first if there may be very many.

    >>> Timeline.of(payments, ["account_id"], ["created_utc", "payment_id"]).before(spent=total("debit")).rows
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_large_key: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample: Sample | None = None,
    ) -> Timeline:
        """Build a timeline with slice boundaries from `sample`, sampling `df` if none is given."""
        points = list(
            dict.fromkeys(
                (
                    sample or Sample.draw(select_sample_candidates(df), keys, order)
                ).points
            )
        )
        key_counts = Counter(key for key, _ in points)
        hot_keys = {
            key for key, count in key_counts.items() if count >= LARGE_KEY_MIN_SAMPLES
        }
        if not hot_keys:
            return cls(df.withColumn(_SLICE, F.lit(0)), keys, order, None)

        boundaries = [point for key, point in points if key in hot_keys][
            SAMPLES_PER_SLICE::SAMPLES_PER_SLICE
        ]
        is_hot_key = F.xxhash64(*keys).isin(sorted(hot_keys))
        sliced = _with_slice(
            df, F.when(is_hot_key, _position(df, keys, order)), boundaries
        )
        return cls(
            _repartition_for_reuse(sliced, [*keys, _SLICE]), keys, order, is_hot_key
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def before(self, **folds: Fold) -> Timeline:
        """Add one column per fold, aggregating the key's preceding rows."""
        return self._run(folds, backwards=False, with_own_row=False)

    def through(self, **folds: Fold) -> Timeline:
        """Add one column per fold, aggregating the key's preceding rows and the current row."""
        return self._run(folds, backwards=False, with_own_row=True)

    def after(self, **folds: Fold) -> Timeline:
        """Add one column per fold, aggregating the key's following rows."""
        return self._run(folds, backwards=True, with_own_row=False)

    def _run(
        self, folds: Mapping[str, Fold], backwards: bool, with_own_row: bool
    ) -> Timeline:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order to look ahead.
        direction = F.desc if backwards else F.asc
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(direction, self.order)
        )
        slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if with_own_row else -1
        )
        df = self.sliced.withColumns(
            {name: f.aggregate(f.value).over(slice_window) for name, f in folds.items()}
        )
        if self.in_large_key is None:
            result_cols = {
                name: f.combine(name, F.lit(None)) for name, f in folds.items()
            }
            return replace(self, sliced=df.withColumns(result_cols))

        carry_cols = {name: f"_carried_{name}" for name in folds}
        carry_window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = (
            self.sliced.filter(self.in_large_key)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    f.aggregate(f.value).alias(carry_cols[name])
                    for name, f in folds.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: f.aggregate(carry_cols[name]).over(carry_window)
                    for name, f in folds.items()
                }
            )
        )
        # The rows are already partitioned and sorted by key and slice, so this join does not reshuffle them.
        df = df.join(carry_df, [*self.keys, _SLICE], "left")
        result_cols = {
            name: f.combine(name, carry_cols[name]) for name, f in folds.items()
        }
        return replace(
            self,
            sliced=df.withColumns(result_cols).select(*self.sliced.columns, *folds),
        )


def _position(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    # The row hash is a final tiebreaker, so a slice boundary can fall between tied rows.
    return F.struct(
        F.xxhash64(*keys).alias("_key"), *order, F.xxhash64(*df.columns).alias("_row")
    )


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` so that all downstream branches of the plan reuse one shuffle.

    Spark only reuses an exchange between identical subplans, and would push each branch's filters and projections
    below it. An always-true predicate blocks that pushdown because it is nondeterministic and references every column.
    """
    return df.repartition(*keys).filter(
        (F.spark_partition_id() >= 0) | (F.xxhash64(*df.columns) == 0)
    )


def _with_slice(
    df: DataFrame, position: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add a slice index: the number of sorted `boundaries` at or below `position`. A null position gets index 0.

    This is a binary search with one projection per step, which keeps it inside whole-stage code generation.
    """
    boundary_type = df.select(position).schema[0].dataType.simpleString()
    sliced = df.withColumns(
        {"_position": position.cast(boundary_type), _SLICE: F.lit(0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = F.get(
            F.from_json(F.lit(f"[{pivots}]"), f"array<{boundary_type}>", _JSON_TIMES),
            _SLICE,
        )
        sliced = sliced.withColumn(
            _SLICE,
            2 * F.col(_SLICE) + F.when(F.col("_position") >= pivot, 1).otherwise(0),
        )
    return sliced.drop("_position")
