"""Date and time helpers. Tables store UTC in `timestamp_ntz` columns; reports use local dates at a fixed UTC offset."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions import ColumnOrName, to_column

UTC_OFFSET = timedelta(hours=3)
# Daily reports are published at this UTC time on the following day.
PUBLICATION_TIME = timedelta(hours=5)

ONE_DAY = timedelta(days=1)
# Spark's timestamp resolution. Add it to an exclusive upper bound to include the boundary value.
ONE_MICROSECOND = timedelta(microseconds=1)

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def local_time(utc_ts: ColumnOrName, offset: timedelta = UTC_OFFSET) -> Column:
    return to_column(utc_ts) + F.lit(offset)


def local_day(utc_ts: ColumnOrName, offset: timedelta = UTC_OFFSET) -> Column:
    return local_time(utc_ts, offset).cast("date")


def local_month(utc_ts: ColumnOrName, offset: timedelta = UTC_OFFSET) -> Column:
    """Return the first day of the local month."""
    return F.trunc(local_day(utc_ts, offset), "month")


def day_start_utc(day: ColumnOrName, offset: timedelta = UTC_OFFSET) -> Column:
    return to_column(day).cast("timestamp_ntz") - F.lit(offset)


def first_unpublished_day(loaded_utc: ColumnOrName) -> Column:
    """Return the earliest report date that was still unpublished when the row was loaded into the warehouse."""
    return (to_column(loaded_utc) - F.lit(PUBLICATION_TIME)).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (to_column(end) - to_column(start)).cast("bigint")


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return ((to_column(end) - to_column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def time_bucket(utc_ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the tumbling window of length `width` that contains the timestamp."""
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    return F.floor(seconds_between(origin, utc_ts) / width.total_seconds())


@dataclass(frozen=True)
class DayRange:
    """A range of local dates from `start` (inclusive) to `end` (exclusive). None means unbounded on that side."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day + ONE_DAY)

    @classmethod
    def inclusive(cls, first: date | None, last: date | None) -> DayRange:
        return cls(first, last + ONE_DAY if last else None)

    @classmethod
    def spanning(cls, days: Collection[date]) -> DayRange:
        return cls.inclusive(min(days), max(days))

    @classmethod
    def month_of(cls, day: date, month_offset: int = 0) -> DayRange:
        month_index = day.year * 12 + day.month - 1 + month_offset
        return cls(
            *(
                date(month // 12, month % 12 + 1, 1)
                for month in (month_index, month_index + 1)
            )
        )

    def among(self, labels: Iterable[str]) -> list[str]:
        """Return the labels that are yyyy-MM-dd dates within the range, in ascending order."""
        start = str(self.start or date.min)
        end = str(self.end or date.max)
        return sorted(
            label
            for label in labels
            if _ISO_DAY.fullmatch(label) and start <= label < end
        )

    def days(self) -> list[date]:
        if self.start is None or self.end is None:
            raise ValueError("an open range has no list of days")
        return [
            self.start + day_offset * ONE_DAY
            for day_offset in range((self.end - self.start).days)
        ]

    def utc_bounds(
        self, offset: timedelta = UTC_OFFSET
    ) -> tuple[datetime | None, datetime | None]:
        start, end = (
            datetime.combine(day, time()) - offset if day else None
            for day in (self.start, self.end)
        )
        return start, end

    def holds_day(self, day: ColumnOrName) -> Column:
        after_start = to_column(day) >= F.lit(self.start) if self.start else F.lit(True)
        before_end = to_column(day) < F.lit(self.end) if self.end else F.lit(True)
        return after_start & before_end

    def holds_instant(
        self, utc_ts: ColumnOrName, offset: timedelta = UTC_OFFSET
    ) -> Column:
        """Check whether a UTC timestamp is in range. Shifts the bounds, not the column, to allow predicate pushdown."""
        after_start = (
            to_column(utc_ts) >= day_start_utc(F.lit(self.start), offset)
            if self.start
            else F.lit(True)
        )
        before_end = (
            to_column(utc_ts) < day_start_utc(F.lit(self.end), offset)
            if self.end
            else F.lit(True)
        )
        return after_start & before_end

    def rows_in(self, facts: DataFrame, offset: timedelta = UTC_OFFSET) -> DataFrame:
        """Filter to rows created in the range, with partition pruning if the table is partitioned by `local_day`.

        Spark cannot skip Parquet row groups on `timestamp_ntz`, so daily jobs rely on pruning to avoid a full scan.
        """
        filtered_df = facts.filter(self.holds_instant("created_utc", offset))
        if "local_day" not in facts.columns:
            return filtered_df
        # Partition dates always use UTC_OFFSET, regardless of the requested offset.
        start, end = self.utc_bounds(offset)
        partition_range = DayRange.inclusive(
            start and (start + UTC_OFFSET).date(),
            end and (end - ONE_MICROSECOND + UTC_OFFSET).date(),
        )
        return filtered_df.filter(partition_range.holds_day("local_day")).drop(
            "local_day"
        )


ALL_DAYS = DayRange()


class Period(NamedTuple):
    """A date range from `first_day` to `last_day`, both inclusive."""

    first_day: Column
    last_day: Column

    def holds(self, day: ColumnOrName) -> Column:
        return to_column(day).between(self.first_day, self.last_day)


def this_month(anchor: ColumnOrName) -> Period:
    return Period(F.trunc(anchor, "month"), to_column(anchor))


def last_month(anchor: ColumnOrName) -> Period:
    month_start = F.trunc(anchor, "month")
    return Period(F.add_months(month_start, -1), F.date_sub(month_start, 1))


def half_month(anchor: ColumnOrName) -> Period:
    """Return days 1 to 15 of the anchor date's month, even if the anchor falls in the second half."""
    month_start = F.trunc(anchor, "month")
    return Period(month_start, F.date_add(month_start, 14))


MONTH_PERIODS = {
    "this_month": this_month,
    "last_month": last_month,
    "half_month": half_month,
}


def date_range_label(day: ColumnOrName) -> Column:
    """Aggregate a group's dates into a `first - last` label, or a single date if they are all equal."""
    first, last = F.min(day), F.max(day)
    return F.concat_ws(
        " - ", first.cast("string"), F.when(last > first, last.cast("string"))
    )
