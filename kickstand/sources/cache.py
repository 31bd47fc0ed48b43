"""Cache expensive datasets across runs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators.frames import create_small_df
from kickstand.sources.csv_files import read_csv_inferred, write_csv
from kickstand.sources.editions import Editions


class LoadResult(NamedTuple):
    rows: DataFrame
    origin: Literal["computed", "cache"]


def load_or_compute(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    path: str | None = None,
    *,
    as_csv: bool = False,
    timestamps: Collection[str] = (),
) -> LoadResult:
    """Return the dataset cached at `path`, regardless of age. On a cache miss, call `compute` and cache its result.

    Caching is disabled without a path. Empty results are not cached, and an interrupted write counts as a cache
    miss. The cache is stored as Parquet, or as CSV if `as_csv` is set. CSV column types are inferred on read,
    except for the columns listed in `timestamps`.
    """
    if not path:
        return LoadResult(compute(), "computed")

    def read_cache(folder: str) -> DataFrame:
        return (
            read_csv_inferred(spark, folder, timestamps)
            if as_csv
            else spark.read.parquet(folder)
        )

    versions = Editions(spark, path)
    if cached_path := versions.current():
        return LoadResult(read_cache(cached_path), "cache")

    # Write before checking for an empty result; checking first would compute the dataset twice.
    result, draft = compute(), versions.draft()
    if as_csv:
        write_csv(result, draft.path)
    else:
        result.write.parquet(draft.path)
    cached_df = read_cache(draft.path)
    if cached_df.isEmpty():
        draft.discard()
        return LoadResult(create_small_df(spark, [], result.schema), "computed")
    draft.publish()
    return LoadResult(cached_df, "computed")
