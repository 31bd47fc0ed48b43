"""Partitioned Parquet tables with crash-safe appends, overwrites and upserts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.functions.clock import DayRange
from kickstand.operators.frames import (
    collect_distinct_values,
    create_small_df,
    union_all,
    null_safe_anti_join,
)
from kickstand.sources.files import ManagedFolder, StoragePath

# Spark's directory name for a null or empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING, _REPLACED = "_staging", "_replaced"
_PLANNED = "_PLANNED"
_PENDING = "_PENDING"
_COMMITTED = "_COMMITTED"
_UNDONE = "_UNDONE"

_move_executor = ThreadPoolExecutor(8, thread_name_prefix="table-moves")


class _StagedChange(NamedTuple):
    folder: StoragePath
    # The files in each affected partition directory before the change, or None if the directory did not exist.
    before: dict[str, list[str] | None]

    @property
    def set_aside(self) -> StoragePath:
        return self.folder / "old"


class PartitionedTable:
    """A standard Parquet dataset, partitioned by one column and readable by any tool.

    Plain Parquet has no transactions, so each change is fully written to `_staging`, marked as pending, moved into
    place and committed by a final rename. Until then, reads through this class see the previous state, and after a
    crash the next writer rolls the change back. Rows are written once, and cost scales with the affected partitions.

    Overwritten files are deleted only if this instance wrote them. Others are kept under `_replaced` until the
    storage retention policy expires them. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_column: str,
        sort_by: str | None = None,
    ) -> None:
        """If `sort_by` is set, each file is sorted by that column to enable data skipping for filters on it."""
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_column = partition_column
        self._sort_by = sort_by
        self._root = StoragePath(spark, path)
        self._own_files: set[tuple[str, str]] = set()

    def partitions(self) -> set[str]:
        """Return the stored partition values as strings, parsed from the directory names."""
        return set(self._folders(self._pending()))

    def sizes(self) -> dict[str, int]:
        """Return the size of each partition in bytes."""
        return {
            value: (self._root / folder).size()
            for value, folder in self._folders().items()
        }

    def stored_columns(self) -> list[str]:
        """Return the columns of the last partition that has files, falling back to the declared schema."""
        for _, folder in sorted(self._folders().items(), reverse=True):
            if (self._root / folder).entries():
                return [
                    self.partition_column,
                    *self.spark.read.parquet(f"{self._root}/{folder}").columns,
                ]
        return self.schema.names

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the table does not exist yet."""
        pending = self._pending()
        partition_folders = self._folders(pending)
        selected = (
            partition_folders.keys()
            if partitions is None
            else partition_folders.keys() & set(map(str, partitions))
        )
        folders = [partition_folders[value] for value in sorted(selected)]
        locations = (
            self._places_before(pending, folders)
            if pending
            else [(self._root, folders)]
        )
        dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", str(base))
            .parquet(*(f"{base}/{n}" for n in names))
            for base, names in locations
            if names
        ]
        df = union_all(dfs) if dfs else create_small_df(self.spark, [], self.schema)
        return (
            df.fillna("", [self.partition_column]) if "" in selected else df
        ).select(*self._columns())

    def append(self, df: DataFrame) -> None:
        """Append `df` atomically, without rewriting existing files."""
        self._commit(df, replaces=False)

    def replace(self, df: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `partitions`.

        `df` may be derived from the partitions that it overwrites.
        """
        self._commit(df, replaces=True, emptied=partitions)

    def replace_days(self, df: DataFrame, days: DayRange) -> None:
        """Overwrite the entire `days` range with `df`. The table must be partitioned by day."""
        self.replace(df, days.among(self.partitions()))

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> list:
        """Append rows whose key is not in the table, and return all partition values in `df`. Evaluates `df` twice."""
        self.recover()
        if affected_partitions := collect_distinct_values(df, self.partition_column):
            self.append(null_safe_anti_join(df, self.read(affected_partitions), keys))
        return affected_partitions

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        delete_where: Column | None = None,
    ) -> list:
        """Upsert rows by key, or delete them where `delete_where` is true. Key matching is null-safe.

        Return the affected partitions. `changes` is evaluated more than once, and keys must not change partition.
        """
        self.recover()
        affected_partitions = collect_distinct_values(changes, self.partition_column)
        if affected_partitions:
            unchanged_df = null_safe_anti_join(
                self.read(affected_partitions), changes, keys
            )
            upserts_df = (
                changes if delete_where is None else changes.filter(~delete_where)
            )
            self.replace(
                unchanged_df.unionByName(upserts_df.select(*self._columns())),
                affected_partitions,
            )
        return affected_partitions

    def recover(self) -> None:
        """Roll back an interrupted write. Call this before a read-modify-write. Recovery is safe to interrupt."""
        if not (change := self._pending()):
            return
        for name, original_files in change.before.items():
            staged, target, backup = (
                change.folder / name,
                self._root / name,
                change.set_aside / name,
            )
            if original_files is None or backup.exists():
                if target.exists():
                    target.move_to(staged)
                if original_files is not None:
                    backup.move_to(target)
            else:
                _move_all(
                    (target / file, staged / file)
                    for file in set(target.entries()) - set(original_files)
                )
        (change.folder / _PENDING).move_to(change.folder / _UNDONE)

    def _commit(
        self, df: DataFrame, replaces: bool, emptied: Iterable[object] = ()
    ) -> None:
        self.recover()
        commit_id = uuid.uuid4().hex
        partition_folders = self._folders()
        staging = self._stage(df, commit_id)
        for value in partition_folders.keys() & set(map(str, emptied)):
            (staging / partition_folders[value]).make_folder()
        added = {folder: (staging / folder).entries() for folder in staging.entries()}
        existing = added.keys() & partition_folders.values()
        change = _StagedChange(
            staging,
            {f: (self._root / f).entries() if f in existing else None for f in added},
        )
        # Write the manifest and then rename it, so that readers never see a partial file.
        (staging / _PLANNED).write(json.dumps(change.before).encode())
        (staging / _PLANNED).move_to(staging / _PENDING)

        replaced, appended = (existing, set()) if replaces else (set(), existing)
        if replaced:
            change.set_aside.make_folder()
            _move_all(
                (self._root / folder, change.set_aside / folder) for folder in replaced
            )
        to_move = [
            *(added.keys() - appended),
            *(f"{folder}/{file}" for folder in appended for file in added[folder]),
        ]
        _move_all((staging / path, self._root / path) for path in to_move)
        (staging / _PENDING).move_to(staging / _COMMITTED)

        superseded_files = {
            (folder, file) for folder in replaced for file in change.before[folder]
        }
        if replaced and not (superseded_files and superseded_files <= self._own_files):
            (self._root / _REPLACED).make_folder()
            change.set_aside.move_to(self._root / _REPLACED / commit_id)
        self._own_files -= superseded_files
        self._own_files |= {
            (folder, file) for folder, files in added.items() for file in files
        }
        staging.remove()

    def _stage(self, df: DataFrame, commit_id: str) -> ManagedFolder:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        df = df.select(*self._columns()).hint("rebalance", self.partition_column)
        if self._sort_by:
            df = df.sortWithinPartitions(self.partition_column, self._sort_by)
        staging = (self._root / _STAGING).new_folder(commit_id)
        try:
            df.write.mode("append").partitionBy(self.partition_column).parquet(
                str(staging)
            )
        except Exception:
            staging.remove()
            raise
        return staging

    def _pending(self) -> _StagedChange | None:
        for commit_id in (self._root / _STAGING).entries():
            if (manifest := self._root / _STAGING / commit_id / _PENDING).exists():
                return _StagedChange(
                    self._root / _STAGING / commit_id, json.loads(manifest.read())
                )
        return None

    def _places_before(
        self, change: _StagedChange, folders: list[str]
    ) -> list[tuple[StoragePath, list[str]]]:
        """Return the current locations of the files that `folders` contained before the pending change."""
        backed_up = set(change.set_aside.entries()) & set(folders)
        in_place = []
        for folder in sorted(set(folders) - backed_up):
            in_place += (
                [f"{folder}/{file}" for file in change.before[folder]]
                if folder in change.before
                else [folder]
            )
        return [(self._root, in_place), (change.set_aside, sorted(backed_up))]

    def _columns(self) -> list[Column]:
        return [
            F.col(f"`{field.name.replace('`', '``')}`").cast(field.dataType)
            for field in self.schema
        ]

    def _folders(self, change: _StagedChange | None = None) -> dict[str, str]:
        """Map partition values to directory names. If a pending `change` is given, use the state before it."""
        prefix, names = f"{self.partition_column}=", set(self._root.entries())
        if change:
            names = names - change.before.keys() | {
                name for name, files in change.before.items() if files is not None
            }
        partition_names = (name for name in names if name.startswith(prefix))
        return {
            unquote(name.removeprefix(prefix)).replace(_DEFAULT_PARTITION, ""): name
            for name in partition_names
        }


def _move_all(moves: Iterable[tuple[StoragePath, StoragePath]]) -> None:
    """Rename paths concurrently, since each rename is a round trip to the file system."""
    for future in wait(
        [_move_executor.submit(source.move_to, target) for source, target in moves]
    ).done:
        future.result()
