"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources.files import ManagedFolder, StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new scratch directory, deleted when its `scratch_scope` or the application exits."""
    folder = StoragePath(spark, get_scratch_root(spark)).new_folder(
        f"kickstand-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        tracked_folders.append(folder)
    return f"{folder}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block when it exits. Intended for long-running applications."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage once and read it back, using `spark` if provided.

    This truncates lineage like a checkpoint. Parquet also enables column pruning and row group skipping downstream,
    and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = create_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
