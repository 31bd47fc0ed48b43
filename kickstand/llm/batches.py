"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of a few megabytes of text."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.sources.files import StoragePath
from kickstand.sources.scratch import get_scratch_root

# Bounds Python worker memory usage, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_ship_lock = threading.Lock()


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap `batch_fn` in an Arrow UDF. Inputs are sliced by the byte size of the first array, which must be text."""
    _configure_arrow_batches(spark)

    def process_batch(*columns):
        return pa.concat_arrays(
            [
                batch_fn(*(column[row_slice] for column in columns))
                for row_slice in _slice_by_bytes(columns[0])
            ]
        )

    return F.arrow_udf(process_batch, result_type)


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `batch_fn` to slices of `df` sized by its `text` column. `batch_fn` returns columns with any row count."""
    _configure_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch["text"]):
                yield pa.record_batch(
                    list(batch_fn(batch[row_slice])), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Default to small Arrow batches, since both the JVM and the Python worker keep batch-sized off-heap buffers."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return contiguous row slices of approximately `SLICE_BYTES` each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty. Invalid UTF-8, which Spark strings allow, is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so they can import it without installing it. Runs once per application.

    On a cluster, Spark only distributes the archive when `spark.sql.artifact.isolation.enabled` is false.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            file.endswith(_ARCHIVE) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE.parent).as_posix(), file.read_bytes()
                )
        # Executors added later also fetch the archive, so keep it for the lifetime of the application.
        archive_dir = StoragePath(spark, get_scratch_root(spark)).new_folder(
            f"kickstand-{uuid.uuid4().hex}"
        )
        archive_dir.remove_at_exit()
        (archive_dir / _ARCHIVE).write(buffer.getvalue())
        sc.addPyFile(str(archive_dir / _ARCHIVE))
        # In local mode with artifact isolation, workers resolve includes from a subdirectory of the archive's location.
        sc._python_includes.append(f"../{_ARCHIVE}")
