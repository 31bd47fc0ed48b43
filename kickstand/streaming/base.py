"""Shared source, checkpoint and micro-batch handling for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kickstand.sources.schemas import SCHEMAS
from kickstand.sources.scratch import materialize, scratch_scope
from kickstand.sources.tables import PartitionedTable
from kickstand.sources.warehouse import Tables


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `<landing_dir>/<table_name>` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{table_name}")


def is_batch_applied(existing_df: DataFrame, batch_id: int) -> bool:
    """Return whether any existing row was last updated by the given batch, based on its `batch_id` column.

    Jobs that aggregate incrementally check this first to avoid double-counting a replayed batch.
    """
    return not existing_df.filter(existing_df["batch_id"] == batch_id).isEmpty()


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains, all stored under `location`.

    The tables are a job's only state, so late data is never dropped and there is no growing state store.

    Spark replays an interrupted batch on restart, so `absorb` must be idempotent, even when the previous attempt
    only partially completed.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(
        self, spark: SparkSession, location: str, tables: Tables | None = None
    ) -> None:
        """Initialize the job. `tables` holds its static (non-streaming) inputs, if any."""
        self.spark = spark
        self.location = location
        self.tables = tables or {}

    @abstractmethod
    def prepare(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame from the input streams, keyed by feed name."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output from its tables."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Without a `trigger_interval` (e.g. "15 minutes"), process the available files and stop."""
        streams = {
            name: read_landing_stream(self.spark, landing_dir, name, files_per_batch)
            for name in self.feeds
        }
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(streams)
            .writeStream.option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()

    def table(self, name: str, schema: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.location}/{name}", schema, partition_column
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read several times, so materialize it to avoid re-running its filters.
        with scratch_scope():
            self.absorb(materialize(batch_df, self.spark), batch_id)
