"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs exceed the default codegen cache of 100 classes, so a stream would recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without `master`, the cluster and resource settings come from spark-submit."""
    builder = SparkSession.builder.appName("kickstand").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for a single machine."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Listing a few hundred daily partitions on local disk is faster than launching a Spark job to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})
