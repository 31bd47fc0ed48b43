"""Parse the chat bot's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.urls import url_params, base_url


def extract_url_parameters(bot_requests: DataFrame) -> DataFrame:
    """Return one row per request and parameter name, keeping the last value. An unparseable URL yields one row."""
    parsed = bot_requests.select(
        "request_id", base_url("url").alias("root"), url_params("url").alias("pairs")
    )
    # A single aggregation deduplicates both requests and parameter names.
    return (
        parsed.select(
            "request_id", "root", F.posexplode_outer("pairs").alias("place", "pair")
        )
        .groupBy("request_id", "root", F.col("pair.name").alias("param_name"))
        .agg(F.max_by("pair.value", "place").alias("param_value"))
        .select(
            "request_id",
            F.col("root").isNotNull().alias("valid"),
            "root",
            "param_name",
            "param_value",
        )
    )
