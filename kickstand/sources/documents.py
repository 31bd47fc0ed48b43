"""Read and parse the vendor document collection, exported as one JSON object per row or line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.frames import require_rows
from kickstand.sources.editions import publish_parquet

ID_SCHEMA = "_id struct<`$oid`: string>"
TAX_SCHEMA = "ReceiptSystem struct<Inn: string>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_vendor_document"


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export as a `vendor_docs` table. Malformed lines are kept with a null `doc_id`."""
    lines = spark.read.text(path).toDF("doc").filter(F.trim("doc") != "")
    doc_id = F.from_json("doc", ID_SCHEMA, _STRICT_JSON)["_id"]["$oid"]
    return lines.select(
        F.when(is_json_object(F.col("doc")), doc_id).alias("doc_id"), "doc"
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON object. The result is never null.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array with a trailing sentinel, which must parse as the second and last element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f', {{"{_END_SENTINEL}": true}}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON
    )
    document, sentinel = (
        F.struct(F.lit(flag).cast("boolean").alias(_END_SENTINEL))
        for flag in (None, True)
    )
    return elements.eqNullSafe(F.array(document, sentinel))


def extract_tax_ids(vendor_docs: DataFrame) -> DataFrame:
    """Extract each document's tax ID as a string, with a status of `ok`, `missing` or `invalid`."""
    is_valid = is_json_object(F.col("doc"))
    tax_id = F.from_json("doc", TAX_SCHEMA, _STRICT_JSON)["ReceiptSystem"]["Inn"]
    parsed = vendor_docs.select("doc_id", is_valid.alias("valid"), tax_id.alias("inn"))
    return parsed.select(
        F.col("doc_id").alias("vendor_oid"),
        F.when(F.col("valid"), F.col("inn")).alias("inn"),
        F.when(~F.col("valid"), "invalid")
        .when(F.col("inn") != "", "ok")
        .otherwise("missing")
        .alias("status"),
    )


def load_tax_ids(vendor_docs: DataFrame, quarantine_path: str) -> DataFrame:
    """Extract tax IDs and quarantine malformed documents with their raw text. Fail if the collection is empty."""
    require_rows(vendor_docs, "the vendor collection")
    publish_parquet(vendor_docs.filter(~is_json_object(F.col("doc"))), quarantine_path)
    return extract_tax_ids(vendor_docs)
