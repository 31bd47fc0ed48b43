import pyarrow as pa
from pyspark.sql import functions as F

from kickstand.llm.batches import SLICE_BYTES, as_bytes, make_text_udf
from tests.harness import session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_batch_size_udf(spark):
    return make_text_udf(
        spark,
        lambda texts: pa.array([sum(map(len, as_bytes(texts)))] * len(texts)),
        "bigint",
    )


def test_sets_arrow_batch_size_when_unset(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    make_batch_size_udf(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(SLICE_BYTES)


def test_preserves_configured_batch_size_and_still_slices_batches(spark):
    texts_df = spark.range(100, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        row_count, max_slice_bytes = (
            texts_df.select(make_batch_size_udf(spark)("text").alias("size"))
            .agg(F.count("*"), F.max("size"))
            .first()
        )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64m"
    assert row_count == 100 and max_slice_bytes <= SLICE_BYTES + 100_000
