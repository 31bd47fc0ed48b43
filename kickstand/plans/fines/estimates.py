"""Approximate fine metrics from fixed-size sketches and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import ALL_DAYS, DayRange, local_day, local_month
from kickstand.functions.money import currency
from kickstand.operators.salting import lookup_join
from kickstand.plans.fines.selection import charges, fines, is_fine
from kickstand.sources.scratch import materialize
from kickstand.sources.tables import PartitionedTable

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
USER_SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_DIMENSIONS = ("account_id", "vendor_code", "comment_text")
SKETCH_MERGE_TASKS = 100


def open_user_sketches(spark: SparkSession, location: str) -> PartitionedTable:
    return PartitionedTable(
        spark, location, "company string, accounts binary, local_day date", "local_day"
    )


def store_user_sketches(
    payments: DataFrame,
    orgs: DataFrame,
    sketches: PartitionedTable,
    days: DayRange = ALL_DAYS,
) -> None:
    """Store a HyperLogLog sketch of fined accounts per company and day. Duplicates do not affect a sketch."""
    fines_df = days.rows_in(payments).filter(
        is_fine() & F.col("account_id").isNotNull()
    )
    fines_df = fines_df.select(
        "account_id", "vendor_code", local_day("created_utc").alias("local_day")
    )
    daily_sketches = (
        lookup_join(fines_df, orgs.select("vendor_code", "company"), "vendor_code")
        .groupBy("company", "local_day")
        .agg(F.hll_sketch_agg("account_id", USER_SKETCH_BITS).alias("accounts"))
    )
    sketches.replace_days(daily_sketches, days)


def estimate_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct fined accounts per company, by month and overall (`all`)."""
    period = F.explode(
        F.array(F.col("local_day").cast("string").substr(1, 7), F.lit("all"))
    )
    return (
        daily_sketches.withColumn("period_name", period)
        .groupBy("company", "period_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("users_estimate"))
    )


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of charged fine amounts per month and currency."""
    charges_df = charges(
        payments,
        local_month("created_utc").alias("month_start"),
        currency().alias("currency"),
    )
    quantiles = F.percentile_approx(
        "debit", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return charges_df.groupBy("month_start", "currency").agg(
        F.count("*").alias("charges"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def heavy_hitters(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all accounts, vendors and comments with at least `min_share` of fines, and none below half that share.

    A frequent-items sketch tracking `m` values has a count error of at most 3.5 / m of the rows, which here is under
    a tenth of `min_share`. A cutoff of 0.75 * `min_share` therefore satisfies both guarantees.
    """
    max_tracked = F.lit(round(80 / min_share))
    top_k = F.lit(round(2 / min_share))

    def estimate_top_items(dimension: str) -> Column:
        def format_item(item: Column) -> Column:
            return F.struct(
                F.lit(dimension).alias("dimension"),
                item["item"].cast("string").alias("key_value"),
                item["count"].alias("fines_estimate"),
            )

        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(dimension), max_tracked
        )
        return F.transform(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k), format_item
        )

    # Merge the per-partition sketches in two stages so that no single task has to merge them all.
    fines_df = fines(payments, *HEAVY_HITTER_DIMENSIONS).withColumn(
        "merger", F.spark_partition_id() % SKETCH_MERGE_TASKS
    )
    sketches = (
        F.call_function("approx_top_k_accumulate", name, max_tracked).alias(name)
        for name in HEAVY_HITTER_DIMENSIONS
    )
    partial_sketches = fines_df.groupBy("merger").agg(
        F.count("*").alias("fines"), *sketches
    )
    # Without a grouping key, Spark would try to merge in tasks that have no sketch, and fail.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("fines").alias("all_fines"),
        F.concat(*map(estimate_top_items, HEAVY_HITTER_DIMENSIONS)).alias("leaders"),
    )
    return (
        summary.select("all_fines", F.inline("leaders"))
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("fines_estimate") >= 0.75 * min_share * F.col("all_fines"))
        )
        .drop("all_fines")
    )


def audit_sample(payments: DataFrame, size: int = 10, seed: int = 1) -> DataFrame:
    """Return a stratified sample of up to `size` charges per vendor and month, each with its sampling `weight`.

    Rows are ranked by a hash of the seed and payment ID, so the sample does not depend on input order.
    """
    stratum = F.struct("vendor_code", local_month("created_utc").alias("month_start"))
    charges_df = materialize(charges(payments, stratum.alias("stratum")))
    # Spark limits each task to `size` rows per stratum before the shuffle, so large strata cost nothing extra.
    sample_rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(F.xxhash64(F.lit(seed), "payment_id"))
    )
    sampled = charges_df.withColumn("draw", sample_rank).filter(F.col("draw") <= size)
    stratum_sizes = charges_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    weight = (F.col("stratum_size") / F.least("stratum_size", F.lit(size))).alias(
        "weight"
    )
    return sampled.join(stratum_sizes, "stratum").select(
        "payment_id", "stratum.*", "debit", "stratum_size", weight
    )
