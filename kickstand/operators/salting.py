"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.folds import Fold
from kickstand.operators.frames import create_small_df, shuffle_partitions

JoinKind = Literal["inner", "left", "left_semi"]
# Maps the hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]

# Hot keys are split into buckets a quarter the size of an average partition, with a minimum to avoid tiny buckets.
SPLITS_PER_PARTITION = 4
MIN_SPLIT_ROWS = 256
# Hot key detection samples one in this many fact rows.
SAMPLE_EVERY = 16
# Minimum number of salt buckets for a hot group. Its totals are a single row and cheap to replicate.
TOTAL_SALTS = 1024
# Bloom filter size in 64-bit words. This bounds the broadcast size regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20

_SALT = "_salt"


def lookup_join(
    facts: DataFrame, lookup_table: DataFrame, key: str, how: JoinKind = "inner"
) -> DataFrame:
    """Join a large fact table to a lookup table with one or a few rows per key.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise, hot keys are detected
    in a pass over the fact table's join key, and only those are salted.
    """
    if fits_broadcast(lookup_table):
        return facts.join(F.broadcast(lookup_table), key, how)
    return salted_join(facts, lookup_table, key, _estimate_hot_keys(facts, key), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size of `df` is within `spark.sql.autoBroadcastJoinThreshold`. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def hot_keys(sizes: DataFrame) -> HotKeys:
    """Find the keys with too many rows for one task, given a two-column DataFrame of keys and row counts.

    Returns at most `SPLITS_PER_PARTITION` keys per shuffle partition, regardless of data size.
    """
    num_splits = SPLITS_PER_PARTITION * shuffle_partitions(sizes.sparkSession)
    hashed = sizes.toDF("key", "rows").withColumn("key", F.xxhash64("key"))
    totals = hashed.rollup("key").agg(F.sum("rows").alias("rows"))
    top_counts = dict(
        totals.orderBy(F.desc("rows"), "key").limit(num_splits + 1).collect()
    )
    rows_per_split = max(top_counts.pop(None, 0) / num_splits, MIN_SPLIT_ROWS)
    return {
        key: math.ceil(count / rows_per_split)
        for key, count in top_counts.items()
        if count > rows_per_split
    }


def salted_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    key: str,
    salt_counts: HotKeys,
    how: JoinKind = "inner",
) -> DataFrame:
    """Join with each hot key's fact rows split across salt buckets and its lookup rows replicated to every bucket."""
    if not salt_counts:
        return facts.join(lookup_table, key, how)
    salt_counts_df = F.broadcast(
        create_small_df(
            facts.sparkSession, salt_counts.items(), "_hash bigint, _pieces int"
        )
    )
    is_hot = F.xxhash64(F.col(key).cast(facts.schema[key].dataType)) == F.col("_hash")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts_df, is_hot, "left")
            .withColumn(_SALT, salt)
            .drop("_hash", "_pieces")
        )

    fact_salt = F.when(F.col("_pieces").isNull(), 0).otherwise(
        _salt(facts, F.col("_pieces"))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
    return (
        add_salt(facts, fact_salt)
        .join(add_salt(lookup_table, all_salts), [key, _SALT], how)
        .drop(_SALT)
    )


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the rows of `df` whose key is in `other`, plus some false positives, without shuffling `df`.

    Apply this fixed-size Bloom filter before an exact join. The false positive rate is about 1 in 70 per million
    keys in `other`.
    """
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bloom_filter), is_set, "left_semi")


def with_group_totals(df: DataFrame, keys: Sequence[str], **folds: Fold) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a valid key.

    A window would send a whole group to one task. Instead, every task reduces a group to one row before the
    shuffle, and the totals are joined back as in `lookup_join`, so only hot groups are salted.
    """
    keyed = df.withColumn("_group", F.struct(*keys))
    aggregates = (
        fold.combine(fold.aggregate(fold.value), F.lit(None)).alias(name)
        for name, fold in folds.items()
    )
    totals = keyed.groupBy("_group").agg(*aggregates)
    if fits_broadcast(totals):
        return keyed.join(F.broadcast(totals), "_group").drop("_group")
    salt_counts = {
        group: max(num_salts, TOTAL_SALTS)
        for group, num_salts in _estimate_hot_keys(keyed, "_group").items()
    }
    return salted_join(keyed, totals, "_group", salt_counts).drop("_group")


def _estimate_hot_keys(df: DataFrame, key: str) -> HotKeys:
    return hot_keys(
        df.select(key, F.lit(SAMPLE_EVERY)).sample(1 / SAMPLE_EVERY, seed=0)
    )


def _salt(df: DataFrame, num_salts: Column) -> Column:
    # Use a hash rather than a random number: a retried task must send every row to the same partition.
    return F.pmod(F.xxhash64(*df.columns), num_salts).cast("int")
