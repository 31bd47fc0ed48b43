"""Near-duplicate document detection using SimHash (Charikar, 2002) and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment differs in at most one
bit. Such segments are equal, or become equal once the differing bit is masked as a wildcard. An equi-join on the
segments and their single-wildcard variants therefore finds every near-duplicate pair, with join keys twice as long as
exact block matching would allow.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import as_bytes, make_text_udf
from kickstand.llm.corpus import deduplicate_by_id, materialize
from kickstand.operators.frames import repartition_by_keys
from kickstand.operators.graph import connected_components
from kickstand.operators.salting import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BITS = 64
# A segment shared by more fingerprints than this is a hot key, and its signatures are lengthened to reduce join skew.
CROWD = 64

_SHINGLE_BATCH_SIZE = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (64 bits stored as a bigint) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and each connected component is identified by
    its minimum `doc_id`. The search runs on distinct fingerprints, so exact duplicates add no search cost.

    Null, empty and whitespace-only texts have fingerprint 0 and are clustered like any other. Rows with a null id are
    dropped, and duplicate ids keep the greatest text. Empty input returns no rows. Other columns are not read.
    """
    return _compute_clusters(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"),
        shingle_words,
        max_distance,
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each `cluster_by_simhash` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = _compute_clusters(docs, shingle_words, max_distance).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return docs.join(
        materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a text shorter than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all (`fingerprint`, `other`) pairs of distinct fingerprints within Hamming distance `max_distance`.

    Pairs may repeat. `fingerprints` must have a single, deduplicated `fingerprint` column, and is read several times.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    n_segments = max_distance // 2 + 1
    masks = _bit_masks(
        [
            range(
                FINGERPRINT_BITS * i // n_segments,
                FINGERPRINT_BITS * (i + 1) // n_segments,
            )
            for i in range(n_segments)
        ]
    )
    segments = repartition_by_keys(fingerprints, "fingerprint").select(
        "fingerprint", F.explode(masks).alias("segment")
    )
    signatures = _split_hot_segments(
        _wildcard_signatures(segments), segments, max_distance
    )

    # A wildcard is only needed between fingerprints that differ in that bit, so each variant goes to one join side.
    is_exact = F.col("wildcard") == 0
    is_bit_set = F.col("fingerprint").bitwiseAND(F.col("wildcard")) != 0
    left = signatures.filter(is_exact | is_bit_set).select("signature", "fingerprint")
    right = signatures.filter(~is_bit_set).select(
        "signature", F.col("fingerprint").alias("other")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    # Force a sort-merge join: the planner's size estimates ignore the exploded variants, so it might broadcast a side.
    pairs = left.join(right.hint("merge"), "signature")
    return pairs.filter(distance.between(1, max_distance)).select(
        "fingerprint", "other"
    )


def _compute_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    fingerprint_udf = make_text_udf(docs.sparkSession, compute_fingerprints, "bigint")
    doc_fingerprints = materialize(
        docs.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
    )
    min_ids = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges = fingerprint_links(min_ids.select("fingerprint"), max_distance)
    members = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(min_ids, "fingerprint")
    )
    labeled = lookup_join(
        members,
        members.groupBy("component").agg(F.min("first_id").alias("least_id")),
        "component",
    )
    components = min_ids.join(
        labeled.select("fingerprint", "least_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return lookup_join(doc_fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _bit_masks(bit_ranges: list[range]) -> Column:
    """Build an array column with one bigint mask per range of bit positions."""
    values = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_ranges], dtype=np.uint64
    ).view(np.int64)
    return F.array(*(F.lit(value).cast("bigint") for value in values.tolist()))


def _wildcard_signatures(segments: DataFrame) -> DataFrame:
    """Generate a `signature` for each unmodified segment (`wildcard` 0) and each of its single-wildcard variants."""
    wildcards = F.explode(
        _bit_masks(
            [range(0), *(range(bit, bit + 1) for bit in range(FINGERPRINT_BITS))]
        )
    )
    in_segment = F.col("wildcard").bitwiseAND(F.col("segment")) == F.col("wildcard")
    comparison_mask = F.col("segment").bitwiseXOR(F.col("wildcard"))
    signature = F.xxhash64(
        comparison_mask, F.col("fingerprint").bitwiseAND(comparison_mask)
    )
    return (
        segments.withColumn("wildcard", wildcards)
        .filter(in_segment)
        .withColumn("signature", signature)
    )


def _split_hot_segments(
    signatures: DataFrame, segments: DataFrame, max_distance: int
) -> DataFrame:
    """Replace each signature of a hot segment with k + 1 longer ones, each adding every (k + 1)-th fingerprint bit.

    Fingerprints within k bits agree on at least one of these interleaved bit sets, so no pair is missed.
    """
    buckets = segments.groupBy(
        "segment",
        F.col("fingerprint").bitwiseAND(F.col("segment")).alias("fingerprint"),
    )
    hot_segments = materialize(buckets.count().filter(F.col("count") > CROWD))
    if hot_segments.isEmpty():
        return signatures
    hot_keys = materialize(
        _wildcard_signatures(hot_segments)
        .select("signature", F.lit(True).alias("is_crowded"))
        .distinct()
    )
    stride_masks = _bit_masks(
        [
            range(offset, FINGERPRINT_BITS, max_distance + 1)
            for offset in range(max_distance + 1)
        ]
    )
    flagged = lookup_join(signatures, hot_keys, "signature", "left")
    exploded = flagged.withColumn(
        "comb",
        F.explode(
            F.when(F.col("is_crowded"), stride_masks).otherwise(_bit_masks([range(0)]))
        ),
    )
    added_bits = F.col("fingerprint").bitwiseAND(F.col("comb"))
    return exploded.withColumn("signature", F.xxhash64("signature", "comb", added_bits))
