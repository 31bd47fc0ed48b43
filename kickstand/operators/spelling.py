"""Find texts at edit distance 1, in time linear in their total length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.money import zero_if_null
from kickstand.operators.frames import repartition_by_keys


def one_edit_links(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return (`id`, `other_id`) links between distinct texts that differ by one inserted, deleted or replaced code point.

    Two such texts share a prefix and suffix around a gap of zero or one characters. Each text gets a (prefix, suffix)
    blocking key for every gap, and all texts in a block are one edit apart. Each is linked only to the block's minimum
    id, which gives the same connectivity as linking all pairs. A block has at most one text per alphabet character.

    Prefixes and suffixes are identified by running XORs of hashed (position, character) pairs, counting positions from
    the start for prefixes and from the end for suffixes. Every candidate link is then verified by Levenshtein distance.
    """
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Append a space so that the gap after the last character gets its own row.
    exploded_chars = F.posexplode(F.split(F.concat("text", F.lit(" ")), "")).alias(
        "place", "character"
    )
    characters = (
        repartition_by_keys(texts, "id")
        .withColumn("length", F.length("text"))
        .select("id", "length", exploded_chars)
    )

    text_window = Window.partitionBy("id").orderBy("place")
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_char_hash = F.xxhash64("place", "character")
    suffix_char_hash = F.xxhash64(F.col("length") - F.col("place"), "character")
    hashed = characters.select(
        "id",
        zero_if_null(F.bit_xor(prefix_char_hash).over(prefix_window)).alias("head"),
        F.bit_xor(suffix_char_hash)
        .over(full_window)
        .bitwiseXOR(zero_if_null(F.bit_xor(suffix_char_hash).over(prefix_window)))
        .alias("from_here"),
        suffix_char_hash.alias("own"),
    )
    suffix_hashes = F.array("from_here", F.col("from_here").bitwiseXOR(F.col("own")))
    blocking_keys = hashed.select("id", "head", F.explode(suffix_hashes).alias("tail"))

    candidates = blocking_keys.select(
        "id", F.min("id").over(Window.partitionBy("head", "tail")).alias("other_id")
    )
    candidates = candidates.filter(F.col("id") != F.col("other_id")).distinct()
    text_pairs = candidates.join(texts, "id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return text_pairs.filter(F.levenshtein("text", "other_text", 1) == 1).select(
        "id", "other_id"
    )
