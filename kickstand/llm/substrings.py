"""Exact substring deduplication by seed-and-extend. Words are split on ASCII whitespace and are not normalized.

A *window* is a sequence of `min_words` consecutive words. It is a duplicate if the same sequence also starts earlier:
in a document with a smaller `doc_id`, or at an earlier position in the same document.

1. Seed. Each window selects its `anchor_words`-word n-gram with the minimum hash as its anchor (winnowing; Schleimer
   et al., 2003). Identical windows select the same anchor, and adjacent windows usually do, so there are few seeds.
2. Join. Each seed is joined only to the earliest seed with the same anchor, avoiding an all-pairs join.
3. Extend. Each match is extended in both directions until the words differ.
4. If an anchor occurs in several contexts, the earliest seed may not cover a window shared by later seeds.
   Those seeds are expanded to full windows and matched against each other, which makes the result exact.
5. Consecutive matches are merged into maximal duplicate spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.batches import (
    as_bytes,
    list_array,
    map_texts,
    lengths_to_offsets,
    make_text_udf,
)
from kickstand.llm.corpus import (
    deduplicate_by_id,
    run_step,
    materialize,
    unique_column_name,
)
from kickstand.llm.words import WordBatch, split_words, row_scoped_hashes
from kickstand.operators.salting import bloom_prefilter, lookup_join

_WORD_AND_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class Seeding:
    min_words: int = 20
    # Longer anchors give fewer spurious matches, and shorter ones give fewer seeds. The result is unaffected.
    anchor_words: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")


DEFAULT_SEEDING_CONFIG = Seeding()


class _Seeds(NamedTuple):
    """Anchors and the spans of the windows that selected them. Positions are word offsets into the whole batch."""

    anchors: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_duplicate_spans(
    docs: DataFrame, seeding: Seeding = DEFAULT_SEEDING_CONFIG
) -> DataFrame:
    """Return maximal duplicate spans: words [`start`, `end`) of `doc_id` match `source_id` from `source_start`.

    Each window is matched to its earliest occurrence, and a span is a maximal run of consecutive windows whose sources
    are also consecutive. Word positions are zero-based, and spans may overlap each other or their source.

    A null text has no words. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    Empty input returns no rows. Other columns are not read.
    """
    return _compute_duplicate_spans(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), seeding
    )


def remove_duplicate_spans(
    docs: DataFrame,
    seeding: Seeding = DEFAULT_SEEDING_CONFIG,
    keep_spacing: bool = True,
) -> DataFrame:
    """Return each document's `doc_id`, `text` with duplicate spans removed, original `n_words`, and `n_removed`.

    With `keep_spacing`, texts without duplicates (including nulls) are unchanged, and in other texts each remaining
    word keeps its trailing whitespace. Otherwise, the remaining words are joined with single spaces. Span detection
    and the handling of null or duplicate ids follow `find_duplicate_spans`.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return _with_deduplicated_text(docs, "cut", seeding, keep_spacing).select(
        "doc_id", "cut.*"
    )


def drop_repeated_passages(
    docs: DataFrame, seeding: Seeding = DEFAULT_SEEDING_CONFIG
) -> DataFrame:
    """Deduplicate `text` as in `remove_duplicate_spans`, and drop documents that have all their words removed.

    If present, `n_chars` is recomputed for modified texts. All other columns are unchanged.
    """
    result_col = unique_column_name(docs, "cut")
    result = F.col(result_col)
    is_modified = result["n_removed"] > 0
    updates = {"text": result["text"]}
    if "n_chars" in docs.columns:
        length = F.length(result["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_modified, length).otherwise(F.col("n_chars"))
    deduped = _with_deduplicated_text(
        deduplicate_by_id(docs, "doc_id", "text"),
        result_col,
        seeding,
        keep_spacing=True,
    )
    return (
        deduped.filter(~is_modified | (result["n_removed"] < result["n_words"]))
        .withColumns(updates)
        .drop(result_col)
    )


def _compute_duplicate_spans(docs: DataFrame, seeding: Seeding) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    spark = docs.sparkSession
    extended = run_step(
        spark, lambda: _extend_seeds(run_step(spark, _shared_seeds, texts, seeding))
    )
    matches = extended.filter(F.col("end") - F.col("start") >= seeding.min_words)
    extra_matches = _matches_among_later_seeds(extended, seeding.min_words)
    return _merge_adjacent_matches(
        matches.select(*extra_matches.columns).union(extra_matches), seeding.min_words
    )


def _winnow(words: WordBatch, seeding: Seeding) -> _Seeds:
    ngram_hashes = words.gram_hashes(seeding.anchor_words)
    # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
    position_mask = np.uint64(0xFFFFFFFF)
    rolling_min = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = seeding.min_words - seeding.anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    window_starts = words.gram_starts(seeding.min_words)
    selected = (rolling_min[window_starts] & position_mask).astype(np.int64)
    first = np.flatnonzero(np.diff(selected, prepend=-1))
    last = np.flatnonzero(np.diff(selected, append=-1))
    positions = selected[first]
    anchors = ngram_hashes[positions].view(np.int64)
    return _Seeds(
        anchors,
        words.rows[positions],
        positions,
        window_starts[first],
        window_starts[last] + seeding.min_words,
    )


def _shared_anchors(texts: DataFrame, seeding: Seeding) -> DataFrame:
    """Collect each document's `anchors` with multiple seeds in the corpus; `introduces` lists those first seen in it."""

    def count_seeds(batch: pa.RecordBatch) -> list:
        seeds = _winnow(split_words(batch["text"]), seeding)
        _, first_idx, counts = np.unique(
            row_scoped_hashes(seeds.anchors, seeds.rows),
            return_index=True,
            return_counts=True,
        )
        sort_order = np.argsort(first_idx)
        first_idx = first_idx[sort_order]
        counts = counts[sort_order]
        return [
            seeds.anchors[first_idx],
            batch["doc_id"].take(seeds.rows[first_idx]),
            counts,
        ]

    anchor_counts = materialize(
        map_texts(texts, count_seeds, "anchor bigint, doc_id bigint, uses bigint")
    )
    totals = anchor_counts.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.sum("uses").alias("uses")
    )
    shared_anchors = materialize(totals.filter(F.col("uses") > 1).drop("uses"))
    doc_anchors = lookup_join(anchor_counts.drop("uses"), shared_anchors, "anchor")
    return doc_anchors.groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"),
        F.collect_list(
            F.when(F.col("doc_id") == F.col("first_id"), F.col("anchor"))
        ).alias("introduces"),
    )


def _shared_seeds(texts: DataFrame, seeding: Seeding) -> DataFrame:
    """Return the seeds of shared anchors, with the context covered by their windows.

    `before` holds the words preceding the anchor in reverse order, and `onward` holds the words from the anchor on.
    """

    def extract_seeds(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        seeds = _winnow(words, seeding)
        is_shared = pc.is_in(seeds.anchors, batch["anchors"].flatten()).to_numpy(
            zero_copy_only=False
        )
        anchors, rows, positions, starts, ends = (column[is_shared] for column in seeds)

        introduced = batch["introduces"]
        first_seen_keys = row_scoped_hashes(
            introduced.flatten().to_numpy(),
            pc.list_parent_indices(introduced).to_numpy(),
        )
        is_earliest = np.zeros(len(anchors), dtype=bool)
        is_earliest[
            np.intersect1d(
                row_scoped_hashes(anchors, rows), first_seen_keys, return_indices=True
            )[1]
        ] = True

        id_cols = [anchors, is_earliest, batch["doc_id"].take(rows)]
        span_cols = [
            (pos - words.offsets[rows]).astype(np.int32)
            for pos in (positions, starts, ends)
        ]
        return [
            *id_cols,
            *span_cols,
            _read(words, positions - 1, positions - starts, -1),
            _read(words, positions, ends - positions, 1),
        ]

    doc_anchors = run_step(texts.sparkSession, _shared_anchors, texts, seeding)
    schema = """
        anchor bigint, is_earliest boolean, doc_id bigint, place int, span_start int, span_end int,
        before string, onward string
    """
    return map_texts(
        bloom_prefilter(texts, doc_anchors, "doc_id").join(doc_anchors, "doc_id"),
        extract_seeds,
        schema,
    )


def _read(
    words: WordBatch, starts: np.ndarray, counts: np.ndarray, direction: int
) -> pa.Array:
    """Read `counts[i]` words from each `starts[i]` in the given direction and join them with spaces."""
    offsets = np.arange(counts.sum()) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    selected = words.spellings.take(np.repeat(starts, counts) + direction * offsets)
    return pc.binary_join(list_array(selected, counts), b" ").view(pa.string())


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Extend each later seed's match with its anchor's earliest seed. Only partial matches keep their `span` text."""
    source = F.struct("doc_id", "place", "before", "onward").alias("source")
    earliest = seeds.filter("is_earliest").select("anchor", source)
    pairs = lookup_join(seeds.filter(~F.col("is_earliest")), earliest, "anchor")
    position = F.col("place")
    extended = pairs.withColumns(
        {
            "start": position
            - _common_prefix_length(
                "before", "source.before", position - F.col("span_start")
            ),
            "end": position
            + _common_prefix_length(
                "onward", "source.onward", F.col("span_end") - position
            ),
        }
    )
    is_partial_match = (F.col("start") > F.col("span_start")) | (
        F.col("end") < F.col("span_end")
    )
    span_words = F.concat(
        F.reverse(F.array_remove(F.split("before", " "), "")), F.split("onward", " ")
    )
    return extended.select(
        "doc_id",
        "start",
        "end",
        F.col("source.doc_id").alias("source_id"),
        (F.col("source.place") - position + F.col("start")).alias("source_start"),
        "span_start",
        F.when(is_partial_match, F.array_join(span_words, " ")).alias("span"),
    )


def _common_prefix_length(
    left_col: str, right_col: str, left_word_count: Column
) -> Column:
    is_equal = F.zip_with(
        F.split(left_col, " "),
        F.split(right_col, " "),
        lambda left, right: left.eqNullSafe(right),
    )
    return F.when(F.col(left_col) == F.col(right_col), left_word_count).otherwise(
        F.array_position(is_equal, False).cast("int") - 1
    )


def _matches_among_later_seeds(extended: DataFrame, min_words: int) -> DataFrame:
    """Find duplicates among the windows that did not match their anchor's earliest seed.

    Any earlier occurrence of such a window is also unmatched, so they only need to be compared with each other.
    """
    spans = extended.filter(F.col("span").isNotNull()).withColumn(
        "span", F.split("span", " ")
    )
    span_start = F.col("span_start")
    starts = spans.withColumn(
        "window",
        F.explode(F.sequence(span_start, span_start + F.size("span") - min_words)),
    )
    unmatched = starts.filter(
        ~F.col("window").between(F.col("start"), F.col("end") - min_words)
    )
    digest = F.unhex(
        F.sha1(
            F.array_join(
                F.slice("span", F.col("window") - span_start + 1, min_words), " "
            )
        )
    )
    windows = materialize(
        unmatched.select(
            digest.alias("digest"), "doc_id", F.col("window").alias("start")
        )
    )

    groups = windows.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source"), F.count("*").alias("n")
    )
    pairs = lookup_join(windows, groups.filter(F.col("n") > 1), "digest")
    return pairs.filter(F.struct("doc_id", "start") > F.col("source")).select(
        "doc_id",
        "start",
        (F.col("start") + min_words).alias("end"),
        F.col("source.doc_id").alias("source_id"),
        F.col("source.start").alias("source_start"),
    )


def _merge_adjacent_matches(matches: DataFrame, min_words: int) -> DataFrame:
    """Merge matches whose windows are consecutive in both texts. Each window belongs to at most one match."""
    with_shift = matches.withColumn(
        "shift", F.col("source_start") - F.col("start")
    ).repartition("doc_id")
    window_spec = Window.partitionBy("doc_id", "source_id", "shift").orderBy("start")
    has_gap = F.col("start") > F.lag("end").over(window_spec) - min_words + 1
    runs = with_shift.withColumn("has_gap", has_gap).withColumn(
        "run", F.count_if("has_gap").over(window_spec)
    )
    merged = runs.groupBy("doc_id", "source_id", "shift", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.select(
        "doc_id",
        "start",
        "end",
        "source_id",
        (F.col("start") + F.col("shift")).alias("source_start"),
    )


def _with_deduplicated_text(
    docs: DataFrame, result_col: str, seeding: Seeding, keep_spacing: bool
) -> DataFrame:
    """Add the struct column `result_col` with the deduplicated `text`, `n_words` and `n_removed`."""

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_spans(*row, keep_spacing)
            for row in zip(as_bytes(texts), spans.to_pylist(), strict=True)
        ]
        deduped, word_counts, removed_counts = zip(*results, strict=True)
        null_mask = texts.is_null().to_numpy(zero_copy_only=False) & keep_spacing
        columns = [
            pa.array(deduped, pa.binary(), null_mask).view(pa.string()),
            pa.array(word_counts),
            pa.array(removed_counts),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])

    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        remove_spans_batch,
        "text string, n_words bigint, n_removed bigint",
    )
    spans = F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans")
    doc_spans = run_step(
        docs.sparkSession,
        lambda: _compute_duplicate_spans(docs, seeding).groupBy("doc_id").agg(spans),
    )
    joined = docs.join(
        doc_spans.select(F.struct("*").alias(result_col)),
        F.col("doc_id") == F.col(result_col)["doc_id"],
        "left",
    )
    # Mark the UDF nondeterministic to block pushdown of later filters on its result, which would run it twice per row.
    return joined.withColumn(
        result_col,
        remove_spans_udf.asNondeterministic()("text", F.col(result_col)["spans"]),
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None, keep_spacing: bool
) -> tuple[bytes, int, int]:
    if keep_spacing and not spans:
        return text, len(text.split()), 0
    words = _WORD_AND_SPACE.findall(text) if keep_spacing else text.split()
    retained_words, cursor = [], 0
    for start, end in spans or ():
        retained_words += words[cursor:start]
        cursor = max(cursor, end)
    retained_words += words[cursor:]
    return (
        (b"" if keep_spacing else b" ").join(retained_words).rstrip(),
        len(words),
        len(words) - len(retained_words),
    )
