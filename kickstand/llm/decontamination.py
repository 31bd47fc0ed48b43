"""Detect benchmark passages in training documents using a positional inverted index. No Python UDFs are used.

A-Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters. Each benchmark item is split
into sliding windows. The posting lists of a window's rarest terms are shifted back by the terms' offsets in the
window and intersected, leaving a few candidate start positions. Candidates are then verified against the document
text. The long posting lists of common words are never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.corpus import deduplicate_by_id, materialize
from kickstand.operators.salting import bloom_prefilter, lookup_join
from kickstand.sources.scratch import create_scratch_path

WINDOW_WORDS = 10
# Posting lists intersected per window. More would leave fewer candidates, but each extra list is longer to read.
INTERSECTED_LISTS = 2

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class PositionalIndex:
    """Postings (`term`, `doc_id`, `position`) for every word in a corpus, stored as Parquet at `path`.

    A term is the 64-bit hash of a word. Each input partition is written as one file sorted by term, so building the
    index needs no shuffle. An index can be reused across benchmarks.

    Null text has no words. Rows with a null id are dropped, and duplicate ids keep the maximum text value. An empty
    corpus yields no rows, and an empty benchmark yields no matches. Other columns are not read.
    """

    def __init__(self, docs: DataFrame, path: str) -> None:
        """Open the index that was built at `path` from `docs`."""
        self.docs = deduplicate_by_id(docs, "doc_id", "text")
        self.path = path

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index `docs` at a new path, defaulting to a scratch path scoped to the Spark application."""
        index = cls(docs, path or create_scratch_path(docs.sparkSession, "postings"))
        words = index.docs.select(
            "doc_id", F.posexplode(_words("text")).alias("position", "word")
        )
        postings = words.select(F.xxhash64("word").alias("term"), "doc_id", "position")
        postings.sortWithinPartitions("term").write.parquet(index.path)
        return index

    @property
    def postings(self) -> DataFrame:
        return self.docs.sparkSession.read.parquet(self.path)

    def matches(
        self, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Find every occurrence of each window of `items` (`item_id`, `text`). A shorter item forms one window.

        Returns `doc_id`, `start`, `length`, `distance`, `item_id` and `item_start`, with zero-based word positions.
        The window's first word is at `start`, and every other word is within `distance` of its expected position. An
        exact match has distance 0, and `slop` is the maximum distance allowed.

        Items with no words or a null id match nothing. Duplicate items count once.
        """
        windows = _build_phrase_windows(items, window_words)
        return _join_benchmark_items(self._occurrences(windows, slop), windows)

    def contamination(
        self, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` (words in any match) and the sorted matching `item_ids` per document."""
        spans = F.collect_set(
            F.struct("start", (F.col("start") + F.col("length") - 1).alias("last"))
        )
        covered = F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["last"]))
        )
        by_document = self.matches(items, window_words, slop).groupBy("doc_id")
        hits = by_document.agg(
            F.array_distinct(covered).alias("hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
        word_counts = self.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
        doc_stats = (
            self.docs.select("doc_id")
            .join(word_counts, "doc_id", "left")
            .join(hits, "doc_id", "left")
        )
        # With nonzero slop, a window may extend past the end of its document.
        in_bounds_hits = F.filter("hit", lambda position: position < F.col("n_words"))
        return doc_stats.select(
            "doc_id",
            F.coalesce("n_words", F.lit(0)).alias("n_words"),
            F.coalesce(F.array_size(in_bounds_hits), F.lit(0))
            .cast("bigint")
            .alias("n_hit"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        )

    def clean_documents(
        self, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return the documents that have no benchmark match, preserving all columns."""
        contaminated_ids = materialize(
            self._occurrences(_build_phrase_windows(items, window_words), slop)
            .select("doc_id")
            .distinct()
        )
        return self.docs.join(contaminated_ids, "doc_id", "left_anti").to(
            self.docs.schema
        )

    def _occurrences(self, windows: DataFrame, slop: int) -> DataFrame:
        """Find occurrences (`phrase_id`, `doc_id`, `start`, `length`, `distance`) of each distinct window phrase."""
        phrases = materialize(windows.select("phrase_id", "phrase").distinct())
        candidates = lookup_join(
            materialize(self._intersect(self._rarest_terms(phrases), slop)),
            phrases,
            "phrase_id",
        )
        candidate = F.struct(
            "phrase_id", F.split("phrase", " ").alias("phrase"), "start"
        )
        candidate_docs = materialize(
            candidates.groupBy("doc_id").agg(F.collect_set(candidate).alias("places"))
        )
        texts = bloom_prefilter(
            self.docs.select("doc_id", "text"), candidate_docs, "doc_id"
        ).join(candidate_docs, "doc_id")

        def score_candidates(words: Column) -> Column:
            return F.transform(
                "places", lambda candidate: _with_match_distance(candidate, words, slop)
            )

        # The single-element array makes Spark tokenize each text once instead of once per candidate.
        scored = F.transform(F.array(_words("text")), score_candidates)[0]
        return materialize(
            texts.select("doc_id", F.inline(scored)).filter(F.col("distance") <= slop)
        )

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Return the rarest terms (`term_0`, `offset_0`, ...) of each phrase whose words are all in the index."""
        words = phrases.select(
            "phrase_id", F.posexplode(F.split("phrase", " ")).alias("offset", "word")
        )
        terms = words.withColumn("term", F.xxhash64("word"))
        term_counts = (
            bloom_prefilter(self.postings.select("term"), terms, "term")
            .groupBy("term")
            .count()
        )
        with_counts = lookup_join(terms, materialize(term_counts), "term", "left")
        ranked = F.sort_array(
            F.collect_list(F.struct("count", "term", "offset"))
        ).alias("ranked")
        matchable = (
            with_counts.groupBy("phrase_id")
            .agg(ranked)
            .filter(F.col("ranked")[0]["count"].isNotNull())
        )
        # Reuse the rarest term when a phrase has too few words.
        rarest = [
            F.coalesce(F.get("ranked", rank), F.get("ranked", 0))
            for rank in range(INTERSECTED_LISTS)
        ]
        columns = (
            term[field].alias(f"{field}_{n}")
            for n, term in enumerate(rarest)
            for field in ("term", "offset")
        )
        return materialize(matchable.select("phrase_id", *columns))

    def _intersect(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect each phrase's offset-adjusted posting lists to get candidates (`phrase_id`, `doc_id`, `start`)."""
        postings = self.postings
        positions = (
            F.explode(F.sequence(F.col("position") - slop, F.col("position") + slop))
            if slop
            else F.col("position")
        )

        def lookup_postings(query_terms: DataFrame) -> DataFrame:
            term_postings = lookup_join(
                bloom_prefilter(postings, query_terms, "term"), query_terms, "term"
            )
            return term_postings.withColumn("position", positions)

        candidates = lookup_postings(rarest_terms.withColumnRenamed("term_0", "term"))
        candidates = candidates.withColumn(
            "start", F.col("position") - F.col("offset_0")
        ).filter(F.col("start") >= 0)
        for rank in range(1, INTERSECTED_LISTS):
            term = F.col(f"term_{rank}")
            expected = candidates.withColumns(
                {"term": term, "position": F.col("start") + F.col(f"offset_{rank}")}
            )
            term_postings = lookup_postings(
                rarest_terms.select(term.alias("term")).distinct()
            )
            candidates = expected.join(
                term_postings, ["doc_id", "position", "term"], "left_semi"
            )
        return candidates.select("phrase_id", "doc_id", "start")


def _words(text_col: str) -> Column:
    lowercased = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _build_phrase_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct sliding windows: `item_id`, `item_start`, `phrase` and its MD5 digest, `phrase_id`."""
    tokenized = (
        items.select("item_id", _words("text").alias("words"))
        .dropna()
        .filter(F.size("words") > 0)
    )
    last_start = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = tokenized.withColumn(
        "item_start", F.explode(F.sequence(F.lit(0), last_start))
    )
    phrase = F.array_join(F.slice("words", F.col("item_start") + 1, window_words), " ")
    windows = starts.select("item_id", "item_start", phrase.alias("phrase")).distinct()
    return windows.withColumn("phrase_id", F.unhex(F.md5("phrase")))


def _with_match_distance(candidate: Column, words: Column, slop: int) -> Column:
    """Return the candidate with its match `distance` against `words`. A distance above `slop` means no match."""

    def displacement(word: Column, offset: Column) -> Column:
        shifts = sorted(range(-slop, slop + 1), key=abs)
        distances = (
            F.when(
                F.get(words, candidate["start"] + offset + shift) == word, abs(shift)
            )
            for shift in shifts
        )
        return F.coalesce(*distances, F.lit(slop + 1))

    first_word_matches = F.get(words, candidate["start"]) == candidate["phrase"][0]
    return F.struct(
        candidate["phrase_id"].alias("phrase_id"),
        candidate["start"].alias("start"),
        F.size(candidate["phrase"]).alias("length"),
        F.when(
            first_word_matches,
            F.array_max(F.transform(candidate["phrase"], displacement)),
        )
        .otherwise(slop + 1)
        .alias("distance"),
    )


def _join_benchmark_items(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    joined = lookup_join(occurrences, materialize(windows.drop("phrase")), "phrase_id")
    return joined.select(
        "doc_id", "start", "length", "distance", "item_id", "item_start"
    )
