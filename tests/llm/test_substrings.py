import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from kickstand.llm import queries
from kickstand.llm.substrings import (
    Seeding,
    remove_duplicate_spans,
    drop_repeated_passages,
    find_duplicate_spans,
)
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, read_rows


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, retained_words in sorted(brute_force.kept_words(texts).items()):
        word_count = len(brute_force.split_on_whitespace(texts[doc_id]))
        expected.append(
            (
                doc_id,
                word_count,
                word_count - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.substring_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("seeding", [Seeding(8, 2), Seeding(5, 5)], ids=str)
def test_duplicate_spans_are_exact_and_maximal_when_anchors_occur_in_many_contexts(
    spark, seeding
):
    rng = Random(1)
    texts = {
        doc_id: " ".join(rng.choices(["a", "A", "é"], [6, 3, 1], k=rng.randrange(90)))
        for doc_id in range(-5, 60)
    }
    spans = collect_sorted_rows(find_duplicate_spans(documents(spark, texts), seeding))
    expected_sources = brute_force.find_duplicate_windows(texts, seeding.min_words)
    actual_sources = [
        ((doc_id, start + offset), (source_id, source_start + offset))
        for doc_id, start, end, source_id, source_start in spans
        for offset in range(end - start - seeding.min_words + 1)
    ]
    assert sorted(actual_sources) == sorted(expected_sources.items())
    assert all(
        expected_sources.get((doc_id, start - 1)) != (source_id, source_start - 1)
        for doc_id, start, _, source_id, source_start in spans
    )


def test_handles_edge_case_rows_and_passage_shared_by_most_documents(
    spark, no_broadcasts
):
    passage = generate_prose(1, 25)
    long_text = generate_prose(2, 30_000)
    texts = {
        1: None,
        2: f"{long_text}\n{long_text}",
        3: "x " * 500,
        **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
    }
    texts |= {
        doc_id: f"{generate_prose(doc_id, doc_id % 9)} {passage}\t{generate_prose(-doc_id, 3)}"
        for doc_id in range(100, 900)
    }
    docs_df = documents(spark, [*texts.items(), (100, texts[100]), (None, passage)])
    expected = {
        doc_id: " ".join(words)
        for doc_id, words in brute_force.kept_words(texts).items()
    }
    assert collect_sorted_rows(
        remove_duplicate_spans(docs_df, keep_spacing=False).select("doc_id", "text")
    ) == sorted(expected.items())


def test_deduplication_preserves_whitespace_schema_and_spans_below_min_length(spark):
    passage = generate_prose(1, 20)
    texts = {
        1: f" {passage}\n",
        2: f"before\n\n{passage}  after\tall ",
        3: passage,
        4: passage.partition(" ")[2],
        5: None,
    }
    docs_df = documents(spark, texts).withColumn("n_chars", F.lit(-1))
    result_df = drop_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_chars", "cut")
    ) == [
        (1, texts[1], -1, "cut"),
        (2, "before\n\nafter\tall", 17, "cut"),
        (4, texts[4], -1, "cut"),
        (5, None, -1, "cut"),
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, {})).collect() == []
