import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kickstand.llm import pieces, queries
from kickstand.llm.corpus import SCHEMAS, resolve_tokenizer_path
from kickstand.operators.frames import create_small_df
from kickstand.sources.scratch import materialize
from tests.harness import run_concurrently
from tests.llm import brute_force
from tests.llm.samples import read_rows, add_conflicting_columns


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    accepted_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, sample_dir)
        .filter("predicted = 1")
        .collect()
    }
    high_quality_texts = {
        doc_id: text
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
        if doc_id in accepted_ids
    }
    deduped_texts = {
        doc_id: high_quality_texts[doc_id]
        for doc_id in brute_force.simhash_groups(high_quality_texts).values()
    }
    span_deduped_texts = {
        doc_id: " ".join(words)
        for doc_id, words in brute_force.kept_words(deduped_texts).items()
        if words
    }
    contaminated_ids = {
        match[0]
        for match in brute_force.matches(
            span_deduped_texts, read_rows(sample_dir, "benchmark", "item_id", "text")
        )
    }
    assert 1000 > len(high_quality_texts) > len(deduped_texts) and contaminated_ids

    decoded = pieces.decode(
        corpus_pipeline.run(spark, sample_dir),
        resolve_tokenizer_path(queries.PIECE_MODEL),
    ).collect()
    assert sorted(
        (doc_id, " ".join(brute_force.split_on_whitespace(text)))
        for doc_id, text in decoded
    ) == sorted(
        (doc_id, text)
        for doc_id, text in span_deduped_texts.items()
        if doc_id not in contaminated_ids
    )


@pytest.mark.parametrize("has_rows", [True, False], ids=["odd rows", "no rows"])
def test_cleaning_stages_preserve_input_schema(spark, sample_dir, has_rows):
    high_quality_id = next(
        doc_id
        for doc_id, quality in read_rows(sample_dir, "labels", "doc_id", "quality")
        if quality
    )
    text = dict(read_rows(sample_dir, "documents", "doc_id", "text"))[high_quality_id]
    rows = [(1, text, None, None, None)] * 2 + [
        (2, None, "en", "a", 5),
        (3, "", "en", None, 0),
        (None,) * 5,
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows * has_rows, SCHEMAS["documents"])
    )
    docs_df = docs_df.select(F.create_map(F.lit(1), F.lit(2)).alias("a.b"), "*")

    def run_stage(stage):
        output_df = materialize(stage(spark, docs_df, sample_dir))
        assert (1 in {row.doc_id for row in output_df.collect()}) == has_rows
        return output_df.dtypes

    futures = run_concurrently(
        run_stage, [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
    )
    assert [future.result() for future in futures.values()][:-1] == [docs_df.dtypes] * 4
