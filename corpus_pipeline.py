"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, regardless of their names. Any column may contain nulls, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm import pieces
from kickstand.llm.corpus import read_corpus, run_step, resolve_tokenizer_path
from kickstand.llm.decontamination import PositionalIndex
from kickstand.llm.quality import fit_quality_model, is_held_out, filter_by_quality
from kickstand.llm.queries import PIECE_MODEL
from kickstand.llm.simhash import drop_near_copies
from kickstand.llm.substrings import drop_repeated_passages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled corpus. Null text is treated as empty."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(
        docs, fit_quality_model(read_corpus(spark, sf_dir, "documents"), labels)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster and drop null IDs. Texts with no words form a single cluster."""
    return drop_near_copies(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans and drop documents left empty. Input documents with no words are kept."""
    return drop_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark. Documents with no words are kept."""
    return PositionalIndex.build(docs).clean_documents(
        read_corpus(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs. Null or empty text produces no tokens."""
    return pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL))


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents.

    Each stage's output is materialized as Parquet in shared storage, then its temporary files are deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = run_step(spark, stage, spark, docs, sf_dir)
    return docs
