"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm import pieces, warc
from kickstand.llm.corpus import read_corpus, resolve_tokenizer_path
from kickstand.llm.decontamination import PositionalIndex
from kickstand.llm.embeddings import cluster_embeddings
from kickstand.llm.html.extraction import extract_main_text, fit_labeller
from kickstand.llm.quality import KEEP_THRESHOLD, is_held_out, score_quality
from kickstand.llm.simhash import cluster_by_simhash
from kickstand.llm.substrings import remove_duplicate_spans
from kickstand.llm.token_counts import count_tokens
from kickstand.llm.url_filters import SPAM_PATTERNS, classify_urls, build_rule_table
from kickstand.sources.scratch import create_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the 20% held-out fold from training."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    scores = score_quality(read_corpus(spark, data_dir, "documents"), train_labels)
    predicted = (F.col("score") >= KEEP_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and hash of the matching item ids."""
    index = PositionalIndex.build(read_corpus(spark, data_dir, "documents"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return index.contamination(read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans and report each document's removed word count and a hash of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_corpus(spark, data_dir, "documents"), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document with SentencePiece and flag whether the ids decode to the original text."""
    return pieces.encode(
        read_corpus(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives splittable, and read the records back using the index."""
    raw_path = create_scratch_path(spark, "whole")
    splittable_path = create_scratch_path(spark, "splittable")
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), raw_path, datetime.now(UTC)
    )
    warc.require_no_corruption(
        warc.normalise_archives(spark, raw_path, splittable_path)
    )
    return warc.read_records(
        warc.read_index(spark, splittable_path), splittable_path
    ).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
        "is_intact",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster, and whether it is kept as the cluster's representative."""
    clusters = cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the spam patterns."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"),
        build_rule_table(spark, SITE_RULES, SPAM_PATTERNS),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
