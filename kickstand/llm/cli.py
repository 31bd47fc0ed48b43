"""Run one corpus operator from an input to a new output. A command's output can be the next one's input."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm import (
    decontamination,
    embeddings,
    pieces,
    quality,
    simhash,
    substrings,
    token_counts,
    url_filters,
    warc,
)
from kickstand.llm.html import extraction
from kickstand.session import build_session, local_session


def judge_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Allow or block each page by its URL."""
    rules = pages.sparkSession.read.csv(
        args.rules, header=True, escape='"', mode="FAILFAST"
    )
    return url_filters.classify_urls(pages, rules, args.default)


def extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn pages into documents that hold their main text."""
    labeller = extraction.fit_labeller(
        pages, extraction.Training(sample_pages=args.sample_pages)
    )
    return extraction.extract_main_text(pages, labeller).withColumnRenamed(
        "page_id", "doc_id"
    )


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn from the labelled documents, and keep the documents that score well."""
    model = quality.fit_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    return quality.filter_by_quality(docs, model, args.threshold)


def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.drop_near_copies(docs, args.shingle_words, args.max_distance)


def cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut the passages that came earlier in the corpus."""
    anchor_words = min(substrings.DEFAULT_SEEDING_CONFIG.anchor_words, args.min_words)
    return substrings.drop_repeated_passages(
        docs, substrings.Seeding(args.min_words, anchor_words)
    )


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that quote a benchmark."""
    items = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.PositionalIndex.build(docs).clean_documents(
        items, args.window_words, args.slop
    )


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return token_counts.count_tokens(docs, args.tokenizer)


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Turn documents into SentencePiece ids."""
    return pieces.encode(docs, args.model)


def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Turn SentencePiece ids back into documents."""
    return pieces.decode(encoded, args.model)


def group_vectors(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Group the vectors that are near copies by cosine."""
    return embeddings.cluster_embeddings(
        vectors, embeddings.Search(threshold=args.threshold, recall=args.recall)
    )


def write_archives(spark: SparkSession, args: Namespace) -> None:
    """Store pages as web archives, with equal payloads as revisits."""
    warc.write_archives(
        spark.read.parquet(args.input),
        args.output,
        datetime.now(UTC),
        args.min_revisit_bytes,
    )


def normalise_archives(spark: SparkSession, args: Namespace) -> None:
    """Make gzipped web archives splittable, and index them. Fails at the end if any of them is damaged."""
    report = warc.normalise_archives(spark, args.input, args.output)
    if report.isEmpty():
        raise FileNotFoundError(f"{args.input} holds no {warc.ARCHIVE_SUFFIX} files")
    warc.require_no_corruption(report)


def read_archives(spark: SparkSession, args: Namespace) -> None:
    """Turn normalised web archives into a table of their records, giving revisits their payloads."""
    index = warc.read_index(spark, args.input)
    if index.isEmpty():
        raise FileNotFoundError(
            f"{args.input} holds no indexed records; run normalise-archives first"
        )
    warc.read_resolved_records(index, args.input).write.parquet(args.output)


def transform_table(spark: SparkSession, args: Namespace) -> None:
    args.operator(spark.read.parquet(args.input), args).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m kickstand.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def job(run: Callable, reads: str, **numbers: float) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.add_argument("input", help=reads)
        own.add_argument("output", help="a path that does not exist yet")
        own.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for name, default in numbers.items():
            own.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                help=f"default: {default}",
            )
        own.set_defaults(run=run, **numbers)
        return own

    def command(
        operator: Callable[[DataFrame, Namespace], DataFrame], **numbers: float
    ) -> ArgumentParser:
        own = job(operator, "a Parquet table", **numbers)
        own.set_defaults(run=transform_table, operator=operator)
        return own

    job(write_archives, "a Parquet table", min_revisit_bytes=0)
    job(normalise_archives, f"a folder of {warc.ARCHIVE_SUFFIX} files")
    job(read_archives, "a folder that normalise-archives wrote")
    urls = command(judge_urls)
    urls.add_argument(
        "--rules", required=True, help="CSV files with the header kind,rule,verdict"
    )
    urls.add_argument(
        "--default",
        choices=["allow", "block"],
        default="allow",
        help="for URLs that no rule fits",
    )
    command(extract_text, sample_pages=extraction.DEFAULT_TRAINING_CONFIG.sample_pages)
    scores = command(filter_quality, threshold=quality.KEEP_THRESHOLD)
    scores.add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and quality"
    )
    command(
        drop_near_copies,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    command(cut_repeats, min_words=substrings.DEFAULT_SEEDING_CONFIG.min_words)
    leaks = command(decontaminate, window_words=decontamination.WINDOW_WORDS, slop=0)
    leaks.add_argument(
        "--benchmark", required=True, help="a Parquet table of item_id and text"
    )
    command(count_tokens).add_argument(
        "--tokenizer", required=True, help="a JSON file on this machine"
    )
    for run in (encode, decode):
        command(run).add_argument(
            "--model", required=True, help="a SentencePiece file on this machine"
        )
    command(
        group_vectors,
        threshold=embeddings.DEFAULT_SEARCH_CONFIG.threshold,
        recall=embeddings.DEFAULT_SEARCH_CONFIG.recall,
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if spark is None:
        spark = local_session(args.local) if args.local else build_session()
    args.run(spark, args)
