"""Fit the labeller on a sample of a crawl and extract the main text of every page."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import as_strings, make_text_udf
from kickstand.llm.html.examples import LayoutGenerator, infer_labels_from_markup
from kickstand.llm.html.labeller import Labeller, train
from kickstand.llm.html.leaves import join_leaves, vectorize_leaves, parse_leaves


@dataclass(frozen=True)
class Training:
    # Limits on the training sample collected to the driver: number of pages and bytes per page.
    sample_pages: int = 200
    largest_page_bytes: int = 200_000
    layouts: int = 2400
    epochs: int = 12
    seed: int = 0


DEFAULT_TRAINING_CONFIG = Training()


def extract_main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Return each row's `page_id`, `url`, the main `text` of its full `html`, and `n_chars` (length in code points).

    The text has one line per block, in page order. It is empty for null, empty or boilerplate-only pages. Duplicate
    rows and rows with a null id or URL are all processed. Empty input yields no rows. Other columns are not read, and
    no shuffle is needed.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(extract_text_batch(as_strings(html), labeller), pa.string())

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, "string")
    texts = pages.select("page_id", "url", extract_udf("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def fit_labeller(
    pages: DataFrame, config: Training = DEFAULT_TRAINING_CONFIG
) -> Labeller:
    """Train on a deterministic, bounded sample of `pages` and on synthetic layouts built from its words.

    Sampled pages whose markup does not identify the main text only contribute words to the layouts. If there are no
    pages, the layouts are filled with random words.
    """
    fraction = min(1.0, 4 * config.sample_pages / max(pages.count(), 1))
    sample_key = F.xxhash64("page_id", "url") / 2.0**64 + 0.5
    keyed_pages = pages.select(sample_key.alias("lot"), F.col("html").cast("binary"))
    eligible = keyed_pages.filter(
        (F.col("lot") <= fraction) & (F.length("html") <= config.largest_page_bytes)
    )
    sample = eligible.orderBy("lot", "html").limit(config.sample_pages).collect()
    return fit_labeller_on_sample(
        [page.html.decode(errors="replace") for page in sample], config
    )


def fit_labeller_on_sample(
    sample: list[str], config: Training = DEFAULT_TRAINING_CONFIG
) -> Labeller:
    parsed = [parse_leaves(html) for html in sample]
    generator = LayoutGenerator(
        [word for page in parsed for leaf in page for word in leaf.text.split()],
        config.seed,
    )
    examples = [
        (vectorize_leaves(page), labels)
        for page in parsed
        if (labels := infer_labels_from_markup(page)) is not None
    ]
    for _ in range(config.layouts):
        page = parse_leaves(generator.page())
        labels = infer_labels_from_markup(page)
        examples.append(
            (
                vectorize_leaves(page),
                np.zeros(len(page), dtype=bool) if labels is None else labels,
            )
        )
    return train(examples, config.epochs, config.seed)


def extract_text_batch(pages: list[str], labeller: Labeller) -> list[str]:
    parsed = [parse_leaves(html) for html in pages]
    lengths = [len(leaves) for leaves in parsed]
    is_main = (
        labeller.logits(vectorize_leaves(list(chain.from_iterable(parsed))), lengths)
        > 0
    )
    return list(
        map(join_leaves, map(compress, parsed, np.split(is_main, np.cumsum(lengths))))
    )
