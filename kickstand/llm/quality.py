"""A quality classifier: kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear model. The
normal equations are accumulated per partition, so every labelled document is used and only one small matrix is
collected. Isotonic regression then maps the ridge scores to probabilities. It is fitted to leave-one-out scores, which
have a closed form for ridge regression, so no separate calibration set is needed.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import as_bytes, as_matrix, list_array, make_text_udf
from kickstand.llm.corpus import materialize
from kickstand.llm.words import WordBatch, split_words
from kickstand.operators.salting import bloom_prefilter, lookup_join

KEEP_THRESHOLD = 0.3
# Bin width for ridge scores, which are clipped to [-1, 2]. Binning bounds the size of the calibration input.
CALIBRATION_STEP = 0.002
SHORT_WORD_BYTES = 3

# ASCII character classes whose ratios are used as features. Lowercase and non-ASCII letters make up the remainder.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    ":;'\"()-/",
    "#$%&*+<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)],
    dtype=np.float64,
)
STATISTIC_COUNT = len(_CHARACTER_CLASSES) + 6


@dataclass(frozen=True)
class KernelConfig:
    features: int = 384
    # The width of the Gaussian kernel, in standard deviations of the statistics.
    bandwidth: float = 4.0
    ridge: float = 0.01
    seed: int = 0


DEFAULT_KERNEL_CONFIG = KernelConfig()


class FourierFeatures(NamedTuple):
    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, config: KernelConfig
    ) -> FourierFeatures:
        rng = np.random.default_rng(config.seed)
        frequencies = rng.normal(size=(len(mean), config.features)) / (
            config.bandwidth * stddev[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, config.features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Return feature rows whose dot products approximate the kernel, with an intercept column appended."""
        cosines = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


class QualityModel(NamedTuple):
    features: FourierFeatures
    weights: np.ndarray
    # Knots of the piecewise linear calibration curve.
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features.of(statistics) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: KernelConfig = DEFAULT_KERNEL_CONFIG
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and return `doc_id` and `score` for each row of `docs`.

    The score is the probability of quality 1 and depends only on the text. The texts are scanned once.

    Null text is treated as empty. Duplicate rows and rows with a null id are each scored. Labels other than 0 and 1
    are ignored, and multiple labels for a document are averaged. If there are no usable labels, a warning is issued
    and every score is 0.5. Empty input returns no rows. Other columns are not read.
    """
    statistics = materialize(_compute_doc_statistics(docs))
    model = _fit(statistics, labels, config)
    predict_udf = F.arrow_udf(
        lambda rows: pa.array(model.predict(as_matrix(rows))), "double"
    )
    return statistics.select("doc_id", predict_udf("statistics").alias("score"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: KernelConfig = DEFAULT_KERNEL_CONFIG
) -> QualityModel:
    """Fit the `score_quality` model for use on other documents. Statistics are computed only for labelled texts."""
    return _fit(
        materialize(
            _compute_doc_statistics(
                bloom_prefilter(docs.select("doc_id", "text"), labels, "doc_id")
            )
        ),
        labels,
        config,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, treating null text as empty. All columns and duplicates are preserved."""
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.predict(text_statistics(texts))),
        "double",
    )
    return docs.filter(score_udf("text") >= threshold)


def is_held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Return a boolean column that is true for documents in the held-out evaluation fold."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds == 0


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word count, mean word length, and word and character class ratios."""
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    character_ratios = (
        byte_counts
        @ _BYTE_CLASS_MATRIX
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )

    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    lengths = pc.binary_length(words.spellings).to_numpy()
    word_bytes, short_words = (
        np.bincount(words.rows, w, len(texts))
        for w in (lengths, lengths <= SHORT_WORD_BYTES)
    )
    (word_repeats, top_word_repeats), (ngram_repeats, _) = _count_repeated_ngrams(
        words, 1
    ), _count_repeated_ngrams(words, 4)
    per_word = np.column_stack(
        [word_bytes, short_words, word_repeats, top_word_repeats, ngram_repeats]
    )
    per_word = per_word / np.maximum(word_counts, 1)[:, None]
    # Log and square root transforms keep outliers from dominating the kernel's scale.
    log_sizes = np.log1p(np.column_stack([word_counts, per_word[:, 0]]))
    return np.column_stack(
        [log_sizes, np.sqrt(per_word[:, 1:]), np.sqrt(character_ratios)]
    )


def _count_repeated_ngrams(words: WordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Count n-gram repeats per text, excluding first occurrences: in total and for the most frequent n-gram."""
    starts = words.gram_starts(n)
    keys = words.rows[starts].astype(np.uint64) << np.uint64(40) | words.gram_hashes(n)[
        starts
    ] >> np.uint64(24)
    ngrams, counts = np.unique(keys, return_counts=True)
    rows = (ngrams >> np.uint64(40)).astype(np.intp)
    max_repeats = np.zeros(len(words.offsets) - 1, dtype=np.int64)
    np.maximum.at(max_repeats, rows, counts - 1)
    return np.bincount(rows, counts - 1, len(max_repeats)), max_repeats


def _compute_doc_statistics(docs: DataFrame) -> DataFrame:
    def featurize(texts: pa.Array) -> pa.Array:
        return list_array(
            text_statistics(texts).ravel(), np.full(len(texts), STATISTIC_COUNT)
        )

    return docs.select(
        "doc_id",
        make_text_udf(docs.sparkSession, featurize, "array<double>")("text").alias(
            "statistics"
        ),
    )


def _fit(
    statistics: DataFrame, labels: DataFrame, config: KernelConfig
) -> QualityModel:
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    examples = materialize(
        lookup_join(statistics, targets, "doc_id").select("statistics", "target")
    )
    stat_cols = [F.col("statistics")[i] for i in range(STATISTIC_COUNT)]
    count, mean, stddev = examples.agg(
        F.count("*"),
        F.array(*map(F.avg, stat_cols)),
        F.array(*map(F.stddev_pop, stat_cols)),
    ).first()
    if not count:
        warnings.warn(
            "no document has a quality label, so every score is 0.5", stacklevel=3
        )
        features = FourierFeatures.draw(
            np.zeros(STATISTIC_COUNT), np.ones(STATISTIC_COUNT), config
        )
        return QualityModel(
            features, np.zeros(config.features + 1), np.zeros(1), np.full(1, 0.5)
        )

    # Floor the standard deviation so a statistic that is nearly constant in training does not inflate kernel distances.
    features = FourierFeatures.draw(np.array(mean), np.maximum(stddev, 0.05), config)
    equations = _normal_equations(examples, features)
    inverse = np.linalg.inv(equations[:, :-1] + config.ridge * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(
            _leave_one_out_scores(examples, features, weights, inverse)
        ),
    )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix [X'X | X'y] by summing per partition and combining with `treeReduce`."""
    shape = (len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            design = features.of(as_matrix(batch["statistics"]))
            total += design.T @ np.column_stack([design, batch["target"].to_numpy()])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total)
    )
    return partial_sums.treeReduce(np.add, depth=3).reshape(shape)


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin the leave-one-out scores and return (mean score, mean label, count) per bin, sorted by score."""

    def score_batch(statistics, targets):
        design = features.of(as_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        return pa.array(
            np.clip(
                (design @ weights - leverage * targets.to_numpy()) / (1 - leverage),
                -1,
                2,
            )
        )

    scored = examples.select(
        F.arrow_udf(score_batch, "double")("statistics", "target").alias("score"),
        "target",
    )
    bins = scored.groupBy(F.round(F.col("score") / CALIBRATION_STEP))
    return sorted(
        row[1:]
        for row in bins.agg(F.avg("score"), F.avg("target"), F.count("*")).collect()
    )


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (x, y, weight) points sorted by x, and return its knots.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools: list[tuple[float, float, float]] = []
    for x, y, weight in points:
        while pools and pools[-1][1] > y:
            prev_x, prev_y, prev_weight = pools.pop()
            fraction = prev_weight / (prev_weight + weight)
            x = x + fraction * (prev_x - x)
            y = y + fraction * (prev_y - y)
            weight = weight + prev_weight
        pools.append((x, y, weight))
    xs, ys, _ = np.array(pools).T
    return xs, ys
