import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kickstand.llm import quality, queries
from kickstand.llm.corpus import read_corpus
from kickstand.operators.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, read_rows

HIGH_QUALITY_DOCS = {i: generate_prose(i, 40 + i) + "." for i in range(30)}
# Synthetic spam.
LOW_QUALITY_DOCS = {100 + i: "BUY!! NOW!! " * (10 + i) for i in range(10)}
LABELS = [
    *((doc_id, 1) for doc_id in HIGH_QUALITY_DOCS),
    *((doc_id, 0) for doc_id in LOW_QUALITY_DOCS),
]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labelled_rows = [
        (scores[doc_id], label)
        for doc_id, label in read_rows(sample_dir, "labels", "doc_id", "quality")
    ]
    assert (
        np.mean(
            [row.predicted == label for row, label in labelled_rows if row.held_out]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [(row.score - label) ** 2 for row, label in labelled_rows if row.held_out]
        )
        < 0.02
    )

    flipped_label = F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_corpus(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    text_only_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}, abs=1e-6
    )


def test_scores_all_edge_case_rows(spark):
    edge_case_rows = [
        (None, HIGH_QUALITY_DOCS[0]),
        (0, HIGH_QUALITY_DOCS[0]),
        (200, None),
        (201, generate_prose(1, 400_000)),
        *enumerate(EDGE_CASE_TEXTS, start=300),
    ]
    docs_df = documents(
        spark, [*HIGH_QUALITY_DOCS.items(), *LOW_QUALITY_DOCS.items(), *edge_case_rows]
    )
    scored_rows = collect_sorted_rows(
        quality.score_quality(
            docs_df, labels(spark, [*LABELS, *LABELS, (None, 0), (1, None), (2, 7)])
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(HIGH_QUALITY_DOCS) + len(LOW_QUALITY_DOCS) + len(
        edge_case_rows
    ) and all(0 <= score <= 1 for score in scores.values())
    assert (scores[None], scores[200]) == pytest.approx((scores[0], scores[300]))
    assert (
        min(scores[doc_id] for doc_id in HIGH_QUALITY_DOCS)
        > 0.9
        > 0.1
        > max(scores[doc_id] for doc_id in LOW_QUALITY_DOCS)
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    model = quality.fit_quality_model(
        documents(spark, HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS), labels(spark, LABELS)
    )
    docs_df = documents(
        spark,
        [
            (1, generate_prose(77, 50) + "."),
            (1, generate_prose(77, 50) + "."),
            (2, "WIN!! BIG!! " * 12),
        ],
    )
    assert collect_sorted_rows(
        quality.filter_by_quality(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 1"))
    assert quality.filter_by_quality(documents(spark, {}), model).collect() == []


def test_scores_default_to_half_without_labels(spark):
    with pytest.warns(UserWarning, match="no document has a quality label"):
        assert collect_sorted_rows(
            quality.score_quality(documents(spark, {1: "a"}), labels(spark, []))
        ) == [(1, 0.5)]
        assert (
            collect_sorted_rows(
                quality.score_quality(documents(spark, {}), labels(spark, LABELS))
            )
            == []
        )


def test_single_class_training_data_always_predicts_that_class(spark):
    assert collect_sorted_rows(
        quality.score_quality(
            documents(spark, {1: "a", 2: "B!"}), labels(spark, [(1, 1)])
        )
    ) == [(1, 1), (2, 1)]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    feature_map = quality.FourierFeatures.draw(
        np.zeros(3), np.ones(3), quality.KernelConfig(features=20_000, bandwidth=2)
    )
    features = feature_map.of(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_isotonic_regression_pools_by_weighted_mean():
    xs, ys = quality.fit_isotonic_curve(
        [(0, 0.0, 1), (1, 1.0, 1), (2, 0.0, 3), (3, 1.0, 1)]
    )
    assert (xs.tolist(), ys.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_text_statistics_are_independent_of_batching():
    texts = ["a b c d a b c d", None, *EDGE_CASE_TEXTS, "a b c"]
    unbatched_stats = np.concatenate(
        [quality.text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert quality.text_statistics(pa.array(texts)) == pytest.approx(unbatched_stats)
    assert unbatched_stats[0, 3:6] ** 2 == pytest.approx([4 / 8, 1 / 8, 1 / 8])
