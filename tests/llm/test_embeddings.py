import math

import numpy as np

from kickstand.llm import embeddings, queries
from kickstand.llm.embeddings import Search, cluster_embeddings
from kickstand.operators.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import read_rows, add_conflicting_columns


def table(spark, rows):
    return add_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id bigint, embedding array<float>"
        ).repartition(3)
    )


def make_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> list[float]:
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return (
        3
        * (
            cosine * unit_vector
            + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
        )
    ).tolist()


def test_sample_vectors_match_brute_force(spark, sample_dir):
    expected = brute_force.cluster_vectors(
        dict(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    assert collect_sorted_rows(queries.embedding_dedup(spark, sample_dir)) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2500, 64))
    neighbours = [
        make_vector_with_similarity(base, 0.9501 if i < 2000 else 0.9499, rng)
        for i, base in enumerate(base_vectors)
    ]
    vectors = dict(enumerate([*base_vectors.tolist(), *neighbours]))
    actual = collect_sorted_rows(
        cluster_embeddings(table(spark, vectors.items()), Search(window=64))
    )
    expected = brute_force.cluster_vectors(vectors)
    assert all(
        row in (expected_row, (expected_row[0], 0, expected_row[0]))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 0


def test_recall_for_anisotropic_embeddings(spark):
    rng = np.random.default_rng(3)
    direction = rng.normal(size=64)
    base_vectors = [
        make_vector_with_similarity(direction, 0.87, rng) for _ in range(1000)
    ]
    neighbours = [
        make_vector_with_similarity(np.array(base), 0.9501, rng)
        for base in base_vectors
    ]
    clusters_df = cluster_embeddings(
        table(spark, enumerate([*base_vectors, *neighbours])),
        Search(window=64, recall=0.95),
    )
    assert clusters_df.filter("component_id = vec_id - 1000").count() >= 950


def test_recall_for_dense_clusters_in_opposite_directions(spark):
    rng = np.random.default_rng(4)
    direction = rng.normal(size=64)
    base_vectors = [
        make_vector_with_similarity(direction, sign * 0.89, rng)
        for sign in (1, -1)
        for _ in range(750)
    ]
    neighbours = [
        make_vector_with_similarity(np.array(base), 0.9501, rng)
        for base in base_vectors
    ]
    clusters_df = cluster_embeddings(
        table(spark, enumerate([*base_vectors, *neighbours, [1.0], [2.0]])),
        Search(window=32, recall=0.9),
    )
    assert clusters_df.filter("component_id = vec_id - 1500").count() >= 0.9 * 1500
    assert collect_sorted_rows(clusters_df.filter("vec_id >= 3000")) == [
        (3000, 1, 3000),
        (3001, 1, 3000),
    ]


def test_edge_counts_are_exact_for_clusters_much_larger_than_window(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK", 100)
    rng = np.random.default_rng(2)
    tight_centre, loose_centre, duplicate_vector = rng.normal(size=(3, 16))
    clustered_vectors = [
        make_vector_with_similarity(tight_centre, 0.999, rng) for _ in range(300)
    ] + [duplicate_vector.tolist()] * 300
    clustered_vectors += [
        make_vector_with_similarity(loose_centre, rng.uniform(0.975, 0.995), rng)
        for _ in range(400)
    ]
    vectors = dict(
        enumerate(
            [
                *clustered_vectors,
                *clustered_vectors[-20:],
                make_vector_with_similarity(duplicate_vector, 0.99, rng),
                *rng.normal(size=(200, 16)).tolist(),
            ]
        )
    )
    assert collect_sorted_rows(
        cluster_embeddings(table(spark, vectors.items()), Search(window=50))
    ) == brute_force.cluster_vectors(vectors)


def test_handles_edge_case_rows_and_transitive_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, math.nan],
    ] * 2
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(8)]
    vectors = dict(
        enumerate(
            [
                *invalid_vectors,
                *chain,
                [1.0, 0.0, 0.0],
                [3e38, 0.0, 3e37],
                [1e-44, 0.0, 0.0],
            ],
            start=-3,
        )
    )
    rows = [*vectors.items(), (12, vectors[12]), (None, chain[0])]
    assert collect_sorted_rows(
        cluster_embeddings(table(spark, rows))
    ) == brute_force.cluster_vectors(vectors)


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []
