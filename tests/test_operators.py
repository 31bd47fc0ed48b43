import random
from decimal import Decimal
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.operators import frames, graph
from kickstand.operators.folds import greatest, total
from kickstand.operators.frames import create_small_df
from kickstand.operators.narrowing import downcast_numeric_columns
from kickstand.operators.salting import (
    hot_keys,
    bloom_prefilter,
    lookup_join,
    with_group_totals,
)
from kickstand.operators.spelling import one_edit_links
from tests.compare import collect_sorted_rows
from tests.harness import get_query_plan, session_settings


def find_connected_components(edges) -> dict:
    """Map each non-isolated node to the smallest node in its component by merging sets."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def get_max_partition_share(df) -> float:
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(df.sparkSession, fixed_partitions_conf):
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def half_on_one_key(spark):
    return spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")


def test_lookup_join_broadcasts_small_table(spark, half_on_one_key):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(half_on_one_key, spark.range(1000).toDF("key"), "key")
    )


def test_lookup_join_salts_table_too_large_to_broadcast(
    spark, half_on_one_key, no_broadcasts
):
    joined_df = lookup_join(half_on_one_key, spark.range(1000).toDF("key"), "key")
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.25
    assert collect_sorted_rows(joined_df.select("id", "key")) == collect_sorted_rows(
        half_on_one_key
    )


def test_only_hot_keys_are_replicated(spark, half_on_one_key):
    salt_counts = hot_keys(half_on_one_key.select("key", F.lit(1)))
    assert salt_counts == {
        half_on_one_key.filter("key = 0").select(F.xxhash64("key")).first()[0]: 8
    }
    assert hot_keys(half_on_one_key.select("id", F.lit(1))) == {}


def test_left_lookup_join_distributes_null_keys_across_partitions(
    spark, half_on_one_key, no_broadcasts
):
    facts_df = half_on_one_key.withColumn("key", F.nullif("key", F.lit(0)))
    joined_df = lookup_join(
        facts_df,
        spark.range(1000).selectExpr("int(id) AS key", "-id AS value"),
        "key",
        "left",
    )
    assert get_max_partition_share(joined_df) < 0.3
    assert tuple(joined_df.agg(F.count("*"), F.count("value")).first()) == (
        40_000,
        20_000,
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(100_000),
        spark.range(0, 100_000, 10).selectExpr("int(id) AS id"),
        "id",
    )
    match_count, row_count = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count("*")
    ).first()
    assert match_count == 10_000 and row_count < 10_100


def test_group_totals_distribute_hot_key_across_partitions(
    half_on_one_key, no_broadcasts
):
    assert (
        get_max_partition_share(
            with_group_totals(half_on_one_key, ["key"], size=total(F.lit(1)))
        )
        < 0.1
    )


def test_group_totals_skip_salting_without_hot_keys(spark, no_broadcasts):
    uniform_df = spark.range(4000).selectExpr("id", "id div 2 AS key")
    assert "_salt" not in get_query_plan(
        with_group_totals(uniform_df, ["key"], size=total(F.lit(1)))
    )


def test_group_totals_are_correct_for_hot_null_key(half_on_one_key, no_broadcasts):
    df = half_on_one_key.withColumn("key", F.nullif("key", F.lit(0)))
    totals_df = with_group_totals(df, ["key"], size=total(F.lit(1)))
    assert collect_sorted_rows(totals_df.groupBy(F.isnull("key"), "size").count()) == [
        (False, 40, 20_000),
        (True, 20_000, 20_000),
    ]
    assert get_max_partition_share(totals_df) < 0.1


def test_group_totals_treat_null_as_a_key(spark):
    df = create_small_df(
        spark,
        [(None, 1), (None, 1), ("a", None), ("b", 2), ("b", 5)],
        "key string, n int",
    )
    assert collect_sorted_rows(
        with_group_totals(df, ["key"], sum=total("n"), high=greatest("n"))
    ) == [
        *[(None, 1, 2, 1)] * 2,
        *[("a", None, 0, None), ("b", 2, 7, 5), ("b", 5, 7, 5)],
    ]


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(90)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (9000, 9000)]
    components_df = graph.connected_components(
        create_small_df(spark, [*edges, (9001, None)], "a int, b int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        find_connected_components(edges).items()
    )


def test_connected_components_without_edges(spark):
    assert (
        graph.connected_components(create_small_df(spark, [], "a int, b int")).collect()
        == []
    )


def test_page_rank_converges_to_stationary_distribution(spark):
    edges = [(0, 1, 2), (0, 1, 1), (0, 2, 1), (1, 0, 5), (2, 3, 1)]
    num_nodes = 5
    damping = 0.5
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        damping * weights / weights.sum(axis=1, keepdims=True)
        + (1 - damping) / num_nodes
    )

    edges_df = create_small_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = graph.page_rank(spark.range(num_nodes).toDF("node"), edges_df, damping)
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 200)[0], rel=1e-9
    )


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(1)
    words = [
        "".join(letters)
        for length in (4, 5, 6)
        for letters in product("aб 🛴", repeat=length)
    ]
    long_text = "".join(rng.choices("xyz", k=3000))
    texts = ["", "q", "qw", "wq?", *rng.sample(words, 200)]
    texts += [
        long_text,
        long_text[:-1],
        long_text[:1500] + "!" + long_text[1500:],
        "!!" + long_text,
    ]

    links = collect_sorted_rows(
        one_edit_links(
            create_small_df(spark, enumerate(texts), "n int, text string"), "n", "text"
        )
    )
    brute_force_links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in links)
    assert find_connected_components(links) == find_connected_components(
        brute_force_links
    )


def test_downcast_selects_smallest_lossless_types(spark):
    columns = {
        "byte_edges": ("bigint", [-128, 127], "tinyint"),
        "over_byte": ("int", [128, None], "smallint"),
        "under_short": ("bigint", [-32769, 0], "int"),
        "long_edges": ("bigint", [-(2**63), 2**63 - 1], "bigint"),
        "no_integers": ("bigint", [None, None], "tinyint"),
        "halves": ("double", [1.5, 2.0], "float"),
        "tenth": ("double", [0.1, 1.0], "double"),
        "huge": ("double", [1e300, 1.0], "double"),
        "special": ("double", [float("nan"), float("-inf")], "float"),
        "no_floats": ("double", [None, None], "float"),
        "money": ("decimal(18,2)", [Decimal(1), None], "decimal(18,2)"),
    }
    schema = ", ".join(
        f"{name} {source_type}" for name, (source_type, _, _) in columns.items()
    )
    df = create_small_df(
        spark, zip(*(values for _, values, _ in columns.values()), strict=True), schema
    )
    result = downcast_numeric_columns(df)
    assert result.rows.dtypes == [
        (name, expected_type) for name, (_, _, expected_type) in columns.items()
    ]
    assert repr(result.rows.collect()) == repr(df.collect())
    assert result.columns == [
        (name, source_type, expected_type, values.count(None))
        for name, (source_type, values, expected_type) in columns.items()
        if name != "money"
    ]


@pytest.mark.parametrize(
    ("header", "action", "row"),
    [
        ("a b c", "by_name", (1, 2, 3)),
        ("b a c", "by_name", (2, 1, 3)),
        ("b a C", "by_position", (1, 2, 3)),
    ],
)
def test_align_columns(spark, header, action, row):
    df = create_small_df(spark, [(1, 2, 3)], "x int, y int, z int").toDF(
        *header.split()
    )
    aligned = frames.align_columns(df, ["a", "b", "c"])
    assert (
        aligned.action,
        aligned.rows.columns,
        collect_sorted_rows(aligned.rows),
    ) == (action, ["a", "b", "c"], [row])
    with pytest.raises(frames.ColumnCountError):
        frames.align_columns(df, ["a", "b"])


def test_fill_missing_preserves_empty_strings_and_leading_zeros(spark):
    df = create_small_df(
        spark, [(None, None), ("", 1), ("007", 2)], "code string, n int"
    )
    assert collect_sorted_rows(frames.fill_missing(df)) == [
        ("", 1),
        ("0", 0),
        ("007", 2),
    ]
