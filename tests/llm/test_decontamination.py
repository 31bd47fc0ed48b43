import hashlib
from random import Random

import pytest

from kickstand.llm import queries
from kickstand.llm.decontamination import PositionalIndex
from kickstand.operators.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.harness import run_and_record_plans
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_rows,
    add_conflicting_columns,
)


def benchmark(spark, items):
    return add_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def test_sample_corpus_matches_brute_force_without_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    matches = brute_force.matches(
        texts, read_rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        doc_matches = [match for match in matches if match[0] == doc_id]
        matched_positions = {
            start + offset
            for _, start, length, *_ in doc_matches
            for offset in range(length)
        }
        item_ids = sorted({str(match[4]) for match in doc_matches})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(brute_force.tokenize_for_index(text)),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    result_df, plans = run_and_record_plans(
        lambda: queries.benchmark_contamination(spark, data_dir)
    )
    assert matches and collect_sorted_rows(result_df) == expected
    assert not [plan for plan in plans if "Python" in plan or "Arrow" in plan]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_with_small_vocabulary(spark, no_broadcasts, slop):
    rng = Random(slop)

    def generate_text(word_limit: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(rng.randrange(word_limit))
        )

    texts = {doc_id: generate_text(60) for doc_id in range(60)}
    items = [
        *((item_id, generate_text(9)) for item_id in range(12)),
        (20, "b"),
        (21, "a a a a a"),
        (22, "a unseen b"),
    ]
    matches_df = PositionalIndex.build(documents(spark, texts)).matches(
        benchmark(spark, items), 4, slop
    )
    assert collect_sorted_rows(matches_df) == sorted(
        brute_force.matches(texts, items, 4, slop)
    )


def test_reopened_index_handles_edge_case_rows(spark, tmp_path):
    item_text = generate_prose(1, 12)
    words = item_text.split()
    texts = {
        1: None,
        2: f"{generate_prose(2, 100_000)} {item_text.upper()}!",
        3: " ".join(words[:9]),
        4: "-".join(words[1:11]),
        5: "?",
    }
    docs_df = documents(
        spark,
        [
            *texts.items(),
            (4, texts[4]),
            (None, item_text),
            (6, " ".join(EDGE_CASE_TEXTS)),
        ],
    )
    benchmark_df = benchmark(
        spark,
        [
            (10, item_text),
            (10, item_text),
            (9, " ".join(words[:10])),
            (None, "a"),
            (7, None),
            (8, "..."),
        ],
    )
    index = PositionalIndex(
        docs_df, PositionalIndex.build(docs_df, f"{tmp_path}/index").path
    )
    edge_case_word_count = len(
        brute_force.tokenize_for_index(" ".join(EDGE_CASE_TEXTS))
    )
    assert collect_sorted_rows(index.contamination(benchmark_df)) == [
        *[
            (1, 0, 0, []),
            (2, 100_012, 12, [9, 10]),
            (3, 9, 0, []),
            (4, 10, 10, [10]),
            (5, 0, 0, []),
        ],
        (6, edge_case_word_count, 0, []),
    ]
    assert collect_sorted_rows(
        index.clean_documents(benchmark_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id IN (1, 3, 5, 6)"))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted_rows(
            PositionalIndex.build(documents(spark, {})).contamination(
                benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
    assert collect_sorted_rows(
        PositionalIndex.build(documents(spark, {1: "a"})).contamination(
            benchmark(spark, [])
        )
    ) == [(1, 1, 0, [])]
