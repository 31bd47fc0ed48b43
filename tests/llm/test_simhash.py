from itertools import combinations
from random import Random

import pytest

from kickstand.llm import queries, simhash
from kickstand.operators.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, read_rows


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    cluster_ids = brute_force.simhash_groups(texts)
    expected = [
        (doc_id, f"{brute_force.simhash(text):016x}", cluster_ids[doc_id])
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(queries.simhash_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_edge_case_fingerprints_match_brute_force(shingle_words):
    for text in [*EDGE_CASE_TEXTS, "One two", "a b c d", "x " * 100]:
        assert simhash.fingerprint(
            text.encode(), shingle_words
        ) % 2**64 == brute_force.simhash(text, shingle_words)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(1, 10**6), (2, 10**6), (2, 3), (3, 3), (5, 10**6)]
)
def test_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 2, 7, 20, 21, 31, 32, 33, 42, 43, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for _ in range(400)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed_df = create_small_df(
        spark,
        [[(value + 2**63) % 2**64 - 2**63] for value in fingerprints],
        "fingerprint bigint",
    )
    actual = {
        frozenset(value % 2**64 for value in edge)
        for edge in simhash.fingerprint_links(signed_df, max_distance).collect()
    }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_handles_edge_case_rows_and_large_duplicate_cluster(spark, no_broadcasts):
    long_text = generate_prose(1, 60_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: long_text,
        5: long_text.upper() + " end",
        -6: generate_prose(2, 30),
        7: generate_prose(3, 30),
    }
    texts |= {doc_id: generate_prose(2, 30) for doc_id in range(100, 700)}
    texts |= {
        doc_id: f"{generate_prose(4, 300)} {generate_prose(doc_id, 6)}"
        for doc_id in range(1000, 1060)
    }
    docs_df = documents(
        spark, [*texts.items(), (7, texts[7]), (7, "a lesser text"), (None, "no id")]
    )
    deduped_df = simhash.drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    representative_ids = sorted(set(brute_force.simhash_groups(texts).values()))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (doc_id, texts[doc_id]) for doc_id in representative_ids
    ]
    assert representative_ids[:4] == [-6, 1, 4, 7]


def test_handles_empty_input(spark):
    assert simhash.cluster_by_simhash(documents(spark, {})).collect() == []
