import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from kickstand.llm import pieces, queries
from kickstand.llm.corpus import resolve_tokenizer_path
from kickstand.operators.frames import create_small_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_prose,
    read_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def model(path):
    return pieces.PieceModel.parse(path.read_bytes())


def test_sample_corpus_token_ids_match_sentencepiece(spark, sample_dir, library):
    encoded = (
        (doc_id, library.encode(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = sorted(
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded
    )
    assert (
        collect_sorted_rows(queries.sentencepiece_encoding(spark, sample_dir))
        == expected
    )


def test_edge_case_token_ids_match_sentencepiece(model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(4000),
        *(" " * count + "the" + " " * count for count in range(70)),
    ]
    assert model.encode(texts).to_pylist() == library.encode(texts)


def test_decoding_random_token_ids_matches_sentencepiece(model, library):
    rng = Random(1)
    sequences = [
        [
            rng.randrange(rng.choice([3, 300, 32_000]))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(3000)
    ]
    assert model.decode(pa.array(sequences, pa.list_(pa.int32()))) == library.decode(
        sequences
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Build a synthetic vocabulary in the SentencePiece protobuf model format.
    rng = Random(2)
    vocab = sorted(
        {
            *"ab▁",
            *("".join(rng.choices("ab▁c", k=rng.randrange(2, 5))) for _ in range(60)),
        }
    )
    entries = [
        ("<unk>", 0, pieces.UNKNOWN),
        *((text, -rng.uniform(1, 9), pieces.NORMAL) for text in vocab),
    ]
    model_proto = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    )
    model = pieces.PieceModel.parse(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(rng.choices("aabb  cz", k=rng.randrange(14))) for _ in range(500)]
    # Compare sorted IDs: permutations of the same pieces tie, and SentencePiece's choice depends on float rounding.
    assert list(map(sorted, model.encode(texts).to_pylist())) == list(
        map(sorted, library.encode(texts))
    )


def test_edge_case_rows_round_trip(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (3, " é\n"),
        (3, " é\n"),
        (None, "no id"),
        (4, generate_prose(1, 1000) * 400),
        (5, "a▁b"),
    ]
    encoded_df = pieces.encode(documents(spark, rows).coalesce(1), path)
    assert collect_sorted_rows(
        encoded_df.filter("n_tokens = 0 OR NOT lossless").select("doc_id")
    ) == [(1,), (2,), (5,)]
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert collect_sorted_rows(pieces.decode(encoded_df, path)) == sort_rows(expected)
    assert collect_sorted_rows(pieces.encode(documents(spark, {}), path)) == []


def test_out_of_vocabulary_ids_decode_as_unknown(spark, path):
    encoded_df = create_small_df(
        spark,
        [(1, None), (2, [-1, None, 10**6])],
        "doc_id bigint, token_ids array<int>",
    )
    assert collect_sorted_rows(pieces.decode(encoded_df, path)) == [
        (1, ""),
        (2, pieces.UNKNOWN_TEXT * 3),
    ]
