"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary scans the text once. At each position, its output links list the pieces
that end there, and each is used to update that position's best score (Viterbi). This is sufficient for unigram models.

BPE scores are merge ranks, so maximising their sum does not give the BPE encoding. For BPE models, a piece may only
extend a path if it is compatible with the path's last piece. This leaves a single path, whose ids match the output of
the SentencePiece library.
"""

from __future__ import annotations

import re
import struct
import sys
from array import array
from collections import defaultdict, deque
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kickstand.llm.batches import (
    as_strings,
    list_array,
    map_texts,
    lengths_to_offsets,
    ship_package,
)
from kickstand.llm.merges import NO_TOKEN, TokenCompatibilityCache
from kickstand.llm.words import code_points, dictionary_encode_runs

# Limits for the encoded word cache (about 40 MB). Longer words rarely repeat, so they are not cached.
WORD_CACHE_SIZE = 200_000
MAX_CACHED_WORD_LENGTH = 32
# Maximum number of failure-link traversals cached as direct transitions.
TRANSITION_CACHE_SIZE = 200_000

# Model format constants: the space marker, piece types, model types and unknown-character handling.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0

_PAIR_BITS = 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id`, `token_ids`, `n_tokens` and `lossless`.

    `lossless` is true if the ids decode to the original text. The model file is read on the driver and broadcast. No
    BOS or EOS token is added. Null text is treated as empty and produces no tokens. Duplicate rows and rows with a null
    id are each encoded. Empty input returns no rows. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        PieceModel.parse(Path(model_path).read_bytes())
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        originals = as_strings(batch["text"])
        ids = model.value.encode(originals)
        lossless = [
            text == original
            for text, original in zip(model.value.decode(ids), originals, strict=True)
        ]
        return [batch["doc_id"], ids, pc.list_value_length(ids), lossless]

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_texts(
        texts,
        encode_batch,
        "doc_id bigint, token_ids array<int>, n_tokens bigint, lossless boolean",
    )


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`.

    Control tokens produce no text, and null or out-of-vocabulary ids are treated as the unknown token. Each invalid
    UTF-8 byte is replaced with U+FFFD. A null array decodes to an empty string. Other columns are not read.
    """
    ship_package(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(
        PieceModel.parse(Path(model_path).read_bytes())
    )
    decode_udf = F.arrow_udf(
        lambda ids: pa.array(model.value.decode(ids), pa.string()), "string"
    )
    return encoded.select("doc_id", decode_udf("token_ids").alias("text"))


@dataclass
class PieceModel:
    """A parsed SentencePiece model. Each Python worker builds the automaton once and reuses it across tasks."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    has_byte_fallback: bool
    drops_first_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        # The integer keys are field numbers in the model's protobuf schema.
        model = _parse_protobuf_fields(content)
        entries = [_parse_singular_fields(entry) for entry in model[1]]
        trainer_spec, normalizer_spec = (
            _parse_singular_fields(b"".join(model[field])) for field in (2, 3)
        )
        types = [entry.get(3, NORMAL) for entry in entries]
        model_type = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24)
        if (
            model_type not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or set(types) - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no user-defined pieces are supported"
            )
        return cls(
            content,
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            types=types,
            is_bpe=model_type == BPE,
            has_byte_fallback=bool(trainer_spec.get(35)),
            drops_first_space=bool(
                normalizer_spec.get(3, True) or normalizer_spec.get(4, True)
            ),
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token ids, splitting at boundaries no piece spans and encoding each unique word once."""
        normalised = [self._normalizer.normalize(text) for text in texts]
        points = code_points("".join(normalised))
        offsets = lengths_to_offsets([len(text) for text in normalised])
        starts = self._encoder.word_starts(points, offsets)
        unique_words, indices = dictionary_encode_runs(points, starts)
        packed = [self._encoder[word] for word in unique_words]
        ids = list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(buf) // 4 for buf in packed]
        ).take(indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.pieces)),
            flat_ids,
            self.types.index(UNKNOWN),
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        raw_texts = pc.binary_join(
            list_array(self._surfaces.take(flat_ids), lengths), b""
        ).to_pylist()
        texts = []
        for text, row_ids in zip(
            raw_texts, np.split(flat_ids, np.cumsum(lengths)[:-1]), strict=True
        ):
            first_piece = next(
                (
                    self.pieces[piece_id]
                    for piece_id in row_ids
                    if self.types[piece_id] != CONTROL
                ),
                "",
            )
            texts.append(
                _decode_utf8(
                    text[1:]
                    if self.drops_first_space and first_piece.startswith(SPACE)
                    else text
                )
            )
        return texts

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        """The SentencePiece processor, used only to apply the model's normalisation rules."""
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _encoder(self) -> _WordEncoder:
        return _WordEncoder(self)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            return {
                NORMAL: piece.replace(SPACE, " "),
                UNKNOWN: UNKNOWN_TEXT,
                CONTROL: "",
            }[piece_type].encode()

        return pa.array(list(map(piece_to_bytes, self.pieces, self.types)), pa.binary())


class _Automaton:
    """Aho-Corasick automaton over the vocabulary.

    `longest[node]` is the longest piece that ends at a node, and `shorter[piece_id]` is that piece's output link.
    """

    def __init__(self, vocab: dict[str, int], size: int) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.longest = [NO_TOKEN]
        self._room = TRANSITION_CACHE_SIZE
        for piece, piece_id in vocab.items():
            node = 0
            for character in piece:
                node = self.moves[node].setdefault(character, len(self.moves))
                if node == len(self.moves):
                    self.moves.append({})
                    self.longest.append(NO_TOKEN)
            self.longest[node] = piece_id

        self.fallback = [0] * len(self.moves)
        self.shorter = [NO_TOKEN] * size
        queue = deque(self.moves[0].values())
        while queue:
            node = queue.popleft()
            for character, child in self.moves[node].items():
                self.fallback[child] = self.step(self.fallback[node], character)
                suffix_id = self.longest[self.fallback[child]]
                if self.longest[child] == NO_TOKEN:
                    self.longest[child] = suffix_id
                else:
                    self.shorter[self.longest[child]] = suffix_id
                queue.append(child)

    def step(self, node: int, character: str) -> int:
        while node and character not in self.moves[node]:
            node = self.fallback[node]
        return self.moves[node].get(character, 0)

    def learn_move(self, node: int, character: str) -> int:
        """Call `step` and cache the result as a direct transition, unless the cache is full."""
        target = self.step(node, character)
        if target and self._room:
            self.moves[node][character], self._room = target, self._room - 1
        return target


class _WordEncoder(dict):
    """Lazily computed cache that maps normalised words to packed token ids."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        entries = list(enumerate(zip(model.pieces, model.types, strict=True)))
        vocab = {
            piece: index
            for index, (piece, piece_type) in entries
            if piece_type == NORMAL
        }
        self._model = model
        self._automaton = _Automaton(vocab, len(entries))
        self._lengths = [len(piece) for piece in model.pieces]
        self._byte_ids = {
            int(piece[3:5], 16): index
            for index, (piece, piece_type) in entries
            if piece_type == BYTE
        }
        self._unknown_id = model.types.index(UNKNOWN)
        self._unknown_score = (
            min(model.scores[index] for index in vocab.values()) - UNKNOWN_PENALTY
        )
        ranks = {piece: -model.scores[index] for piece, index in vocab.items()}
        self._neighbours = TokenCompatibilityCache(
            model.pieces, lambda left, right: ranks.get(left + right, inf)
        )

        inner_pairs = code_points(
            "".join(left + right for piece in vocab for left, right in pairwise(piece))
        )
        self._is_inner_pair = np.zeros(1 << _PAIR_BITS, dtype=bool)
        self._is_inner_pair[_pair_hashes(inner_pairs)[::2]] = True
        self._is_piece = np.zeros(sys.maxunicode + 1, dtype=bool)
        self._is_piece[[ord(piece) for piece in vocab if len(piece) == 1]] = True

    def word_starts(self, points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that no piece spans. A hash collision only makes a word longer than necessary."""
        is_joined = self._is_inner_pair[_pair_hashes(points)]
        if not self._model.has_byte_fallback:
            # A run of unknown characters becomes one token.
            is_joined |= ~(self._is_piece[points[:-1]] | self._is_piece[points[1:]])
        is_start = np.concatenate([[True], ~is_joined, [True]])
        is_start[text_offsets] = True
        return np.flatnonzero(is_start[: len(points)])

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._trace_back(word, self._best_last_pieces(word))).tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= WORD_CACHE_SIZE:
                self.clear()
            self[word] = ids
        return ids

    def _best_last_pieces(self, word: str) -> list[int]:
        """Return the last piece id on the best path for each prefix, or `NO_TOKEN` for an unknown character."""
        automaton = self._automaton
        compatibility = self._neighbours
        is_bpe = self._model.is_bpe
        transitions = automaton.moves
        longest_match = automaton.longest
        output_links = automaton.shorter
        scores = self._model.scores
        lengths = self._lengths
        vocab_size = len(self._lengths)
        best_scores = [0.0]
        backpointers = [NO_TOKEN]
        node = 0
        for character in word:
            node = transitions[node].get(character) or automaton.learn_move(
                node, character
            )
            score = -inf
            best_id = NO_TOKEN
            piece_id = longest_match[node]
            while piece_id != NO_TOKEN:
                start = -lengths[piece_id]
                if (
                    not is_bpe
                    or compatibility[backpointers[start] * vocab_size + piece_id]
                ):
                    if (
                        candidate_score := best_scores[start] + scores[piece_id]
                    ) > score:
                        score, best_id = candidate_score, piece_id
                    # No piece is shorter than one character, and under BPE at most one piece is compatible.
                    if is_bpe or start == -1:
                        break
                piece_id = output_links[piece_id]
            else:
                if best_scores[-1] + self._unknown_score > score:
                    score = best_scores[-1] + self._unknown_score
                    best_id = NO_TOKEN
            best_scores.append(score)
            backpointers.append(best_id)
        return backpointers

    def _trace_back(self, word: str, backpointers: list[int]) -> list[int]:
        ids, end = [], len(word)
        while end:
            if (piece_id := backpointers[end]) != NO_TOKEN:
                ids.append(piece_id)
                end -= self._lengths[piece_id]
                continue
            end -= 1
            if self._model.has_byte_fallback:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]


def _pair_hashes(points: np.ndarray) -> np.ndarray:
    # Fibonacci hashing: 2 ** 32 divided by the golden ratio spreads small values over the high bits.
    multiplier = np.uint32(0x9E3779B1)
    return (points[:-1] * multiplier + points[1:]) * multiplier >> 32 - _PAIR_BITS


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints and bytes for other wire types."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        key, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(key, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
