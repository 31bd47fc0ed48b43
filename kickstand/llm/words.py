"""Vectorised tokenisation of text batches into flat word arrays. Words are split on ASCII whitespace."""

from __future__ import annotations

from codecs import utf_32_le_decode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kickstand.llm.batches import lengths_to_offsets

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    spellings: pa.BinaryArray
    hashes: np.ndarray
    # The source row index of each word, and the offset of each text's first word.
    rows: np.ndarray
    offsets: np.ndarray

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word. Only the hashes at `gram_starts` are valid."""
        hashes = self.hashes.copy()
        for shift in range(1, length):
            hashes *= _MIX
            hashes[:-shift] += self.hashes[shift:]
        return hashes

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of `length` words that fit within a single text."""
        return np.flatnonzero(
            np.arange(len(self.rows)) + length <= self.offsets[1:][self.rows]
        )


def split_words(texts: pa.Array) -> WordBatch:
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    tokens = tokens.filter(is_word)
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return WordBatch(
        tokens, vocab_hashes[encoded.indices.to_numpy()], row_indices, offsets
    )


def row_scoped_hashes(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Mix the row index into each hash, so that equal values match only within the same row."""
    return hashes.view(np.uint64) + row_indices.astype(np.uint64) * _MIX


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def dictionary_encode_runs(
    points: np.ndarray, starts: np.ndarray
) -> tuple[list[str], pa.Array]:
    """Split code points into runs at `starts`. Return the distinct runs and each run's dictionary index."""
    byte_offsets = np.append(starts, len(points)) * points.itemsize
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(points)],
    )
    encoded = runs.dictionary_encode()
    return [
        utf_32_le_decode(run)[0]
        for run in encoded.dictionary.to_numpy(zero_copy_only=False)
    ], encoded.indices
