"""Count tokens without materializing them, by compiling a tokenizer into two deterministic transducers.

The *splitter* reads character classes and detects word starts. It has six states, so a chunk of text can be represented
as a small map from start state to end state. A parallel prefix scan composes the maps of progressively larger
chunks, which gives the state at every character in a logarithmic number of array operations.

The *counter* reads the bytes of a word, and each of its transitions carries the number of tokens that it emits. Its
states are sets of candidate encodings, and are compiled lazily on first use.

The counts match those of the `tokenizers` library for a byte-level BPE with an end-of-word suffix, without added
special tokens.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from kickstand.llm.batches import as_strings, lengths_to_offsets, make_text_udf
from kickstand.llm.merges import NO_TOKEN, TokenCompatibilityCache
from kickstand.llm.words import code_points, dictionary_encode_runs

# The counter's transition cache is cleared when it reaches this size (about 130 MB).
MAX_TRANSITIONS = 700_000
# Longer texts are scanned in chunks of about this many characters to bound the size of intermediate arrays.
STRETCH = 1 << 20

# The tokenizer configuration that the splitter implements.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_CLASSES = _SPACE, _NUMBER, _SIGN, _APOSTROPHE, _LETTER, _STMD, _RV, _L, _E = range(9)
_STATES = _BETWEEN, _IN_LETTERS, _IN_SIGNS, _AFTER_APOSTROPHE, _WANTS_E, _WANTS_L = (
    range(6)
)
_CONTRACTION_CLASSES = {"'": _APOSTROPHE, "stmd": _STMD, "rv": _RV, "l": _L, "e": _E}
# Splitter output flags: a word starts at the current character, or started at the previous one.
_BEGINS, _BEGAN_BEFORE = 1, 2
# End-of-word marker, added to the last byte of a word.
_WORD_END = 256
# The only character whose lowercase form is two characters.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_ASCII_SPACE = re.compile(r"\s", re.ASCII)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full `text`.

    The tokenizer file is read on the driver, and its vocabulary is broadcast. A special token appearing in a text
    counts as one token. Null text is treated as empty. Duplicate rows and rows with a null id are each
    counted. Empty input returns no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        CompiledTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    count_udf = make_text_udf(
        spark,
        lambda texts: pa.array(tokenizer.value.count(as_strings(texts))),
        "bigint",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf("text").alias("n_tokens")
    )


class CompiledTokenizer:
    """Transducers for one tokenizer file. Each Python worker compiles them once and caches them across tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if not (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and model.get("end_of_word_suffix")
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and not any(
                token["single_word"] or token["normalized"] for token in added_tokens
            )
        ):
            raise ValueError(
                "only lower-casing byte-level BPE tokenizers with word ends can be compiled"
            )
        self._definition = tokenizer_json
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    @cached_property
    def _transducers(self) -> tuple[_Alphabet, _Splitter, _TokenCounter]:
        return (
            _Alphabet(),
            _Splitter(),
            _TokenCounter(json.loads(self._definition)["model"]),
        )

    def count(self, texts: list[str]) -> np.ndarray:
        ordinary_texts, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts), strict=True
        )
        counts = (
            self._count_ordinary(
                [text if len(text) <= STRETCH else "" for text in ordinary_texts]
            )
            + special_counts
        )
        for row, text in enumerate(ordinary_texts):
            if len(text) > STRETCH:
                counts[row] += sum(
                    self._count_ordinary([chunk])[0]
                    for chunk in _split_into_chunks(text)
                )
        return counts

    def _count_ordinary(self, texts: list[str]) -> np.ndarray:
        alphabet, splitter, counter = self._transducers
        normalized = [alphabet.compose(text) + " " for text in texts]
        characters, classes = alphabet.read("".join(normalized))

        is_word_start = splitter.word_begins(classes)
        in_word = classes != _SPACE
        # Every word starts and ends in the counter's initial state, so each distinct word is processed only once.
        words, word_ids = dictionary_encode_runs(
            characters[in_word], np.flatnonzero(is_word_start[in_word])
        )
        token_counts = np.array(
            [counter.run(word.encode()) for word in words], dtype=np.int64
        )
        cumulative_counts = lengths_to_offsets(token_counts[word_ids.to_numpy()])
        word_offsets = np.searchsorted(
            np.flatnonzero(is_word_start),
            lengths_to_offsets([len(text) for text in normalized]),
        )
        return np.diff(cumulative_counts[word_offsets])


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split text into chunks at whitespace. Whitespace resets both transducers, so chunk counts can be summed."""
    start = 0
    while space := _ASCII_SPACE.search(text, start + STRETCH):
        yield text[start : space.end()]
        start = space.end()
    yield text[start:]


class _Alphabet:
    """Lookup tables for each character's lowercase form and character class.

    Entries are populated lazily from the tokenizer library, since Python may use a different Unicode version.
    """

    def __init__(self) -> None:
        self._lower = np.zeros(sys.maxunicode + 1, dtype="<u4")
        self._classes = np.full(sys.maxunicode + 1, len(_CLASSES), dtype=np.uint8)
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "removed", invert=True
        ).pre_tokenize_str

    @staticmethod
    def compose(text: str) -> str:
        normalized = (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        )
        return normalized.replace(_DOTTED_I, _DOTTED_I.lower())

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        char_codes = code_points(text).astype(np.intp)
        for code in np.unique(char_codes[self._classes[char_codes] == len(_CLASSES)]):
            lower = normalizers.Lowercase().normalize_str(chr(code))
            self._lower[code], self._classes[code] = ord(lower), self._class_of(lower)
        return self._lower[char_codes], self._classes[char_codes]

    def _class_of(self, character: str) -> int:
        for members, character_class in _CONTRACTION_CLASSES.items():
            if character in members:
                return character_class
        if not self._split(character):
            return _SPACE
        if len(self._split(f"a{character}")) == 1:
            return _LETTER
        return _SIGN if len(self._split(f"!{character}")) == 1 else _NUMBER


def _split_transition(state: int, character_class: int) -> tuple[int, int]:
    """Return the next state and output flags for one transition of the `SPLIT_PATTERN` automaton."""
    is_letter = character_class >= _LETTER
    is_symbol = character_class in (_SIGN, _APOSTROPHE)
    if state in (_WANTS_E, _WANTS_L):
        if character_class == (_E if state == _WANTS_E else _L):
            return _BETWEEN, 0
        next_state, flags = _split_transition(_IN_LETTERS, character_class)
        return next_state, flags | _BEGAN_BEFORE
    if state == _AFTER_APOSTROPHE and character_class in (_STMD, _RV, _L):
        return {_STMD: _BETWEEN, _RV: _WANTS_E, _L: _WANTS_L}[character_class], 0
    if is_letter:
        return _IN_LETTERS, 0 if state == _IN_LETTERS else _BEGINS
    if is_symbol and state in (_IN_SIGNS, _AFTER_APOSTROPHE):
        return _IN_SIGNS, 0
    if is_symbol:
        return (
            _AFTER_APOSTROPHE if character_class == _APOSTROPHE else _IN_SIGNS
        ), _BEGINS
    return _BETWEEN, 0 if character_class == _SPACE else _BEGINS


class _Splitter:
    """Word boundary detector. Indexes every possible chunk state map so that composing two is one table lookup."""

    def __init__(self) -> None:
        # A single character's state map is indexed by its character class.
        maps = [
            tuple(_split_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        for state_map in maps:
            extended_maps = (
                self._then(state_map, maps[char_class]) for char_class in _CLASSES
            )
            maps.extend(
                candidate
                for candidate in dict.fromkeys(extended_maps)
                if candidate not in maps
            )
        composed = [
            [maps.index(self._then(first, second)) for second in maps] for first in maps
        ]
        self._composed = np.array(composed, dtype=np.uint8)
        flags = [
            [
                _split_transition(prefix[_BETWEEN], char_class)[1]
                for char_class in _CLASSES
            ]
            for prefix in maps
        ]
        self._emitted = np.array(flags, dtype=np.uint8)

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def word_begins(self, classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a word. The text must end in a space."""
        flags = self._emitted[self._scan(np.roll(classes, 1)), classes]
        return (flags & _BEGINS | np.roll(flags, -1) & _BEGAN_BEFORE) != 0

    def _scan(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of the state maps: recurse on adjacent pairs, then fill even indices."""
        if len(chunks) < 2:
            return chunks
        prefixes = chunks.copy()
        prefixes[1::2] = self._scan(self._composed[chunks[:-1:2], chunks[1::2]])
        prefixes[2::2] = self._composed[prefixes[1:-1:2], chunks[2::2]]
        return prefixes


class _TokenCounter:
    """Byte-pair encoding as a deterministic transducer, built by weighted subset construction (Mohri, 1997).

    A candidate is a partially read token, stored as the previous token, its node in the vocabulary trie, and the number
    of preceding tokens not yet emitted. A state is the set of active candidates. Their minimum pending count is emitted
    immediately.
    """

    def __init__(self, model: dict) -> None:
        decode = _make_token_decoder(model["end_of_word_suffix"])
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ranks = {
            (decode(left), decode(right)): rank
            for rank, (left, right) in enumerate(pairs)
        }
        tokens = [decode(token) for token in model["vocab"]]
        self._size = len(tokens)
        self._neighbours = TokenCompatibilityCache(
            tokens, lambda left, right: ranks.get((left, right), inf)
        )

        # Trie edges and transducer transitions are both keyed by source << 9 | symbol.
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token_id, token in enumerate(tokens):
            node = 0
            for symbol in map(ord, token):
                node = self._children.setdefault(
                    node << 9 | symbol, len(self._children) + 1
                )
            self._token_at[node] = token_id
        self._forget()

    def _forget(self) -> None:
        self._states = [(NO_TOKEN, 0, 0)]
        self._numbers = {self._states[0]: 0}
        self._transitions: dict[int, int] = {}

    def run(self, word: bytes) -> int:
        """Count the tokens in a word. Each transition is packed as target state << 9 | emitted token count."""
        state = total = 0
        get_transition = self._transitions.get
        for symbol in (*word[:-1], word[-1] + _WORD_END):
            transition = get_transition(state | symbol)
            if transition is None:
                transition = self._compile(state >> 9, symbol)
                get_transition = self._transitions.get
            emitted = transition & 511
            total += emitted
            state = transition - emitted
        return total

    def _compile(self, state: int, symbol: int) -> int:
        candidates, completed = [], None
        packed = iter(self._states[state])
        for prev_token, node, pending in zip(packed, packed, packed, strict=True):
            if (child := self._children.get(node << 9 | symbol)) is not None:
                candidates += prev_token, child, pending
                token = self._token_at.get(child)
                if (
                    completed is None
                    and token is not None
                    and self._neighbours[prev_token * self._size + token]
                ):
                    completed = token, 0, pending + 1
        # Exactly one candidate completes at every byte, since every word prefix has exactly one encoding.
        candidates = (
            [NO_TOKEN, *completed[1:]]
            if symbol >= _WORD_END
            else [*candidates, *completed]
        )
        emitted = min(candidates[2::3])
        candidates[2::3] = [pending - emitted for pending in candidates[2::3]]

        is_cache_full = len(self._transitions) >= MAX_TRANSITIONS
        if is_cache_full:
            self._forget()
        next_state = tuple(candidates)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        transition = self._numbers[next_state] << 9 | emitted
        if not is_cache_full:
            self._transitions[state << 9 | symbol] = transition
        return transition


def _make_token_decoder(end_of_word_suffix: str):
    """Return a function that decodes a token from the tokenizer file into a string with one character per symbol."""
    # Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
    )

    def decode(token: str) -> str:
        if token == end_of_word_suffix or not token.endswith(end_of_word_suffix):
            return token.translate(byte_decoder)
        symbols = token.removesuffix(end_of_word_suffix).translate(byte_decoder)
        return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END)

    return decode
