"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
import string
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np
import xxhash

Texts = Mapping[int, str | None]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").translate(_ASCII_LOWER))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def simhash_groups(texts: Texts, max_distance: int = 2) -> dict[int, int]:
    hashes = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )
    return find_connected_components(hashes, edges)


def find_duplicate_windows(
    texts: Texts, size: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Map the (doc_id, start) of each duplicate word window to that of its first occurrence."""
    first_seen, sources = {}, {}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        for start in range(len(words) - size + 1):
            source = first_seen.setdefault(
                tuple(words[start : start + size]), (doc_id, start)
            )
            if source != (doc_id, start):
                sources[doc_id, start] = source
    return sources


def kept_words(texts: Texts, size: int = 20) -> dict[int, list[str]]:
    duplicate_positions = {
        (doc_id, start + offset)
        for doc_id, start in find_duplicate_windows(texts, size)
        for offset in range(size)
    }
    return {
        doc_id: [
            word
            for pos, word in enumerate(split_on_whitespace(text))
            if (doc_id, pos) not in duplicate_positions
        ]
        for doc_id, text in texts.items()
    }


def matches(
    texts: Texts, items: Iterable[tuple], size: int = 10, slop: int = 0
) -> set[tuple]:
    """Return (doc_id, start, length, distance, item_id, item_start) for each match of a benchmark item window."""
    windows_by_first_word = {}
    for item_id, text in items:
        words = tokenize_for_index(text)
        for start in (
            range(max(len(words) - size + 1, 1))
            if words and item_id is not None
            else ()
        ):
            windows_by_first_word.setdefault(words[start], []).append(
                (item_id, start, words[start : start + size])
            )

    results = set()
    for doc_id, text in texts.items():
        words = tokenize_for_index(text)
        for start, word in enumerate(words):
            for item_id, item_start, window in windows_by_first_word.get(word, ()):
                if not slop and words[start : start + len(window)] != window:
                    continue
                distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, token in enumerate(words)
                            if token == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(window)
                )
                if distance <= slop:
                    results.add(
                        (doc_id, start, len(window), distance, item_id, item_start)
                    )
    return results


def cluster_vectors(
    vectors: Mapping[int, list | None], threshold: float = 0.95
) -> list[tuple[int, int, int]]:
    """Return (vec_id, degree, component_id) for each vector in the cosine similarity graph."""
    arrays = {
        vec_id: np.array(vector or [], dtype=np.float32).astype(float)
        for vec_id, vector in vectors.items()
    }
    unit_vectors = {
        vec_id: arr / np.linalg.norm(arr)
        for vec_id, arr in arrays.items()
        if np.isfinite(arr).all() and arr.any()
    }
    edges = []
    for dim in set(map(len, unit_vectors.values())):
        ids = np.array(
            [
                vec_id
                for vec_id, unit_vector in unit_vectors.items()
                if len(unit_vector) == dim
            ]
        )
        matrix = np.array([unit_vectors[vec_id] for vec_id in ids])
        edges += ids[np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))].tolist()
    degrees = dict(zip(*np.unique(edges, return_counts=True), strict=True))
    return sorted(
        (vec_id, degrees.get(vec_id, 0), component_id)
        for vec_id, component_id in find_connected_components(vectors, edges).items()
    )
