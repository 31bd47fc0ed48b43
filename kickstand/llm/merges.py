"""Byte-pair encoding (BPE) as a compatibility check on adjacent tokens, so an automaton can encode left to right.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields the
same two tokens (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from math import inf

# Sentinel for the predecessor of the first token.
NO_TOKEN = -1
# Maximum number of cached token pairs (about 40 MB).
PAIR_CACHE_SIZE = 500_000

# The rank of the next merge, and the first and last symbols before it is applied.
_MergeStep = tuple[float, str, str]


class TokenCompatibilityCache(dict):
    """Lazily computed cache of whether token `right` can follow token `left`, keyed by `left * len(tokens) + right`.

    `merge_rank` returns the rank of merging two symbols (lowest merges first), or infinity if they never merge.
    """

    def __init__(
        self, tokens: Sequence[str], merge_rank: Callable[[str, str], float]
    ) -> None:
        super().__init__()
        self._tokens = tokens
        self._rank = merge_rank
        self._histories: dict[int, list[_MergeStep]] = {}

    def __missing__(self, key: int) -> bool:
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        left, right = divmod(key, len(self._tokens))
        is_compatible = self[key] = bool(self._history(right)) and (
            left == NO_TOKEN or self._stay_apart(left, right)
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in order and return True if no merge across their boundary takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, last_symbol), (right_rank, first_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._rank(last_symbol, first_symbol)
            # Ties are broken in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, last_symbol = next(left_steps)
            else:
                right_rank, first_symbol, _ = next(right_steps)

    def _history(self, token_id: int) -> list[_MergeStep]:
        """Return the merge steps that build a token from its characters, or an empty list if it is unreachable."""
        if token_id not in self._histories:
            symbols, steps = list(self._tokens[token_id]), []
            while True:
                candidates = (
                    (self._rank(*pair), pos)
                    for pos, pair in enumerate(pairwise(symbols))
                )
                rank, pos = min(candidates, default=(inf, 0))
                steps.append((rank, symbols[0], symbols[-1]))
                if rank == inf:
                    break
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[token_id] = steps if len(symbols) == 1 else []
        return self._histories[token_id]
