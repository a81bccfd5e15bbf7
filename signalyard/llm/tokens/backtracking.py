"""Linear-time byte pair encoding that uses backtracking instead of applying merges.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its own text. The encoder
therefore greedily takes the longest token compatible with the previous one, and backtracks when there is none. Each
prefix has a unique encoding, so no position needs to be visited twice.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from signalyard.llm.tokens.automaton import TokenAutomaton

_NO_TOKEN = -1
_INFINITE_RANK = 2**62
_HASH_TABLE_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class BacktrackingEncoder:
    """Encodes a batch of words, vectorising each search step across all unfinished words."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        tokens = {text: token for text, token in vocabulary.items() if len(text) == 1}
        merge_rules = []
        for left, right in merges:
            if left + right in tokens or left not in tokens or right not in tokens:
                raise ValueError(
                    "every token must come from one merge of two earlier tokens"
                )
            tokens[left + right] = vocabulary[left + right]
            merge_rules.append((tokens[left + right], tokens[left], tokens[right]))
        if len(tokens) - len(merge_rules) != 256:
            raise ValueError("every byte must be a token")
        self._automaton = TokenAutomaton(tokens)

        token_table = np.full((5, max(tokens.values()) + 1), _NO_TOKEN)
        self._length, self._shorter, self._rank, self._left, self._right = token_table
        for text, token in tokens.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._length[token] = len(text)
            self._shorter[token] = next(
                (tokens[prefix] for prefix in prefixes if prefix in tokens), _NO_TOKEN
            )
        merged, left, right = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self._rank[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        order = np.argsort(left << 32 | right)
        self._merge_pairs = np.append((left << 32 | right)[order], _INFINITE_RANK)
        self._merge_ranks = np.append(order, _INFINITE_RANK)
        if not self._stay_apart(left, right, self._rank[merged]).all():
            raise ValueError(
                "earlier merges keep the halves of some token from ever meeting"
            )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets``, returning flat token ids and their per-word offsets."""
        longest = np.append(self._automaton.longest_tokens(data, offsets), _NO_TOKEN)
        token_by_end = np.full(len(longest), _NO_TOKEN)
        is_end = np.zeros(len(longest), bool)
        start, stop = offsets[:-1], offsets[1:]
        pos, prev_token, token = (
            start.copy(),
            np.full(len(start), _NO_TOKEN),
            longest[start],
        )
        while len(pos):
            end = pos + self._length[token]
            is_valid = token_by_end[end] == _NO_TOKEN
            to_check = np.flatnonzero(is_valid & (pos > start))
            is_valid[to_check] = self._compatible(prev_token[to_check], token[to_check])
            token_by_end[end[is_valid]], is_end[end[is_valid]] = token[is_valid], True
            pos, prev_token = np.where(is_valid, end, pos), np.where(
                is_valid, token, prev_token
            )
            token = np.where(is_valid, longest[end], self._shorter[token])

            active = np.flatnonzero(pos < stop)
            start, stop, pos, prev_token, token = (
                array[active] for array in (start, stop, pos, prev_token, token)
            )
            failed = np.flatnonzero(token == _NO_TOKEN)
            while len(failed):
                is_end[pos[failed]] = False
                pos[failed] -= self._length[prev_token[failed]]
                token[failed], prev_token[failed] = (
                    self._shorter[prev_token[failed]],
                    token_by_end[pos[failed]],
                )
                failed = failed[token[failed] == _NO_TOKEN]
        ends = np.flatnonzero(is_end)
        return token_by_end[ends].astype(np.int32), np.searchsorted(
            ends, offsets, side="right"
        )

    @cached_property
    def _pair_table(self) -> np.ndarray:
        """Hash table of token pairs with compatibility in the lowest bit. Filled lazily, as there are billions."""
        return np.full(2**_HASH_TABLE_BITS, -1)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        slots = (
            pairs.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - _HASH_TABLE_BITS)
        ).view(np.int64)
        entries = self._pair_table[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = pairs[misses] << 1 | self._stay_apart(
                left[misses], right[misses], np.full(len(misses), _INFINITE_RANK)
            )
            self._pair_table[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no earlier merge crosses each pair's boundary, undoing the merges on both sides latest first."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            merge_idx = np.searchsorted(self._merge_pairs, left << 32 | right)
            crosses = (self._merge_pairs[merge_idx] == left << 32 | right) & (
                self._merge_ranks[merge_idx] < rank_limit
            )
            is_compatible[active[crosses]] = False
            is_pending = ~crosses & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            active = active[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            undo_left = self._rank[left] > self._rank[right]
            # Equal-rank merges apply left to right, so a merge across the boundary precedes the same one on its right.
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible
