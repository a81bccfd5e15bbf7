"""A vectorised, array-backed Aho-Corasick automaton that finds the longest token at each position of each word."""

from collections.abc import Mapping

import numpy as np


class TokenAutomaton:
    """Finds the tokens starting at each position by scanning words backwards and matching reversed tokens.

    States are numbered breadth-first, so a state's children are contiguous and sorted by byte. Each state stores its
    transitions in four 64-bit masks, and a child's index is derived from the popcount of the bits below its own.
    """

    def __init__(self, tokens: Mapping[bytes, int]):
        patterns = {text[::-1]: token for text, token in tokens.items()}
        prefixes = sorted(
            sorted({text[:end] for text in patterns for end in range(len(text) + 1)}),
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        failure_links, matches = [0], [-1]
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            failure_links.append(states[suffix])
            matches.append(patterns.get(prefix, matches[states[suffix]]))
        self._fallback = np.array(failure_links)
        self._match = np.array(matches)

        edges = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._masks = np.zeros(4 * len(prefixes), np.uint64)
        np.bitwise_or.at(
            self._masks, edges >> 6, np.uint64(1) << (edges & 63).astype(np.uint64)
        )
        self._first_child = 1 + np.searchsorted(edges >> 6, np.arange(len(self._masks)))

    def longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte within its word. ``offsets`` must delimit non-empty words."""
        longest = np.empty(len(data), np.int64)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        state = np.zeros(len(offsets) - 1, np.int64)
        while len(pos):
            byte = data[pos]
            mask_idx = 4 * state + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            mask = self._masks[mask_idx]
            has_child = (mask & bit) != 0
            child = self._first_child[mask_idx] + np.bitwise_count(mask & (bit - 1))
            state = np.where(has_child, child, self._fallback[state])
            longest[pos] = self._match[state]
            pos = pos - has_child
            active = np.flatnonzero(pos >= start)
            start = start[active]
            pos = pos[active]
            state = state[active]
        return longest
