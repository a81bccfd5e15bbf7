"""An array-backed binary trie for Hamming distance search over 64-bit keys."""

from collections.abc import Iterator

import numpy as np

KEY_BITS = 64
_PREFIX_MASKS = np.array(
    [2**KEY_BITS - 2 ** (KEY_BITS - depth) for depth in range(KEY_BITS + 1)], np.uint64
)
_PAIRS_PER_BATCH = 2**17


class BinaryTrie:
    """A path-compressed binary trie over a non-empty array of sorted, distinct keys.

    Attributes:
        first: Index of the first key in each node's subtree. Node 0 is the root.
        depth: Common prefix length of each node's keys, in bits; 64 for a leaf.
        child: Index of each internal node's 0-bit child. The 1-bit child is at the next index.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        levels, n_nodes = [], 1
        first = np.array([0])
        last = np.array([len(keys) - 1])
        while len(first):
            depth = _common_prefix_length(keys[first], keys[last])
            is_internal = depth < KEY_BITS
            levels.append((first, depth, n_nodes + 2 * (np.cumsum(is_internal) - 1)))
            first = first[is_internal]
            last = last[is_internal]
            split = np.searchsorted(
                keys, keys[last] & _PREFIX_MASKS[depth[is_internal] + 1]
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
            n_nodes += len(first)
        self.first, self.depth, self.child = map(np.concatenate, zip(*levels))

    def close_pairs(
        self, budget: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join the trie and yield the indices of matching keys in batches, each pair once.

        ``budget[d]`` is the maximum Hamming distance over the first ``d`` bits. Every pair within budget at all depths
        is returned, and no returned pair exceeds ``budget[64]``. The shallower node of a pair is expanded first, and
        the pair is pruned as soon as its prefixes exceed the budget. The search is depth-first over batches of node
        pairs, so memory use is independent of the number of pairs.
        """
        # The paths to any two keys diverge at exactly one node, which uses one bit of the budget.
        internal_nodes = np.flatnonzero(self.depth < KEY_BITS)
        left_children = self.child[
            internal_nodes[budget[self.depth[internal_nodes] + 1] > 0]
        ]
        stack = [(left_children, left_children + 1)]
        prefixes = self.keys[self.first]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            swap = self.depth[left] > self.depth[right]
            shallow = np.where(swap, right, left)
            deep = np.where(swap, left, right)
            depth = self.depth[shallow]
            in_budget = (
                np.bitwise_count(
                    (prefixes[shallow] ^ prefixes[deep]) & _PREFIX_MASKS[depth]
                )
                <= budget[depth]
            )
            if (is_match := in_budget & (depth == KEY_BITS)).any():
                yield self.first[shallow[is_match]], self.first[deep[is_match]]
            if (should_expand := in_budget & ~is_match).any():
                children = self.child[shallow[should_expand]]
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.tile(deep[should_expand], 2),
                    )
                )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> np.uint64(shift)
    return KEY_BITS - np.bitwise_count(diff_bits).astype(np.int64)
