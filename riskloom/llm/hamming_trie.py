"""Find pairs of 64-bit values within a small Hamming distance using a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIRS_PER_STEP = 1 << 17


class CompressedTries:
    """Path-compressed tries, one per contiguous bucket of `values`. Each bucket must be sorted and deduplicated.

    Nodes are numbered in level order, roots first. Each node stores the index of its `first` value, the number of bits
    after its common prefix (`open_bits`, 0 for a leaf), and its `left` child. The right child is `left + 1`.
    """

    def __init__(self, values: np.ndarray, bucket_starts: np.ndarray):
        self.values = values
        first = bucket_starts
        last = np.append(bucket_starts[1:], len(values)) - 1
        levels, n_nodes = [], 0
        while len(first):
            suffix_bits = _bit_length(values[first] ^ values[last])
            is_internal = suffix_bits > 0
            n_nodes += len(first)
            levels.append(
                (first, suffix_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            split = self._first_with_bit(first, last, suffix_bits[is_internal] - 1)
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.open_bits, self.left = map(np.concatenate, zip(*levels))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for values in the same bucket within Hamming distance `max_distance`.

        Any two values diverge at exactly one node, so the traversal starts from every pair of siblings. It runs
        depth-first to bound the number of pending pairs.
        """
        children = self.left[self.open_bits > 0]
        stack = [(children, children + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > PAIRS_PER_STEP:
                stack.extend(
                    zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
                )
                continue
            swap = self.open_bits[nodes_a] < self.open_bits[nodes_b]
            upper = np.where(swap, nodes_b, nodes_a)
            lower = np.where(swap, nodes_a, nodes_b)
            suffix_bits = self.open_bits[upper]
            distances = np.bitwise_count(
                (self.values[self.first[upper]] ^ self.values[self.first[lower]])
                >> suffix_bits
            )
            in_range = distances <= max_distance
            is_leaf = in_range & (suffix_bits == 0)
            is_internal = in_range & (suffix_bits > 0)
            if is_leaf.any():
                yield self.first[upper[is_leaf]], self.first[lower[is_leaf]]
            if is_internal.any():
                children = self.left[upper[is_internal]]
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.tile(lower[is_internal], 2),
                    )
                )

    def _first_with_bit(
        self, low: np.ndarray, high: np.ndarray, bit: np.ndarray
    ) -> np.ndarray:
        """Binary-search for the first index whose value has `bit` set. It must be clear at `low` and set at `high`."""
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_set = (self.values[middle] >> bit) & 1 == 1
            low = np.where(is_set, low, middle)
            high = np.where(is_set, middle, high)
        return high


def find_component_roots(
    values: np.ndarray, bucket_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each value's component, connecting same-bucket values within `max_distance`."""
    roots = np.arange(len(values))
    for left, right in CompressedTries(values, bucket_starts).close_pairs(max_distance):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)
