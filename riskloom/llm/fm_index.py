"""An FM-index over one shard of passages (Ferragina and Manzini, 2000), with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets, run_start_mask

NO_OCCURRENCE = np.iinfo(np.int64).max


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<i8")
        self.ones_before = lengths_to_offsets(
            np.bitwise_count(self.words.view(np.uint64))
        ).astype(np.int32)
        self.zeros = len(bits) - int(self.ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & ~(-1 << (positions & 63))
        )


class WaveletTree:
    """An entropy-compressed sequence in which a symbol with relative frequency p has a code of ceil(-log2 p) bits.

    Each tree level is a single bit vector, ordered with left children before right children and leaves last
    (Claude, Navarro and Ordóñez, 2015). Every symbol from 0 to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self.depths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.int8
        )
        self.codes = _build_prefix_codes(self.depths)
        self.levels = []
        self.leaf_starts = np.zeros(len(counts), np.int64)
        while len(symbols):
            bits = (self.codes >> len(self.levels) & 1).astype(bool)[symbols]
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
            n_internal = counts[self.depths > len(self.levels)].sum()
            leaf_offsets = n_internal + np.flatnonzero(
                run_start_mask(symbols[n_internal:])
            )
            self.leaf_starts[symbols[leaf_offsets]] = leaf_offsets
            symbols = symbols[:n_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in `positions[:, i]`."""
        depth_order = np.argsort(-self.depths[symbols], kind="stable")
        symbols = symbols[depth_order]
        positions = positions.take(depth_order, axis=1)
        codes = self.codes[symbols]
        active_counts = len(symbols) - np.cumsum(np.bincount(self.depths[symbols]))
        for depth, (level, n_active) in enumerate(zip(self.levels, active_counts[:-1])):
            active_positions = positions[:, :n_active]
            ones = level.rank(active_positions)
            active_positions -= ones
            active_positions += (codes[:n_active] >> depth & 1) * (
                level.zeros + ones - active_positions
            )
        ranks = np.empty_like(positions)
        ranks[:, depth_order] = positions - self.leaf_starts[symbols]
        return ranks


class RangeMinimumTree:
    """A segment tree in which each level holds the pairwise minima of the level below."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self.levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range [low, high) contains a value below its threshold."""
        found = np.zeros(len(low), bool)
        active_ranges = np.arange(len(low))
        is_pending = low < high
        for values in self.levels:
            pending = np.flatnonzero(is_pending)
            if not len(pending):
                break
            active_ranges = active_ranges[pending]
            low = low[pending]
            high = high[pending]
            found[active_ranges] = is_below = (
                np.minimum(values[low], values[high - 1]) < thresholds[active_ranges]
            )
            low, high = (low + 1) >> 1, high >> 1
            is_pending = ~is_below & (low < high)
        return found


class FMIndex:
    """An index over passages of `word_ids`, where `origins` gives each word's position in the full corpus.

    Stores the Burrows-Wheeler transform and the corpus position of each suffix, but not the passages themselves.
    """

    def __init__(self, word_ids: np.ndarray, lengths: np.ndarray, origins: np.ndarray):
        ends = np.cumsum(lengths)
        text = np.insert(word_ids + 1, ends, 0)
        suffix_array = _build_suffix_array(text)
        self.smaller = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffix_array - 1])
        self.origins = RangeMinimumTree(
            np.insert(origins, ends, NO_OCCURRENCE)[suffix_array]
        )

    def matching_statistics(
        self,
        word_ids: np.ndarray,
        origins: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest span ending at each of `ends` that is indexed at an earlier corpus position.

        Backward search extends each match to the left, up to `max_lengths`, which must be at least 1.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.tile([[0], [self.smaller[-1]]], len(ends))
        while len(active):
            starts = ends[active] - lengths[active] - 1
            symbols = word_ids[starts] + 1
            intervals = self.smaller[symbols] + self.transform.rank(symbols, intervals)
            matched = self.origins.any_below(*intervals, origins[starts])
            lengths[active] += matched
            extendable = np.flatnonzero(
                matched & (lengths[active] < max_lengths[active])
            )
            active = active[extendable]
            intervals = intervals.take(extendable, axis=1)
        return lengths


def _build_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Build prefix codes of the given lengths, least significant bit first, with leaves last on each level."""
    internal_counts = [1]
    nodes = np.zeros(len(depths), np.int64)
    for depth, n_leaves in enumerate(np.bincount(depths)[1:], 1):
        internal_counts.append(2 * internal_counts[-1] - n_leaves)
        nodes[depths == depth] = internal_counts[-1] + np.arange(n_leaves)
    codes = np.zeros(len(depths), np.int64)
    for depth in reversed(range(depths.max())):
        is_right = (depths > depth) & (nodes >= internal_counts[depth])
        nodes -= is_right * internal_counts[depth]
        codes |= is_right << depth
    return codes


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Zero terminators get distinct keys, so comparisons never cross passages."""
    positions = np.arange(len(text))
    keys = np.where(text == 0, positions - len(text), text)
    suffixes = positions
    ranks = np.empty(len(text), np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return suffixes
        ranks[suffixes] = sorted_ranks = np.cumsum(is_new_key)
        keys = sorted_ranks << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        prefix_length *= 2
