"""Merge a feature's pre-bins into the bins that maximise information value.

This runs inside Spark tasks on a few dozen counts per feature. The problem is defined in Navas-Palencia, "Optimal
binning: mathematical programming formulation" (arXiv:2001.08025). Because bins are contiguous ranges of pre-bins and
the trend only constrains adjacent bins, dynamic programming solves it exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

# Direction of the default rate in each successive segment of a trend: 1 is increasing and -1 is decreasing.
TRENDS = {"ascending": (1,), "descending": (-1,), "peak": (1, -1), "valley": (-1, 1)}

# With the `auto` trend, a peak or valley must beat the best monotonic information value by this factor to be chosen.
TREND_REVERSAL_GAIN_RATIO = 1.1

# Small penalty that breaks information value ties in favour of fewer bins.
_COST_PER_BIN = 1e-12

# In the arrays after `cuts`, the first element is the null bin, followed by one element per regular bin.
FEATURE_SCHEMA = """feature string, cuts array<double>, n array<long>, events array<long>, woe array<double>,
    iv array<double>, encoded_iv double, varies boolean"""
EMPTY_FEATURE_BINS = dict(
    cuts=[],
    n=[0, 0],
    events=[0, 0],
    woe=[0, 0],
    iv=[0.0, 0.0],
    encoded_iv=0.0,
    varies=False,
)


def fit_feature_bins(
    histogram: pd.DataFrame, min_share: float, trend: str, missing_woe: float
) -> pd.DataFrame:
    """Fit bins to one feature's histogram and return a single row matching `FEATURE_SCHEMA`."""
    histogram = histogram.sort_values("prebin", na_position="last")
    n_prebins = int(histogram["prebin"].count())
    n, events, min_values, max_values = (
        histogram[name].to_numpy() for name in ("n", "events", "lowest", "highest")
    )
    search = BinSearch(int(n.sum()), int(events.sum()), min_share, trend)

    starts = search.best_starts(n[:n_prebins], events[:n_prebins])
    n, events = (
        np.append(counts[n_prebins:].sum(), merge(counts[:n_prebins], starts))
        for counts in (n, events)
    )
    woe, iv = search.evidence(n, events)
    record = {
        "feature": histogram["feature"].iloc[0],
        "cuts": [
            _midpoint_cut(max_values[start - 1], min_values[start])
            for start in starts[1:]
        ],
        "n": n,
        "events": events,
        "woe": woe,
        "iv": iv,
        "encoded_iv": search.information_of_codes(
            np.append(missing_woe, woe[1:]), n, events
        ),
        "varies": bool(n_prebins and min_values[0] < max_values[n_prebins - 1]),
    }
    return pd.DataFrame([record])


@dataclass(frozen=True)
class BinSearch:
    """Optimal bin search for a dataset of `rows` rows, including nulls, of which `events` are defaults."""

    rows: int
    events: int
    min_share: float
    trend: str = "auto"

    def evidence(
        self, n: np.ndarray, events: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bin's weight of evidence and information value. Both are 0 if the bin lacks either class."""
        has_both_classes = (events > 0) & (events < n)
        good_share = np.where(
            has_both_classes, (n - events) / max(self.rows - self.events, 1), 1.0
        )
        bad_share = np.where(has_both_classes, events / max(self.events, 1), 1.0)
        woe = np.log(good_share / bad_share)
        return woe, (good_share - bad_share) * woe

    def best_starts(self, n: np.ndarray, events: np.ndarray) -> list[int]:
        """Return each optimal bin's first pre-bin index. A bin needs `min_share` of all rows unless it is the only one."""
        min_rows = max(1, math.ceil(Fraction(str(self.min_share)) * self.rows))
        bin_sizes = _compute_range_sums(n)
        event_counts = _compute_range_sums(events)
        feasible = bin_sizes >= min_rows
        if not (feasible[0] & feasible[:, -1]).any():
            return [0]

        gains = np.where(
            feasible, self.evidence(bin_sizes, event_counts)[1] - _COST_PER_BIN, -np.inf
        )
        rates = event_counts / np.maximum(bin_sizes, 1)
        if self.trend != "auto":
            return _find_best_binnings(gains, rates, TRENDS[self.trend])[-1][1]
        ascending, peak = _find_best_binnings(gains, rates, TRENDS["peak"])
        descending, valley = _find_best_binnings(gains, rates, TRENDS["valley"])
        monotonic = max(ascending, descending)
        unimodal = max(peak, valley)
        return (
            unimodal[1]
            if unimodal[0] > max(monotonic[0], 0) * TREND_REVERSAL_GAIN_RATIO
            else monotonic[1]
        )

    def information_of_codes(
        self, encoded_values: np.ndarray, n: np.ndarray, events: np.ndarray
    ) -> float:
        """Return the information value after re-binning a feature that equals `encoded_values[i]` in `n[i]` rows."""
        rank = np.unique(encoded_values, return_inverse=True)[1]
        n = np.bincount(rank, n)
        events = np.bincount(rank, events)
        starts = self.best_starts(n, events)
        return float(self.evidence(merge(n, starts), merge(events, starts))[1].sum())


def merge(counts: np.ndarray, starts: list[int]) -> np.ndarray:
    """Sum pre-bin counts into bin counts. Returns a single empty bin if there are no pre-bins."""
    return np.add.reduceat(np.append(counts, 0), starts)


def _midpoint_cut(lower: float, upper: float) -> float:
    """Return the midpoint, or `upper` if no double lies in between. Values equal to a cut go in the upper bin."""
    midpoint = lower / 2 + upper / 2
    return midpoint if lower < midpoint <= upper else upper


def _compute_range_sums(counts: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry `[start, end]` sums the pre-bins from `start` (inclusive) to `end` (exclusive)."""
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    return prefix_sums[None, :] - prefix_sums[:, None]


def _find_best_binnings(
    gains: np.ndarray, rates: np.ndarray, directions: tuple[int, ...]
) -> list[tuple[float, list[int]]]:
    """For each trend segment, return the total gain and bin starts of the best binning that uses no later segment.

    `best_gain[segment, start, end]` is the maximum gain over pre-bins `[0, end)` when the last bin begins at `start`.
    """
    n_prebins = len(gains) - 1
    signed_rates = np.array(directions)[:, None, None] * rates
    best_gain = np.full(signed_rates.shape, -np.inf)
    best_gain[:, 0] = gains[0]
    backpointers = np.zeros(signed_rates.shape, dtype=int)
    for start in range(1, n_prebins):
        prefix_gain = np.maximum.accumulate(best_gain[:, :start, start])[:, :, None]
        follows_trend = (
            signed_rates[:, :start, start, None] < signed_rates[:, None, start, start:]
        )
        candidates = np.where(follows_trend, prefix_gain, -np.inf)
        backpointers[:, start, start:] = candidates.argmax(axis=1)
        best_gain[:, start, start:] = candidates.max(axis=1) + gains[start, start:]

    binnings = []
    for last_segment in range(len(directions)):
        total_gains = best_gain[: last_segment + 1, :, n_prebins].max(axis=0)
        segment = last_segment
        end = n_prebins
        starts = [int(total_gains.argmax())]
        while start := starts[0]:
            segment = best_gain[: segment + 1, start, end].argmax()
            starts.insert(0, int(backpointers[segment, start, end]))
            end = start
        binnings.append((float(total_gains.max()), starts))
    return binnings
