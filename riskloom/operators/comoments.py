"""Per-partition aggregation for `correlation`: co-moments of every column pair, over pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCHEMA = "a int, b int, n long, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum below this fraction of the raw sum indicates catastrophic cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-6


class Comoments(NamedTuple):
    """Square co-moment matrices. Entry `[a, b]` of `mean` and `squares` describes column `a` where `b` is also non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate batches with a single array column into one `SCHEMA` row per pair of array positions."""
    batch_moments = (
        _compute_comoments(_batch_to_matrix(batch))
        for batch in batches
        if batch.num_rows
    )
    first = next(batch_moments, None)
    if first is None:
        return
    merged = reduce(_merge_comoments, batch_moments, first)
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(merged.n), k=1))
    yield pa.RecordBatch.from_pydict(
        {
            "a": a,
            "b": b,
            "n": merged.n[a, b].astype(np.int64),
            "mean_a": merged.mean[a, b],
            "mean_b": merged.mean[b, a],
            "squares_a": merged.squares[a, b],
            "squares_b": merged.squares[b, a],
            "products": merged.products[a, b],
        }
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch.column(0)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(batch.num_rows, -1)
    )


def _compute_comoments(rows: np.ndarray) -> Comoments:
    """Compute co-moments, shifting each column by one of its own values so constant columns yield exact zeros."""
    moments, imprecise_mask = _compute_shifted_comoments(rows)
    valid_mask = ~np.isnan(rows)
    for a, b in np.argwhere(np.triu(imprecise_mask | imprecise_mask.T, k=1)):
        pair_moments, _ = _compute_shifted_comoments(
            rows[np.ix_(valid_mask[:, a] & valid_mask[:, b], [a, b])]
        )
        for full_matrix, pair_matrix in zip(moments, pair_moments):
            full_matrix[a, b], full_matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
    return moments


def _compute_shifted_comoments(rows: np.ndarray) -> tuple[Comoments, np.ndarray]:
    valid_mask = ~np.isnan(rows)
    shift = np.nan_to_num(rows[valid_mask.argmax(axis=0), np.arange(rows.shape[1])])
    shifted = np.where(valid_mask, rows - shift, 0.0)
    weights = valid_mask.astype(float)
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = np.square(shifted).T @ weights
    shifted_mean = sums / np.maximum(n, 1)
    squares = raw_squares - sums * shifted_mean
    moments = Comoments(
        n,
        shift[:, None] + shifted_mean,
        squares,
        shifted.T @ shifted - sums * shifted_mean.T,
    )
    return moments, squares < raw_squares * _CANCELLATION_THRESHOLD


def _merge_comoments(left: Comoments, right: Comoments) -> Comoments:
    """Merge two sets of co-moments using the pairwise update of Chan, Golub and LeVeque."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return Comoments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )
