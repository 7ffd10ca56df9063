"""Brute-force reference implementations for verifying the library's learning algorithms."""

from itertools import combinations, groupby

import numpy as np


def information_value(row_counts, event_counts, total_rows, total_events):
    iv = 0.0
    for row_count, bad_count in zip(row_counts, event_counts):
        if 0 < bad_count < row_count:
            good_share = (row_count - bad_count) / (total_rows - total_events)
            bad_share = bad_count / total_events
            iv += (good_share - bad_share) * np.log(good_share / bad_share)
    return iv


def trend_directions(row_counts, event_counts):
    """Return the direction of each monotonic run in the per-bin default rate: 1 if increasing, -1 if decreasing."""
    signs = np.sign(np.diff(np.asarray(event_counts) / np.asarray(row_counts)))
    return tuple(int(sign) for sign, _ in groupby(signs[signs != 0]))


def best_information_value(
    row_counts, event_counts, total_rows, total_events, allowed_trends=((), (1,), (-1,))
):
    """Return the maximum IV over all merges of adjacent groups with a 5% minimum bin size and an allowed trend."""
    best_iv = 0.0
    for num_cuts in range(len(row_counts)):
        for cuts in combinations(range(1, len(row_counts)), num_cuts):
            bin_sizes, bin_events = (
                np.add.reduceat(np.asarray(counts), [0, *cuts])
                for counts in (row_counts, event_counts)
            )
            if (not cuts or bin_sizes.min() * 20 >= total_rows) and trend_directions(
                bin_sizes, bin_events
            ) in allowed_trends:
                best_iv = max(
                    best_iv,
                    information_value(bin_sizes, bin_events, total_rows, total_events),
                )
    return best_iv


def bin_counts(values, labels, cuts):
    """Return row and default counts for each non-empty bin. A value equal to a cut point goes in the upper bin."""
    non_missing = ~np.isnan(values)
    bin_indices = np.searchsorted(cuts, values[non_missing], side="right")
    row_counts = np.bincount(bin_indices)
    event_counts = np.bincount(bin_indices, labels[non_missing])
    return row_counts[row_counts > 0], event_counts[row_counts > 0]


def auc(scores, labels):
    pairwise_diffs = (
        np.asarray(scores)[labels == 1][:, None] - np.asarray(scores)[labels == 0]
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def standardize(train_df, test_df):
    """Mean-impute and standardize both DataFrames using training statistics, dropping all-null training columns."""
    train_df = train_df.dropna(axis=1, how="all").astype(float)
    means = train_df.mean()
    stddevs = train_df.fillna(means).std(ddof=0).where(train_df.nunique() > 1, 1.0)
    return [
        ((df[train_df.columns].astype(float) - means) / stddevs).fillna(0.0)
        for df in (train_df, test_df)
    ]


def fit_logistic_regression(features, labels, c=0.001):
    """Minimize class-balanced, L2-regularized log loss with Newton's method. The last coefficient is the intercept."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    labels = np.asarray(labels)
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * (design_matrix.shape[1] - 1) + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        probs = predict_probability(features, coefficients)
        gradient = (
            design_matrix.T @ (weights * (probs - labels)) + penalty @ coefficients
        )
        coefficients -= np.linalg.solve(
            design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix + penalty,
            gradient,
        )
    return coefficients


def predict_probability(features, coefficients):
    return 1 / (
        1 + np.exp(-(np.asarray(features) @ coefficients[:-1] + coefficients[-1]))
    )


def best_information_value_large(row_counts, event_counts):
    """Return the maximum IV over all merges of adjacent groups with a 5% minimum bin size.

    Uses dynamic programming to scale to thousands of groups.
    """
    cum_good, cum_bad = (
        np.append(0, np.cumsum(counts))
        for counts in (row_counts - event_counts, event_counts)
    )
    best_iv = np.append(0.0, np.full(len(row_counts), -np.inf))
    for end in range(1, len(best_iv)):
        bin_good = cum_good[end] - cum_good[:end]
        bin_bad = cum_bad[end] - cum_bad[:end]
        has_both_classes = (bin_good > 0) & (bin_bad > 0)
        good_share = np.where(has_both_classes, bin_good / cum_good[-1], 1)
        bad_share = np.where(has_both_classes, bin_bad / cum_bad[-1], 1)
        candidate_ivs = best_iv[:end] + (good_share - bad_share) * np.log(
            good_share / bad_share
        )
        best_iv[end] = candidate_ivs.max(
            where=(bin_good + bin_bad) * 20 >= row_counts.sum(), initial=-np.inf
        )
    return best_iv[-1]
