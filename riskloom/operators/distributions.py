"""Exact distribution summaries: descriptive statistics, box plots, histograms and kernel density estimates.

All take the output of `quantiles.compute_frequencies`, so the source is scanned once for any number of summaries.
Designed for a small number of groups (e.g. one per feature and label), each of which may be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.operators.skew import join_lookup

FIVE_NUMBER_COLUMNS = ("min_value", "q1", "median", "q3", "max_value")
WHISKER_IQR_MULTIPLIER = 1.5
DENSITY_POINTS = 200
DENSITY_MARGIN = 3


def describe(freq_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each group."""
    # The mean is within one standard deviation of the median, so centring on the median avoids precision loss.
    grouped = _join_quartiles(freq_df, keys).groupBy(*keys, "n", *FIVE_NUMBER_COLUMNS)
    sums_df = grouped.agg(
        F.expr("sum(frequency * (value - median)) AS shift"),
        F.expr("sum(frequency * pow(value - median, 2)) AS squares"),
    )
    return sums_df.selectExpr(
        *keys,
        "n",
        "median + shift / n AS mean_value",
        "sqrt(try_divide(squares - shift * shift / n, n - 1)) AS std_value",
        *FIVE_NUMBER_COLUMNS,
    )


def box_plot_summary(freq_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within 1.5 * IQR of the box) and the outlier count."""
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    is_inlier = F.expr(f"value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}")
    flagged_df = _join_quartiles(freq_df, keys).withColumn("inside", is_inlier)
    return flagged_df.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.expr("least(q1, min(if(inside, value, NULL))) AS whisker_low"),
        F.expr("greatest(q3, max(if(inside, value, NULL))) AS whisker_high"),
        F.expr("sum(if(inside, 0, frequency)) AS n_outliers"),
    )


def histogram(freq_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-empty bins of an equal-width histogram, each covering `lower_edge <= x < upper_edge`.

    The number of bins is the larger of the Sturges and Freedman-Diaconis estimates. The last bin also includes
    the maximum, and a constant group gets a single bin of width 1.
    """
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = (
        "ceil(try_divide((max_value - min_value) * cbrt(n), 2 * (q3 - q1)))"
    )
    bin_specs_df = _compute_quartiles(freq_df, keys).selectExpr(
        *keys,
        f"if(min_value = max_value, 1, greatest({sturges}, {freedman_diaconis})) AS n_bins",
        "if(min_value = max_value, min_value - 0.5D, min_value) AS start",
        "if(min_value = max_value, 1D, max_value - min_value) AS span",
    )

    def edge_sql(index: str) -> str:
        return f"start + span * ({index}) / n_bins"

    # Rounding can leave the estimated bin index off by one, so correct it against the reported edges.
    estimated_bin = "least(floor((value - start) * n_bins / span), n_bins - 1)"
    corrected_bin = f"guess - int(value < {edge_sql('guess')}) + int(guess < n_bins - 1 AND value >= {edge_sql('guess + 1')})"
    binned_df = (
        _join_group_statistics(freq_df, bin_specs_df, keys)
        .withColumn("guess", F.expr(estimated_bin))
        .withColumn("bin", F.expr(corrected_bin))
    )
    bin_counts_df = binned_df.groupBy(*keys, "bin", "n_bins", "start", "span").agg(
        F.sum("frequency").alias("n_values")
    )
    return bin_counts_df.selectExpr(
        *keys,
        "bin",
        "n_bins",
        f"{edge_sql('bin')} AS lower_edge",
        f"{edge_sql('bin + 1')} AS upper_edge",
        "n_values",
    )


def kernel_density(
    freq_df: DataFrame, keys: Sequence[str], n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate a Gaussian kernel `density` at `n_points` grid points `x` using Scott's rule. Skips constant groups.

    The grid extends three bandwidths beyond the data range. Each distinct value is evaluated once per grid point.
    """
    stats_df = freq_df.groupBy(*keys).agg(
        F.expr("sum(frequency) AS n"),
        F.expr("sum(frequency * value) / sum(frequency) AS mean"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    grouped = (
        _join_group_statistics(freq_df, stats_df, keys)
        .filter("low < high")
        .groupBy(*keys, "n", "low", "high")
    )
    bandwidths_df = grouped.agg(
        F.expr(
            "sqrt(sum(frequency * pow(value - mean, 2)) / (n - 1)) * pow(n, -0.2D) AS width"
        )
    )

    margin = f"{DENSITY_MARGIN} * width"
    grid_df = (
        _join_group_statistics(freq_df, bandwidths_df, keys)
        .filter("width > 0")
        .withColumn("grid_point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            "x",
            F.expr(
                f"low - {margin} + (high - low + 2 * {margin}) * grid_point / {n_points - 1}"
            ),
        )
    )
    kernel = F.expr("frequency * exp(-pow((x - value) / width, 2) / 2) / (n * width)")
    return grid_df.groupBy(*keys, "grid_point").agg(
        F.min("x").alias("x"), (F.sum(kernel) / math.sqrt(2 * math.pi)).alias("density")
    )


def _compute_quartiles(freq_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    quantile_exprs = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(FIVE_NUMBER_COLUMNS)
    ]
    return exact_quantiles(freq_df, keys, [0, *QUARTILES, 1]).select(
        *keys, "n", *quantile_exprs
    )


def _join_quartiles(freq_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _join_group_statistics(freq_df, _compute_quartiles(freq_df, keys), keys)


def _join_group_statistics(
    freq_df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_lookup(freq_df, stats_df, keys, row_id=["value"])
