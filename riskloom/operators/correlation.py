"""Pearson correlations between all features of a feature matrix, using pairwise-complete rows.

MLlib's correlation does not support nulls, and one SQL aggregate per pair does not scale to thousands of pairs.
Instead, each task computes partial aggregates with a few matrix products, and Spark merges them by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalar import nested_literal, ratio
from riskloom.operators import comoments, matrix
from riskloom.runtime import create_local_dataframe, register_module_by_value

register_module_by_value(comoments)


def pairwise_correlations(matrix_df: DataFrame) -> DataFrame:
    """Compute `n_pairs` and `correlation` (null if either is constant) for each `feature_a` and later `feature_b`."""
    names = matrix.get_feature_names(matrix_df)
    # An all-null row does not affect the statistics, but ensures every pair is emitted even if the input is empty.
    null_row_df = create_local_dataframe(
        matrix_df.sparkSession,
        [([None] * len(names),)],
        f"{matrix.FEATURES_COL} array<double>",
    )
    partials_df = (
        matrix_df.select(matrix.FEATURES_COL)
        .union(null_row_df)
        .mapInArrow(comoments.summarize, comoments.SCHEMA)
    )

    # The delta between each partition mean and the global mean contributes to the sums. Subtract the minimum mean
    # first, so the deltas of a constant feature are exactly 0.
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    means = {f"gap_{side}": F.when(n > 0, F.col(f"mean_{side}")) for side in "ab"}
    shifted_df = partials_df.withColumns(
        {name: mean - F.min(mean).over(pair_window) for name, mean in means.items()}
    )
    centred_df = shifted_df.withColumns(
        {
            name: F.col(name)
            - ratio(
                F.sum(n * F.col(name)).over(pair_window), F.sum(n).over(pair_window)
            )
            for name in means
        }
    )
    merged_df = centred_df.groupBy("a", "b").agg(
        F.expr("sum(n) AS n_pairs"),
        F.expr("sum(products + n * gap_a * gap_b) AS products"),
        F.expr(
            "sqrt(sum(squares_a + n * gap_a * gap_a)) * sqrt(sum(squares_b + n * gap_b * gap_b)) AS spreads"
        ),
    )

    names_array = nested_literal(names, "array<string>")
    raw_corr = ratio("products", "spreads")
    return merged_df.select(
        names_array[F.col("a")].alias("feature_a"),
        names_array[F.col("b")].alias("feature_b"),
        "n_pairs",
        F.when(F.abs(raw_corr) > 1, F.signum(raw_corr))
        .otherwise(raw_corr)
        .alias("correlation"),
    )
