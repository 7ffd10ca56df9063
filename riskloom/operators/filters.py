"""Unsupervised feature selection filters.

Each filter returns a report with one row per `feature`, the statistic it was evaluated on, and a `selected` flag.
Use `drop_rejected_columns` to apply a report to a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import aggregates
from riskloom.functions.names import as_column
from riskloom.operators import matrix
from riskloom.operators.cleaning import nullify_nans, nullify_non_finite
from riskloom.operators.columns import (
    compute_column_statistics,
    group_columns_by_type,
    create_feature_names_df,
    select_columns,
)
from riskloom.operators.combining import union_by_name
from riskloom.operators.correlation import pairwise_correlations
from riskloom.runtime import create_local_dataframe


def drop_rejected_columns(df: DataFrame, report_df: DataFrame) -> DataFrame:
    rejected_cols = {
        row.feature
        for row in report_df.filter("NOT selected").select("feature").collect()
    }
    return select_columns(
        df, [name for name in df.columns if name not in rejected_cols]
    )


def select_top_features(
    report_df: DataFrame, score: Column, top_n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the `top_n` highest-scoring features with their 1-based rank, breaking ties by name."""
    sort_struct = F.struct(
        (-score).alias("_order"), "feature", *report_df.drop("feature").columns
    )
    top_df = (
        report_df.filter(score.isNotNull())
        .select(sort_struct.alias("line"))
        .orderBy("line")
        .limit(top_n)
    )
    ranked_df = top_df.agg(F.sort_array(F.collect_list("line")).alias("lines")).select(
        F.posexplode("lines")
    )
    return ranked_df.select((F.col("pos") + 1).alias(rank_col), "col.*").drop("_order")


def constant_filter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reject columns with fewer than two distinct values, comparing min and max to avoid a distinct count."""
    distinct_sql = (
        "CASE WHEN min({x}) IS NULL THEN 0 WHEN min({x}) = max({x}) THEN 1 ELSE 2 END"
    )
    report_df = compute_column_statistics(
        nullify_non_finite(df), columns, {"distinct_capped": distinct_sql}
    )
    return report_df.withColumn("selected", F.col("distinct_capped") == 2)


def missing_filter(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Reject columns whose fraction of null or NaN values exceeds `threshold`."""
    missing_share_sql = "try_divide(count(*) - count({x}), count(*))"
    report_df = compute_column_statistics(
        nullify_nans(df), columns, {"missing_share": missing_share_sql}
    )
    return _mark_rejected(report_df, F.col("missing_share") > threshold)


def variance_filter(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Reject numeric columns whose sample variance is below `threshold`. Columns with undefined variance are kept."""
    variance_sql = "if(count({x}) > 1 AND min({x}) = max({x}), 0D, var_samp({x}))"
    report_df = compute_column_statistics(
        nullify_non_finite(df), columns, {"sample_variance": variance_sql}
    )
    return _mark_rejected(report_df, F.col("sample_variance") < threshold)


def get_high_variance_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the columns whose sample variance exceeds `threshold`."""
    variances = dict(
        variance_filter(df, columns, threshold)
        .select("feature", "sample_variance")
        .collect()
    )
    return [
        name
        for name in columns
        if variances[name] is not None and variances[name] > threshold
    ]


def compute_share_variances(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's distinct count (`n_values`) and the variance of its relative frequencies (`share_variance`)."""
    cleaned_df, freq_dfs = nullify_non_finite(df), []
    for names in group_columns_by_type(df, columns):
        long_df = cleaned_df.select(
            F.posexplode(F.array(*map(as_column, names))).alias("position", "value")
        ).dropna()
        freq_dfs.append(
            long_df.groupBy("position", "value")
            .count()
            .select(matrix.feature_name_at_position(names), "count")
        )

    share_variance = aggregates.variance("count") / F.pow(F.sum("count"), 2)
    return (
        union_by_name([create_feature_names_df(df, columns), *freq_dfs])
        .groupBy("feature")
        .agg(F.count("count").alias("n_values"), share_variance.alias("share_variance"))
    )


def low_share_variance_filter(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Reject columns whose share variance is below `threshold`. It is undefined for constant columns, which are kept."""
    return _mark_rejected(
        compute_share_variances(df, columns), F.col("share_variance") < threshold
    )


def select_high_share_variance(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.01
) -> DataFrame:
    """Select only columns whose share variance exceeds `threshold`. Constant columns are rejected."""
    is_selected = F.coalesce(F.col("share_variance") > threshold, F.lit(False))
    return compute_share_variances(df, columns).withColumn("selected", is_selected)


def correlation_filter(matrix_df: DataFrame, threshold: float) -> DataFrame:
    """Reject features whose absolute correlation with any earlier feature, selected or not, exceeds `threshold`."""
    abs_corr_df = (
        pairwise_correlations(matrix_df)
        .select("feature_b", F.abs("correlation"))
        .toDF("feature", "strength")
    )
    names_df = create_feature_names_df(matrix_df, matrix.get_feature_names(matrix_df))
    report_df = (
        union_by_name([names_df, abs_corr_df])
        .groupBy("feature")
        .agg(F.max("strength").alias("max_abs_correlation"))
    )
    return _mark_rejected(report_df, F.col("max_abs_correlation") > threshold)


def filter_cascade(
    matrix_df: DataFrame,
    max_missing: float,
    min_variance: float,
    max_correlation: float,
) -> DataFrame:
    """Apply the missing, variance and correlation filters in order; `dropped_by` names the first to reject a feature.

    The first two run in a single pass, and correlations are computed only for the remaining features.
    """
    exceeds_max_missing = (
        aggregates.fraction_where(F.col("value").isNull()) > max_missing
    )
    drop_reason = F.when(exceeds_max_missing, "missing").when(
        aggregates.variance("value") < min_variance, "variance"
    )
    dropped_by = dict.fromkeys(matrix.get_feature_names(matrix_df))
    dropped_by |= {
        name: row.reason
        for name, row in matrix.aggregate_per_feature(
            matrix_df, reason=drop_reason
        ).items()
    }

    remaining_df = matrix.select_features(
        matrix_df, [name for name, reason in dropped_by.items() if reason is None]
    )
    correlated_features = (
        correlation_filter(remaining_df, max_correlation)
        .filter("NOT selected")
        .collect()
    )
    dropped_by |= {row.feature: "correlation" for row in correlated_features}
    report_df = create_local_dataframe(
        matrix_df.sparkSession, dropped_by.items(), "feature string, dropped_by string"
    )
    return report_df.withColumn("selected", F.col("dropped_by").isNull())


def _mark_rejected(report_df: DataFrame, condition: Column) -> DataFrame:
    return report_df.withColumn("selected", ~F.coalesce(condition, F.lit(False)))
