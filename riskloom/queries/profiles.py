"""Data profiling queries for the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import distributions, matrix, profiling
from riskloom.operators.columns import create_feature_names_df
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.quantiles import compute_feature_frequencies
from riskloom.queries.inputs import (
    BUREAU,
    BUREAU_BALANCE,
    CARD,
    HISTORIES,
    PAYMENTS,
    POS,
    PREVIOUS,
    TEST,
    TRAIN,
    union_extract_reports,
)
from riskloom.sources.extracts import read_extract
from riskloom.sources.schemas import (
    LABEL,
    ROW_ORDER,
    numeric_attribute_columns,
    string_attribute_columns,
)

# Quartiles, plus the percentiles used as winsorization bounds.
ESTIMATED_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

COLUMN_KEYS = ["table_name", "feature"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the total, missing and infinite value counts for every column of every extract."""
    return union_extract_reports(
        spark,
        data_dir,
        [TRAIN, TEST, BUREAU_BALANCE, *HISTORIES],
        profiling.cell_profile,
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each monthly balance or payment history extract."""

    def build_report(table: DataFrame) -> DataFrame:
        return profiling.count_duplicates(table, table.drop(ROW_ORDER).columns)

    return union_extract_reports(
        spark, data_dir, [BUREAU_BALANCE, POS, CARD, PAYMENTS], build_report
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category frequencies for each extract, including the class distribution of the label."""

    def build_report(table: DataFrame) -> DataFrame:
        return profiling.value_counts(
            table,
            string_attribute_columns(table)
            + ([LABEL] if LABEL in table.columns else []),
        )

    return union_extract_reports(
        spark,
        data_dir,
        [TRAIN, BUREAU, BUREAU_BALANCE, PREVIOUS, POS, CARD],
        build_report,
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate history column cardinalities to find constants and columns with too many values to one-hot encode."""

    def build_report(table: DataFrame) -> DataFrame:
        return profiling.estimate_distinct_counts(table, table.drop(ROW_ORDER).columns)

    counts_df = union_extract_reports(
        spark, data_dir, [BUREAU_BALANCE, *HISTORIES], build_report
    )
    return counts_df.withColumnRenamed("feature", "column_name")


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and winsorization bounds of numeric columns in the largest histories, scanning each once."""

    def build_report(table: DataFrame) -> DataFrame:
        return profiling.estimate_quantiles(
            table, numeric_attribute_columns(table), ESTIMATED_QUANTILES
        )

    return union_extract_reports(spark, data_dir, [POS, CARD, PAYMENTS], build_report)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for numeric loan history columns, including all-null ones."""

    def get_feature_names(table: DataFrame) -> DataFrame:
        return create_feature_names_df(table, numeric_attribute_columns(table))

    stats_df = distributions.describe(
        union_extract_reports(
            spark, data_dir, [POS, PAYMENTS], _compute_numeric_frequencies
        ),
        COLUMN_KEYS,
    )
    feature_names_df = union_extract_reports(
        spark, data_dir, [POS, PAYMENTS], get_feature_names
    )
    return feature_names_df.join(stats_df, COLUMN_KEYS, "left").fillna({"n": 0})


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the numeric loan history columns."""
    return distributions.histogram(
        union_extract_reports(
            spark, data_dir, [POS, PAYMENTS], _compute_numeric_frequencies
        ),
        COLUMN_KEYS,
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of numeric columns in the monthly loan and card balances."""
    return distributions.box_plot_summary(
        union_extract_reports(
            spark, data_dir, [POS, CARD], _compute_numeric_frequencies
        ),
        COLUMN_KEYS,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric credit card balance columns."""
    return pairwise_correlations(
        _pack_numeric_features(read_extract(spark, data_dir, CARD))
    )


def _pack_numeric_features(table: DataFrame) -> DataFrame:
    return matrix.pack_features(table, numeric_attribute_columns(table), keep=[])


def _compute_numeric_frequencies(table: DataFrame) -> DataFrame:
    return compute_feature_frequencies(_pack_numeric_features(table))
