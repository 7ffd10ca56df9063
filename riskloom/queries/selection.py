"""Column filtering and feature selection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.binning import InformationValueSelector
from riskloom.learning.metrics import estimate_feature_aucs
from riskloom.learning.quantile_bins import compute_quantile_iv
from riskloom.learning.stages import FeatureSelectorModel
from riskloom.learning.trees import (
    BoostGainSelector,
    BoostSplitSelector,
    ForestSelector,
)
from riskloom.operators import filters, matrix
from riskloom.operators.combining import split_by_keys, union_with_tag
from riskloom.plans.application import build_attribute_matrix
from riskloom.queries.inputs import (
    BUREAU,
    CARD,
    HISTORIES,
    PAYMENTS,
    PREVIOUS,
    TRAIN,
    union_extract_reports,
    load_history_summaries,
    build_train_matrix,
)
from riskloom.runtime import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    inline_or_materialize,
)
from riskloom.sources.extracts import read_extract, read_labels
from riskloom.sources.schemas import (
    APPLICANT_ID,
    LABEL,
    attribute_columns,
    numeric_attribute_columns,
    string_attribute_columns,
)
from riskloom.sources.tables import Table

MAX_MISSING_SHARE = 0.6
MAX_CORRELATION = 0.9
MIN_SHARE_VARIANCE = 0.01
MIN_COLUMN_VARIANCE = 0.1
MIN_FEATURE_VARIANCE = 0.001


def drop_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns with at most one distinct value among labelled applicants."""
    labels_df = read_labels(spark, data_dir)

    def build_report(df: DataFrame) -> DataFrame:
        id_columns = df.drop(*attribute_columns(df)).columns
        labelled_df = (
            df
            if LABEL in id_columns
            else split_by_keys(df, labels_df, APPLICANT_ID, row_id=id_columns)[0]
        )
        return filters.constant_filter(labelled_df, attribute_columns(df))

    return union_extract_reports(spark, data_dir, [TRAIN, *HISTORIES], build_report)


def drop_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag columns with too many missing values and write the tables without them to `output_dir`."""
    extract_names = [TRAIN, BUREAU, PREVIOUS, CARD]
    target_dir = output_dir or create_scratch_dir(spark, "thinned")

    def filter_and_write(name: str) -> DataFrame:
        df = read_extract(spark, data_dir, name)
        report_df = inline_or_materialize(
            filters.missing_filter(df, attribute_columns(df), MAX_MISSING_SHARE),
            len(df.columns),
        )
        Table(spark, target_dir, f"{name}_thinned").write(
            filters.drop_rejected_columns(df, report_df)
        )
        return report_df

    return union_with_tag(
        dict(
            zip(extract_names, run_concurrently(spark, filter_and_write, extract_names))
        ),
        "table_name",
    )


def drop_low_variance_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag categorical columns with a near-uniform value distribution."""

    def build_report(df: DataFrame) -> DataFrame:
        return filters.low_share_variance_filter(
            df, string_attribute_columns(df), MIN_SHARE_VARIANCE
        )

    return union_extract_reports(spark, data_dir, [TRAIN, PREVIOUS], build_report)


def drop_low_variance_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric columns with low variance."""

    def build_report(df: DataFrame) -> DataFrame:
        return filters.variance_filter(
            df, numeric_attribute_columns(df), MIN_COLUMN_VARIANCE
        )

    return union_extract_reports(spark, data_dir, [TRAIN, CARD], build_report)


def select_by_share_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of any type have enough variance in their value frequencies to be selected."""

    def build_report(df: DataFrame) -> DataFrame:
        return filters.select_high_share_variance(
            df, attribute_columns(df), MIN_SHARE_VARIANCE
        )

    return union_extract_reports(spark, data_dir, [TRAIN, PAYMENTS], build_report)


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric application columns that are highly correlated with an earlier column."""
    return filters.correlation_filter(
        build_attribute_matrix(read_extract(spark, data_dir, TRAIN)), MAX_CORRELATION
    )


def filter_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which filter, if any, drops each screening feature, and write the selected features to `output_dir`."""
    features_df = build_train_matrix(spark, data_dir).drop(LABEL)
    report_df = filters.filter_cascade(
        features_df, MAX_MISSING_SHARE, MIN_FEATURE_VARIANCE, MAX_CORRELATION
    )
    selected_df = FeatureSelectorModel.from_report(features_df, report_df).transform(
        features_df
    )
    Table(
        spark, output_dir or create_scratch_dir(spark, "cascade"), "filtered_features"
    ).write_features(selected_df)
    return report_df.drop("selected")


def top_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 history count, min and max features by information value over decile bins."""
    applicants_df = matrix.pack_features(read_labels(spark, data_dir), [])
    features_df = matrix.join_features(
        applicants_df,
        load_history_summaries(spark, data_dir, ["min", "max"]),
        APPLICANT_ID,
    )
    iv_df = compute_quantile_iv(materialize(features_df), LABEL)
    # Round so that features with identical bins tie regardless of floating-point summation order.
    return filters.select_top_features(iv_df, F.round("iv", 9), 20, "iv_rank")


def auc_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the univariate AUC and Gini of each feature in the screening matrix."""
    return estimate_feature_aucs(build_train_matrix(spark, data_dir), LABEL)


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the supervised bin edges and information value of each feature in the screening matrix."""
    return InformationValueSelector(LABEL).report(build_train_matrix(spark, data_dir))


def select_by_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the random forest importance of each feature in the screening matrix."""
    return ForestSelector(APPLICANT_ID, LABEL).report(
        build_train_matrix(spark, data_dir)
    )


def select_by_boost_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boosted-tree gain of each feature in the screening matrix."""
    return BoostGainSelector(APPLICANT_ID, LABEL).report(
        build_train_matrix(spark, data_dir)
    )


def select_by_boost_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boosted-tree split count of each feature in the screening matrix and select the top 20."""
    return BoostSplitSelector(APPLICANT_ID, LABEL).report(
        build_train_matrix(spark, data_dir)
    )
