"""Queries for cleaned applications and derived features. Each returns one row per train or test application."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.operators import matrix
from riskloom.plans import application, screening
from riskloom.queries.inputs import read_all_applications, load_history_summaries
from riskloom.sources.schemas import APPLICANT_ID, IS_TRAIN, LABEL


def application_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test applications and replace sentinel values with null."""
    return application.clean_applications(read_all_applications(spark, data_dir))


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affordability, employment and age ratios."""
    return _select_derived_features(
        application_clean(spark, data_dir), application.ratio_exprs()
    )


def external_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics of the three external credit scores, any of which may be null."""
    return _select_derived_features(
        application_clean(spark, data_dir), application.rating_statistic_exprs()
    )


def income_to_peer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each income by the exact median for applicants with the same employer type and education."""
    cleaned = application_clean(spark, data_dir)
    income_ratios = application.with_income_ratio(
        cleaned, application.compute_peer_median_incomes(cleaned)
    )
    return income_ratios.select(APPLICANT_ID, IS_TRAIN, "peer_median", "income_ratio")


def peer_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `income_to_peer_median`, but use an approximate median to avoid shuffling all incomes."""
    cleaned = application_clean(spark, data_dir)
    income_ratios = application.with_income_ratio(
        cleaned, application.compute_peer_median_incomes(cleaned, exact=False)
    )
    return income_ratios.select(
        APPLICANT_ID, IS_TRAIN, "n_peers", "peer_median", "income_ratio"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screening matrix from numeric application attributes and each history's row count and column means."""
    assembled = screening.build_screening_matrix(
        read_all_applications(spark, data_dir), load_history_summaries(spark, data_dir)
    )
    return matrix.unpack_features(assembled.drop(LABEL))


def _select_derived_features(
    applications: DataFrame, feature_exprs: Mapping[str, Column]
) -> DataFrame:
    return applications.select(
        APPLICANT_ID,
        IS_TRAIN,
        *[expr.alias(name) for name, expr in feature_exprs.items()],
    )
