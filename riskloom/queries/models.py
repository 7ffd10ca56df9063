"""Queries that train, validate and apply the default risk model, and evaluate the external ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.training import write_scores
from riskloom.learning import metrics, validation
from riskloom.learning.logistic import SCORE, BalancedLogistic
from riskloom.learning.scaling import Standardizer
from riskloom.operators import matrix
from riskloom.plans import application, scoring, screening
from riskloom.queries.inputs import (
    TEST,
    TRAIN,
    read_all_applications,
    load_history_summaries,
)
from riskloom.runtime import materialize, create_scratch_dir
from riskloom.sources.extracts import read_extract, read_extracts, read_labels
from riskloom.sources.schemas import APPLICANT_ID, IS_TRAIN, LABEL, SCORE_SCHEMA

log = logging.getLogger(__name__)

# Applicants with `ext_source_2` below this threshold are predicted to default.
RATING_CUT_OFF = 0.5


def prepare_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the screening matrix: fit feature selection, imputation and scaling on train, then apply to all rows."""
    features_df = materialize(
        screening.build_screening_matrix(
            read_all_applications(spark, data_dir),
            load_history_summaries(spark, data_dir),
        )
    )
    model = scoring.preparation().fit(features_df.filter(F.col(IS_TRAIN) == 1))
    return matrix.melt(model.transform(features_df), APPLICANT_ID, IS_TRAIN)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stratified fold and a balanced class weight to each labelled applicant."""
    labels_df = read_labels(spark, data_dir)
    return (
        validation.StratifiedFolds(APPLICANT_ID, LABEL)
        .fit(labels_df)
        .transform(labels_df)
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the scaled numeric application features and return its coefficients."""
    model = scoring.scaled_logistic().fit(
        application.model_inputs(read_extract(spark, data_dir, TRAIN))
    )
    return model.stages[-1].table(spark)


def score_applicants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write test applicants' default probabilities from the `logistic_fit` model to `output_dir` and read them back."""
    train_df, test_df = map(
        application.model_inputs, read_extracts(spark, data_dir, TRAIN, TEST).values()
    )
    scores_df = scoring.default_probabilities(
        scoring.scaled_logistic().fit(train_df), test_df
    )
    return write_scores(
        scores_df, output_dir or create_scratch_dir(spark, "scores"), "scores"
    ).read(SCORE_SCHEMA)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the `logistic_fit` model and return per-fold AUC, mean AUC and its Gini."""
    standardized_df = _load_standardized_applications(spark, data_dir)
    return validation.cross_validate(
        BalancedLogistic(LABEL), standardized_df, APPLICANT_ID, LABEL
    ).table(spark)


def out_of_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, accuracy and Gini from the default risk model's out-of-fold predictions."""
    standardized_df = _load_standardized_applications(spark, data_dir)
    folds_df = (
        validation.StratifiedFolds(APPLICANT_ID, LABEL)
        .fit(standardized_df)
        .transform(standardized_df)
    )
    scores_df = validation.out_of_fold_scores(
        BalancedLogistic(LABEL), folds_df, APPLICANT_ID, LABEL
    )
    return metrics.classification_report(
        scores_df, SCORE, LABEL, threshold=scoring.NEUTRAL_SCORE
    )


def cross_validate_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled applicant's out-of-fold score, refitting binning, selection and regression per fold."""
    scores_df, cv_metrics = scoring.honest_scores(
        application.build_attribute_matrix(read_extract(spark, data_dir, TRAIN))
    )
    log.info("Refitted cross-validation: %s", cv_metrics)
    return scores_df


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC and Gini of each external rating. A lower rating means higher risk."""
    ratings_df = read_extract(spark, data_dir, TRAIN).unpivot(
        LABEL, application.RATINGS, "score_name", "rating"
    )
    return metrics.roc_auc(ratings_df, -F.col("rating"), LABEL, by=["score_name"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics on the training set for a threshold on `ext_source_2`."""
    train_df = read_extract(spark, data_dir, TRAIN)
    return metrics.classification_report(
        train_df, -F.col("ext_source_2"), LABEL, threshold=-RATING_CUT_OFF
    )


def _load_standardized_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = application.model_inputs(read_extract(spark, data_dir, TRAIN))
    return materialize(Standardizer().fit(features_df).transform(features_df))
