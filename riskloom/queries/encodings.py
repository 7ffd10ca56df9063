"""Encodings fitted on the train applications: indicator flags, binning, weight of evidence (WoE) and scaling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalar import flag
from riskloom.learning.binning import ENCODED_SUFFIX, OptimalBinning
from riskloom.learning.one_hot import OneHot
from riskloom.learning.quantile_bins import QuantileBinning
from riskloom.learning.risk_groups import RiskGroupEncoder, risk_level_conditions
from riskloom.learning.scaling import NullImputerModel, Standardizer
from riskloom.learning.smoothed_woe import SmoothedWoeEncoder
from riskloom.operators import matrix
from riskloom.operators.categories import compute_label_percentages
from riskloom.plans.application import build_attribute_matrix, union_applications
from riskloom.queries.inputs import PREVIOUS, TEST, TRAIN
from riskloom.runtime import create_local_dataframe, create_scratch_dir
from riskloom.sources.extracts import read_extract, read_extracts
from riskloom.sources.schemas import (
    APPLICANT_ID,
    IS_TRAIN,
    LABEL,
    LOAN_ID,
    attribute_columns,
    numeric_attribute_columns,
    string_attribute_columns,
)
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)

# Lower and upper default rate thresholds, in percent, for a medium-risk category.
MEDIUM_RISK_BAND = (6.0, 10.0)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of previous applications and return the flags in long format.

    Also writes the wide table and a `feature` to `column_name` mapping table to `output_dir`.
    """
    applications = read_extract(spark, data_dir, PREVIOUS)
    target_dir = output_dir or create_scratch_dir(spark, "one-hot")
    model = OneHot().fit(applications)
    Table(spark, target_dir, f"{PREVIOUS}_flags").write(model.transform(applications))
    column_names = model.stored_names(applications)
    name_mapping = create_local_dataframe(
        spark, zip(model.flag_names, column_names), "feature string, column_name string"
    )
    Table(spark, target_dir, f"{PREVIOUS}_flag_names").write(name_mapping)
    log.info("New flag columns: %s", column_names)
    return model.melt(applications, LOAN_ID)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit decile bins for each numeric attribute on the training set and count train and test applicants per bin."""
    train, test = read_extracts(spark, data_dir, TRAIN, TEST).values()
    model = QuantileBinning(10).fit(build_attribute_matrix(train))
    all_applications = build_attribute_matrix(union_applications(train, test))
    return model.count_by_bin(
        all_applications, n_train=F.col(IS_TRAIN) == 1, n_test=F.col(IS_TRAIN) == 0
    )


def woe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed WoE (log default rate) of each category."""
    train = read_extract(spark, data_dir, TRAIN)
    return _build_woe_encoder(train).category_table(train)


def woe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed WoE (log default rate) per decile of each numeric attribute."""
    train = read_extract(spark, data_dir, TRAIN)
    return _build_woe_encoder(train).bin_table(train)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every attribute of the test applications with the smoothed WoE fitted on the training set."""
    train, test = read_extracts(spark, data_dir, TRAIN, TEST).values()
    return (
        _build_woe_encoder(train)
        .fit(train)
        .transform(test)
        .select(APPLICANT_ID, *attribute_columns(train))
    )


def optimal_bins_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bins of each numeric attribute that best separate defaulters, subject to size and trend constraints."""
    return (
        OptimalBinning(LABEL)
        .fit(build_attribute_matrix(read_extract(spark, data_dir, TRAIN)))
        .numeric_table(spark)
    )


def optimal_bins_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category groups that best separate defaulters for each categorical column."""
    train = read_extract(spark, data_dir, TRAIN)
    return (
        OptimalBinning(LABEL, string_attribute_columns(train))
        .fit(matrix.pack_features(train, []))
        .categorical_table(spark)
    )


def optimal_woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every attribute of the train and test applications with the WoE of its optimal bin."""
    train, test = read_extracts(spark, data_dir, TRAIN, TEST).values()
    model = OptimalBinning(LABEL, string_attribute_columns(train)).fit(
        build_attribute_matrix(train)
    )
    encoded = matrix.unpack_features(
        model.transform(build_attribute_matrix(union_applications(train, test)))
    )
    return encoded.select(
        APPLICANT_ID,
        IS_TRAIN,
        *[name + ENCODED_SUFFIX for name in attribute_columns(train)],
    )


def category_label_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of applicants who defaulted and repaid in each category."""
    train = read_extract(spark, data_dir, TRAIN)
    return compute_label_percentages(train, string_attribute_columns(train), LABEL)


def risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each of an applicant's categories as above or below the baseline default rate and assign its risk band."""
    train, test = read_extracts(spark, data_dir, TRAIN, TEST).values()
    model = RiskGroupEncoder(string_attribute_columns(train), LABEL).fit(train)
    rate = F.col("value")
    rates = matrix.melt(
        model.rate_matrix(union_applications(train, test), APPLICANT_ID, IS_TRAIN),
        APPLICANT_ID,
        IS_TRAIN,
    )
    flag_conditions = risk_level_conditions(rate, model.lower, model.upper)
    band_conditions = risk_level_conditions(rate, *MEDIUM_RISK_BAND)
    return rates.select(
        APPLICANT_ID,
        IS_TRAIN,
        "feature",
        *[
            flag(condition).alias(f"{level}_risk")
            for level, condition in flag_conditions.items()
        ],
        F.coalesce(
            *[F.when(condition, level) for level, condition in band_conditions.items()]
        ).alias("band"),
    )


def risk_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `risk_groups` in wide format for modelling: high, medium and low risk flags per categorical column."""
    train, test = read_extracts(spark, data_dir, TRAIN, TEST).values()
    model = RiskGroupEncoder(
        string_attribute_columns(train), LABEL, *MEDIUM_RISK_BAND
    ).fit(train)
    return model.transform(union_applications(train, test)).select(
        APPLICANT_ID, IS_TRAIN, *model.flag_names
    )


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute and standardize the numeric attributes of all applications using training set statistics."""
    train, test = read_extracts(spark, data_dir, TRAIN, TEST).values()
    model = Standardizer().fit(build_attribute_matrix(train))
    imputed = NullImputerModel(model.means).transform(
        build_attribute_matrix(union_applications(train, test))
    )
    standardized = model.transform(
        imputed.withColumn("imputed", F.col(matrix.FEATURES_COL))
    )
    pairs = F.arrays_zip("imputed", F.col(matrix.FEATURES_COL).alias("scaled"))
    exploded = standardized.select(
        APPLICANT_ID, IS_TRAIN, F.posexplode(pairs).alias("position", "cell")
    )
    return exploded.select(
        APPLICANT_ID,
        IS_TRAIN,
        matrix.feature_name_at_position(list(model.means)),
        "cell.*",
    )


def _build_woe_encoder(train: DataFrame) -> SmoothedWoeEncoder:
    return SmoothedWoeEncoder(
        LABEL, numeric_attribute_columns(train), string_attribute_columns(train)
    )
