"""Current applications: cleaning, affordability ratios, external credit ratings and peer comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from riskloom.functions import scalar
from riskloom.functions.names import as_column
from riskloom.functions.scalar import ratio
from riskloom.operators import matrix
from riskloom.operators.cleaning import (
    nullify_future_days,
    nullify_non_finite,
    nullify_placeholders,
)
from riskloom.operators.columns import select_columns
from riskloom.operators.combining import union_with_tag
from riskloom.operators.quantiles import compute_peer_medians, with_ratio_to_peer_median
from riskloom.sources.schemas import (
    APPLICANT_ID,
    IS_TRAIN,
    LABEL,
    attribute_columns,
    numeric_attribute_columns,
    string_attribute_columns,
)

# Placeholder values that mark a missing answer on the application form.
PLACEHOLDERS = ("XNA", "Unknown", "not specified")

# External credit ratings (higher means lower risk) and their weights in the combined rating.
RATING_WEIGHTS = {"ext_source_1": 2, "ext_source_2": 3, "ext_source_3": 1}
RATINGS = list(RATING_WEIGHTS)

PEER_GROUP_KEYS = ["organization_type", "name_education_type"]


def union_applications(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, tagged by `is_train`. Test rows get a null label and are cast to the train schema.

    Types can differ when inferred from CSV, for example when a string column is empty in the test file.
    """
    train_types = dict(train_df.dtypes)
    casts = {
        name: as_column(name).try_cast(train_types[name])
        for name, dtype in test_df.dtypes
        if train_types.get(name, dtype) != dtype
    }
    combined_df = union_with_tag(
        {1: train_df, 0: test_df.withColumns(casts).drop(LABEL)}, IS_TRAIN
    )
    return select_columns(
        combined_df, [APPLICANT_ID, IS_TRAIN, LABEL, *attribute_columns(combined_df)]
    )


def clean_applications(applications: DataFrame) -> DataFrame:
    """Null out non-finite numbers, placeholders and day offsets not in the past, such as a pensioner's `days_employed`."""
    return nullify_placeholders(
        nullify_future_days(nullify_non_finite(applications)), PLACEHOLDERS
    )


def ratio_exprs() -> dict[str, Column]:
    """Return affordability, employment and age ratio expressions. Some have several established aliases."""
    employed_to_age = ratio("days_employed", "days_birth")
    debt_burden = ratio("amt_annuity", "amt_income_total")
    loan_term = ratio("amt_credit", "amt_annuity")
    loan_to_value = ratio("amt_credit", "amt_goods_price")
    return {
        **dict.fromkeys(
            ["days_employed_perc", "employed_to_birth_ratio", "new_days_employed_perc"],
            employed_to_age,
        ),
        "income_credit_perc": ratio("amt_income_total", "amt_credit"),
        "income_per_person": ratio("amt_income_total", "cnt_fam_members"),
        **dict.fromkeys(
            ["annuity_income_perc", "annuity_to_income_ratio", "debt_burden"],
            debt_burden,
        ),
        "payment_rate": ratio("amt_annuity", "amt_credit"),
        **dict.fromkeys(["new_payment_rate", "credit_to_annuity_ratio"], loan_term),
        "children_ratio": ratio("cnt_children", "cnt_fam_members"),
        **dict.fromkeys(["credit_to_goods_ratio", "loan_ur"], loan_to_value),
        "credit_goods_price_ratio1": scalar.relative_difference(
            "amt_credit", "amt_goods_price"
        ),
        "credit_to_income_ratio": ratio("amt_credit", "amt_income_total"),
        "income_to_employed_ratio": ratio("amt_income_total", "days_employed"),
        "income_to_birth_ratio": ratio("amt_income_total", "days_birth"),
        "id_to_birth_ratio": ratio("days_id_publish", "days_birth"),
        "car_to_birth_ratio": ratio("own_car_age", "days_birth"),
        "car_to_employed_ratio": ratio("own_car_age", "days_employed"),
        "phone_to_birth_ratio": ratio("days_last_phone_change", "days_birth"),
        "debt_burden_per_life_day": ratio(loan_term, "days_birth"),
        "age": scalar.age_in_years("days_birth"),
    }


def rating_statistic_exprs() -> dict[str, Column]:
    return {
        "ext_source_mean": scalar.row_mean(RATINGS),
        "ext_source_min": scalar.row_min(RATINGS),
        "ext_source_max": scalar.row_max(RATINGS),
        "ext_source_std": scalar.row_std(RATINGS),
        "ext_source_prod": scalar.product(*RATINGS),
        "ext_source_weighted": scalar.weighted_sum(RATING_WEIGHTS),
    }


def compute_peer_median_incomes(cleaned_df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the median applicant income by employer type and education."""
    return compute_peer_medians(cleaned_df, PEER_GROUP_KEYS, "amt_income_total", exact)


def with_income_ratio(cleaned_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Add the ratio of each income to its peer group's median from `compute_peer_median_incomes`."""
    return with_ratio_to_peer_median(
        cleaned_df,
        medians_df,
        PEER_GROUP_KEYS,
        "amt_income_total",
        "income_ratio",
        APPLICANT_ID,
    )


def enrich_applications(cleaned_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    income_ratio_df = with_income_ratio(cleaned_df, medians_df).drop(
        "n_peers", "peer_median"
    )
    return income_ratio_df.withColumns(ratio_exprs() | rating_statistic_exprs())


def get_metadata_columns(applications: DataFrame) -> list[str]:
    """Return whichever of the id, train flag and label columns are present."""
    return [
        name for name in (APPLICANT_ID, IS_TRAIN, LABEL) if name in applications.columns
    ]


def build_attribute_matrix(applications: DataFrame) -> DataFrame:
    """Pack the numeric attributes into a feature matrix, keeping the metadata and categorical columns."""
    passthrough_cols = get_metadata_columns(applications) + string_attribute_columns(
        applications
    )
    return matrix.pack_features(
        applications, numeric_attribute_columns(applications), keep=passthrough_cols
    )


def model_inputs(applications: DataFrame) -> DataFrame:
    """Build the feature matrix for a model that uses only numeric application attributes."""
    return build_attribute_matrix(
        nullify_future_days(applications).drop(*string_attribute_columns(applications))
    )
