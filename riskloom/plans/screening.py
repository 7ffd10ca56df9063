"""Lightweight summaries of the history tables, used to screen features before running the full feature jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import matrix
from riskloom.operators.aggregation import aggregate_by_spec
from riskloom.operators.cleaning import nullify_future_days, nullify_non_finite
from riskloom.operators.combining import outer_join_by_key, union_by_name
from riskloom.plans.application import get_metadata_columns
from riskloom.plans.selection import APPLICATION_PREFIX
from riskloom.runtime import run_concurrently
from riskloom.sources.schemas import (
    APPLICANT_ID,
    LABEL,
    attribute_columns,
    numeric_attribute_columns,
)

# Feature name prefix for each history extract that joins on the applicant ID.
HISTORY_PREFIXES = {
    "bureau": "buro_",
    "previous_application": "prev_",
    "pos_cash_balance": "pos_",
    "credit_card_balance": "cc_",
    "installments_payments": "install_",
}


def summarize_histories(
    histories: Mapping[str, DataFrame], statistics: Sequence[str] = ("mean",)
) -> list[DataFrame]:
    """Aggregate each history into a per-applicant matrix of `{prefix}count` and `{prefix}{attribute}_{statistic}`."""

    def summarize(name: str) -> DataFrame:
        history = histories[name]
        prefix = HISTORY_PREFIXES[name]
        spec = {
            APPLICANT_ID: ["size"],
            **dict.fromkeys(numeric_attribute_columns(history), statistics),
        }
        summary = aggregate_by_spec(
            nullify_non_finite(history), [APPLICANT_ID], spec, prefix
        )
        summary = summary.withColumnRenamed(
            f"{prefix}{APPLICANT_ID}_size", f"{prefix}count"
        )
        return matrix.pack_features(summary, attribute_columns(summary))

    return run_concurrently(
        histories["bureau"].sparkSession, summarize, HISTORY_PREFIXES
    )


def build_screening_matrix(
    applications: DataFrame, summaries: Sequence[DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Build a feature matrix of numeric application attributes (`app_{attribute}`), left-joined to history summaries.

    Non-negative day offsets, such as a pensioner's employment start, are sentinel values and are replaced with null.
    Columns in `keep` are passed through alongside the matrix, with the same prefix.
    """
    passthrough_columns = [*get_metadata_columns(applications), *keep]
    app_features = matrix.pack_features(
        nullify_future_days(applications),
        numeric_attribute_columns(applications),
        keep=passthrough_columns,
    )
    app_features = app_features.withColumnsRenamed(
        {name: APPLICATION_PREFIX + name for name in keep}
    )
    return matrix.join_features(
        matrix.prefix_features(app_features, APPLICATION_PREFIX),
        summaries,
        APPLICANT_ID,
    )


def join_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Join the outputs of `summarize_histories` into one matrix, with a row per applicant found in any history."""
    applicant_ids = union_by_name(
        summary.select(APPLICANT_ID) for summary in summaries
    ).distinct()
    return matrix.join_features(
        matrix.pack_features(applicant_ids, []), summaries, APPLICANT_ID
    )


def compute_history_coverage(
    histories: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Return a `labelled` flag and row counts per history (null if absent) for each applicant with any history."""
    count_columns = {
        name: f"{prefix}count" for name, prefix in HISTORY_PREFIXES.items()
    } | {"bureau": "bur_count"}
    counts = [
        histories[name].groupBy(APPLICANT_ID).agg(F.count("*").alias(alias))
        for name, alias in count_columns.items()
    ]
    joined = outer_join_by_key(counts, APPLICANT_ID).join(labels, APPLICANT_ID, "left")
    return joined.select(
        APPLICANT_ID,
        F.col(LABEL).isNotNull().alias("labelled"),
        LABEL,
        *count_columns.values(),
    )
