"""Check for feature drift between the training and scoring populations before relying on the scores."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskloom.operators import drift, matrix
from riskloom.operators.columns import string_columns
from riskloom.plans import application, screening
from riskloom.sources.extracts import read_extracts
from riskloom.sources.schemas import IS_TRAIN, string_attribute_columns
from riskloom.sources.tables import Table

APPLICATIONS = ("application_train", "application_test")


def report_drift(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "parquet"
) -> Table:
    """Compare train and test applicants on the screening matrix and the categorical application columns.

    Writes per-bin train and test row counts to `drift_bins` and returns `drift_report`, which has one row per feature.
    Rerunning overwrites both tables.
    """
    extracts = read_extracts(
        spark, input_dir, *APPLICATIONS, *screening.HISTORY_PREFIXES
    )
    cleaned = application.clean_applications(
        application.union_applications(*map(extracts.get, APPLICATIONS))
    )
    features = screening.build_screening_matrix(
        cleaned,
        screening.summarize_histories(extracts),
        keep=string_attribute_columns(cleaned),
    )
    bin_counts = drift.compute_bin_counts(features, string_columns(features), IS_TRAIN)

    bins_table, report_table = (
        Table(spark, output_dir, name, file_format)
        for name in ("drift_bins", "drift_report")
    )
    bins_table.write(bin_counts)
    feature_names = [*matrix.get_feature_names(features), *string_columns(features)]
    report_table.write(
        drift.compute_psi(bins_table.read(bin_counts.schema), feature_names)
    )
    return report_table
