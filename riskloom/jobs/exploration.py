"""Build exploratory analysis tables for the monthly loan reports, overall and by default label."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import distributions, matrix, profiling
from riskloom.operators.combining import preview
from riskloom.operators.quantiles import compute_feature_frequencies
from riskloom.plans import pos
from riskloom.runtime import materialize, run_concurrently
from riskloom.sources.extracts import read_extract, read_labels
from riskloom.sources.schemas import (
    LABEL,
    ROW_ORDER,
    numeric_attribute_columns,
    string_attribute_columns,
)
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)


def explore_pos(
    spark: SparkSession, input_dir: str, output_dir: str, file_format: str = "parquet"
) -> list[Table]:
    """Write the exploration tables concurrently. Value counts and loan states are computed once and reused."""
    reports = read_extract(spark, input_dir, "pos_cash_balance")
    labels = read_labels(spark, input_dir)
    monthly_df = pos.with_uncapped_features(reports)
    frequencies = compute_feature_frequencies(
        matrix.pack_features(monthly_df, numeric_attribute_columns(monthly_df), keep=[])
    )
    states = materialize(pos.get_labelled_states(monthly_df, labels))
    clipped = pos.winsorize_states(states)
    group_keys = ["feature", LABEL]

    table_builders: dict[str, Callable[[], DataFrame]] = {
        "preview": lambda: preview(monthly_df, [ROW_ORDER]),
        "cell_profile": lambda: profiling.cell_profile(monthly_df),
        "duplicates": lambda: profiling.count_duplicates(
            reports, reports.drop(ROW_ORDER).columns
        ),
        "category_counts": lambda: profiling.value_counts(
            reports, string_attribute_columns(reports)
        ),
        "description": lambda: distributions.describe(frequencies, ["feature"]),
        "histogram": lambda: distributions.histogram(frequencies, ["feature"]),
        "box_summary": lambda: distributions.box_plot_summary(frequencies, ["feature"]),
        "loan_count_distribution": lambda: pos.loan_count_distribution(reports),
        "class_balance": lambda: profiling.value_counts(states, [LABEL]),
        "box_summary_by_label": lambda: distributions.box_plot_summary(
            pos.frequencies_by_label(states), group_keys
        ),
        "clipped_states": lambda: clipped,
        "density_by_label": lambda: distributions.kernel_density(
            pos.frequencies_by_label(clipped), group_keys
        ),
        "status_by_label": lambda: profiling.count_by_label(
            states, "name_contract_status", LABEL, "n_loans"
        ),
        "applicant_summary": lambda: pos.applicant_summary(reports, labels),
    }
    tables = [Table(spark, output_dir, name, file_format) for name in table_builders]
    run_concurrently(
        spark, lambda table: table.write(table_builders[table.name]()), tables
    )
    log.info("exploration: %d tables in %s", len(tables), output_dir)
    return tables
