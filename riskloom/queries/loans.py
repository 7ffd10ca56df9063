"""Exploratory queries comparing the latest point-of-sale and cash loan states of defaulters and non-defaulters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.exploration import explore_pos
from riskloom.operators import distributions, profiling
from riskloom.operators.combining import union_with_tag
from riskloom.plans import pos
from riskloom.queries.inputs import POS
from riskloom.runtime import materialize, run_concurrently, create_scratch_dir
from riskloom.sources.extracts import read_extract, read_labels
from riskloom.sources.schemas import LABEL, numeric_attribute_columns
from riskloom.sources.tables import Table


def count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by their applicant's number of completed, overdue and past-due loans."""
    return pos.loan_count_distribution(read_extract(spark, data_dir, POS))


def pos_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest loan states and monthly statistics for each labelled applicant."""
    return pos.applicant_summary(
        read_extract(spark, data_dir, POS), read_labels(spark, data_dir)
    )


def status_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by latest contract status and label."""
    return profiling.count_by_label(
        _load_labelled_states(spark, data_dir), "name_contract_status", LABEL, "n_loans"
    )


def box_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the latest loan states by label."""
    frequencies_df = pos.frequencies_by_label(
        materialize(_load_labelled_states(spark, data_dir))
    )
    return distributions.box_plot_summary(frequencies_df, ["feature", LABEL])


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loan states of labelled applicants, with outliers clipped."""
    winsorized_df = pos.winsorize_states(
        materialize(_load_labelled_states(spark, data_dir))
    )
    return winsorized_df.select(
        *pos.LOAN_KEYS, *numeric_attribute_columns(winsorized_df)
    )


def density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the winsorized latest loan states by label."""
    winsorized_df = pos.winsorize_states(
        materialize(_load_labelled_states(spark, data_dir))
    )
    return distributions.kernel_density(
        pos.frequencies_by_label(winsorized_df), ["feature", LABEL]
    )


def pos_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration tables to `output_dir`, then read them back and return their row and column counts."""

    def compute_shape(table: Table) -> DataFrame:
        df = table.read()
        return df.agg(
            F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
        )

    tables = explore_pos(
        spark, data_dir, output_dir or create_scratch_dir(spark, "exploration")
    )
    shapes = run_concurrently(spark, compute_shape, tables)
    return union_with_tag(
        {table.name: shape_df for table, shape_df in zip(tables, shapes)}, "table_name"
    )


def _load_labelled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.get_labelled_states(
        read_extract(spark, data_dir, POS), read_labels(spark, data_dir)
    )
