"""File ingestion and table export queries. Results are read back from the written files.

If `output_dir` is not set, files are written to a scratch directory that is deleted when the application exits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import sanitize_column
from riskloom.functions.scalar import finite
from riskloom.jobs.ingest import ingest_applications
from riskloom.operators import matrix
from riskloom.operators.categories import unpivot_categories
from riskloom.operators.cleaning import (
    narrow_doubles,
    narrow_integers,
    narrowest_float_types,
    narrowest_integer_types,
)
from riskloom.operators.columns import affix_columns
from riskloom.operators.combining import union_by_name, union_with_tag
from riskloom.plans import installments, previous
from riskloom.plans.screening import HISTORY_PREFIXES
from riskloom.queries.inputs import BUREAU, CARD, PAYMENTS, POS, PREVIOUS, TRAIN
from riskloom.runtime import (
    materialize,
    run_concurrently,
    create_scratch_dir,
    inline_or_materialize,
)
from riskloom.sources.csv_lines import infer_column_types
from riskloom.sources.extracts import read_extract, read_extracts
from riskloom.sources.schemas import (
    APPLICANT_ID,
    LOAN_ID,
    ROW_ORDER,
    string_attribute_columns,
)
from riskloom.sources.tables import FORMATS, Table

RAW_LINES_TABLE = "application_csv"


def application_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the application CSV files and return the accepted lines as typed rows. Invalid lines are quarantined."""
    lines_df = read_extract(spark, data_dir, RAW_LINES_TABLE)
    return ingest_applications(
        lines_df, output_dir or create_scratch_dir(spark, "ingest")
    ).accepted.read()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to expose schema drift between files."""
    return infer_column_types(read_extract(spark, data_dir, RAW_LINES_TABLE))


def feature_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip a feature table with free-text column names through each file format."""
    features_df = materialize(
        previous.credit_by_purpose(read_extract(spark, data_dir, PREVIOUS))
    )
    export_dir = output_dir or create_scratch_dir(spark, "export")

    def round_trip(file_format: str) -> DataFrame:
        table = Table(spark, export_dir, "credit_by_purpose", file_format)
        table.write_features(features_df)
        return matrix.melt(table.read_features(APPLICANT_ID), APPLICANT_ID)

    return union_with_tag(
        dict(zip(FORMATS, run_concurrently(spark, round_trip, FORMATS))), "file_format"
    )


def sorted_payment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all payments sorted by loan and due day, and return each row's position in the output files."""
    payments_df = read_extract(spark, data_dir, PAYMENTS).withColumn(
        installments.DUE_DAY, finite(installments.DUE_DAY)
    )
    table = Table(
        spark, output_dir or create_scratch_dir(spark, "sorted"), "sorted_payments"
    )
    table.write_sorted(payments_df, [LOAN_ID, *installments.PAYMENT_ORDER])
    return table.read_with_positions().select(
        ROW_ORDER, "row_position", LOAN_ID, installments.DUE_DAY
    )


def narrow_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the large extracts with integer columns downcast to the smallest safe type, and report those types."""
    names = [TRAIN, POS, CARD, PAYMENTS]
    return _write_downcast_extracts(
        spark, data_dir, output_dir, names, narrowest_integer_types, narrow_integers
    )


def narrow_floats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the extracts with double columns downcast to float where the range fits, and report the precision loss."""
    names = [TRAIN, BUREAU, PREVIOUS, POS, CARD, PAYMENTS]
    return _write_downcast_extracts(
        spark, data_dir, output_dir, names, narrowest_float_types, narrow_doubles
    )


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and sanitized name of each one-hot feature, and flag name collisions."""
    tables = read_extracts(spark, data_dir, BUREAU, PREVIOUS)
    prefixed_dfs = [
        affix_columns(df, HISTORY_PREFIXES[name]) for name, df in tables.items()
    ]
    long_df = union_by_name(
        unpivot_categories(df, string_attribute_columns(df)) for df in prefixed_dfs
    ).dropna()
    counts_df = long_df.groupBy(
        F.concat_ws("_", "feature", "category").alias("raw_name")
    ).agg(F.count("*").alias("n_rows"))
    names_df = counts_df.withColumn("clean_name", sanitize_column("raw_name"))
    name_counts_df = names_df.groupBy("clean_name").agg(
        F.count("*").alias("flags"), F.min("raw_name").alias("first_name")
    )
    return names_df.join(name_counts_df, "clean_name").selectExpr(
        "raw_name",
        "clean_name",
        "n_rows",
        "flags > 1 AS collides",
        "raw_name = first_name AS is_first",
    )


def _write_downcast_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    names: Sequence[str],
    choose_types: Callable[[DataFrame], DataFrame],
    apply_types: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    export_dir = output_dir or create_scratch_dir(spark, "narrow")

    def downcast_and_write(name: str) -> DataFrame:
        df = read_extract(spark, data_dir, name)
        report_df = inline_or_materialize(choose_types(df), len(df.columns))
        Table(spark, export_dir, f"{name}_narrow").write(apply_types(df, report_df))
        return report_df.withColumnRenamed("feature", "column_name")

    return union_with_tag(
        dict(zip(names, run_concurrently(spark, downcast_and_write, names))),
        "table_name",
    )
