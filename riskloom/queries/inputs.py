"""Input loaders shared by multiple queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.combining import union_with_tag
from riskloom.plans import screening
from riskloom.plans.application import union_applications
from riskloom.runtime import materialize, run_concurrently
from riskloom.sources.extracts import read_extract, read_extracts

TRAIN = "application_train"
TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
POS = "pos_cash_balance"
CARD = "credit_card_balance"
PAYMENTS = "installments_payments"

HISTORIES = tuple(screening.HISTORY_PREFIXES)


def read_all_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_applications(*read_extracts(spark, data_dir, TRAIN, TEST).values())


def load_history_summaries(
    spark: SparkSession, data_dir: str, statistics: Sequence[str] = ("mean",)
) -> list[DataFrame]:
    return screening.summarize_histories(
        read_extracts(spark, data_dir, *HISTORIES), statistics
    )


def build_train_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screening matrix for the training set, materialized for estimators that scan it repeatedly."""
    train_df = read_extract(spark, data_dir, TRAIN)
    return materialize(
        screening.build_screening_matrix(
            train_df, load_history_summaries(spark, data_dir)
        )
    )


def union_extract_reports(
    spark: SparkSession,
    data_dir: str,
    extract_names: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `build_report` to the extracts concurrently and union the results, tagged by `table_name`."""
    reports = run_concurrently(
        spark,
        lambda name: build_report(read_extract(spark, data_dir, name)),
        extract_names,
    )
    return union_with_tag(dict(zip(extract_names, reports)), "table_name")
