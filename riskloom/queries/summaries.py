"""General-purpose aggregations of the history tables, and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.aggregation import (
    aggregate_and_join,
    summarize_by_type,
    with_group_totals,
)
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.combining import compute_join_coverage, union_by_name
from riskloom.plans import screening
from riskloom.queries.inputs import (
    BUREAU,
    BUREAU_BALANCE,
    CARD,
    HISTORIES,
    PAYMENTS,
    POS,
    PREVIOUS,
    TEST,
    TRAIN,
)
from riskloom.sources.extracts import read_extract, read_extracts, read_labels
from riskloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    LOAN_ID,
    ROW_ORDER,
    attribute_columns,
)

PAYMENT_AGGREGATIONS = {
    LOAN_ID: ["size", "nunique"],
    "amt_payment": ["count", "sum", "mean", "median", "std"],
    "days_entry_payment": ["min", "max"],
    "num_instalment_version": ["mode"],
}


def rollup_by_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly POS balances to one row per loan, including its most frequent status."""
    pos_df = nullify_non_finite(read_extract(spark, data_dir, POS))
    return summarize_by_type(
        pos_df,
        LOAN_ID,
        attribute_columns(pos_df),
        carry=[APPLICANT_ID],
        order_by=[ROW_ORDER],
    )


def rollup_by_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant, including each categorical column's mode and distinct count."""
    applications_df = nullify_non_finite(read_extract(spark, data_dir, PREVIOUS))
    return summarize_by_type(
        applications_df, APPLICANT_ID, [LOAN_ID, *attribute_columns(applications_df)]
    )


def group_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `PAYMENT_AGGREGATIONS` per applicant and join them to every labelled applicant."""
    payments_df = nullify_non_finite(read_extract(spark, data_dir, PAYMENTS))
    return aggregate_and_join(
        read_labels(spark, data_dir),
        payments_df,
        [APPLICANT_ID],
        PAYMENT_AGGREGATIONS,
        prefix="ins_",
    )


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its applicant's total paid, both overall and for the same installment plan version."""
    payments_df = nullify_non_finite(read_extract(spark, data_dir, PAYMENTS))
    group_keys = {
        "applicant_paid": [APPLICANT_ID],
        "version_paid": [APPLICANT_ID, "num_instalment_version"],
    }
    return with_group_totals(
        payments_df, "amt_payment", group_keys, row_id=ROW_ORDER
    ).select(ROW_ORDER, APPLICANT_ID, *group_keys)


def history_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for each applicant with history, flagged as labelled (training) or unlabelled (scoring)."""
    return screening.compute_history_coverage(
        read_extracts(spark, data_dir, *HISTORIES), read_labels(spark, data_dir)
    )


def history_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows and parents without children for each foreign key between extracts."""
    tables = read_extracts(spark, data_dir, TRAIN, TEST, BUREAU_BALANCE, *HISTORIES)
    relationships = [
        (
            APPLICANT_ID,
            union_by_name(tables[name].select(APPLICANT_ID) for name in (TRAIN, TEST)),
            HISTORIES,
        ),
        (LOAN_ID, tables[PREVIOUS], [POS, CARD, PAYMENTS]),
        (BUREAU_CREDIT_ID, tables[BUREAU], [BUREAU_BALANCE]),
    ]

    def check_foreign_key(child: str, parent_df: DataFrame, key: str) -> DataFrame:
        coverage_df = compute_join_coverage(tables[child], parent_df, key)
        return coverage_df.select(
            F.lit(child).alias("child_table"), F.lit(key).alias("link_column"), "*"
        )

    return union_by_name(
        check_foreign_key(child, parent_df, key)
        for key, parent_df, children in relationships
        for child in children
    )
