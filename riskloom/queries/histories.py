"""Queries for row-level features, loan-level features and applicant rollups of the history tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.combining import union_with_tag
from riskloom.operators.rollup import to_long
from riskloom.plans import bureau, card, installments, pos, previous
from riskloom.queries.inputs import (
    BUREAU,
    BUREAU_BALANCE,
    CARD,
    PAYMENTS,
    POS,
    PREVIOUS,
)
from riskloom.sources.extracts import read_extract, read_extracts
from riskloom.sources.schemas import APPLICANT_ID, attribute_columns


def bureau_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, debt, overdue and borrowing frequency features for each bureau credit."""
    return _select_derived_features(
        read_extract(spark, data_dir, BUREAU), bureau.with_credit_features
    )


def bureau_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reported months of each bureau credit and the share of months in each status."""
    return bureau.status_profile(read_extract(spark, data_dir, BUREAU_BALANCE))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bureau credit feature into five statistics per applicant."""
    return to_long(
        bureau.rollup(*read_extracts(spark, data_dir, BUREAU, BUREAU_BALANCE).values()),
        APPLICANT_ID,
    )


def card_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation, repayment and month-on-month trend features for each card statement."""
    return _select_derived_features(
        read_extract(spark, data_dir, CARD), card.with_month_features
    )


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each card statement feature into five statistics per applicant."""
    return to_long(card.rollup(read_extract(spark, data_dir, CARD)), APPLICANT_ID)


def installment_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay, shortfall, moving averages and running totals for each payment."""
    return _select_derived_features(
        read_extract(spark, data_dir, PAYMENTS), installments.with_payment_features
    )


def installment_loan_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment volatility and differences between payment dates and due dates for each loan."""
    return installments.loan_statistics(read_extract(spark, data_dir, PAYMENTS))


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each payment feature into five statistics per applicant."""
    return to_long(
        installments.rollup(read_extract(spark, data_dir, PAYMENTS)), APPLICANT_ID
    )


def pos_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repayment progress and overdue features per monthly report, capping ratios when the loan term is zero."""
    return _select_derived_features(
        read_extract(spark, data_dir, POS), pos.with_month_features
    )


def pos_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each loan with the applicant's completed and overdue loan counts."""
    return pos.build_latest_snapshot(read_extract(spark, data_dir, POS))


def pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feature into five statistics per applicant, for both monthly reports and latest loan states."""
    rollups = pos.build_rollups(read_extract(spark, data_dir, POS))
    unioned = union_with_tag(
        {scope: to_long(rollup, APPLICANT_ID) for scope, rollup in rollups.items()},
        "scope",
    )
    return unioned.select(APPLICANT_ID, *unioned.drop(APPLICANT_ID).columns)


def previous_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount ratios, flags and a categorical feature cross for each previous application."""
    return _select_derived_features(
        read_extract(spark, data_dir, PREVIOUS), previous.with_ratios
    )


def previous_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decision and the approval and refusal rates of each applicant's previous applications."""
    return previous.outcomes(read_extract(spark, data_dir, PREVIOUS))


def previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each previous application feature into five statistics per applicant."""
    return to_long(
        previous.rollup(read_extract(spark, data_dir, PREVIOUS)), APPLICANT_ID
    )


def _select_derived_features(
    extract: DataFrame, add_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `add_features` and return only the ID columns and the derived features."""
    return add_features(extract).drop(*attribute_columns(extract))
