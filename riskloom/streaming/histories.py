"""Streaming updates to history features from incoming payments and monthly reports.

Each query is a streaming aggregation with fixed-size state per key, so hot keys need no extra state. There is no
watermark because reports can arrive years late and must still be included. Results are independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import aggregates
from riskloom.operators.aggregation import ONE_PASS_STATISTICS
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.rollup import STATISTICS
from riskloom.plans import bureau, installments, pos
from riskloom.runtime import create_scratch_dir
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID, BUREAU_CREDIT_ID
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming.sink import Feed, start_upsert_stream

STATUS_SHARES = {
    "on_time_share": [bureau.ON_TIME],
    "late_share": list(bureau.LATE),
    "closed_share": [bureau.CLOSED],
}


def payment_statistics_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, files.join(output_dir, "payment_statistics"), [APPLICANT_ID]
    )


def loan_state_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, files.join(output_dir, "loan_states"), pos.LOAN_KEYS)


def repayment_record_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, files.join(output_dir, "repayment_records"), [APPLICANT_ID]
    )


def track_payments(spark: SparkSession, feed: Feed) -> StreamingQuery:
    """Stream per-applicant payment count, lateness and amount statistics into `payment_statistics_table`."""
    payments_df = nullify_non_finite(feed.read(spark, "installments_payments"))
    days_late = installments.days_late()
    stats_df = payments_df.groupBy(APPLICANT_ID).agg(
        F.count("*").alias("install_count"),
        F.count_if(days_late > 0).alias("late_count"),
        F.avg(days_late).alias("timing_diff_mean"),
        F.max(days_late).alias("timing_diff_max"),
        *[
            ONE_PASS_STATISTICS[name](F.col("amt_payment")).alias(f"amt_payment_{name}")
            for name in STATISTICS
        ],
    )
    return start_upsert_stream(
        stats_df, feed, payment_statistics_table(spark, feed.output_dir)
    )


def track_loan_states(spark: SparkSession, feed: Feed) -> StreamingQuery:
    """Stream each loan's latest state into `loan_state_table`. Late reports only fill values missing in newer ones."""
    states_df = pos.loan_states(feed.read(spark, "pos_cash_balance"))
    return start_upsert_stream(
        states_df, feed, loan_state_table(spark, feed.output_dir)
    )


def track_bureau_statuses(
    spark: SparkSession, feed: Feed, credits_df: DataFrame
) -> StreamingQuery:
    """Stream per-applicant bureau repayment statistics into `repayment_record_table`, weighting credits equally.

    Streaming state is keyed by credit. Each batch upserts the changed credits, then re-aggregates all stored credits
    of the affected applicants. `credits_df` maps credits to applicants and is bucketed once up front, so each batch
    only reads the buckets it needs. Reports for unknown credits are ignored.
    """
    reports_df = feed.read(spark, "bureau_balance")
    applicant_lookup = UpsertTable(
        spark, create_scratch_dir(spark, "owners"), [BUREAU_CREDIT_ID]
    )
    applicant_lookup.upsert(
        credits_df.select(BUREAU_CREDIT_ID, APPLICANT_ID), "credits"
    )
    credit_stats_df = reports_df.groupBy(BUREAU_CREDIT_ID).agg(
        F.count("*").alias("n_months"),
        F.max("months_balance").alias("latest_month"),
        *[
            aggregates.fraction_where(F.col("status").isin(codes)).alias(name)
            for name, codes in STATUS_SHARES.items()
        ],
    )
    credit_table = UpsertTable(
        spark,
        files.join(feed.output_dir, "credit_records"),
        [APPLICANT_ID, BUREAU_CREDIT_ID],
    )
    applicant_table = repayment_record_table(spark, feed.output_dir)

    def add_applicant_ids(batch_df: DataFrame) -> DataFrame:
        return batch_df.join(
            applicant_lookup.read(only=batch_df.select(BUREAU_CREDIT_ID)),
            BUREAU_CREDIT_ID,
        )

    def refresh_applicants(batch_label: str) -> None:
        affected_credits_df = credit_table.read(
            only=credit_table.written_by(batch_label).select(APPLICANT_ID)
        )
        applicant_stats_df = affected_credits_df.groupBy(APPLICANT_ID).agg(
            F.count("*").alias("n_credits"),
            F.sum("n_months").alias("n_months"),
            F.max("latest_month").alias("latest_month"),
            *[F.avg(name).alias(name) for name in STATUS_SHARES],
        )
        applicant_table.upsert(applicant_stats_df, batch_label)

    return start_upsert_stream(
        credit_stats_df,
        feed,
        credit_table,
        enrich=add_applicant_ids,
        then=refresh_applicants,
    )
