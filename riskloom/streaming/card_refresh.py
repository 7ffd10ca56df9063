"""Incrementally update the per-applicant card feature table from batches of new statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalar import finite
from riskloom.operators.aggregation import ONE_PASS_STATISTICS
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.rollup import STATISTICS
from riskloom.plans import card
from riskloom.runtime import materialize, release
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.upserts import UpsertTable

# The table also stores the non-null count for each mean, the only extra state needed to merge aggregates.
_COUNT_COLUMNS = ("balances", "rates")

# Merge an applicant's stored and incoming aggregates. Variance combines the within- and between-group sums of squares.
_WITHIN_GROUP_SUM_SQUARES = "coalesce(sum(amt_balance_var * (balances - 1)), 0)"
_BETWEEN_GROUP_SUM_SQUARES = "pow(max(amt_balance_mean) - min(amt_balance_mean), 2) * min(balances) * max(balances) / sum(balances)"
_MERGE_EXPRESSIONS = {
    "cc_count": "sum(cc_count)",
    "dpd_months": "sum(dpd_months)",
    "amt_balance_min": "min(amt_balance_min)",
    "amt_balance_max": "max(amt_balance_max)",
    "amt_balance_mean": "try_divide(sum(amt_balance_sum), sum(balances))",
    "amt_balance_var": f"if(sum(balances) > 1, ({_WITHIN_GROUP_SUM_SQUARES} + {_BETWEEN_GROUP_SUM_SQUARES}) / (sum(balances) - 1), NULL)",
    "amt_balance_sum": "sum(amt_balance_sum)",
    "utilization_rate_mean": "try_divide(sum(utilization_rate_mean * rates), sum(rates))",
    "utilization_rate_max": "max(utilization_rate_max)",
    **{name: f"sum({name})" for name in _COUNT_COLUMNS},
}


def merge_statement_batch(
    statements_df: DataFrame, output_dir: str, batch_label: str
) -> bool:
    """Merge a batch of statements into the feature table, creating the table if needed.

    Only applicants in the batch are updated, and earlier statements are not reprocessed.
    Returns False without changing the table if `batch_label` has already been merged.
    """
    table = _table(statements_df.sparkSession, output_dir)
    if table.has(batch_label):
        return False
    updates_df = batch_stats_df = materialize(_aggregate_statements(statements_df))
    if table.exists():
        combined_df = table.read(only=batch_stats_df.select(APPLICANT_ID)).unionByName(
            batch_stats_df
        )
        updates_df = combined_df.groupBy(APPLICANT_ID).agg(
            *[F.expr(sql).alias(name) for name, sql in _MERGE_EXPRESSIONS.items()]
        )
    table.upsert(updates_df, batch_label)
    release(batch_stats_df)
    return True


def read_card_features(spark: SparkSession, output_dir: str) -> DataFrame:
    return _table(spark, output_dir).read().drop(*_COUNT_COLUMNS)


def _table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, files.join(output_dir, "card_statistics"), [APPLICANT_ID])


def _aggregate_statements(statements_df: DataFrame) -> DataFrame:
    cleaned_df = nullify_non_finite(statements_df)
    balance = F.col("amt_balance")
    utilization = finite(card.utilization())
    return cleaned_df.groupBy(APPLICANT_ID).agg(
        F.count("*").alias("cc_count"),
        F.count_if(F.col("sk_dpd") > 0).alias("dpd_months"),
        *[
            ONE_PASS_STATISTICS[name](balance).alias(f"amt_balance_{name}")
            for name in STATISTICS
        ],
        F.avg(utilization).alias("utilization_rate_mean"),
        F.max(utilization).alias("utilization_rate_max"),
        F.count(balance).alias("balances"),
        F.count(utilization).alias("rates"),
    )
