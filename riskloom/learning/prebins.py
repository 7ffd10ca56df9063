"""Distributed pre-binning for supervised binning: aggregate each feature into a compact histogram of exact counts.

A histogram has one row per `feature` and `prebin` (null for missing values), with the row count `n`, the event count
`events`, and the `lowest` and `highest` value. Pre-bins depend only on exact counts, so they are deterministic
regardless of storage layout, row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import matrix
from riskloom.operators.categories import (
    MAX_INLINE_CATEGORIES,
    count_events_by_category,
)
from riskloom.operators.windows import RunningSum, GroupAggregate, with_window_features
from riskloom.runtime import inline_or_materialize

# The first pass counts values in log-scale buckets, with this many buckets per power of e.
BUCKETS_PER_POWER = 64
# A bucket containing a quantile is repeatedly split this many ways, until it has at most 1 / `RANK_ACCURACY` of values.
REFINEMENT_FACTOR = 1024
RANK_ACCURACY = 2000
# Shifts bucket edges away from round numbers, where values that differ only by floating-point error cluster.
EDGE_SHIFT = math.sqrt(2) - 1
FLOAT_TOLERANCE = 1e-9
MAX_TOLERANCE_TO_SPREAD_RATIO = 1e-6

# Granularity of candidate cuts over sorted categories: by row count, category count, log class count and log odds.
ROW_SLICES = 150
CATEGORY_SLICES = 100
COUNT_FACTOR = 1.25
STEPS_PER_LOG_ODDS = 8


def build_numeric_histograms(
    features: DataFrame, label: str, n_quantiles: int
) -> DataFrame:
    """Build a histogram per feature, cut at the quantiles that divide it into `n_quantiles` intervals.

    Each quantile also gets its own pre-bin, so a cut can fall on either side of a frequent value such as 0. That
    pre-bin is refined in at most four passes, stopping before a cut could separate values that differ only by
    floating-point error. Only the histograms are collected, each with fewer than `2 * n_quantiles` pre-bins.
    """
    exploded = matrix.explode_features(features, label)
    value = F.col("value")
    histograms = _merge_buckets(
        _aggregate_buckets(exploded, _bucket(value), label), n_quantiles
    )
    while not (wide_bins := histograms.filter("too_wide")).isEmpty():
        ranges = F.broadcast(
            wide_bins.select(
                "position",
                _bucket(F.col("lowest")).alias("bucket"),
                "lowest",
                "highest",
            )
        )
        candidates = exploded.withColumn("bucket", _bucket(value)).join(
            ranges, ["position", "bucket"]
        )
        low, high = F.col("lowest"), F.col("highest")
        sub_bucket = F.struct(
            low, F.floor((value - low) / (high - low) * REFINEMENT_FACTOR + EDGE_SHIFT)
        )
        counts = _aggregate_buckets(
            candidates.filter(value.between(low, high)), sub_bucket, label
        )
        histograms = _merge_buckets(
            counts.union(histograms.filter("NOT too_wide").select(*counts.columns)),
            n_quantiles,
        )
    return histograms.withColumn(
        "feature", matrix.feature_name_at_position(matrix.get_feature_names(features))
    ).drop("position", "too_wide")


def build_category_prebins(
    df: DataFrame, columns: Sequence[str], label: str, min_share: float
) -> DataFrame:
    """Return `n`, `events` and `prebin` per category. Pre-bins are ordered by default rate, then by code point.

    Adjacent categories share a pre-bin only if a cut between them would have little effect. Candidate cuts are placed
    at each step in the rate, where the first and last bins reach `min_share`, and densely where one class is rare,
    because the weight of evidence there is sensitive to single rows. This yields at most a few hundred pre-bins,
    regardless of cardinality.
    """
    counts = inline_or_materialize(
        count_events_by_category(df, columns, label), MAX_INLINE_CATEGORIES
    )
    non_null = F.col("category").isNotNull().cast("int")
    window_features = {
        "rank": RunningSum(non_null),
        "through": RunningSum(non_null * F.col("n")),
        "events_through": RunningSum(non_null * F.col("events")),
        "categories": GroupAggregate(F.sum(non_null)),
        "all_rows": GroupAggregate(F.sum("n")),
        "known_rows": GroupAggregate(F.sum(non_null * F.col("n"))),
        "known_events": GroupAggregate(F.sum(non_null * F.col("events"))),
    }
    rates = counts.withColumn("rate", F.col("events") / F.col("n"))
    ranked = with_window_features(
        rates, ["feature"], ["rate", "category"], window_features
    )
    # Every term is non-decreasing in sort order, so the sum changes whenever any term does. Evaluating the cut index
    # both before and after a category gives each category that spans a candidate cut its own pre-bin.
    terms = [
        f"rank * {CATEGORY_SLICES} div categories",
        f"floor({STEPS_PER_LOG_ODDS} * ln((rate + 1 / all_rows) / (1 - rate + 1 / all_rows)))",
        _candidate_cut_index_sql(
            "(through - n)", "(events_through - events)", min_share
        ),
        _candidate_cut_index_sql("through", "events_through", min_share),
    ]
    return ranked.select(
        *counts.columns,
        F.when(non_null == 1, F.expr(f"int({' + '.join(terms)})")).alias("prebin"),
    )


def build_category_histograms(category_prebins: DataFrame) -> DataFrame:
    """Aggregate the output of `build_category_prebins` into histograms, using the pre-bin index as the value."""
    counts = category_prebins.groupBy("feature", "prebin").agg(
        F.sum("n").alias("n"), F.sum("events").alias("events")
    )
    return counts.withColumns(
        dict.fromkeys(["lowest", "highest"], F.col("prebin").cast("double"))
    )


def _bucket(value: Column) -> Column:
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_POWER + EDGE_SHIFT
    )


def _aggregate_buckets(exploded: DataFrame, bucket: Column, label: str) -> DataFrame:
    counts = F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("events")
    bounds = F.min("value").alias("lowest"), F.max("value").alias("highest")
    return (
        exploded.groupBy("position", bucket.alias("bucket"))
        .agg(*counts, *bounds)
        .drop("bucket")
    )


def _merge_buckets(buckets: DataFrame, n_quantiles: int) -> DataFrame:
    """Merge buckets between adjacent quantiles, and flag quantile buckets that need refinement as `too_wide`."""
    window = Window.partitionBy("position")
    non_null_count = F.when(F.col("lowest").isNotNull(), F.col("n"))
    running_count = F.sum(non_null_count).over(window.orderBy("lowest"))
    total = F.sum(non_null_count).over(window)
    spread = F.max("highest").over(window) - F.min("lowest").over(window)
    q_start, q_end = (
        f"least({rank} * {n_quantiles} div total, {n_quantiles - 1})"
        for rank in ("(through - n)", "through")
    )
    tolerance = f"least({FLOAT_TOLERANCE} * greatest(abs(lowest), 1), {MAX_TOLERANCE_TO_SPREAD_RATIO} * spread)"
    merged = (
        buckets.withColumns(
            {"through": running_count, "total": total, "spread": spread}
        )
        .groupBy(
            "position",
            F.expr(f"if(lowest IS NULL, NULL, int({q_start} + {q_end})) AS prebin"),
        )
        .agg(
            F.sum("n").alias("n"),
            F.sum("events").alias("events"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.expr(
                f"count_if({q_start} < {q_end} AND n * {RANK_ACCURACY} > total AND highest - lowest > {tolerance}) > 0"
            ).alias("too_wide"),
        )
    )
    return buckets.sparkSession.createDataFrame(merged.toArrow(), merged.schema)


def _candidate_cut_index_sql(cum_rows: str, cum_events: str, min_share: float) -> str:
    """Return SQL for an index that increases whenever the cumulative row and event counts pass a candidate cut."""
    numerator, denominator = (
        Fraction(str(min_share)).limit_denominator(10**6).as_integer_ratio()
    )
    remaining_non_events = f"(known_rows - known_events - {cum_rows} + {cum_events})"
    return f"""{cum_rows} * {ROW_SLICES} div known_rows
        + int({cum_rows} * {denominator} >= all_rows * {numerator}) + int((known_rows - {cum_rows}) * {denominator} < all_rows * {numerator})
        + ceil(log({COUNT_FACTOR}, 1 + {cum_events})) - ceil(log({COUNT_FACTOR}, 1 + {remaining_non_events}))"""
