"""Exact and approximate quantiles per group.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. Here values are counted
first and ranked by a running sum that splits large groups across tasks, so no group has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.functions.scalar import finite, number, ratio
from riskloom.operators import matrix
from riskloom.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from riskloom.operators.windows import RunningSum, GroupAggregate, with_window_features
from riskloom.runtime import materialize, inline_or_materialize

QUARTILES = (0.25, 0.5, 0.75)

# A KLL sketch of this size has a standard error of about 0.00015 in rank.
QUANTILE_SKETCH_SIZE = 8192
# Number of tasks whose sketches are combined in each partial merge. Only the results are sent to the final merge.
TASKS_PER_MERGE = 512


def evenly_spaced_probabilities(num_bins: int) -> list[Fraction]:
    """Return the probabilities from 0 to 1 that split a distribution into `num_bins` equal-frequency bins."""
    return [Fraction(step, num_bins) for step in range(num_bins + 1)]


def compute_frequencies(
    rows: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Return the `frequency` of each finite `value` in each group."""
    values_df = rows.select(*keys, finite(number(value_col)).alias("value")).dropna(
        subset="value"
    )
    return values_df.groupBy(*keys, "value").agg(F.count("*").alias("frequency"))


def compute_feature_frequencies(features: DataFrame, *by: str) -> DataFrame:
    """Compute value frequencies per `feature` of a matrix, materialized so that all statistics share one scan."""
    frequencies_df = compute_frequencies(
        matrix.explode_features(features, *by), [*by, "position"], "value"
    )
    return materialize(
        frequencies_df.select(
            matrix.feature_name_at_position(matrix.get_feature_names(features)),
            *by,
            "value",
            "frequency",
        )
    )


def exact_quantiles(
    frequencies_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float | Fraction],
) -> DataFrame:
    """Return each group's size `n` and `quantiles` array, given the output of `compute_frequencies`.

    A quantile is interpolated linearly at position `(n - 1) * probability` of the sorted values.
    """
    rank_features = {
        "through": RunningSum(F.col("frequency")),
        "n": GroupAggregate(F.sum("frequency")),
    }
    ranked_df = with_window_features(frequencies_df, keys, ["value"], rank_features)
    fractions = [
        Fraction(probability).limit_denominator(10**9) for probability in probabilities
    ]
    rank_filters = [
        f"(n - 1) * {float(fraction)}D BETWEEN through - frequency - 2 AND through + 1"
        for fraction in fractions
    ]
    candidates_df = ranked_df.filter(" OR ".join(rank_filters))
    return candidates_df.groupBy(*keys, "n").agg(
        F.array(*map(_interpolate_quantile, fractions)).alias("quantiles")
    )


def approx_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's finite value count `n` and approximate `quantiles` array, which is null if `n` is 0.

    Sketches are merged in two stages, so a group spanning every partition does not send all its sketches to one task.
    """
    merge_bucket = F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    sketches_df = (
        rows.select(
            *keys,
            merge_bucket.alias("_tasks"),
            finite(number(value_col)).alias("_value"),
        )
        .groupBy(*keys, "_tasks")
        .agg(
            F.count("_value").alias("n"),
            F.kll_sketch_agg_double("_value", QUANTILE_SKETCH_SIZE).alias("_sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"kll_merge_agg_double(_sketch, {QUANTILE_SKETCH_SIZE}) AS _sketch"),
        )
    )
    ranks = F.expr(
        f"array({', '.join(f'{float(probability)}D' for probability in probabilities)})"
    )
    estimates = F.when(
        F.col("n") > 0, F.kll_sketch_get_quantile_double("_sketch", ranks)
    )
    return sketches_df.select(*keys, "n", estimates.alias("quantiles"))


def compute_group_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, exact: bool = True
) -> DataFrame:
    """Return each group's finite value count `n` and `median`."""
    if exact:
        quantiles_df = exact_quantiles(
            compute_frequencies(rows, keys, value_col), keys, [0.5]
        )
    else:
        quantiles_df = approx_quantiles(rows, keys, value_col, [0.5])
    return quantiles_df.select(*keys, "n", F.col("quantiles")[0].alias("median"))


def compute_peer_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, exact: bool = True
) -> DataFrame:
    """Compute the median of each peer group defined by `keys`, once for reuse. Rows with a null key are excluded."""
    return inline_or_materialize(
        compute_group_medians(rows.dropna(subset=list(keys)), keys, value_col, exact),
        MAX_BROADCAST_ROWS,
    )


def with_ratio_to_peer_median(
    rows: DataFrame,
    medians_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    row_id: str,
) -> DataFrame:
    """Join the output of `compute_peer_medians` to add `n_peers`, `peer_median` and the value-to-median ratio `name`.

    All three are null for rows with a null key.
    """
    peers_df = medians_df.withColumnsRenamed({"n": "n_peers", "median": "peer_median"})
    keys_not_null = ~F.array_contains(
        F.array(*[as_column(key).isNull() for key in keys]), True
    )
    return join_lookup(rows, peers_df, keys, [row_id]).select(
        *map(as_column, rows.columns),
        F.when(keys_not_null, F.coalesce("n_peers", F.lit(0))).alias("n_peers"),
        "peer_median",
        ratio(value_col, "peer_median").alias(name),
    )


def _interpolate_quantile(probability: Fraction) -> Column:
    """Interpolate linearly, using integer arithmetic for the position so a quantile that falls on a value is exact."""
    if not 0 <= probability <= 1:
        raise ValueError(f"{probability} is not a probability")
    numerator, denominator = probability.as_integer_ratio()
    scaled_remainder = f"((n - 1) % {denominator} * {numerator})"
    index = f"((n - 1) div {denominator} * {numerator} + {scaled_remainder} div {denominator})"
    weight = f"{scaled_remainder} % {denominator} / {denominator}"
    lower = f"min(if(through > {index}, value, NULL))"
    upper = f"min(if(through > {index} + 1, value, NULL))"
    return F.expr(
        f"if({weight} = 0, {lower}, {lower} + ({upper} - {lower}) * ({weight}))"
    )
