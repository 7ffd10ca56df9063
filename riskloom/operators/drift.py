"""Feature drift between two datasets, measured by the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import total
from riskloom.operators import matrix
from riskloom.operators.categories import unpivot_categories
from riskloom.operators.columns import create_feature_names_df
from riskloom.operators.combining import union_by_name
from riskloom.operators.search import with_count_below
from riskloom.operators.windows import RunningSum, GroupAggregate, with_window_features
from riskloom.runtime import materialize

# Decimal places to round to, so floating-point error cannot move a row across a bin edge.
PLACES = 6
# Added to every bin count, so the PSI term stays finite when a bin is empty in one split.
SMOOTHING = 0.5


def compute_bin_counts(
    matrix_df: DataFrame,
    categorical_cols: Sequence[str],
    is_train_col: str,
    n_bins: int = 10,
) -> DataFrame:
    """Count `train_rows` and `test_rows` per non-empty bin, for each matrix feature and categorical column.

    Numeric features are split into up to `n_bins` quantile bins fitted on the train rows; each `bin` includes its
    `upper_edge`. Each `category` is its own bin. The row where `bin` and `category` are both null counts the nulls.
    """
    count_exprs = [
        F.count_if(F.col(is_train_col) == flag).alias(name)
        for flag, name in ((1, "train_rows"), (0, "test_rows"))
    ]
    long_df = matrix.explode_features(matrix_df, is_train_col).withColumn(
        "value", F.round("value", PLACES)
    )
    freq_df = materialize(long_df.groupBy("position", "value").agg(*count_exprs))
    # Safe to broadcast: the bin edges are one small row per feature.
    with_edges_df = freq_df.join(
        F.broadcast(_compute_train_bin_edges(freq_df, n_bins)), "position", "left"
    )
    binned_df = with_count_below(
        with_edges_df, F.col("cuts"), "value", "below", n_bins - 1
    )
    bin_index = F.when(F.col("value").isNotNull(), F.col("below"))
    numeric_df = binned_df.groupBy(
        matrix.feature_name_at_position(matrix.get_feature_names(matrix_df)),
        bin_index.alias("bin"),
        F.get("cuts", bin_index).alias("upper_edge"),
    ).agg(
        F.sum("train_rows").alias("train_rows"), F.sum("test_rows").alias("test_rows")
    )
    categorical_df = (
        unpivot_categories(matrix_df, categorical_cols, is_train_col)
        .groupBy("feature", "category")
        .agg(*count_exprs)
    )
    return union_by_name([numeric_df, categorical_df]).select(
        "feature", "bin", "upper_edge", "category", "train_rows", "test_rows"
    )


def compute_psi(bin_counts_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute per-feature `n_bins`, null counts per split and `psi` from `compute_bin_counts`. PSI > 0.25 is a large shift."""
    totals_df = bin_counts_df.groupBy("feature").agg(
        F.count("*").alias("bins"),
        F.sum("train_rows").alias("train_size"),
        F.sum("test_rows").alias("test_size"),
    )

    def bin_share(split: str) -> Column:
        return (F.col(f"{split}_rows") + SMOOTHING) / (
            F.col(f"{split}_size") + SMOOTHING * F.col("bins")
        )

    is_null_bin = F.col("bin").isNull() & F.col("category").isNull()
    # Safe to broadcast: the totals are one row per feature.
    all_features_df = union_by_name(
        [
            bin_counts_df.join(F.broadcast(totals_df), "feature"),
            create_feature_names_df(bin_counts_df, feature_names),
        ]
    )
    return all_features_df.groupBy("feature").agg(
        F.count("bins").alias("n_bins"),
        *[
            total(F.when(is_null_bin, F.col(f"{split}_rows"))).alias(f"{split}_missing")
            for split in ("train", "test")
        ],
        total(
            (bin_share("test") - bin_share("train"))
            * F.log(bin_share("test") / bin_share("train"))
        ).alias("psi"),
    )


def _compute_train_bin_edges(freq_df: DataFrame, n_bins: int) -> DataFrame:
    """Return each feature's sorted bin edges: the train quantiles at multiples of `1 / n_bins`."""
    train_freq_df = freq_df.filter(
        F.col("value").isNotNull() & (F.col("train_rows") > 0)
    )
    window_features = {
        "through": RunningSum(F.col("train_rows")),
        "n": GroupAggregate(F.sum("train_rows")),
    }
    return (
        with_window_features(train_freq_df, ["position"], ["value"], window_features)
        .filter(
            f"least(through * {n_bins} div n, {n_bins - 1}) > (through - train_rows) * {n_bins} div n"
        )
        .groupBy("position")
        .agg(F.sort_array(F.collect_list("value")).alias("cuts"))
    )
