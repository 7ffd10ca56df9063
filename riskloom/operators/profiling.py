"""Data profiling: row counts, missing values, duplicates, value counts and approximate statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import aggregates
from riskloom.functions.names import as_column
from riskloom.functions.scalar import nested_literal
from riskloom.operators.categories import unpivot_categories
from riskloom.operators.cleaning import nullify_nans, nullify_non_finite
from riskloom.operators.columns import (
    alias_columns_by_position,
    compute_column_statistics,
    create_feature_names_df,
    float_columns,
    select_columns,
)
from riskloom.operators.combining import union_by_name
from riskloom.operators.quantiles import QUANTILE_SKETCH_SIZE, TASKS_PER_MERGE

ALL_COLUMNS = "(all)"

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def cell_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and present, missing and infinite value counts, plus an `(all)` totals row."""
    aliased_df, aliases = alias_columns_by_position(nullify_nans(df))
    float_aliases = [aliases[name] for name in float_columns(df)]
    present_exprs = [f"count({x})" for x in aliases.values()]
    infinite_exprs = [
        f"count_if(abs({x}) = double('inf'))" if x in float_aliases else "0L"
        for x in aliases.values()
    ]
    counts_df = aliased_df.agg(
        F.expr(f"array_repeat(count(*), {len(aliases)}) AS n_cells"),
        F.expr(f"array({', '.join(present_exprs)}) AS n_present"),
        F.expr(f"array({', '.join(infinite_exprs)}) AS n_infinite"),
    )
    with_totals_df = counts_df.select(
        nested_literal([*aliases, ALL_COLUMNS], "array<string>").alias("column_name"),
        nested_literal([*dict(df.dtypes).values(), None], "array<string>").alias(
            "data_type"
        ),
        *[
            F.expr(
                f"array_append({name}, aggregate({name}, 0L, (a, b) -> a + b)) AS {name}"
            )
            for name in counts_df.columns
        ],
    )
    return with_totals_df.select(
        F.inline(F.arrays_zip(*with_totals_df.columns))
    ).selectExpr(
        "column_name",
        "data_type",
        "n_cells",
        "n_present",
        "n_cells - n_present AS n_missing",
        "n_infinite",
    )


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts over `columns`. NaN is treated as null."""
    aliased_df, aliases = alias_columns_by_position(
        nullify_nans(select_columns(df, columns))
    )
    counts_df = aliased_df.groupBy(*aliases.values()).count()
    totals_df = counts_df.agg(
        aggregates.total("count").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    return totals_df.withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count `n` and relative `frequency` per `feature` and `category` (as a string), excluding nulls."""
    counts_df = (
        unpivot_categories(df, columns)
        .dropna()
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n"))
    )
    totals_df = counts_df.groupBy("feature").agg(F.sum("n").alias("known"))
    # Safe to broadcast: the totals have one row per column.
    frequencies_df = counts_df.join(F.broadcast(totals_df), "feature").withColumn(
        "frequency", F.col("n") / F.col("known")
    )
    return frequencies_df.drop("known")


def count_by_label(
    df: DataFrame, column: str, label: str, name: str = "n"
) -> DataFrame:
    """Count rows per (value, label) pair, excluding rows where either is null."""
    non_null_df = df.filter(
        as_column(column).isNotNull() & as_column(label).isNotNull()
    )
    return non_null_df.groupBy(as_column(column), as_column(label)).agg(
        F.count("*").alias(name)
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the approximate distinct count of each column. `n_present` and `is_constant` are exact."""
    partial_aggs = {
        "n": "count({x})",
        "low": "if(count({x}) > 0, xxhash64(min({x})), NULL)",
        "varies": "min({x}) < max({x})",
        "sketch": f"hll_sketch_agg(if({{x}} IS NULL, NULL, xxhash64({{x}})), {DISTINCT_SKETCH_BITS})",
    }
    final_aggs = {
        "n_present": "coalesce(sum(n), 0)",
        "is_constant": "count_if(varies) = 0 AND min(low) <=> max(low)",
        "distinct_estimate": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return _aggregate_in_two_stages(
        nullify_non_finite(df), columns, partial_aggs, final_aggs
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each column's exact count, min and max, and the named approximate quantiles, in one pass."""
    partial_aggs = {
        "rows": "count({x})",
        "low": "double(min({x}))",
        "high": "double(max({x}))",
        "sketch": f"kll_sketch_agg_double(double({{x}}), {QUANTILE_SKETCH_SIZE})",
    }
    merge_expr = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    final_aggs = {
        "n": "coalesce(sum(rows), 0)",
        "min_value": "min(low)",
        "max_value": "max(high)",
        "sketch": merge_expr,
    }
    estimates = {
        name: F.when(
            F.col("n") > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(float(probability))),
        )
        for name, probability in probabilities.items()
    }
    return (
        _aggregate_in_two_stages(
            nullify_non_finite(df), columns, partial_aggs, final_aggs
        )
        .withColumns(estimates)
        .drop("sketch")
    )


def _aggregate_in_two_stages(
    df: DataFrame,
    columns: Sequence[str],
    partial_aggs: Mapping[str, str],
    final_aggs: Mapping[str, str],
) -> DataFrame:
    """For each column, compute `partial_aggs` per batch of `TASKS_PER_MERGE` tasks, then merge with `final_aggs`."""
    partial_df = compute_column_statistics(
        df, columns, partial_aggs, by=F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    )
    all_features_df = union_by_name([partial_df, create_feature_names_df(df, columns)])
    return all_features_df.groupBy("feature").agg(
        *[F.expr(sql).alias(name) for name, sql in final_aggs.items()]
    )
