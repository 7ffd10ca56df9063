"""Feature matrices: any number of numeric features packed into a single array column.

Rollups produce hundreds of features, and Spark's query planning and code generation are slow on schemas that wide.
A matrix is a regular DataFrame with an `array<double>` `features` column and the feature names in the column
metadata, similar to MLlib vectors. Unlike a vector, it preserves nulls and its feature names are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.names import as_column, deduplicate_names
from riskloom.functions.scalar import FINITE_SQL, nested_literal, evaluate_once
from riskloom.operators.columns import alias_columns_by_position

FEATURES_COL = "features"


def get_feature_names(matrix_df: DataFrame) -> list[str]:
    return list(matrix_df.schema[FEATURES_COL].metadata["names"])


def attach_feature_names(values: Column, names: Sequence[str]) -> Column:
    """Alias an array expression as the features column, storing `names` in its metadata."""
    return values.alias(FEATURES_COL, metadata={"names": list(names)})


def with_features(df: DataFrame, values: Column, names: Sequence[str]) -> DataFrame:
    """Add or replace the features column, keeping all other columns."""
    return df.select(
        *map(as_column, _non_feature_columns(df)), attach_feature_names(values, names)
    )


def pack_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Pack numeric columns into the features array, replacing NaN and infinite values with null.

    `keep` lists the passthrough columns and defaults to all remaining columns.
    """
    if keep is None:
        packed_cols = set(columns)
        keep = [name for name in df.columns if name not in packed_cols]
    aliased_df, aliases = alias_columns_by_position(df)
    element_exprs = [
        FINITE_SQL.format(x=f"double({aliases[name]})") for name in columns
    ]
    values = F.expr(f"cast(array({', '.join(element_exprs)}) AS array<double>)")
    return aliased_df.select(
        *[F.col(aliases[name]).alias(name) for name in keep],
        attach_feature_names(values, columns),
    )


def unpack_features(matrix_df: DataFrame) -> DataFrame:
    """Expand the features array into one column per feature, resolving name collisions with `deduplicate_names`."""
    names = get_feature_names(matrix_df)
    other_cols = _non_feature_columns(matrix_df)
    aliased_df, aliases = alias_columns_by_position(matrix_df)
    element_exprs = [
        f"{aliases[FEATURES_COL]}[{index}] AS f{index}" for index in range(len(names))
    ]
    return aliased_df.selectExpr(
        *[aliases[name] for name in other_cols], *element_exprs
    ).toDF(*deduplicate_names(other_cols + names))


def explode_features(matrix_df: DataFrame, *keep: str) -> DataFrame:
    """Explode the features array to long format, returning the `keep` columns, `position` and `value`."""
    # Prefer an outer explode: before an inner one, Spark filters out empty arrays, which may recompute the whole array.
    explode_fn = F.posexplode_outer if get_feature_names(matrix_df) else F.posexplode
    return matrix_df.select(*keep, explode_fn(FEATURES_COL).alias("position", "value"))


def melt(matrix_df: DataFrame, *keep: str) -> DataFrame:
    """Unpivot like `explode_features`, returning the `feature` name instead of its position."""
    return explode_features(matrix_df, *keep).select(
        *keep, feature_name_at_position(get_feature_names(matrix_df)), "value"
    )


def feature_name_at_position(names: Sequence[str]) -> Column:
    """Return an expression that maps a row's `position` to its `feature` name."""
    return nested_literal(list(names), "array<string>")[F.col("position")].alias(
        "feature"
    )


def explode_feature_names(names: Sequence[str]) -> Column:
    """Return an expression that explodes each row into one row per name, with `position` and `feature` columns."""
    return F.posexplode(nested_literal(list(names), "array<string>")).alias(
        "position", "feature"
    )


def aggregate_per_feature(
    matrix_df: DataFrame, *keep: str, **aggregates: Column
) -> dict[str, Row]:
    """Aggregate `value` and the `keep` columns per feature in a single pass, returning results in feature order."""
    stats_df = (
        explode_features(matrix_df, *keep)
        .groupBy("position")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    names = get_feature_names(matrix_df)
    return {names[row.position]: row for row in sorted(stats_df.collect())}


def get_feature_values(matrix_df: DataFrame, names: Sequence[str]) -> Column:
    """Return an array of the named features in the given order. Duplicate names resolve to the first occurrence."""
    available_names = get_feature_names(matrix_df)
    if available_names == list(names):
        return F.col(FEATURES_COL)
    position_by_name = {
        name: index for index, name in reversed(list(enumerate(available_names)))
    }
    missing_names = [name for name in names if name not in position_by_name]
    if missing_names:
        raise ValueError(f"The matrix lacks the features {missing_names}")
    positions = nested_literal([position_by_name[name] for name in names], "array<int>")
    return evaluate_once(
        F.col(FEATURES_COL),
        lambda values: F.transform(positions, lambda position: values[position]),
    )


def select_features(matrix_df: DataFrame, names: Sequence[str]) -> DataFrame:
    return with_features(matrix_df, get_feature_values(matrix_df, names), names)


def rename_features(matrix_df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    return with_features(
        matrix_df,
        F.col(FEATURES_COL),
        [rename_fn(name) for name in get_feature_names(matrix_df)],
    )


def prefix_features(matrix_df: DataFrame, prefix: str) -> DataFrame:
    return rename_features(matrix_df, lambda name: prefix + name)


def hint_sort_merge_join(matrix_df: DataFrame) -> DataFrame:
    """Hint that the next join of this matrix should be a sort-merge join, which can spill to disk on the executors.

    Spark estimates an array's size as if it had one element. Without the hint, it could treat a matrix of hundreds
    of megabytes as a small table and collect it into a single JVM to broadcast it.
    """
    return matrix_df.hint("merge")


def join_features(
    base_df: DataFrame, other_dfs: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left join matrices with one row per join key and append their features. Unmatched keys get null features.

    All joins use the same key, so the accumulated result is shuffled at most once.
    """
    joined_df = base_df
    arrays = [F.col(FEATURES_COL)]
    names = get_feature_names(base_df)
    for index, other_df in enumerate(other_dfs):
        temp_col = f"_part{index}"
        other_names = get_feature_names(other_df)
        joined_df = joined_df.join(
            hint_sort_merge_join(
                other_df.select(join_key, F.col(FEATURES_COL).alias(temp_col))
            ),
            join_key,
            "left",
        )
        arrays.append(
            F.coalesce(
                temp_col, F.array_repeat(F.lit(None).cast("double"), len(other_names))
            )
        )
        names += other_names
    return joined_df.select(
        *map(as_column, _non_feature_columns(base_df)),
        attach_feature_names(F.concat(*arrays), names),
    )


def _non_feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != FEATURES_COL]
