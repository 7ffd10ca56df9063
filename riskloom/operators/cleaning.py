"""Data cleaning: replace placeholders with nulls, cap outliers and downcast numeric types."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from riskloom.functions.names import as_column
from riskloom.functions.scalar import FINITE_SQL, nested_literal, finite
from riskloom.operators import matrix
from riskloom.operators.columns import (
    cast_columns,
    compute_column_statistics,
    columns_containing,
    columns_of_type,
    float_columns,
    numeric_columns,
    string_columns,
)
from riskloom.operators.quantiles import exact_quantiles, compute_feature_frequencies
from riskloom.operators.windows import with_global_aggregates

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT32_MAX = 3.4028234663852886e38


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return _transform_columns(df, float_columns(df), finite)


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null, leaving infinite values unchanged."""
    return _transform_columns(
        df, float_columns(df), lambda value: F.when(~F.isnan(value), value)
    )


def nullify_placeholders(df: DataFrame, placeholders: Sequence[str]) -> DataFrame:
    """Replace strings that exactly match a placeholder with null."""
    return _transform_columns(
        df, string_columns(df), lambda value: F.when(~value.isin(*placeholders), value)
    )


def nullify_future_days(df: DataFrame) -> DataFrame:
    """Replace non-negative day offsets with null in numeric columns whose name contains `days`."""
    offset_cols = [
        name for name in columns_containing(df, "days") if name in numeric_columns(df)
    ]
    return _transform_columns(df, offset_cols, lambda value: F.when(value < 0, value))


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with one value per column. Unlike `fillna`, a fractional value widens an integer column."""
    return df.withColumns(
        {
            name: F.coalesce(as_column(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def finite_range(name: str) -> Column:
    """Return an aggregate expression for the `[min, max]` array of a column's finite values."""
    return F.array(F.min(finite(name)), F.max(finite(name)))


def cap_infinities(
    df: DataFrame, columns: Sequence[str], ranges: Mapping[str, list] | None = None
) -> DataFrame:
    """Replace infinities with the bounds in `ranges` (default: each column's `finite_range`), or null if there are none."""
    range_cols = {name: f"_range{index}" for index, name in enumerate(columns)}
    if ranges is None:
        df = with_global_aggregates(
            df,
            df,
            {range_col: finite_range(name) for name, range_col in range_cols.items()},
        )
    else:
        df = df.withColumns(
            {
                range_col: nested_literal(ranges[name], "array<double>")
                for name, range_col in range_cols.items()
            }
        )
    capped_exprs = {
        name: F.when(as_column(name) == -math.inf, F.col(range_col)[0])
        .when(as_column(name) == math.inf, F.col(range_col)[1])
        .otherwise(as_column(name))
        for name, range_col in range_cols.items()
    }
    return df.withColumns(capped_exprs).drop(*range_cols.values())


def winsorize(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip each column to its exact `lower` and `upper` quantiles. Nulls are preserved."""
    freq_df = compute_feature_frequencies(matrix.pack_features(df, columns, keep=[]))
    bounds = (
        exact_quantiles(freq_df, ["feature"], [lower, upper])
        .select("feature", "quantiles")
        .collect()
    )
    return df.withColumns(
        {name: _clip(as_column(name), low, high) for name, (low, high) in bounds}
    )


def narrowest_integer_types(df: DataFrame) -> DataFrame:
    """Report each integer column's min and max, and the smallest type whose range strictly contains them."""
    columns = columns_of_type(df, IntegralType)
    current_types = nested_literal(
        {name: df.schema[name].dataType.simpleString() for name in columns},
        "map<string,string>",
    )
    candidate_types = [
        F.when(
            (F.col("min_value") > -(2 ** (bits - 1)))
            & (F.col("max_value") < 2 ** (bits - 1) - 1),
            type_name,
        )
        for type_name, bits in INTEGER_BITS.items()
    ]
    ranges_df = compute_column_statistics(
        df, columns, {"min_value": "bigint(min({x}))", "max_value": "bigint(max({x}))"}
    )
    return ranges_df.withColumn(
        "narrow_type", F.coalesce(*candidate_types, current_types[F.col("feature")])
    )


def narrow_integers(df: DataFrame, report_df: DataFrame | None = None) -> DataFrame:
    """Downcast integer columns using `narrowest_integer_types`, or a precomputed `report_df`."""
    report_df = narrowest_integer_types(df) if report_df is None else report_df
    return cast_columns(df, dict(report_df.select("feature", "narrow_type").collect()))


def narrowest_float_types(df: DataFrame) -> DataFrame:
    """Report each double column's finite min and max, whether it fits in a float, and the precision loss if cast."""
    finite_sql = FINITE_SQL
    statistics = {
        "min_value": f"min({finite_sql})",
        "max_value": f"max({finite_sql})",
        "n_infinite": "count_if(abs({x}) = double('inf'))",
        "changed": f"count_if(double(float({finite_sql})) != {finite_sql})",
        "error": f"max(abs(double(float({finite_sql})) - {finite_sql}))",
    }
    fits_in_float = (
        f"n_infinite = 0 AND greatest(-min_value, max_value) < {FLOAT32_MAX}D"
    )
    return compute_column_statistics(
        df, columns_of_type(df, DoubleType), statistics
    ).selectExpr(
        "feature",
        "min_value",
        "max_value",
        "n_infinite",
        f"if({fits_in_float}, 'float', 'double') AS narrow_type",
        f"if({fits_in_float}, changed, 0) AS n_changed",
        f"if({fits_in_float}, error, 0) AS max_error",
    )


def narrow_doubles(df: DataFrame, report_df: DataFrame | None = None) -> DataFrame:
    """Downcast doubles using `narrowest_float_types`, or a precomputed `report_df`. Floats keep ~7 significant digits."""
    report_df = narrowest_float_types(df) if report_df is None else report_df
    return cast_columns(df, dict(report_df.select("feature", "narrow_type").collect()))


def _clip(value: Column, low: float, high: float) -> Column:
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(as_column(name)) for name in columns})
