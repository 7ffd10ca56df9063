"""Helpers to select, rename and cast columns, and to compute column statistics in a single pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from riskloom.functions.names import as_column
from riskloom.functions.scalar import nested_literal
from riskloom.runtime import create_local_dataframe


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, NumericType)


def float_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, FloatType, DoubleType)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def group_columns_by_type(df: DataFrame, columns: Iterable[str]) -> list[list[str]]:
    """Group columns by data type, so each group can be packed into an array without casting."""
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)
    return list(columns_by_type.values())


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain `substring` (case-insensitive)."""
    return [name for name in df.columns if substring.lower() in name.lower()]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*map(as_column, columns))


def affix_columns(
    df: DataFrame, prefix: str = "", suffix: str = "", skip: Sequence[str] = ()
) -> DataFrame:
    return df.toDF(
        *[name if name in skip else f"{prefix}{name}{suffix}" for name in df.columns]
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: as_column(name).cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def alias_columns_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename all columns to SQL-safe positional aliases, and map each original name to its first alias."""
    positional_aliases = [f"c{index}" for index in range(len(df.columns))]
    aliases: dict[str, str] = {}
    for name, alias in zip(df.columns, positional_aliases):
        aliases.setdefault(name, alias)
    return df.toDF(*positional_aliases), aliases


def create_feature_names_df(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per `feature`, so features with no values still appear in reports."""
    return create_local_dataframe(
        df.sparkSession, [(name,) for name in names], "feature string"
    )


def compute_column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    by: Column | None = None,
) -> DataFrame:
    """Compute statistics in one aggregation, with a row per column (named in `feature`) and optional `by` group.

    `statistics` maps each output name to a SQL aggregate expression, where `{x}` is a placeholder for the column.
    """
    aliased_df, aliases = alias_columns_by_position(df)
    grouped = (
        aliased_df
        if by is None
        else aliased_df.withColumn("group", by).groupBy("group")
    )
    struct_template = (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
        + ")"
    )
    struct_exprs = [struct_template.format(x=aliases[name]) for name in columns] or [
        struct_template.format(x="double(NULL)")
    ]
    stats_df = grouped.agg(
        F.expr(f"slice(array({', '.join(struct_exprs)}), 1, {len(columns)})").alias(
            "records"
        )
    )
    feature_name = nested_literal(list(columns), "array<string>")[F.col("pos")]
    return stats_df.select(F.posexplode("records")).select(
        feature_name.alias("feature"), "col.*"
    )
