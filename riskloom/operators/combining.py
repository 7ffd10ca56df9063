"""Helpers to union, split, join and sort DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.operators.skew import SkewedGroups


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs_by_tag: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union like `union_by_name`, adding each DataFrame's mapping key as a leading `tag_col` column."""
    return union_by_name(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows where `flag_col` is 1 and rows where it is 0, dropping the flag column."""
    return df.filter(as_column(flag_col) == 1).drop(flag_col), df.filter(
        as_column(flag_col) == 0
    ).drop(flag_col)


def split_by_keys(
    df: DataFrame,
    reference_df: DataFrame,
    join_key: str,
    row_id: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose join key appears in `reference_df` (e.g. a labels table) and unmatched rows."""
    skewed_groups = SkewedGroups.find(df, [join_key], row_id)
    keys_df = reference_df.select(join_key)
    return skewed_groups.join(df, keys_df, "left_semi"), skewed_groups.join(
        df, keys_df, "left_anti"
    )


def outer_join_by_key(dfs: Iterable[DataFrame], join_key: str) -> DataFrame:
    """Full outer join DataFrames that each have one row per join key.

    Chained outer joins lose their partitioning and reshuffle for each table; a union and aggregation shuffles once.
    """
    union_df = union_by_name(dfs)
    value_cols = [name for name in union_df.columns if name != join_key]
    return union_df.groupBy(join_key).agg(
        *[F.first(as_column(name), ignorenulls=True).alias(name) for name in value_cols]
    )


def compute_join_coverage(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a single-row summary counting orphaned child rows and keys, and parents with no children."""
    tagged_df = union_with_tag(
        {True: child_df.select(join_key), False: parent_df.select(join_key)}, "is_child"
    )
    per_key_df = tagged_df.groupBy(join_key).agg(
        F.count_if("is_child").alias("rows"), F.bool_and("is_child").alias("orphan")
    )
    return per_key_df.selectExpr(
        "coalesce(sum(rows), 0) AS n_rows",
        "count_if(rows > 0) AS n_keys",
        "coalesce(sum(if(orphan, rows, 0)), 0) AS orphan_rows",
        "count_if(orphan) AS orphan_keys",
        "count_if(rows = 0) AS childless_parents",
    )


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort in ascending order, with nulls last."""
    return df.orderBy(*[as_column(name).asc_nulls_last() for name in order_by])


def preview(
    df: DataFrame, order_by: Sequence[str], rows: int = 5, skip: int = 0
) -> DataFrame:
    """Return up to `rows` rows sorted by `order_by`, starting at offset `skip`."""
    return sort_rows(df, order_by).offset(skip).limit(rows)
