"""Aggregate history rows to one row per applicant, with five statistics per feature.

A rollup is a matrix of features named `{input}_{statistic}`, plus the key and two counts: `row_count`, the number
of rows for the key, and `null_inputs`, the number of null input values in those rows.

One aggregation with hundreds of expressions is too wide for Spark's codegen. Each row is therefore split into
chunks of a few columns, identified by `lane`, and the same narrow aggregation runs on every chunk. One-hot flags
are never expanded per row: a row counts towards the flag it sets, and the flag's statistics are derived from that
count. Chunks are partially aggregated before any shuffle, so key skew does not matter.

However, partial aggregation only combines rows in the same partition, and a chunk's aggregation buffer is larger
than a row. Rows stored in arrival order should therefore go through `SkewedGroups.gather` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalar import number, evaluate_once
from riskloom.operators import matrix
from riskloom.runtime import get_shuffle_partitions

COLUMNS_PER_CHUNK = 5

# Statistics of a numeric column `{x}`. Constant inputs give exact results, so rounding error is not mistaken for signal.
_NUMERIC_STAT_EXPRS = {
    "min": "min({x})",
    "max": "max({x})",
    "mean": "if(min({x}) = max({x}), min({x}), sum({x}) / greatest(count({x}), 1))",
    "var": "if(min({x}) = max({x}) AND count({x}) > 1, 0D, var_samp({x}))",
    "sum": "coalesce(sum({x}), 0D)",
}
# The same statistics for a flag, where `ones` is the number of the key's rows that set it.
_FLAG_STAT_EXPRS = {
    "min": "double(ones = row_count)",
    "max": "1D",
    "mean": "ones / row_count",
    "var": "try_divide(double(ones) * (row_count - ones), double(row_count) * (row_count - 1))",
    "sum": "double(ones)",
}
_UNSET_FLAG_STATS_EXPR = (
    "if(row_count > 1, array(0D, 0D, 0D, 0D, 0D), array(0D, 0D, 0D, NULL, 0D))"
)

STATISTICS = tuple(_NUMERIC_STAT_EXPRS)


def roll_up(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    flag_names: Sequence[str] = (),
    flag_indices: Sequence[Column] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate numeric `columns` and 0/1 flags by `key`. `flag_indices` locates a row's set flags in `flag_names`.

    Nulls are ignored. With no values, the sum is 0 and the other statistics are null. Sample variance needs two values.
    Input already partitioned by `key` into `num_partitions` (default: the shuffle partition count) is not reshuffled.
    """
    is_flag = F.col("lane") >= 0
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    # Each (key, lane) pair is unique, so partial aggregation before this shuffle would not reduce the data.
    chunks_df = _aggregate_column_chunks(df, key, columns, flag_indices).repartition(
        num_partitions, key
    )
    per_key_df = chunks_df.groupBy(key).agg(
        F.max("rows").alias("row_count"),
        (F.max("rows") * len(columns) - F.sum("known")).alias("null_inputs"),
        F.collect_list(F.when(~is_flag, F.struct("lane", "statistics"))).alias(
            "numbers"
        ),
        F.collect_list(F.when(is_flag, F.struct("lane", "rows"))).alias("flags"),
    )
    statistics = F.slice(
        F.flatten(F.sort_array("numbers")["statistics"]),
        1,
        len(columns) * len(STATISTICS),
    )
    if flag_names:
        statistics = F.concat(statistics, _flag_statistics(len(flag_names)))
    feature_names = [
        f"{name}_{statistic}"
        for name in (*columns, *flag_names)
        for statistic in STATISTICS
    ]
    return per_key_df.select(
        key,
        "row_count",
        "null_inputs",
        matrix.attach_feature_names(statistics, feature_names),
    )


def to_long(rollup_df: DataFrame, key: str) -> DataFrame:
    """Unpivot to one row per key and input `feature`, with `{statistic}_value` columns and `row_count`."""
    stride = len(STATISTICS)
    input_names = [
        name.rpartition("_")[0]
        for name in matrix.get_feature_names(rollup_df)[::stride]
    ]
    value_cols = [
        F.expr(
            f"{matrix.FEATURES_COL}[position * {stride} + {offset}] AS {statistic}_value"
        )
        for offset, statistic in enumerate(STATISTICS)
    ]
    exploded_df = rollup_df.select("*", matrix.explode_feature_names(input_names))
    return exploded_df.select(key, "feature", *value_cols, "row_count")


def to_candidates(
    rollup_df: DataFrame, prefix: str, count_name: str | None = None
) -> DataFrame:
    """Prefix the feature names and, if `count_name` is given, append the row count as a feature."""
    names = [prefix + name for name in matrix.get_feature_names(rollup_df)]
    values = F.col(matrix.FEATURES_COL)
    if count_name:
        names = [*names, count_name]
        values = F.array_append(values, number("row_count"))
    return matrix.with_features(rollup_df, values, names)


def _aggregate_column_chunks(
    df: DataFrame, key: str, columns: Sequence[str], flag_indices: Sequence[Column]
) -> DataFrame:
    """Aggregate by key and chunk. Numeric chunks have negative ids; flag chunks use the flag index and hold only nulls."""
    slots = [f"slot{index}" for index in range(COLUMNS_PER_CHUNK)]
    null_value = F.lit(None).cast("double")

    def build_chunk(chunk_id: Column, names: Sequence[str]) -> Column:
        values = [*map(number, names), *[null_value] * (COLUMNS_PER_CHUNK - len(names))]
        return F.struct(
            chunk_id.alias("lane"),
            *[value.alias(slot) for slot, value in zip(slots, values)],
        )

    column_groups = [
        columns[start : start + COLUMNS_PER_CHUNK]
        for start in range(0, max(len(columns), 1), COLUMNS_PER_CHUNK)
    ]
    chunks = [
        build_chunk(F.lit(index - len(column_groups)), names)
        for index, names in enumerate(column_groups)
    ]
    chunks += [build_chunk(flag_index, []) for flag_index in flag_indices]
    statistics_sql = ", ".join(
        sql.format(x=slot) for slot in slots for sql in _NUMERIC_STAT_EXPRS.values()
    )
    return (
        df.select(key, F.inline(F.array(*chunks)))
        .groupBy(key, "lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(" + ".join(f"count({slot})" for slot in slots)).alias("known"),
            F.expr(f"if(lane < 0, array({statistics_sql}), NULL)").alias("statistics"),
        )
    )


def _flag_statistics(num_flags: int) -> Column:
    statistics_sql = ", ".join(_FLAG_STAT_EXPRS.values())
    stats_by_flag = F.expr(
        f"transform_values(map_from_entries(flags), (_, ones) -> array({statistics_sql}))"
    )
    indices = F.sequence(F.lit(0), F.lit(num_flags - 1))
    unset_stats = F.expr(_UNSET_FLAG_STATS_EXPR)
    return F.flatten(
        evaluate_once(
            stats_by_flag,
            lambda stats: F.transform(
                indices, lambda i: F.coalesce(stats[i], unset_stats)
            ),
        )
    )
