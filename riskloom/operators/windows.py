"""Skew-aware window features over groups of any size.

A standard window sends a whole group to one task. Here a skewed group is split into consecutive blocks that are
processed in parallel. Each block receives what it needs from the others: its lookback rows, the prefix sum of
earlier blocks, and the group-level aggregates. Non-skewed groups use a single standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.functions.scalar import difference, flag
from riskloom.operators.combining import union_by_name
from riskloom.operators.skew import SkewedGroups
from riskloom.runtime import materialize


@dataclass(frozen=True)
class WindowFeature:
    """Base class for window features. `finish` post-processes the window result and may reference other columns."""

    finish: Callable[[Column], Column] | None = field(default=None, kw_only=True)


@dataclass(frozen=True)
class TrailingWindow(WindowFeature):
    """An expression over the current row and at most `lookback` preceding rows."""

    lookback: int
    over: Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class RunningSum(WindowFeature):
    """The sum of `value` from the group's first row through the current row, treating nulls as 0."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(0),
        )


@dataclass(frozen=True)
class GroupAggregate(WindowFeature):
    """One aggregate function over the entire group, repeated on each of its rows."""

    aggregate: Column

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )


def increase_flag(name: str) -> TrailingWindow:
    """Return a feature that is 1 if the value exceeds that of the previous row, otherwise 0."""
    value = as_column(name)
    return TrailingWindow(1, lambda window: flag(value > F.lag(value).over(window)))


def lag_difference(name: str) -> TrailingWindow:
    """Return the difference from the previous row, or 0 on the first row or if either value is null."""
    value = as_column(name)
    return TrailingWindow(
        1,
        lambda window: F.coalesce(
            difference(value, F.lag(value).over(window)), F.lit(0.0)
        ),
    )


def rolling_mean(
    name: str, window_size: int, otherwise: float | None = None
) -> TrailingWindow:
    """Return the mean of the last `window_size` rows, or `otherwise` if the window is incomplete or contains a null."""
    value = as_column(name).cast("double")

    def mean_over(window: WindowSpec) -> Column:
        # Summing lags propagates nulls and avoids re-aggregating a sliding frame for every row.
        frame_sum = sum(
            (F.lag(value, offset).over(window) for offset in range(1, window_size)),
            start=value,
        )
        return F.coalesce(frame_sum / window_size, F.lit(otherwise))

    return TrailingWindow(window_size - 1, mean_over)


def running_total(name: str) -> RunningSum:
    """Return the cumulative sum. Rows with a null value get 0 and do not reset the sum."""
    value = as_column(name)
    return RunningSum(
        value,
        finish=lambda cumulative_sum: F.when(value.isNull(), 0).otherwise(
            cumulative_sum
        ),
    )


def group_sum(name: str) -> GroupAggregate:
    """Return the group's sum, or 0 if all values are null."""
    return GroupAggregate(
        F.sum(as_column(name)), finish=lambda total: F.coalesce(total, F.lit(0))
    )


def with_window_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Mapping[str, WindowFeature],
) -> DataFrame:
    """Add `features` as new columns, shuffling the rows once.

    `order_by` sorts ascending with nulls last, and must uniquely identify each row within a group.
    """
    return union_by_name(
        compute_windows_by_skew(df, SkewedGroups.find(df, keys, order_by), features)
    )


def compute_windows_by_skew(
    df: DataFrame,
    skewed_groups: SkewedGroups,
    features: Mapping[str, WindowFeature],
    num_partitions: int | None = None,
) -> list[DataFrame]:
    """Like `with_window_features`, but return separate DataFrames: non-skewed groups first, then any skewed ones.

    Windows use the `keys` and `row_id` of `skewed_groups`. Block processing takes several passes, so the skewed
    rows are materialized to avoid rescanning the non-skewed ones. Spark sizes the window's partitions by shuffle
    bytes; set `num_partitions` if downstream operators hold much larger state.
    """
    window = _build_window_spec(skewed_groups.keys, skewed_groups.row_id)
    non_skewed_df = df.filter(~skewed_groups.holds_row()) if skewed_groups else df
    if num_partitions:
        non_skewed_df = non_skewed_df.repartition(
            num_partitions, *map(as_column, skewed_groups.keys)
        )
    parts = [
        non_skewed_df.withColumns(
            {name: feature.over(window) for name, feature in features.items()}
        )
    ]
    if skewed_groups:
        parts.append(
            _compute_block_windows(
                materialize(df.filter(skewed_groups.holds_row())),
                skewed_groups,
                features,
            )
        )
    final_exprs = {
        name: feature.finish(as_column(name))
        for name, feature in features.items()
        if feature.finish
    }
    return [part_df.withColumns(final_exprs) for part_df in parts]


def with_global_aggregates(
    df: DataFrame, source_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over all of `source_df` to every row, using a single scalar subquery."""
    subquery = source_df.agg(
        F.struct(*[value.alias(name) for name, value in aggregates.items()])
    ).scalar()
    return df.withColumn("_table", subquery).select(
        *map(as_column, df.columns), "_table.*"
    )


def _build_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*map(as_column, keys)).orderBy(
        *[as_column(name).asc_nulls_last() for name in order_by]
    )


def _compute_block_windows(
    df: DataFrame, skewed_groups: SkewedGroups, features: Mapping[str, WindowFeature]
) -> DataFrame:
    """Compute windows per block. Broadcast tables have one row per block or skewed group, and `skew` caps both."""
    keys = skewed_groups.keys
    order_by = skewed_groups.row_id
    sum_inputs = {
        name: feature.value
        for name, feature in features.items()
        if isinstance(feature, RunningSum)
    }
    group_aggs = {
        name: feature.aggregate
        for name, feature in features.items()
        if isinstance(feature, GroupAggregate)
    }
    lookback = max(
        (
            feature.lookback
            for feature in features.values()
            if isinstance(feature, TrailingWindow)
        ),
        default=0,
    )

    blocks_df = skewed_df = skewed_groups.with_blocks(df, "_block").withColumn(
        "_own", F.lit(True)
    )
    if lookback:
        blocks_df = blocks_df.unionByName(
            _get_lookback_rows(skewed_df, keys, order_by, lookback)
        )

    window = _build_window_spec([*keys, "_block"], order_by)
    block_features = {
        name: feature
        for name, feature in features.items()
        if isinstance(feature, TrailingWindow)
    }
    block_features |= {
        name: RunningSum(F.when(F.col("_own"), value))
        for name, value in sum_inputs.items()
    }
    result_df = blocks_df.withColumns(
        {name: feature.over(window) for name, feature in block_features.items()}
    ).filter("_own")

    # A struct join key is null-safe: null fields compare equal, so groups with null keys still match.
    join_key = F.struct(F.lit(0).alias("_"), *map(as_column, keys)).alias("_group")
    result_df = result_df.withColumn("_group", join_key)
    if sum_inputs:
        prefix_sums_df = _compute_block_prefix_sums(skewed_df, keys, sum_inputs).select(
            join_key, "_block", "_before"
        )
        result_df = result_df.join(
            F.broadcast(prefix_sums_df), ["_group", "_block"], "left"
        ).withColumns(
            {
                name: as_column(name) + F.coalesce(F.col("_before")[name], F.lit(0))
                for name in sum_inputs
            }
        )
    if group_aggs:
        agg_struct = F.struct(
            *[aggregate.alias(name) for name, aggregate in group_aggs.items()]
        ).alias("_whole")
        group_aggs_df = (
            skewed_df.groupBy(*map(as_column, keys))
            .agg(agg_struct)
            .select(join_key, "_whole")
        )
        result_df = result_df.join(F.broadcast(group_aggs_df), "_group", "left")
        result_df = result_df.withColumns(
            {name: F.col("_whole")[name] for name in group_aggs}
        )
    return result_df.select(*map(as_column, [*df.columns, *features]))


def _get_lookback_rows(
    skewed_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of the `lookback` rows preceding each block, even if they span several short blocks."""
    reverse_order = [as_column(name).desc_nulls_first() for name in order_by]
    reverse_rank = F.row_number().over(
        Window.partitionBy(*map(as_column, keys), "_block").orderBy(*reverse_order)
    )
    tails_df = (
        skewed_df.withColumn("_from_end", reverse_rank)
        .filter(F.col("_from_end") <= lookback)
        .drop("_from_end")
    )
    target_blocks = F.collect_set("_block").over(
        _build_window_spec(keys, order_by).rowsBetween(1, lookback)
    )
    return (
        tails_df.withColumn("_readers", F.array_remove(target_blocks, F.col("_block")))
        .withColumn("_block", F.explode("_readers"))
        .withColumn("_own", F.lit(False))
        .drop("_readers")
    )


def _compute_block_prefix_sums(
    skewed_df: DataFrame, keys: Sequence[str], sum_inputs: Mapping[str, Column]
) -> DataFrame:
    block_sums_df = skewed_df.groupBy(*map(as_column, keys), "_block").agg(
        *[F.sum(value).alias(name) for name, value in sum_inputs.items()]
    )
    preceding_window = _build_window_spec(keys, ["_block"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = F.struct(
        *[
            F.sum(as_column(name)).over(preceding_window).alias(name)
            for name in sum_inputs
        ]
    )
    return block_sums_df.withColumn("_before", prefix_sums)
