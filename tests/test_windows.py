"""Tests for window features and lookup joins, with and without splitting skewed groups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import windows
from riskloom.operators.skew import (
    BLOCK_ROWS_CONF_KEY,
    NON_SKEWED,
    SkewedGroups,
    join_lookup,
)
from riskloom.runtime import session_settings
from tests.support import collect_sorted_rows, table, to_pandas


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 60,000 rows with the same `time` value, a third of them on hot key 0."""
    is_hot = F.col("id") < 20_000
    return spark.range(60_000).select(
        "id",
        F.when(is_hot, 0).otherwise(F.col("id")).alias("key"),
        F.lit(1).alias("time"),
    )


@pytest.mark.parametrize(
    ("feature", "values", "expected"),
    [
        (windows.increase_flag, [5, 7, 7, None, 9], [0, 1, 0, 0, 0]),
        (windows.lag_difference, [1, 4, None, 9], [0, 3, 0, 0]),
        (
            lambda name: windows.rolling_mean(name, 3, otherwise=0.0),
            [3, 6, 9, None, 12],
            [0, 0, 6, 0, 0],
        ),
        (windows.running_total, [10, None, 5], [10, 0, 15]),
        (windows.group_sum, [None, None], [0, 0]),
    ],
)
def test_window_features_handle_nulls(spark, feature, values, expected):
    df = table(spark, "time int, x int", *enumerate(values))
    actual = windows.with_window_features(df, [], ["time"], {"y": feature("x")})
    assert [row[-1] for row in collect_sorted_rows(actual)] == expected


@pytest.mark.parametrize("block_rows", [1, 3, 40, 100_000])
def test_window_features_match_pandas_for_any_block_size(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    keys = rng.choice(
        np.array(["hot", "hot", "hot", None, "a", "b"], dtype=object), 400
    )
    times, values = (
        rng.choice(np.array([None, *range(12)], dtype=object), 400) for _ in range(2)
    )
    df = table(
        spark,
        "seq int, key string, time int, x int",
        *zip(range(400), keys, times, values),
        (400, "c", 1, 1),
    )
    features = {
        "change": windows.lag_difference("x"),
        "recent": windows.rolling_mean("x", 5),
        "so_far": windows.running_total("x"),
        "spread": windows.GroupAggregate(F.var_samp("x")),
    }
    with session_settings(spark, {BLOCK_ROWS_CONF_KEY: block_rows}):
        actual = to_pandas(
            windows.with_window_features(df, ["key"], ["time", "seq"], features)
        ).set_index("seq")

    ordered = to_pandas(df).sort_values(["time", "seq"]).set_index("seq")
    grouped = ordered.groupby("key", dropna=False)["x"]
    expected = {
        "change": grouped.diff().fillna(0),
        "recent": grouped.transform(lambda group: group.rolling(5).mean()),
        "so_far": grouped.cumsum().fillna(0),
        "spread": grouped.transform("var"),
    }
    pd.testing.assert_frame_equal(
        actual[list(features)],
        pd.DataFrame(expected),
        check_like=True,
        check_dtype=False,
    )


def test_skewed_group_is_split_into_ordered_blocks_of_bounded_size(spark, skewed):
    with session_settings(spark, {BLOCK_ROWS_CONF_KEY: 1000}):
        split_df = SkewedGroups.find(skewed, ["key"], ["time", "id"]).with_blocks(
            skewed, "block"
        )
    non_skewed, *blocks = collect_sorted_rows(
        split_df.groupBy("block").agg(F.count("*"), F.min("id"), F.max("id"))
    )
    assert non_skewed == (NON_SKEWED, 40_000, 20_000, 59_999)
    assert max(size for _, size, _, _ in blocks) < 2000
    assert [min_id for _, _, min_id, _ in blocks[1:]] == [
        max_id + 1 for _, _, _, max_id in blocks[:-1]
    ]


def test_join_lookup_distributes_hot_key_across_partitions(
    spark, skewed, like_a_cluster
):
    with session_settings(spark, {BLOCK_ROWS_CONF_KEY: 200}):
        joined_df = join_lookup(
            skewed,
            skewed.groupBy(F.col("key").cast("int")).count(),
            ["key"],
            row_id=["id"],
        )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert sum(total for _, _, total in partition_stats) == 20_000**2 + 40_000
    assert max(row_count for _, row_count, _ in partition_stats) < 12_000


def test_join_lookup_leaves_null_and_unknown_keys_unmatched(spark, any_block_size):
    df = table(spark, "id int, key int", *enumerate([None] * 20 + [1] * 20 + [99]))
    lookup_df = table(
        spark, "key int, value int", (None, -1), *[(key, key * 10) for key in range(10)]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(join_lookup(df, lookup_df, ["key"]), "id")
    ] == [None] * 20 + [10] * 20 + [None]


def test_global_aggregates_are_added_to_every_row(spark):
    df = table(spark, "x int", (1,), (3,))
    assert collect_sorted_rows(
        windows.with_global_aggregates(df, df, {"all": F.sum("x")})
    ) == [(1, 4), (3, 4)]
