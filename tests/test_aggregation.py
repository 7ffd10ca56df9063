import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.learning.one_hot import OneHot
from riskloom.operators import aggregation, matrix, rollup
from tests.support import collect_sorted_rows, table, to_pandas


def test_aggregate_by_spec_computes_builtin_and_custom_statistics(
    spark, any_block_size
):
    def span(value):
        return F.max(value) - F.min(value)

    texts = ["b", "a", None, None] * 5
    rows = [(1, seq, seq, text) for seq, text in enumerate(texts)] + [
        (2, 0, None, None),
        (None, 0, 5, "x"),
    ]
    spec = {
        "x": ["size", "count", "sum", "median", "last", span],
        "text": ["mode", "nunique", "first"],
    }
    result_df = aggregation.aggregate_by_spec(
        table(spark, "key int, seq int, x int, text string", *rows),
        ["key"],
        spec,
        "p_",
        order_by=["seq"],
    )
    assert result_df.columns[-4:] == [
        "p_x_span",
        "p_text_mode",
        "p_text_nunique",
        "p_text_first",
    ]
    assert collect_sorted_rows(result_df) == [
        (1, 20, 20, 190, 9.5, 19, 19, "a", 2, "b"),
        (2, 1, 0, 0, None, None, None, None, 0, None),
    ]


@pytest.mark.parametrize(
    ("statistic", "message"),
    [("average", "Unknown statistic"), ("first", "needs order_by")],
)
def test_aggregate_by_spec_rejects_invalid_statistics(spark, statistic, message):
    with pytest.raises(ValueError, match=message):
        aggregation.aggregate_by_spec(
            table(spark, "key int, x int"), ["key"], {"x": [statistic]}
        )


def test_unmatched_parent_rows_get_null_counts(spark):
    parent_df = table(spark, "key int", (1,), (2,))
    child_df = table(spark, "key int, x int", (1, 5), (3, 7))
    assert collect_sorted_rows(
        aggregation.aggregate_and_join(parent_df, child_df, ["key"], {"x": ["size"]})
    ) == [(1, 1), (2, None)]


def test_latest_state_takes_last_non_null_value_per_column(spark):
    df = table(
        spark,
        "loan int, month int, term int, status string",
        (1, -2, 12, "Active"),
        (1, -1, None, "Done"),
    )
    assert collect_sorted_rows(
        aggregation.get_latest_state(df, ["loan"], ["term", "status"], ["month"])
    ) == [(1, 12, "Done")]


def test_group_totals_are_null_only_for_null_keys(spark, any_block_size):
    df = table(
        spark,
        "id int, key int, x int",
        *[(i, 1, 2) for i in range(30)],
        (30, 2, None),
        (31, None, 4),
    )
    totals_df = aggregation.with_group_totals(df, "x", {"paid": ["key"]}, row_id="id")
    assert [row[-1] for row in collect_sorted_rows(totals_df, "id")] == [60] * 30 + [
        0,
        None,
    ]


def test_rollup_handles_all_null_and_single_row_groups(spark):
    df = table(spark, "key int, x int", (1, None), (1, None), (2, 5))
    assert collect_sorted_rows(
        rollup.to_long(rollup.roll_up(df, "key", ["x"]), "key")
    ) == [
        (1, "x", None, None, None, None, 0, 2),
        (2, "x", 5, 5, 5, None, 5, 1),
    ]


@pytest.mark.parametrize(
    "numbers", [0, rollup.COLUMNS_PER_CHUNK, 2 * rollup.COLUMNS_PER_CHUNK + 1]
)
def test_rollup_matches_pandas_aggregation_of_one_hot_columns(spark, numbers):
    rng = np.random.default_rng(numbers)
    columns = [f"x{index}" for index in range(numbers)]
    pdf = pd.DataFrame(rng.normal(size=(300, numbers)), columns=columns).mask(
        rng.random((300, numbers)) < 0.3
    )
    pdf["key"], pdf["kind"] = rng.zipf(1.5, 300), rng.choice(
        ["a", "b", "nan", None], 300
    )
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(3)
    encoder = OneHot(["kind"]).fit(df)
    indexed_df, flag_indices = encoder.locate(df)
    actual = to_pandas(
        matrix.unpack_features(
            rollup.roll_up(indexed_df, "key", columns, encoder.flag_names, flag_indices)
        )
    )

    groups = pd.get_dummies(pdf.fillna({"kind": "nan"}), dtype=float).groupby("key")
    expected = groups.agg(list(rollup.STATISTICS))
    expected.columns = map("_".join, expected.columns)
    expected["row_count"] = groups.size()
    expected["null_inputs"] = pdf[columns].isna().sum(axis=1).groupby(pdf.key).sum()
    pd.testing.assert_frame_equal(
        actual.set_index("key"), expected, check_like=True, check_dtype=False
    )
