import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import filters
from riskloom.operators.correlation import pairwise_correlations
from riskloom.runtime import session_settings
from tests.support import (
    INF,
    NAN,
    collect_by_feature,
    make_labelled_matrix,
    collect_sorted_rows,
    table,
)


def make_unlabelled_matrix(spark, **features):
    return make_labelled_matrix(
        spark, [0] * len(next(iter(features.values()))), **features
    )


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (5, 7)])
def test_correlations_use_pairwise_complete_rows(spark, partitions, batch_rows):
    rng = np.random.default_rng(0)
    base = rng.normal(size=200)
    is_odd_row = np.arange(200) % 2 == 1
    pdf = pd.DataFrame(
        {
            "base": base,
            "far from zero": 1e9 + base + rng.normal(size=200),
            "odd rows only": np.where(is_odd_row, -base, NAN),
            "even rows only": np.where(is_odd_row, NAN, base**2),
            "constant on odd rows": np.where(is_odd_row, 0.1, base),
            "outlier on an even row": np.concatenate([[1e12], base[1:]]),
            "constant": np.full(200, 0.3),
            "empty": np.full(200, NAN),
        }
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = pairwise_correlations(
            make_unlabelled_matrix(spark, **pdf).coalesce(1).repartition(partitions)
        ).collect()

    assert len(actual) == 8 * 7 / 2
    for a, b, pair_count, correlation in actual:
        complete_pairs = pdf[[a, b]].dropna()
        is_defined = complete_pairs.nunique().min() > 1
        assert pair_count == len(complete_pairs)
        assert correlation == (
            pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-6)
            if is_defined
            else None
        ), (a, b)


def test_correlation_filter_also_compares_against_dropped_features(spark):
    a, noise = np.random.default_rng(0).normal(size=(2, 2000))
    features_df = make_unlabelled_matrix(
        spark, a=a, b=a + 0.35 * noise, c=a + 0.8 * noise, noise=noise
    )
    assert collect_by_feature(
        filters.correlation_filter(features_df, 0.9), "selected"
    ) == {
        "a": True,
        "b": False,
        "c": False,
        "noise": True,
    }


def test_filter_cascade_correlates_only_features_passing_earlier_filters(spark):
    x = np.arange(10.0)
    above_missing_limit = np.where(x < 3, x, NAN)
    at_missing_limit = np.where(x < 4, x % 2, NAN)
    features_df = make_unlabelled_matrix(
        spark,
        gaps=above_missing_limit,
        tiny=x / 1000,
        x=x,
        twin=-x,
        edge=at_missing_limit,
    )
    report_df = filters.filter_cascade(
        features_df, max_missing=0.6, min_variance=0.001, max_correlation=0.9
    )
    assert collect_by_feature(report_df, "dropped_by") == {
        "gaps": "missing",
        "tiny": "variance",
        "x": None,
        "twin": "correlation",
        "edge": None,
    }


def test_constant_filter_ignores_missing_values(spark):
    df = table(
        spark,
        "a double, b double, c string",
        (0.0, NAN, "x"),
        (-0.0, INF, "X"),
        (None, None, None),
    )
    report_df = filters.constant_filter(df, df.columns)
    assert collect_sorted_rows(report_df) == [
        ("a", 1, False),
        ("b", 0, False),
        ("c", 2, True),
    ]
    assert filters.drop_rejected_columns(df, report_df).columns == ["c"]


def test_missing_filter_keeps_columns_at_threshold(spark):
    df = table(
        spark,
        "a double, b double",
        (NAN, NAN),
        (None, None),
        (None, None),
        (INF, None),
        (1.0, 1.0),
    )
    assert collect_sorted_rows(filters.missing_filter(df, df.columns, 0.6)) == [
        ("a", 0.6, True),
        ("b", 0.8, False),
    ]


def test_undefined_variance_passes_filter_but_is_not_high_variance(spark):
    df = table(
        spark,
        "flat double, single double, wide double",
        (0.1, 1.0, 1.0),
        (0.1, None, 3.0),
    )
    report_df = filters.variance_filter(df, df.columns, 0.1)
    assert collect_sorted_rows(report_df) == [
        ("flat", 0, False),
        ("single", None, True),
        ("wide", 2, True),
    ]
    assert filters.get_high_variance_columns(df, df.columns, 0.1) == ["wide"]


def test_share_variance_filters_differ_on_constant_columns(spark):
    rows = zip("aabb", "aaaa", [1, 1, 1, 2], [None] * 4)
    df = table(spark, "even string, constant string, uneven int, empty string", *rows)

    def get_selected_columns(report_df):
        return filters.drop_rejected_columns(df, report_df).columns

    assert get_selected_columns(
        filters.low_share_variance_filter(df, df.columns, 0.01)
    ) == ["constant", "uneven", "empty"]
    assert get_selected_columns(filters.select_high_share_variance(df, df.columns)) == [
        "uneven"
    ]


def test_select_top_features_breaks_ties_by_name(spark):
    report_df = table(
        spark, "feature string, score double", ("c", 1.0), ("b", 2.0), ("a", 1.0)
    )
    assert collect_sorted_rows(
        filters.select_top_features(report_df, F.col("score"), 2)
    ) == [(1, "b", 2.0), (2, "a", 1.0)]
