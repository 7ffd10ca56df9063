"""Tests for value cleaning and for selecting, renaming and combining columns."""

import numpy as np
import pytest

from riskloom.functions.names import get_model_feature_names
from riskloom.operators import cleaning, columns, combining, matrix
from tests.support import INF, NAN, collect_by_feature, collect_sorted_rows, table


def test_nullify_placeholders_requires_exact_match(spark):
    df = table(
        spark,
        "id int, x string",
        (1, "XNA"),
        (2, "XAP"),
        (3, "xna"),
        (4, "XNA "),
        (5, ""),
    )
    assert [
        x for _, x in collect_sorted_rows(cleaning.nullify_placeholders(df, ["XNA"]))
    ] == [None, "XAP", "xna", "XNA ", ""]


def test_nullify_future_days_keeps_only_negative_offsets(spark):
    df = table(
        spark,
        "id int, DAYS_X int, days_note string",
        (-1, -1, "a"),
        (0, 0, "b"),
        (5, 5, "c"),
    )
    assert collect_sorted_rows(cleaning.nullify_future_days(df)) == [
        (-1, -1, "a"),
        (0, None, "b"),
        (5, None, "c"),
    ]


def test_infinities_are_capped_at_finite_min_and_max(spark):
    rows = [
        (1, 1.0, INF),
        (2, 4.0, -INF),
        (3, INF, None),
        (4, -INF, None),
        (5, None, None),
    ]
    capped_df = cleaning.cap_infinities(
        table(spark, "id int, x double, y double", *rows), ["x", "y"]
    )
    assert collect_sorted_rows(capped_df) == [
        (1, 1, None),
        (2, 4, None),
        (3, 4, None),
        (4, 1, None),
        (5, None, None),
    ]


def test_fill_missing_does_not_truncate_fractional_fill_value(spark):
    df = table(spark, "x int, y string", (None, None), (1, "a"))
    assert collect_sorted_rows(
        cleaning.fill_missing(df, {"x": 0.5, "y": "Missing"})
    ) == [(0.5, "Missing"), (1, "a")]


def test_winsorize_clips_to_interpolated_quantiles(spark, any_block_size):
    values = np.random.default_rng(0).lognormal(size=150)
    df = table(
        spark,
        "id int, x double, empty double",
        *[(i, x, None) for i, x in enumerate([None, *values])]
    )
    actual = [
        x for _, x, _ in collect_sorted_rows(cleaning.winsorize(df, ["x", "empty"]))
    ]
    assert actual[0] is None
    assert actual[1:] == pytest.approx(
        np.clip(values, *np.quantile(values, [0.01, 0.99]))
    )


def test_integer_downcast_requires_values_strictly_within_type_bounds(spark):
    schema = "a long, b long, c int, d int, e long, f double"
    df = table(
        spark,
        schema,
        (0, 0, None, -(2**31), 2**63 - 1, 1.0),
        (126, 127, None, 0, 0, 2.0),
    )
    narrow_types = collect_by_feature(
        cleaning.narrowest_integer_types(df), "narrow_type"
    )
    assert narrow_types == {
        "a": "tinyint",
        "b": "smallint",
        "c": "int",
        "d": "bigint",
        "e": "bigint",
    }
    downcast_df = cleaning.narrow_integers(df)
    assert (dict(downcast_df.dtypes), collect_sorted_rows(downcast_df)) == (
        narrow_types | {"f": "double"},
        collect_sorted_rows(df),
    )


def test_doubles_are_downcast_only_within_float_range(spark):
    df = table(
        spark, "a double, b double, c double", (1.5, 1e300, None), (NAN, 0.0, None)
    )
    assert dict(cleaning.narrow_doubles(df).dtypes) == {
        "a": "float",
        "b": "double",
        "c": "double",
    }


def test_only_downcast_columns_lose_precision(spark):
    df = table(
        spark, "a double, b double", (0.1, 0.1), (NAN, -INF), (2.0**24 + 1, None)
    )
    assert collect_sorted_rows(cleaning.narrowest_float_types(df)) == [
        ("a", 0.1, 2.0**24 + 1, 0, "float", 2, 1),
        ("b", 0.1, 0.1, 1, "double", 0, 0),
    ]


def test_columns_are_selected_by_type_and_name(spark):
    df = table(spark, "SK_ID_PREV long, days float, name string, ok boolean")
    assert columns.numeric_columns(df) == ["SK_ID_PREV", "days"]
    assert columns.string_columns(df) == ["name"]
    assert columns.columns_containing(df, "sk_id") == ["SK_ID_PREV"]
    assert columns.affix_columns(df, "a_", "_z", skip=df.columns[:3]).columns[2:] == [
        "name",
        "a_ok_z",
    ]


def test_sanitized_feature_names_stay_unique():
    name_mapping = get_model_feature_names(["Car, used", "Car used", "car: used"])
    assert list(name_mapping.values()) == ["Car used", "Car used#2", "car used#3"]


def test_duplicate_feature_names_keep_first_occurrence():
    assert list(get_model_feature_names(["x.y", "z", "x.y"]).items()) == [
        ("x.y", "x.y"),
        ("z", "z"),
    ]


def test_column_statistics_are_empty_for_empty_column_list(spark):
    report_df = columns.compute_column_statistics(
        spark.range(3), [], {"n": "count({x})"}
    )
    assert (report_df.columns, report_df.count()) == (["feature", "n"], 0)


def test_union_with_tag_and_split_by_flag_round_trip(spark):
    train_df = table(spark, "id int, y int", (1, 0))
    test_df = table(spark, "id int", (2,))
    train_split_df, test_split_df = combining.split_by_flag(
        combining.union_with_tag({1: train_df, 0: test_df}, "is_train"), "is_train"
    )
    assert (
        collect_sorted_rows(train_split_df),
        collect_sorted_rows(test_split_df),
    ) == ([(1, 0)], [(2, None)])


def test_split_by_keys_does_not_drop_or_duplicate_rows(spark):
    df = table(spark, "id int", (1,), (1,), (2,), (None,))
    keys_df = table(spark, "id int", (1,), (1,), (3,))
    assert [
        collect_sorted_rows(split_df)
        for split_df in combining.split_by_keys(df, keys_df, "id")
    ] == [[(1,), (1,)], [(None,), (2,)]]


def test_outer_join_keeps_every_key(spark):
    left_df = table(spark, "id int, a int", (1, 10), (2, None))
    right_df = table(spark, "id int, b int", (2, 20), (3, 30))
    assert collect_sorted_rows(
        combining.outer_join_by_key([left_df, right_df], "id")
    ) == [(1, 10, None), (2, None, 20), (3, None, 30)]


def test_preview_sorts_nulls_last(spark):
    df = table(spark, "x int", (None,), (3,), (1,), (2,))
    assert [
        row.x for row in combining.preview(df, ["x"], rows=3, skip=1).collect()
    ] == [2, 3, None]


def test_feature_matrix_supports_arbitrary_names_and_nulls(spark):
    names = ["a.b", "A.B", "`", "${env:HOME}"]
    wide_df = table(
        spark, "id int, a double, b int, c double, d double", (1, NAN, 2, INF, 4.0)
    ).toDF("id", *names)
    packed_df = matrix.pack_features(wide_df, names)
    assert dict(matrix.melt(packed_df).collect()) == dict(
        zip(names, [None, 2, None, 4])
    )
    assert matrix.unpack_features(packed_df).columns == [
        "id",
        "a.b",
        "A.B#2",
        "`",
        "${env:HOME}",
    ]
    assert matrix.select_features(packed_df, names[::-2]).first().features == [4, 2]
    with pytest.raises(ValueError, match="lacks the features"):
        matrix.select_features(packed_df, ["absent"])


def test_joined_features_are_null_for_unmatched_keys(spark):
    base_df = matrix.pack_features(table(spark, "id int, a int", (1, 1), (2, 2)), ["a"])
    other_df = matrix.pack_features(
        table(spark, "id int, b int, c int", (2, 3, 4), (9, 5, 6)), ["b", "c"]
    )
    assert collect_sorted_rows(
        matrix.unpack_features(matrix.join_features(base_df, [other_df], "id"))
    ) == [(1, 1, None, None), (2, 2, 3, 4)]
