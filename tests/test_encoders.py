import math

import pytest

from riskloom.learning.one_hot import OneHot
from riskloom.learning.quantile_bins import QuantileBinning
from riskloom.learning.risk_groups import RiskGroupEncoder
from riskloom.learning.scaling import MeanImputer, Standardizer
from riskloom.learning.smoothed_woe import SmoothedWoeEncoder, SmoothedWoeEncoderModel
from riskloom.operators import categories, matrix
from tests.support import NAN, make_labelled_matrix, collect_sorted_rows, table


def collect_features(df):
    return [row.features for row in df.orderBy("id").collect()]


def test_one_hot_encoding_is_case_sensitive(spark):
    df = table(spark, "id int, kind string", (1, "a"), (2, "A"), (3, None), (4, "nan"))
    model = OneHot().fit(df)
    encoded_df = model.transform(
        df.union(table(spark, "id int, kind string", (5, "unseen")))
    )
    assert model.flag_names == ["kind_A", "kind_a", "kind_nan"]
    assert encoded_df.columns == ["id", "kind_A", "kind_a#2", "kind_nan"]
    assert model.stored_names(df) == encoded_df.columns[1:]
    assert collect_sorted_rows(encoded_df) == [
        (1, 0, 1, 0),
        (2, 1, 0, 0),
        (3, 0, 0, 1),
        (4, 0, 0, 1),
        (5, 0, 0, 0),
    ]


def test_one_hot_without_null_flag_treats_nan_string_as_category(spark):
    df = table(spark, "id int, kind string", (1, None), (2, "nan"))
    assert collect_sorted_rows(OneHot(null_flag=False).fit(df).transform(df)) == [
        (1, 0),
        (2, 1),
    ]


def test_one_hot_encodes_every_value_of_high_cardinality_column(spark):
    df = spark.range(10_500).selectExpr("id", "nullif(string(id), '7') AS kind")
    model = OneHot().fit(df)
    indexed_df, [index_col] = model.locate(df)
    actual = {
        key: model.flag_names[index]
        for key, index in indexed_df.select("id", index_col).collect()
    }
    assert actual == {key: f"kind_{key}" for key in range(10_500)} | {7: "kind_nan"}
    assert collect_sorted_rows(
        model.melt(df.filter("id = 9999"), "id").filter("value = 1")
    ) == [(9999, "kind_9999", 1)]


def test_quantile_bins_are_closed_on_the_right(spark):
    model = QuantileBinning(2).fit(
        make_labelled_matrix(spark, [0] * 3, x=[1, 2, 3], flat=[5, 5, 5])
    )
    binned_df = model.transform(
        make_labelled_matrix(spark, [0] * 6, flat=[5] * 6, x=[0, 1, 2, 3, 4, NAN])
    )
    assert collect_features(binned_df) == [
        [bin_index, None] for bin_index in (None, 0, 0, 1, None, None)
    ]


def test_smoothed_woe_matches_hand_computed_values(spark, tmp_path):
    schema = "id int, y int, x double, kind string"
    train_df = table(
        spark,
        schema,
        (1, 1, 1.0, None),
        (2, 0, 2.0, "Missing"),
        (3, 0, 3.0, None),
        (4, 0, None, None),
    )
    SmoothedWoeEncoder("y", ["x"], ["kind"], bins=2).fit(train_df).save(
        str(tmp_path / "woe")
    )
    test_df = table(
        spark,
        schema,
        (1, None, 2.5, None),
        (2, None, NAN, "unseen"),
        (3, None, 4.5, "Missing"),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            SmoothedWoeEncoderModel.load(str(tmp_path / "woe")).transform(test_df)
        )
    ] == [
        pytest.approx((math.log(1 / 2), math.log(1 / 4))),
        (pytest.approx(math.log(1e-10 / 2)), None),
        (None, pytest.approx(math.log(1 / 4))),
    ]


def test_smoothed_woe_is_null_when_all_labels_are_positive(spark):
    df = table(spark, "y int, kind string", (1, "a"))
    assert collect_sorted_rows(
        SmoothedWoeEncoder("y", categorical=["kind"]).category_table(df)
    ) == [("kind", "a", 1, 1, None)]


@pytest.mark.parametrize("inline_limit", [1000, 1], ids=["in the plan", "joined"])
def test_risk_flags_at_and_between_thresholds(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", inline_limit)
    event_counts = {"a": 0, "b": 25, "c": 41, "d": 100, None: 100}
    train_rows = [
        (int(i < n), category)
        for category, n in event_counts.items()
        for i in range(500)
    ]
    train_df = table(spark, "y int, kind string", *train_rows)
    test_df = table(spark, "id int, kind string", *enumerate([*event_counts, "unseen"]))

    two_band_df = RiskGroupEncoder(["kind"], "y").fit(train_df).transform(test_df)
    assert two_band_df.columns == ["id", "kind_high_risk", "kind_low_risk"]
    assert [row[1:] for row in collect_sorted_rows(two_band_df)] == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 0),
        (0, 0),
        (0, 0),
    ]
    three_band_model = RiskGroupEncoder(["kind"], "y", lower=5, upper=20).fit(train_df)
    assert three_band_model.flag_names == [
        "kind_high_risk",
        "kind_medium_risk",
        "kind_low_risk",
    ]
    assert [
        row[1:] for row in collect_sorted_rows(three_band_model.transform(test_df))
    ][1:4] == [(0, 0, 1), (0, 1, 0), (1, 0, 0)]


def test_imputer_and_standardizer_drop_all_null_features(spark):
    df = make_labelled_matrix(
        spark, [0] * 3, x=[1, NAN, 3], empty=[NAN] * 3, flat=[0.1, 0.1, NAN]
    )
    assert collect_features(MeanImputer().fit(df).transform(df)) == [
        [1, 0.1],
        [2, 0.1],
        [3, 0.1],
    ]
    scaled_df = Standardizer().fit(df).transform(df)
    assert matrix.get_feature_names(scaled_df) == ["x", "flat"]
    assert collect_features(scaled_df) == [
        [pytest.approx(x * math.sqrt(1.5)), 0] for x in (-1, 0, 1)
    ]


def test_standardizer_returns_zero_when_variance_overflows(spark):
    df = make_labelled_matrix(spark, [0] * 3, huge=[1e200, 1, 2])
    assert collect_features(Standardizer().fit(df).transform(df)) == [[0]] * 3
