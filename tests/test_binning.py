import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.learning.bin_search import (
    TRENDS,
    TREND_REVERSAL_GAIN_RATIO,
    BinSearch,
    merge,
)
from riskloom.learning.binning import (
    BinningModel,
    InformationValueSelector,
    OptimalBinning,
)
from riskloom.operators import matrix
from riskloom.operators.categories import MAX_INLINE_CATEGORIES
from riskloom.queries import encodings, selection
from riskloom.queries.applications_sql import ASSEMBLE_FEATURES
from riskloom.queries.inputs_sql import APPLICATIONS, nullify_non_finite_sql
from tests import brute_force
from tests.support import (
    NAN,
    make_labelled_matrix,
    collect_sorted_rows,
    table,
    to_pandas,
)

ROWS_AND_EVENTS = st.integers(1, 60).flatmap(
    lambda n: st.tuples(st.just(n), st.integers(0, n))
)
PREBINS = st.lists(ROWS_AND_EVENTS, min_size=1, max_size=8)


def run_bin_search(prebins, null_count, trend):
    row_counts, event_counts = np.array(prebins).T
    search = BinSearch(
        row_counts.sum() + null_count, event_counts.sum() + null_count // 4, 0.05, trend
    )
    starts = search.best_starts(row_counts, event_counts)
    bin_sizes = merge(row_counts, starts)
    bin_events = merge(event_counts, starts)
    assert len(bin_sizes) == 1 or bin_sizes.min() * 20 >= search.rows
    return (
        search,
        search.evidence(bin_sizes, bin_events)[1].sum(),
        brute_force.trend_directions(bin_sizes, bin_events),
    )


def assert_valid_and_informative_cuts(values, labels, cuts, iv):
    """Assert that the cuts meet the bin size and trend constraints, yield `iv`, and approach the best decile IV."""
    totals = (len(labels), labels.sum())
    is_missing = np.isnan(values)
    null_bin_iv = brute_force.information_value(
        [is_missing.sum()], [labels[is_missing].sum()], *totals
    )
    bin_sizes, bin_events = brute_force.bin_counts(values, labels, cuts)
    assert iv == pytest.approx(
        brute_force.information_value(bin_sizes, bin_events, *totals) + null_bin_iv
    )
    assert len(brute_force.trend_directions(bin_sizes, bin_events)) <= 2
    assert not len(cuts) or (
        len(bin_sizes) == len(cuts) + 1 and bin_sizes.min() * 20 >= len(labels)
    )
    if not is_missing.all():
        decile_counts = brute_force.bin_counts(
            values, labels, np.nanquantile(values, np.arange(1, 10) / 10)
        )
        assert (
            iv
            >= 0.9
            * (
                brute_force.best_information_value(*decile_counts, *totals)
                + null_bin_iv
            )
            - 5 / labels.sum()
        )


@settings(deadline=None, max_examples=300)
@given(PREBINS, st.integers(0, 300), st.sampled_from(list(TRENDS)))
def test_bin_search_maximizes_iv_for_each_trend(prebins, null_count, trend):
    search, total_iv, shape = run_bin_search(prebins, null_count, trend)
    allowed_shapes = {(), TRENDS[trend], *[(direction,) for direction in TRENDS[trend]]}
    assert shape in allowed_shapes
    best_iv = brute_force.best_information_value(
        *zip(*prebins), search.rows, search.events, allowed_shapes
    )
    assert total_iv == pytest.approx(best_iv)


@settings(deadline=None)
@given(PREBINS, st.integers(0, 300))
def test_auto_trend_reverses_only_for_sufficient_iv_gain(prebins, null_count):
    ivs = {
        trend: run_bin_search(prebins, null_count, trend)[1]
        for trend in [*TRENDS, "auto"]
    }
    monotonic_iv = max(ivs["ascending"], ivs["descending"])
    assert (
        ivs["auto"]
        >= max(monotonic_iv, max(ivs.values()) / TREND_REVERSAL_GAIN_RATIO) - 1e-9
    )
    assert (
        ivs["auto"] == pytest.approx(monotonic_iv)
        or ivs["auto"] >= monotonic_iv * TREND_REVERSAL_GAIN_RATIO - 1e-9
    )


def test_two_bins_match_hand_computed_woe_and_iv(spark):
    labels = [1] * 5 + [0] * 45 + [1] * 15 + [0] * 35
    model = OptimalBinning("y").fit(
        make_labelled_matrix(spark, labels, x=[1] * 50 + [2] * 50)
    )
    assert [
        row[1:7] for row in collect_sorted_rows(model.numeric_table(spark), "bin")
    ] == [
        (-1, None, None, 0, 0, 0.0),
        (0, None, 1.5, 50, 5, pytest.approx(0.810930)),
        (1, 1.5, None, 50, 15, pytest.approx(-0.538997)),
    ]
    assert model.iv("x") == model.encoded_iv("x") == pytest.approx(0.421852, abs=1e-6)


def test_fitted_and_reloaded_models_encode_unseen_values(spark, tmp_path):
    schema = "id int, y int, x double, empty double, kind string"
    train_rows = [
        (i, int(i % 10 < 1 + 4 * (i >= 50)), float(i >= 50), None, "ab"[i >= 50])
        for i in range(100)
    ]
    test_rows = [
        (1, None, -9.0, 1.0, "a"),
        (2, None, 9.0, None, "A"),
        (3, None, NAN, None, None),
    ]
    model = OptimalBinning("y", ["kind"]).fit(
        matrix.pack_features(
            table(spark, schema, *train_rows, *test_rows), ["x", "empty"]
        )
    )
    model.save(str(tmp_path / "bins"))

    low_risk_woe, high_risk_woe = (
        pytest.approx(np.log(good / 70 / (bad / 30)))
        for good, bad in [(45, 5), (25, 25)]
    )
    for fitted_model in (model, BinningModel.load(str(tmp_path / "bins"))):
        encoded_df = fitted_model.transform(
            matrix.pack_features(table(spark, schema, *test_rows), ["x", "empty"])
        )
        assert matrix.get_feature_names(encoded_df) == [
            "x_binned",
            "empty_binned",
            "kind_binned",
        ]
        assert [row[-1] for row in collect_sorted_rows(encoded_df)] == [
            [low_risk_woe, 0, low_risk_woe],
            [high_risk_woe, 0.05, 0],
            [0.05, 0.05, 0.05],
        ]


def test_edge_case_distributions_get_valid_and_informative_cuts(spark):
    rng = np.random.default_rng(0)
    risk = rng.random(4000)
    labels = (rng.random(4000) < risk**3).astype(int)
    features = {
        "mostly zero": np.where(risk > 0.93, risk, 0),
        "far from zero": 1e15 + np.round(risk * 8) / 8,
        "heavy tail": np.exp(600 * risk),
        "mostly null": np.where(rng.random(4000) < 0.12, risk, NAN),
        "turning": risk * rng.choice([-1, 1], 4000),
        "noise": rng.integers(0, 2, 4000).astype(float),
    }
    df = make_labelled_matrix(spark, labels, **features)
    selector = InformationValueSelector("y")
    for row in selector.report(df).collect():
        assert_valid_and_informative_cuts(
            features[row.feature], labels, row.cuts, row.iv
        )
    assert selector.fit(df).names == list(features)[:-1]


def test_cuts_are_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    risk = rng.random(60_000)
    features = {
        "even": risk,
        "narrow": 5 + risk / 1e4,
        "tiny": risk / 1e12,
        "tailed": np.tan((risk - 0.5) * 3.14),
    }
    df = make_labelled_matrix(spark, rng.random(60_000) < risk**2, **features)
    partitioned_dfs = [
        df.coalesce(1),
        df.repartition(7),
        df.repartitionByRange(3, "y", F.desc("id")),
    ]
    baseline_bins, *other_bins = (
        OptimalBinning("y").fit(partitioned_df).bins
        for partitioned_df in partitioned_dfs
    )
    assert other_bins == [baseline_bins, baseline_bins]
    assert all(
        len(feature_bins["cuts"]) > 10 for feature_bins in baseline_bins.values()
    )


def test_categorical_binning_is_near_optimal_across_cardinalities(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            f"of{count}": np.arange(10_000) % count
            for count in (12, 150, 1500, 4000, 10_000)
        }
    )
    pdf["uneven"] = rng.zipf(1.2, 10_000)
    pdf = pdf.astype(str).assign(y=(rng.random(10_000) < 0.08).astype(int))
    names = list(pdf.drop(columns="y"))
    model = OptimalBinning("y", names).fit(
        matrix.pack_features(spark.createDataFrame(pdf), [])
    )
    for name in names:
        category_stats = (
            pdf.groupby(name)
            .y.agg(["mean", "size", "sum"])
            .sort_values("mean", kind="stable")
        )
        best_iv = brute_force.best_information_value_large(
            category_stats["size"].to_numpy(), category_stats["sum"].to_numpy()
        )
        assert 0.98 * best_iv <= model.iv(name) <= best_iv + 1e-9, name


def test_cuts_ignore_floating_point_noise(spark):
    values = [0.3] * 40 + [0.1 + 0.2] * 40 + [1.0] * 40
    labels = [1] * 2 + [0] * 38 + [1] * 12 + [0] * 28 + [1] * 30 + [0] * 10
    assert OptimalBinning("y").fit(make_labelled_matrix(spark, labels, x=values)).bins[
        "x"
    ]["cuts"] == [0.65]


def test_encoded_iv_matches_refit_on_encoded_features(spark):
    rng = np.random.default_rng(1)
    risk = rng.random(3000)
    features = {
        f"gaps{null_rate}": np.where(rng.random(3000) < null_rate, NAN, risk)
        for null_rate in (0, 0.02, 0.4)
    }
    df = make_labelled_matrix(spark, rng.random(3000) < risk / 2, **features)
    model = OptimalBinning("y").fit(df)
    refit_model = OptimalBinning("y", max_prebins=100).fit(model.transform(df))
    assert [model.encoded_iv(name) for name in features] == pytest.approx(
        [refit_model.iv(name) for name in refit_model.bins]
    )


def test_categories_above_inline_limit_are_binned_with_joins(spark, like_a_cluster):
    num_categories = 2 * MAX_INLINE_CATEGORIES
    category_id = F.col("id") % num_categories
    label = (F.floor(F.col("id") / num_categories) <= category_id % 3).cast("int")
    df = matrix.pack_features(
        spark.range(4 * num_categories).withColumns(
            {"y": label, "kind": category_id.cast("string")}
        ),
        [],
    )
    model = OptimalBinning("y", ["kind"]).fit(df)
    bins = (
        to_pandas(model.categorical_table(spark)).query("bin >= 0").sort_values("bin")
    )
    assert (bins.categories.map(len) * 4).tolist() == bins.n.tolist()
    assert (bins.events / bins.n).is_monotonic_increasing
    assert bins.iv.sum() == pytest.approx(
        brute_force.information_value([4, 4, 4], [1, 2, 3], 12, 6), rel=0.03
    )
    woe_counts_df = model.transform(df).groupBy(F.col(matrix.FEATURES_COL)[0]).count()
    assert dict(woe_counts_df.collect()) == dict(zip(bins.woe, bins.n))


@pytest.mark.parametrize("sample", ["large", "rough"])
def test_application_bins_are_valid_and_match_woe_encoding(spark, request, sample):
    input_dir, database = (
        request.getfixturevalue(f"{sample}_{suffix}") for suffix in ("dir", "db")
    )
    train_pdf = database.sql(f"FROM {nullify_non_finite_sql('application_train')}").df()
    encoded_pdf = to_pandas(encodings.optimal_woe_transform(spark, input_dir))
    applications_pdf = database.sql(f"FROM {APPLICATIONS}").df().merge(encoded_pdf)
    labels = train_pdf.target.to_numpy()

    def collect_bins_by_feature(query):
        return to_pandas(query(spark, input_dir)).sort_values("bin").groupby("feature")

    for name, bins in collect_bins_by_feature(encodings.optimal_bins_numeric):
        cuts = bins.lower_edge.dropna().to_numpy()
        assert_valid_and_informative_cuts(
            train_pdf[name].astype(float).to_numpy(), labels, cuts, bins.iv.sum()
        )
        values = applications_pdf[name].astype(float)
        woe_by_bin = np.append(bins.woe[1:], 0.0)
        expected = np.where(
            values.isna(), 0.05, woe_by_bin[np.searchsorted(cuts, values, side="right")]
        )
        assert applications_pdf[f"{name}_binned"].tolist() == expected.tolist()

    for name, bins in collect_bins_by_feature(encodings.optimal_bins_categorical):
        event_rates = train_pdf.groupby(name).target.mean()
        binned_categories = [
            category
            for members in bins.categories
            for category in sorted(members, key=event_rates.get)
        ]
        assert binned_categories == sorted(
            sorted(event_rates.index), key=event_rates.get
        )
        bin_sizes = [
            train_pdf[name].isin(members).sum() for members in bins.categories[1:]
        ]
        assert bins.n.tolist() == [train_pdf[name].isna().sum(), *bin_sizes]
        assert len(bins) == 2 or bins.n[1:].min() * 20 >= len(train_pdf)
        woe_by_category = {
            category: woe
            for members, woe in zip(bins.categories, bins.woe)
            for category in members
        }
        expected = [
            0.05 if value is None else woe_by_category.get(value, 0.0)
            for value in applications_pdf[name]
        ]
        assert applications_pdf[f"{name}_binned"].tolist() == expected


def test_select_by_iv_reports_valid_cuts_and_applies_threshold(
    spark, large_dir, large_db
):
    labels_sql = "SELECT sk_id_curr, target FROM application_train"
    train_pdf = large_db.sql(
        f"FROM ({ASSEMBLE_FEATURES}) JOIN ({labels_sql}) USING (sk_id_curr) WHERE is_train = 1"
    ).df()
    report_rows = selection.select_by_iv(spark, large_dir).collect()
    assert len(report_rows) == 71
    for row in report_rows:
        assert_valid_and_informative_cuts(
            train_pdf[row.feature].to_numpy(),
            train_pdf.target.to_numpy(),
            row.cuts,
            row.iv,
        )
        assert row.selected == (row.iv >= 0.02)
