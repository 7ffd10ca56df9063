"""Test exact quantiles and distribution summaries against NumPy, and approximations against their error bounds."""

import numpy as np
import pytest

from riskloom.operators import distributions, profiling, quantiles
from riskloom.queries import applications, profiles
from riskloom.queries.applications_sql import APPLICATION_CLEAN
from riskloom.queries.inputs_sql import nullify_non_finite_sql
from tests.support import INF, NAN, collect_sorted_rows, table, to_pandas

RNG = np.random.default_rng(1)
SAMPLES = {
    "skewed": RNG.lognormal(size=301),
    "tied": RNG.choice([0, 0, 0, 0, 0, 0, 0, 1, 7], 128).astype(float),
    "far from zero": 1e10 + RNG.integers(0, 50, 90),
    "pair": np.array([-1.0, 2.0]),
    "constant": np.full(20, 0.1),
}


@pytest.fixture
def counted(spark, any_block_size):
    rows = [
        (name, value)
        for name, values in SAMPLES.items()
        for value in [*values, None, NAN, -INF]
    ]
    return quantiles.compute_frequencies(
        table(spark, "name string, x double", *rows), ["name"], "x"
    )


def test_exact_quantiles_match_numpy(counted):
    probabilities = [0, 0.01, 0.3, 1 / 3, 0.5, 0.999, 1]
    actual = collect_sorted_rows(
        quantiles.exact_quantiles(counted, ["name"], probabilities)
    )
    assert actual == [
        (
            name,
            len(values),
            pytest.approx(np.quantile(values, probabilities), rel=1e-13),
        )
        for name, values in sorted(SAMPLES.items())
    ]


def test_quantiles_at_integer_ranks_have_no_interpolation_error(spark):
    frequencies_df = quantiles.compute_frequencies(spark.range(91), [], "id")
    assert quantiles.exact_quantiles(
        frequencies_df, [], quantiles.evenly_spaced_probabilities(10)
    ).first().quantiles == list(range(0, 91, 9))


def test_describe_matches_numpy_mean_and_std(counted):
    actual = {
        row.name: (row.mean_value, row.std_value)
        for row in distributions.describe(counted, ["name"]).collect()
    }
    assert actual == {
        name: pytest.approx((x.mean(), x.std(ddof=1)), rel=1e-9)
        for name, x in SAMPLES.items()
    }


def test_histogram_matches_numpy(counted):
    bins = to_pandas(distributions.histogram(counted, ["name"])).sort_values("bin")
    for name, values in SAMPLES.items():
        actual = bins[bins.name == name]
        expected_num_bins = max(
            len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd")
        )
        counts, edges = np.histogram(values, expected_num_bins)
        assert set(actual.n_bins) == {expected_num_bins}
        assert dict(zip(actual.bin, actual.n_values)) == {
            index: n for index, n in enumerate(counts) if n
        }
        assert actual.lower_edge.tolist() == pytest.approx(edges[actual.bin], rel=1e-13)


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    frequencies_df = quantiles.compute_frequencies(
        table(spark, "g int, x int", *[(1, x) for x in (0, 0, 0, 100)]), ["g"], "x"
    )
    assert collect_sorted_rows(
        distributions.box_plot_summary(frequencies_df, ["g"])
    ) == [(1, 4, 0, 0, 25, 0, 25, 1)]


def test_kernel_density_matches_gaussian_kde(counted):
    curves = to_pandas(distributions.kernel_density(counted, ["name"])).sort_values(
        "grid_point"
    )
    assert set(curves.name) == set(SAMPLES) - {"constant"}
    for name, curve in curves.groupby("name"):
        values = SAMPLES[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        assert curve.density.tolist() == pytest.approx(kernels.mean(axis=1), abs=1e-7)


def test_two_level_sketch_merge_avoids_single_partition(spark, monkeypatch, capsys):
    monkeypatch.setattr(profiling, "TASKS_PER_MERGE", 2)
    expressions = [
        "id",
        "id div 50000 AS half",
        "if(id < 50000, -0D, 0D) AS zero",
        "double(NULL) AS empty",
    ]
    df = spark.range(0, 100_000, 1, 8).selectExpr(*expressions)
    distinct_counts_df = profiling.estimate_distinct_counts(df, df.columns)
    medians_df = profiling.estimate_quantiles(df, ["id", "empty"], {"p50": 0.5})
    assert collect_sorted_rows(distinct_counts_df) == [
        ("empty", 0, True, 0),
        ("half", 100_000, False, 2),
        ("id", 100_000, False, pytest.approx(100_000, rel=0.05)),
        ("zero", 100_000, True, 1),
    ]
    assert collect_sorted_rows(medians_df) == [
        ("empty", 0, *[None] * 3),
        ("id", 100_000, 0, 99_999, pytest.approx(50_000, abs=100)),
    ]
    assert collect_sorted_rows(
        profiling.estimate_quantiles(df.limit(0), ["id"], {"p50": 0.5})
    ) == [("id", 0, *[None] * 3)]
    assert collect_sorted_rows(
        profiling.estimate_distinct_counts(df.limit(0), ["id"])
    ) == [("id", 0, True, 0)]
    distinct_counts_df.explain()
    medians_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_count_duplicates_treats_nan_as_null_and_signed_zeros_as_equal(spark):
    df = table(
        spark,
        "x double, count string",
        (NAN, "a"),
        (None, "a"),
        (0.0, "a"),
        (-0.0, "a"),
        (0.0, "A"),
    )
    assert collect_sorted_rows(profiling.count_duplicates(df, df.columns)) == [
        (5, 3, 2)
    ]


def test_approx_distinct_counts_handle_edge_case_values(spark):
    df = table(
        spark,
        "zero double, empty double, text string",
        (0.0, NAN, "a"),
        (-0.0, INF, "A"),
        (None, None, "a "),
    )
    actual = collect_sorted_rows(profiling.estimate_distinct_counts(df, df.columns))
    assert actual == [
        ("empty", 0, True, 0),
        ("text", 3, False, 3),
        ("zero", 2, True, 1),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, large_dir, large_db):
    for row in profiles.distinct_counts_approx(spark, large_dir).collect():
        counts_sql = f"count({row.column_name}), count(DISTINCT {row.column_name})"
        [(non_null_count, distinct_count)] = large_db.sql(
            f"SELECT {counts_sql} FROM {nullify_non_finite_sql(row.table_name)}"
        ).fetchall()
        assert (row.n_present, row.is_constant) == (non_null_count, distinct_count <= 1)
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, large_dir, large_db):
    for row in profiles.describe_approx(spark, large_dir).collect():
        values = (
            large_db.sql(
                f"SELECT {row.feature} FROM {nullify_non_finite_sql(row.table_name)}"
            )
            .df()[row.feature]
            .dropna()
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in profiles.ESTIMATED_QUANTILES.items():
            assert (
                (values < row[name]).mean() - 0.001
                <= probability
                <= (values <= row[name]).mean() + 0.001
            )


def test_approx_peer_medians_are_within_rank_error_bound(spark, large_dir, large_db):
    result_pdf = to_pandas(applications.peer_median_approx(spark, large_dir)).merge(
        large_db.sql(APPLICATION_CLEAN).df()
    )
    group_keys = ["organization_type", "name_education_type"]
    assert result_pdf.n_peers.isna().equals(result_pdf[group_keys].isna().any(axis=1))
    for _, peers in result_pdf.groupby(group_keys):
        incomes, [median] = peers.amt_income_total.dropna(), peers.peer_median.unique()
        assert set(peers.n_peers) == {len(incomes)}
        assert (
            max((incomes < median).sum(), (incomes > median).sum())
            <= 0.501 * len(incomes) + 1
        )
