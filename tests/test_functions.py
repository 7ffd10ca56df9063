import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import aggregates, names, scalar
from tests.support import INF, NAN, collect_sorted_rows, table


def evaluate(spark, schema, rows, *expressions):
    results = table(spark, schema, *rows).select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in results]


def test_finite_nullifies_nan_and_infinity(spark):
    rows = [(1.5,), (NAN,), (INF,), (-INF,), (None,)]
    for column in ("x", F.col("x")):
        assert evaluate(spark, "x double", rows, scalar.finite(column)) == [
            1.5,
            None,
            None,
            None,
            None,
        ]


def test_ratios_handle_division_by_zero(spark):
    rows = [(1, 0), (-1, 0), (0, 0), (None, 2), (3, 2)]
    assert evaluate(spark, "a int, b int", rows, scalar.ratio("a", "b")) == [
        None,
        None,
        None,
        None,
        1.5,
    ]
    assert evaluate(spark, "a int, b int", rows, scalar.unbounded_ratio("a", "b")) == [
        INF,
        -INF,
        None,
        None,
        1.5,
    ]
    assert evaluate(spark, "a int, b int", rows, scalar.percent_change("a", "b")) == [
        None,
        None,
        None,
        None,
        50,
    ]


def test_integer_arithmetic_does_not_overflow(spark):
    actual = evaluate(
        spark,
        "a int, b int",
        [(2**31 - 1, -2)],
        scalar.difference("a", "b"),
        scalar.product("a", "b"),
    )
    assert actual == [(2**31 + 1, -(2**32) + 2)]


def test_flags_are_never_null(spark):
    actual = evaluate(
        spark,
        "x int",
        [(1,), (0,), (None,)],
        scalar.flag(F.col("x") > 0),
        scalar.missing_flag("x"),
    )
    assert actual == [(1, 0), (0, 0), (0, 1)]


def test_age_truncates_and_year_bucket_floors(spark):
    rows = [(-366,), (-365,), (-1,), (None,)]
    actual = evaluate(
        spark, "x int", rows, scalar.age_in_years("x"), scalar.year_bucket("x")
    )
    assert actual == [(1, -2), (1, -1), (0, -1), (None, None)]


def test_cross_categories_propagates_nulls(spark):
    rows = [("a", "b"), ("a", None), ("", "")]
    assert evaluate(
        spark, "a string, b string", rows, scalar.cross_categories("a", "b")
    ) == ["a_b", None, "_"]


def test_percentage_rounds_half_to_even(spark):
    rows = [(1, 16), (3, 16), (163, 2000), (33, 400), (1, 3)]
    assert evaluate(spark, "a int, b int", rows, scalar.percentage("a", "b")) == [
        6.2,
        18.8,
        8.2,
        8.2,
        33.3,
    ]


def test_row_wise_statistics_skip_nulls(spark):
    statistics = (
        scalar.row_mean,
        scalar.row_std,
        scalar.row_min,
        scalar.row_max,
        scalar.row_sum,
    )
    rows = [(1, None, 3), (None, 5, None), (None, None, None)]
    actual = evaluate(
        spark,
        "a int, b int, c int",
        rows,
        *[statistic(["a", "b", "c"]) for statistic in statistics]
    )
    assert actual == [
        (2, pytest.approx(math.sqrt(2)), 1, 3, 4),
        (5, None, 5, 5, 5),
        (None, None, None, None, 0),
    ]


def test_nested_literal_preserves_precision_and_special_characters(spark):
    value = {'a "b" \\ ${env:HOME} \U0001f600': [0.1 + 0.2, 5e-324, None]}
    assert evaluate(
        spark,
        "x int",
        [(1,)],
        scalar.nested_literal(value, "map<string,array<double>>"),
    ) == [value]


def test_constant_column_has_exact_mean_and_zero_variance(spark):
    df = spark.range(0, 1000, 1, 7).select(F.lit(0.1).alias("x"))
    assert collect_sorted_rows(
        df.agg(aggregates.mean("x").alias("mean"), aggregates.variance("x"))
    ) == [(0.1, 0.0)]


def test_first_and_last_skip_null_values_and_sort_null_keys_last(spark):
    df = table(
        spark,
        "month int, seq int, x int",
        (-3, 4, None),
        (-2, 3, 10),
        (None, 1, 30),
        (-1, 2, 20),
    )
    agg_exprs = [
        agg_fn("x", ["month", "seq"]).alias(agg_fn.__name__)
        for agg_fn in (aggregates.first_known, aggregates.last_known)
    ]
    assert collect_sorted_rows(df.agg(*agg_exprs)) == [(10, 30)]


def test_sanitize_removes_only_unsafe_characters():
    assert names.sanitize("""a{b}[c]: "d", 'e' (é).""") == "abc d e (é)."


@given(st.lists(st.text("aA#12ßS", max_size=4), max_size=12))
def test_deduplicate_names_is_case_insensitive_and_reversible(original_names):
    unique_names = names.deduplicate_names(original_names)
    assert len({name.lower() for name in unique_names}) == len(original_names)
    assert [names.exact_name(name) for name in unique_names] == original_names
