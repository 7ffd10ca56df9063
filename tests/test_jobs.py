"""Tests for the feature jobs, training, the resumable end-to-end pipeline and the CLI."""

import logging
import shutil

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.learning.binning import ENCODED_SUFFIX
from riskloom.operators.rollup import to_long
from riskloom.plans import application
from riskloom.queries import histories_sql, loans, loans_sql
from riskloom.queries.models_sql import AUC_GINI
from riskloom.sources.tables import Table
from tests import brute_force
from tests.support import assert_matches_sql, collect_sorted_rows, table, to_pandas

STRAIGHT = [(), (1,), (-1,)]
TURNING = [(1, -1), (-1, 1)]


def candidates_from_sql(database, rollup_sql, prefix_sql):
    """Build candidate features with one column per rollup statistic, row count alias and previous outcome."""
    long_pdf = database.sql(
        f"SELECT *, {prefix_sql} || '_' || feature AS name FROM ({rollup_sql})"
    ).df()
    wide_pdf = long_pdf.pivot(
        index="sk_id_curr",
        columns="name",
        values=[name for name in long_pdf if name.endswith("_value")],
    )
    wide_pdf.columns = [
        f"{name}_{statistic.removesuffix('_value')}"
        for statistic, name in wide_pdf.columns
    ]
    row_counts = dict.fromkeys(
        ["bur_count", "cc_count", "install_count"],
        long_pdf.groupby("sk_id_curr").row_count.max(),
    )
    return wide_pdf.assign(**row_counts).join(
        database.sql(histories_sql.PREVIOUS_OUTCOMES).df().set_index("sk_id_curr")
    )


def assert_woe_encoded(encoded, raw, labels, missing_woe):
    """Assert that nulls map to `missing_woe` and every other nonzero encoding is its bin's weight of evidence."""
    assert encoded.notna().all() and (encoded[raw.isna()] == missing_woe).all()
    for woe, bin_labels in labels[raw.notna()].dropna().groupby(encoded):
        non_event_share = (bin_labels == 0).sum() / (labels == 0).sum()
        event_share = bin_labels.sum() / labels.sum()
        assert woe == 0 or woe == pytest.approx(np.log(non_event_share / event_share))


def iv_lower_bound(values, labels):
    """Return the information value of the best single decile cut, a lower bound on what valid bins can achieve."""
    totals = (len(labels), labels.sum())
    is_missing = np.isnan(values)
    deciles = (
        []
        if is_missing.all()
        else np.nanquantile(values.round(6), np.arange(1, 10) / 10)
    )
    splits = (brute_force.bin_counts(values.round(6), labels, [cut]) for cut in deciles)
    best_iv = max(
        (brute_force.best_information_value(*split, *totals) for split in splits),
        default=0,
    )
    return best_iv + brute_force.information_value(
        [is_missing.sum()], [labels[is_missing].sum()], *totals
    )


def assert_selected_by_iv(
    report_pdf, features_pdf, candidates_pdf, labels, feature_variants
):
    """Assert that reported IVs match the encoded columns and over 95% of clearly predictive candidates are selected."""
    ivs = report_pdf.groupby("feature").iv.first()
    train_labels = labels.dropna()
    for name in features_pdf.filter(regex=f"{ENCODED_SUFFIX}$"):
        raw_name = name.removesuffix(ENCODED_SUFFIX)
        bins = train_labels.groupby(features_pdf[name]).agg(["size", "sum"])
        counts = *bins.to_numpy().T, len(train_labels), train_labels.sum()
        monotonic_iv, reversal_iv = (
            brute_force.best_information_value(*counts, shapes)
            for shapes in (STRAIGHT, TURNING)
        )
        assert ivs[name] in (
            pytest.approx(monotonic_iv),
            pytest.approx(reversal_iv),
        ), name
        # Single-class bins all have a WoE of 0, so they are indistinguishable after encoding.
        assert (
            raw_name not in ivs
            or 0 in bins.index
            or ivs[raw_name] == pytest.approx(brute_force.information_value(*counts))
        )

    non_constant_pdf = candidates_pdf.loc[train_labels.index].loc[
        :, lambda pdf: pdf.round(6).nunique() > 1
    ]
    lower_bounds = non_constant_pdf.apply(
        lambda values: iv_lower_bound(values.to_numpy(), train_labels.to_numpy())
    )
    predictive_bounds = lower_bounds[lower_bounds > 0.03]
    assert (
        predictive_bounds.index.isin(ivs.index.str.removesuffix(ENCODED_SUFFIX)).mean()
        > 0.95
    )
    assert (
        len(feature_variants) == 1
        or (ivs[predictive_bounds.index] >= 0.9 * predictive_bounds).all()
    )


def test_union_applications_casts_test_set_to_train_schema(spark):
    train_df = table(spark, "sk_id_curr int, target int, kind string", (1, 0, "a"))
    test_df = table(spark, "sk_id_curr int, kind double", (2, None))
    assert collect_sorted_rows(application.union_applications(train_df, test_df)) == [
        (1, 1, 0, "a"),
        (2, 0, None, None),
    ]


@pytest.fixture(scope="module")
def first_run(spark, tiny_dir, tmp_path_factory):
    """Run the full pipeline through the CLI and return the directory containing its features, scores and state."""
    run_dir = tmp_path_factory.mktemp("run")
    output_args = [
        f"--{name}={run_dir / name}" for name in ("features", "output", "state")
    ]
    cli.main(["run", "--input", tiny_dir, *output_args, "--trees=8"])
    return run_dir


def test_exploration_report_writes_every_table(spark, rough_dir, rough_db, tmp_path):
    row_counts = to_pandas(
        loans.pos_exploration_report(spark, rough_dir, str(tmp_path))
    )
    assert sorted(row_counts.table_name) == sorted(
        path.stem for path in tmp_path.iterdir()
    )
    assert len(row_counts) == 14 and row_counts.n_rows.min() > 0
    assert_matches_sql(
        Table(spark, str(tmp_path), "applicant_summary").read(),
        rough_db,
        loans_sql.POS_SUMMARY,
    )


def test_cli_fails_fast_when_extract_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="application_train"):
        cli.main(
            [
                "run",
                "--input",
                str(tmp_path),
                "--features",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())
