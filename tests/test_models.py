"""Tests for the credit default model, its validation and metrics, and tree-based feature selection."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from riskloom.queries import models, selection
from riskloom.queries.applications_sql import APPLICATION_CLEAN, ASSEMBLE_FEATURES
from riskloom.queries.inputs_sql import NUMERIC_COLUMNS
from riskloom.queries.models_sql import AUC_GINI, STRATIFIED_FOLDS
from riskloom.runtime import get_checkpoint_dir
from tests import brute_force
from tests.support import NAN, make_labelled_matrix, table, to_pandas


@pytest.fixture(scope="module")
def prepared(small_db):
    """Return the imputed and standardized numeric train and test features, and the training labels."""
    cleaned = small_db.sql(APPLICATION_CLEAN).df().set_index("sk_id_curr").sort_index()
    train = cleaned[cleaned.is_train == 1]
    test = cleaned[cleaned.is_train == 0]
    numeric_cols = NUMERIC_COLUMNS["application_train"]
    return *brute_force.standardize(
        train[numeric_cols], test[numeric_cols]
    ), train.target.to_numpy(int)


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic feature matrix whose labels depend on `signal` and on whether `gap` is missing."""
    rng = np.random.default_rng(0)
    signal = rng.normal(size=1500)
    is_missing = rng.random(1500) < 0.3
    labels = signal + 1.5 * is_missing + rng.normal(size=1500) / 2 > 1.5
    gap = np.where(is_missing, NAN, 1)
    noise = rng.integers(0, 2, 1500)
    constant = np.ones(1500)
    all_missing = np.full(1500, NAN)
    return make_labelled_matrix(
        spark,
        labels,
        noise=noise,
        flat=constant,
        signal=signal,
        empty=all_missing,
        gap=gap,
    )


def test_scores_are_written_in_id_order(spark, small_dir, prepared, tmp_path):
    train, test, labels = prepared
    expected = brute_force.predict_probability(
        test, brute_force.fit_logistic_regression(train, labels)
    )
    scores = models.score_applicants(spark, small_dir, str(tmp_path))
    assert dict(scores.collect()) == pytest.approx(
        dict(zip(test.index, expected)), abs=1e-6
    )

    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("scores.csv/part-*"))
    ]
    assert {lines[0] for lines in parts} == {"sk_id_curr,target"}
    assert [
        int(line.split(",")[0]) for lines in parts for line in lines[1:]
    ] == test.index.tolist()


def test_cross_validation_refits_weights_and_penalty_per_fold(
    spark, small_dir, small_db, prepared
):
    train, _, labels = prepared
    folds = (
        small_db.sql(STRATIFIED_FOLDS).df().sort_values("sk_id_curr").fold.to_numpy()
    )
    aucs, scores = [], np.zeros(len(labels))
    for held_out in (folds == fold for fold in range(5)):
        coefficients = brute_force.fit_logistic_regression(
            train[~held_out], labels[~held_out]
        )
        scores[held_out] = brute_force.predict_probability(
            train[held_out], coefficients
        )
        aucs.append(brute_force.auc(scores[held_out], labels[held_out]))

    actual = to_pandas(models.cross_validate(spark, small_dir)).sort_values("fold")
    assert actual.auc.tolist() == pytest.approx(aucs)
    assert (actual.n.sum(), actual.events.sum()) == (len(labels), labels.sum())
    assert set(actual.gini) == {round(2 * np.mean(aucs) - 1, 5)}

    positive_class = (
        models.out_of_fold_report(spark, small_dir).where("row_name = '1'").first()
    )
    expected = (
        labels[scores > 0.5].mean(),
        (scores[labels == 1] > 0.5).mean(),
        2 * brute_force.auc(scores, labels) - 1,
    )
    assert (
        positive_class.precision_score,
        positive_class.recall_score,
        positive_class.gini,
    ) == pytest.approx(expected)


def test_refitted_scores_exceed_best_baseline_auc(spark, large_dir, large_db):
    scores = to_pandas(models.cross_validate_refit(spark, large_dir))
    assert (
        len(scores.merge(large_db.sql(STRATIFIED_FOLDS).df())) == len(scores) == 10_000
    )
    assert (
        brute_force.auc(scores.score, scores.target)
        > large_db.sql(AUC_GINI).df().auc.max()
    )


def test_refit_does_not_leak_held_out_labels_on_large_file(
    spark, large_dir, large_db, tmp_path
):
    train = pq.read_table(f"{large_dir}/application_train.parquet").sort_by(
        "sk_id_curr"
    )
    folds = (
        large_db.sql(STRATIFIED_FOLDS).df().sort_values("sk_id_curr").fold.to_numpy()
    )
    labels = train["target"].to_numpy().copy()
    # Shuffle labels only within the leading run of fold 0 rows, so fold assignments stay the same.
    np.random.default_rng(0).shuffle(labels[1 : folds.nonzero()[0][0]])
    shuffled = train.set_column(
        train.column_names.index("target"), "target", pa.array(labels)
    )

    def score_first_fold(arrow_table, name):
        path = tmp_path / name / "application_train.parquet"
        path.parent.mkdir()
        pq.write_table(arrow_table, path, compression="none", use_dictionary=False)
        assert path.stat().st_size > 1 << 20
        scores = models.cross_validate_refit(spark, str(path.parent))
        return dict(scores.where("fold = 0").select("sk_id_curr", "score").collect())

    assert score_first_fold(train, "before") == pytest.approx(
        score_first_fold(shuffled, "after"), abs=1e-9
    )


def test_approximate_aucs_are_close_to_exact(spark, large_dir, large_db):
    labels_sql = "SELECT sk_id_curr, target FROM application_train"
    train = large_db.sql(
        f"FROM ({ASSEMBLE_FEATURES}) JOIN ({labels_sql}) USING (sk_id_curr) WHERE is_train = 1"
    ).df()
    report = selection.auc_screen_approx(spark, large_dir).collect()
    assert len(report) == 71
    for row in report:
        non_null = train.dropna(subset=row.feature)
        assert (row.n, row.events) == (len(non_null), non_null.target.sum())
        exact_auc = (
            brute_force.auc(non_null[row.feature], non_null.target) if row.n else None
        )
        assert row.auc == pytest.approx(exact_auc, abs=0.003)
