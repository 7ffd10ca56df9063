import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.quality import QualityModel, fit_quality, score_quality
from riskloom.llm.terms import N_TERMS, term_counts
from tests.llm.support import generate_random_text, as_multiset, make_dataframe

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed, word_count=60):
    """Return deliberately low-quality text: uppercase random words separated by dollar signs."""
    return generate_random_text(seed, word_count).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    docs = make_dataframe(
        spark,
        [
            (n, generate_random_text(n, 60) if n % 4 else generate_corrupted_text(n))
            for n in range(40)
        ],
    )
    return docs, make_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(40)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality(*labelled, neighbours=5)


def test_per_class_recall_on_held_out_documents(spark, small_dir):
    scored = queries.quality_scores(spark, small_dir).join(
        queries.read_table(spark, small_dir, "labels"), "doc_id"
    )
    recall_by_class = (
        scored.filter("held_out")
        .groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    )
    assert [recall > 0.95 for _, recall in recall_by_class.collect()] == [True, True]


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = queries.read_table(spark, tiny_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, tiny_dir, "documents")
    baseline = queries.train_quality_model(docs, tiny_dir)
    retrained = queries.train_quality_model(docs.repartition(5), str(tmp_path))
    assert np.array_equal(baseline.labels, retrained.labels) and np.array_equal(
        baseline.examples, retrained.examples
    )


def test_votes_match_brute_force_knn():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.3, (90, N_TERMS))
    labels = rng.integers(0, 2, 60)
    fitted = QualityModel.from_counts(counts[:60], labels, dimensions=10, neighbours=7)
    vectors = fitted.embed(counts[60:])
    for vector, score in zip(vectors, fitted.vote(vectors)):
        similarities, votes = zip(*sorted(zip(fitted.examples @ vector, labels))[-7:])
        assert score == pytest.approx(np.average(votes, weights=similarities), abs=1e-8)


def test_vote_includes_all_neighbours_tied_at_rank_k():
    counts = term_counts(pa.array(["one and the same"] * 4))
    fitted = QualityModel.from_counts(
        counts, np.array([1, 0, 0, 0]), dimensions=4, neighbours=1
    )
    assert fitted.vote(fitted.embed(counts)).tolist() == [0.25] * 4


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    mostly_spam = (
        generate_random_text(1, 2_000) + " " + generate_corrupted_text(2, 300_000)
    )
    texts = [
        None,
        "",
        " \n",
        generate_random_text(99, 50),
        generate_random_text(99, 50),
        mostly_spam,
    ]
    schema = "doc_id long, text string, score string, record int"
    docs = make_dataframe(spark, [(None, text, "old", 7) for text in texts], schema)
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "score", "record", "predicted"]
    assert as_multiset(scored.select("score", "predicted").collect()) == {
        (0.75, 1): 3,
        (1.0, 1): 2,
        (0.0, 0): 1,
    }


def test_training_sample_is_bounded_and_skips_invalid_labels(spark, labelled):
    docs, labels = labelled
    assert len(fit_quality(docs.union(docs), labels, max_examples=12).labels) == 12
    dirty_labels = make_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (999, 0)],
        LABEL_SCHEMA,
    )
    assert fit_quality(docs.union(docs), dirty_labels).labels.tolist() == [1]


def test_empty_tables(spark, model):
    assert score_quality(make_dataframe(spark, []), model).collect() == []
    untrained = fit_quality(
        make_dataframe(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert as_multiset(
        score_quality(make_dataframe(spark, [(1, "text")]), untrained).collect()
    ) == {(1, "text", 0.5, 1): 1}
