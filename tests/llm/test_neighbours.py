import math

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from riskloom.llm.neighbours import find_nearest_neighbours
from tests.llm.support import as_multiset, make_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, vectors, k):
    """Return mean recall@k, asserting that scores and ranking are correct. IDs are row indices into `vectors`."""
    recalls = []
    for query_id, matches in (
        neighbours.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert (
            matches["rank"].tolist() == list(range(1, k + 1))
            and matches.score.tolist() == scores[matches.vec_id].tolist()
        )
        assert matches.vec_id.tolist() == [
            vec_id for vec_id in ranked_ids if vec_id in set(matches.vec_id)
        ]
        recalls.append(matches.vec_id.isin(ranked_ids[:k]).mean())
    return np.mean(recalls)


def test_query_recall_against_brute_force(spark, large_dir):
    rows = (
        queries.read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    )
    neighbours = queries.nearest_embeddings(spark, large_dir)
    assert neighbours.count() == len(rows)
    assert (
        compute_recall(neighbours, np.array([row.embedding for row in rows]), 20) >= 0.9
    )


def test_handles_varying_norms_duplicates_and_skewed_buckets(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))
    vectors[::3], vectors[1::6] = vectors[0], 5 + rng.normal(size=(150, 24)) / 100
    vectors_df = make_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    unsplit, split = (
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 5 = 0"), 5, cell_rows=cell_rows
        )
        for cell_rows in (2048, 16)
    )
    assert compute_recall(unsplit, vectors, 5) >= 0.9
    assert as_multiset(unsplit.collect()) == as_multiset(split.collect())


def test_handles_edge_case_rows_and_fewer_than_k_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0]),
        (3, [0.0, 2.0]),
        (4, [0.0, 2.0, 7.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [math.inf]),
    ]
    vectors_df = make_dataframe(
        spark,
        [(*row, 1, 2) for row in valid_rows + invalid_rows],
        f"{VECTOR_SCHEMA}, id int, score int",
    )
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IS NULL OR vec_id NOT IN (2, 4)")
    )
    expected = [
        (1, 1, 3, 0),
        (1, 2, 4, 0),
        (1, 3, 2, -1),
        (3, 1, 4, 4),
        (3, 2, 1, 0),
        (3, 3, 2, 0),
    ]
    assert as_multiset(neighbours.collect()) == as_multiset(expected)


def test_empty_tables_and_single_vector(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    single_df = make_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA)
    for vectors_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(vectors_df, query_df).collect() == []


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_multiprobe_starts_at_primary_bucket_and_can_cover_all_buckets():
    hasher = CrossPolytopeLSH(10, 2, 3000, seed=0)
    vectors = np.random.default_rng(0).normal(size=(4, 10))
    assert hasher.axes == [16, 16, 2]
    probed_buckets = hasher.probe(vectors, hasher.buckets)
    assert np.array_equal(
        probed_buckets[:, :: hasher.buckets], hasher.probe(vectors * 1e200)
    )
    assert (np.sort(probed_buckets) == np.arange(2 * hasher.buckets)).all()
