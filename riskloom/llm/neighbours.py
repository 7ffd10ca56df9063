"""Approximate nearest neighbour search by inner product, using cross-polytope LSH with exact reranking.

Candidates come from an equi-join of vectors and queries on their buckets. The number of buckets to probe depends on the
data, so it is calibrated: a sample of queries is searched by brute force, and the probe count is increased until the
sample reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.arrays import top_k_indices_per_query, list_lengths, build_list_array
from riskloom.llm.cross_polytope import CrossPolytopeLSH
from riskloom.llm.frames import map_arrays, top_k_per_query
from riskloom.runtime import create_local_dataframe, materialize, release

BUCKET_ROWS = 512
CELL_ROWS = 2048
ELEMENTS_PER_BLOCK = 1 << 22

_HITS_SCHEMA = "query_id long, id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.96,
    tables: int = 6,
    sample_queries: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, one-based `rank`, `vec_id` and `score`.

    Scores are exact double-precision inner products. Ties go to the smaller id, and a query never matches its own id.
    Every query gets `k` hits, or all other vectors if there are fewer. Every vector is indexed; only the probe count is
    tuned, to reach `recall` on at most `sample_queries` queries.

    A row is ignored if its id or vector is null, or if the vector is zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. `cell_rows` only
    affects partitioning: a bucket with more vectors or queries than that is split across several tasks.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    items = materialize(
        _limit_duplicate_vectors(_prepare_vectors(vectors, id_column, vector), k)
    )
    valid_queries = materialize(_prepare_vectors(queries, id_column, vector))
    results = [
        create_local_dataframe(vectors.sparkSession, [], f"{_HITS_SCHEMA}, rank int")
    ]
    if (n_items := items.count()) and not valid_queries.isEmpty():
        dimensions = items.union(valid_queries).agg(F.max(F.size("vector"))).first()[0]
        hasher = CrossPolytopeLSH(dimensions, tables, n_items / BUCKET_ROWS, seed)
        probes = _estimate_num_probes(
            items, valid_queries, hasher, k, recall, sample_queries
        )
        index = materialize(_with_buckets(items, hasher, 1))
        results += _search_with_retries(
            index, valid_queries, hasher, probes, k, cell_rows
        )
        release(index)
    release(items, valid_queries)
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def _search_with_retries(
    index: DataFrame,
    pending: DataFrame,
    hasher: CrossPolytopeLSH,
    probes: int,
    k: int,
    cell_rows: int,
) -> Iterator[DataFrame]:
    """Yield materialized hits for all queries, retrying with more probes for those with fewer than `k` hits."""
    while not pending.isEmpty():
        bucketed_queries = materialize(_with_buckets(pending, hasher, probes))
        hits = materialize(_rerank(index, bucketed_queries, k, cell_rows))
        release(bucketed_queries)
        if probes >= hasher.buckets:
            yield hits
            return
        completed_ids = hits.filter(F.col("rank") == k).select("query_id")
        yield hits.join(completed_ids, "query_id", "left_semi")
        pending = materialize(pending.join(completed_ids.toDF("id"), "id", "left_anti"))
        probes = min(4 * probes, hasher.buckets)


def _prepare_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    selected = df.select(
        as_column(id_column).cast("long").alias("id"), as_column(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid = selected.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids for each distinct vector.

    Identical vectors tie, so a query needs only the first `k`, or `k + 1` if its own id is among them.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        items.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _with_buckets(df: DataFrame, hasher: CrossPolytopeLSH, probes: int) -> DataFrame:
    block_rows = max(ELEMENTS_PER_BLOCK // (8 * hasher.width * probes), 1)

    def compute_buckets(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (
            array[start : start + block_rows]
            for array in arrays
            for start in range(0, len(array), block_rows)
        ):
            bucket_ids = hasher.probe(_to_matrix(block, hasher.width), probes)
            yield build_list_array(bucket_ids.ravel(), np.full(*bucket_ids.shape))

    return df.withColumn(
        "buckets", map_arrays(compute_buckets, F.col("vector"), "array<long>")
    )


def _estimate_num_probes(
    items: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeLSH,
    k: int,
    recall: float,
    sample_queries: int,
) -> int:
    """Estimate the number of probes per table needed to reach `recall` on a sample of the queries."""
    sample = (
        queries.orderBy(F.xxhash64("id"), "id")
        .limit(sample_queries)
        .toArrow()
        .sort_by("id")
    )
    exact_hits = items.mapInArrow(
        lambda batches: (_exact_top_k(sample, batch, k) for batch in batches),
        _HITS_SCHEMA,
    )
    ground_truth = items.join(
        F.broadcast(top_k_per_query(exact_hits, k)), "id"
    ).toArrow()
    if not len(ground_truth):
        return hasher.buckets
    total_buckets = hasher.buckets * len(hasher.signs)
    query_indices = np.searchsorted(
        sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    target_keys = query_indices[:, None] * total_buckets + hasher.probe(
        _to_matrix(ground_truth["vector"], hasher.width)
    )
    vectors = _to_matrix(sample["vector"], hasher.width)
    probes = 1
    while probes < hasher.buckets:
        probed_keys = np.arange(len(sample))[:, None] * total_buckets + hasher.probe(
            vectors, probes
        )
        if np.isin(target_keys, probed_keys).any(axis=1).mean() >= recall:
            break
        probes = min(math.ceil(1.2 * probes), hasher.buckets)
    return probes


def _rerank(
    index: DataFrame, bucketed_queries: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Score each query against the vectors in its buckets, salting skewed buckets into a grid of bounded-size cells."""
    sides = {
        name: df.select(
            "id",
            "vector",
            F.explode("buckets").alias("bucket"),
            F.lit(name).alias("side"),
        )
        for name, df in (("query", bucketed_queries), ("item", index))
    }
    salt_counts = (
        F.ceil(F.count_if(F.col("side") == name) / cell_rows).alias(name)
        for name in sides
    )
    grid_sizes = (
        reduce(DataFrame.union, sides.values()).groupBy("bucket").agg(*salt_counts)
    )
    grid_sizes = materialize(grid_sizes.filter(F.col("query") * F.col("item") > 1))

    def group_by_cell(side: str, other_side: str):
        salted = sides[side].join(grid_sizes, "bucket", "left").fillna(1, list(sides))
        salted = salted.withColumn(side, F.pmod(F.xxhash64("id"), F.col(side)))
        return salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        ).groupBy("bucket", *sides)

    def score_cell(queries: pa.Table, items: pa.Table) -> pa.Table:
        return pa.table(_exact_top_k(queries, items, k))

    hits = (
        group_by_cell("query", "item")
        .cogroup(group_by_cell("item", "query"))
        .applyInArrow(score_cell, _HITS_SCHEMA)
    )
    # A pair can collide in several hash tables; dense_rank gives its duplicates a single rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _exact_top_k(
    queries: pa.Table, items: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's exact top `k` among `items`.

    Matrix multiplication may round identical rows differently, so it is only used to select candidates. Final scores
    are summed in dimension order.
    """
    width = max(
        list_lengths(side["vector"]).max(initial=1) for side in (queries, items)
    )
    query_matrix = _to_matrix(queries["vector"], width)
    item_matrix = _to_matrix(items["vector"], width)
    query_ids = queries["id"].to_numpy()
    ids = items["id"].to_numpy()
    is_candidate = query_ids[:, None] != ids
    if len(ids) > k:
        products = np.where(is_candidate, query_matrix @ item_matrix.T, -np.inf)
        error_bound = (
            4
            * width
            * np.finfo(float).eps
            * np.abs(query_matrix)
            @ np.abs(item_matrix).max(axis=0)
        )
        is_candidate &= (
            products
            >= (np.partition(products, -k, axis=1)[:, -k] - error_bound)[:, None]
        )
    rows, columns = np.nonzero(is_candidate)
    scores = sum(
        query_dim[rows] * item_dim[columns]
        for query_dim, item_dim in zip(query_matrix.T, item_matrix.T)
    )
    top = top_k_indices_per_query(rows, ids[columns], scores, k)
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top]],
            "id": ids[columns[top]],
            "score": scores[top],
        }
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
