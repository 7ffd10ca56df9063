"""Exact top-k BM25 search over a sharded inverted index.

Shards are built within the documents' partitions and are never shuffled. Queries are broadcast in blocks of bounded
size. Every shard scores with corpus-wide statistics, so merging the per-shard top-k gives the exact global top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.arrays import (
    top_k_indices_per_query,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
)
from riskloom.llm.frames import top_k_per_query
from riskloom.llm.inverted_index import (
    MAX_SHARD_DOCS,
    SHARD_SCHEMA,
    QueryBlock,
    BM25Params,
    Shard,
    build_shard,
)
from riskloom.llm.words import extract_search_terms
from riskloom.runtime import create_local_dataframe, materialize, release

SHARD_BYTES = 20 << 20
BLOCK_TERMS = 2_000_000
# A pilot sample of 1 in N shards is searched first to set the score thresholds for the remaining shards.
PILOT_SAMPLE_INTERVAL = 8

_HITS_SCHEMA = "query_id long, id long, score double"


class SearchIndex(NamedTuple):
    """Materialized `shards`, a materialized table of `idf` per `term`, and the mean document length."""

    shards: DataFrame
    idf: DataFrame
    mean_length: float


def build_index(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> SearchIndex:
    """Build an inverted index over each document's full text. Terms are lowercased runs of letters, marks and digits.

    Rows with a null id are dropped. A null text is indexed as an empty document, and duplicate rows count separately.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(
                batch["text"],
                shard_bytes,
                row_bytes=math.ceil(shard_bytes / MAX_SHARD_DOCS),
            ):
                yield build_shard(batch["id"][row_slice], batch["text"][row_slice])

    shards = materialize(
        _prepare_texts(docs, id_column, text).mapInArrow(build_shards, SHARD_SCHEMA)
    )
    n_docs, mean_length = (
        shards.select(F.explode("lengths").alias("length"))
        .agg(F.count("*"), F.avg("length"))
        .first()
    )
    doc_freq = F.sum("sizes")
    idf = (
        shards.select(F.inline(F.arrays_zip("terms", "sizes")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
    )
    return SearchIndex(shards, materialize(idf), mean_length or 1.0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    id_column: str = "query_id",
    text: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, 1-based `rank`, `doc_id` and `score`.

    Terms are weighted by their frequency in the query. Scores are rounded to six decimals, and ties are broken by
    ascending id. Only documents that score above 0 are returned, so null, blank or out-of-vocabulary queries have no
    hits. Queries with a null id are dropped, and rows with the same id form one query. About `block_terms` query terms
    are broadcast at a time.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be at least 1, k1 at least 0, and b between 0 and 1")
    terms = materialize(
        _prepare_texts(queries, id_column, text)
        .mapInArrow(_tokenize_queries, "query_id long, term string, count long")
        .join(index.idf, "term")
        .select("query_id", "term", (F.col("count") * F.col("idf")).alias("weight"))
    )
    n_blocks = math.ceil(terms.count() / block_terms)
    params = BM25Params(k1, b, index.mean_length)
    results = [
        create_local_dataframe(queries.sparkSession, [], f"{_HITS_SCHEMA}, rank int")
    ]
    for block in range(n_blocks):
        terms_in_block = terms.filter(F.pmod(F.xxhash64("query_id"), n_blocks) == block)
        results.append(
            _search_block(
                index.shards, _build_query_block(terms_in_block.toArrow()), params, k
            )
        )
    release(terms)
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", F.col("id").alias("doc_id"), "score"
    )


def _prepare_texts(df: DataFrame, id_column: str, text: str) -> DataFrame:
    projected = df.select(
        as_column(id_column).cast("long").alias("id"), as_column(text).alias("text")
    )
    return projected.filter(F.col("id").isNotNull()).withColumn(
        "text", F.make_valid_utf8("text")
    )


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for queries in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words = extract_search_terms(queries["text"])
        term_ids, query_indices, counts = words.tally()
        ids = queries["id"].take(query_indices)
        terms = words.vocabulary.take(term_ids)
        yield pa.record_batch({"query_id": ids, "term": terms, "count": counts})


def _build_query_block(table: pa.Table) -> QueryBlock:
    """Build a `QueryBlock` with queries ordered by the frequency of their most common term.

    This groups queries that share that term, such as those in one language, because they read similar posting lists.
    """
    encoded = table["term"].dictionary_encode().combine_chunks()
    order = np.lexsort((encoded.indices, table["query_id"].to_numpy()))
    ids, term_ids, weights = (
        column.to_numpy()[order]
        for column in (table["query_id"], encoded.indices, table["weight"])
    )
    term_starts = np.flatnonzero(run_start_mask(ids, term_ids))
    ids = ids[term_starts]
    term_ids = term_ids[term_starts]
    weights = np.add.reduceat(weights, term_starts)
    query_starts = np.flatnonzero(run_start_mask(ids))
    query_order = np.argsort(
        np.maximum.reduceat(np.bincount(term_ids)[term_ids], query_starts),
        kind="stable",
    )
    sizes = np.diff(query_starts, append=len(ids))[query_order]
    term_order = concat_ranges(query_starts[query_order], sizes)
    return QueryBlock(
        ids[query_starts[query_order]],
        lengths_to_offsets(sizes),
        encoded.dictionary,
        term_ids[term_order],
        weights[term_order],
    )


def _search_block(
    shards: DataFrame, queries: QueryBlock, params: BM25Params, k: int
) -> DataFrame:
    broadcast_queries = shards.sparkSession.sparkContext.broadcast(tuple(queries))

    def find_hits(shard_subset: DataFrame, thresholds: np.ndarray) -> DataFrame:
        return shard_subset.mapInArrow(
            lambda batches: _search_shards(
                batches, QueryBlock(*broadcast_queries.value), params, thresholds, k
            ),
            _HITS_SCHEMA,
        )

    is_pilot = F.pmod(F.xxhash64("ids"), PILOT_SAMPLE_INTERVAL) == 0
    pilot_hits = materialize(
        top_k_per_query(
            find_hits(shards.filter(is_pilot), np.zeros(len(queries.ids))), k
        )
    )
    kth_hits = pilot_hits.filter(F.col("rank") == k).toArrow()
    thresholds = np.zeros(len(queries.ids))
    thresholds[pc.index_in(kth_hits["query_id"], pa.array(queries.ids)).to_numpy()] = (
        kth_hits["score"].to_numpy()
    )
    merged = materialize(
        top_k_per_query(
            pilot_hits.drop("rank").union(
                find_hits(shards.filter(~is_pilot), thresholds)
            ),
            k,
        )
    )
    release(pilot_hits)
    broadcast_queries.destroy()
    return merged


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    queries: QueryBlock,
    params: BM25Params,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits in a partition's shards, keeping only those that meet its score threshold."""
    top_scores, hits = np.repeat(thresholds[:, None], k, axis=1), (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0),
    )
    for shard_row in (row for batch in batches for row in batch.to_struct_array()):
        for shard_hits in Shard(shard_row, params).search(queries, top_scores):
            hits = [np.concatenate(columns) for columns in zip(hits, shard_hits)]
        top_indices = top_k_indices_per_query(*hits, k)
        hits = [column[top_indices] for column in hits]
    yield pa.record_batch(
        {"query_id": queries.ids[hits[0]], "id": hits[1], "score": hits[2]}
    )
