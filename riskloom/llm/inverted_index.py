"""A single inverted index shard with block-max WAND search (Ding and Suel, 2011).

A document is scored only if the sum of its per-term upper bounds in its block reaches the query's threshold, the k-th
best score so far. Document-at-a-time cursors do not vectorize in NumPy, so queries traverse the blocks in batches:

- A short posting list has about one posting per block, so that posting's impact is its upper bound. These impacts are
  summed per document.
- A long list is bounded by its stored block maximum. It is read only in blocks with a *pivot*: a document whose
  combined short-list and long-list bounds reach the threshold. Thresholds are updated after every block. Reading a
  long list costs the same for every query in the batch, so a rarely queried one is treated as a short list.
- A candidate block is first scored in single precision with an upward error margin, and rescored exactly only if that
  approximation reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    top_k_indices_per_query,
    free_arrow_memory,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from riskloom.llm.words import extract_search_terms

SHARD_SCHEMA = "ids array<long>, lengths array<int>, terms array<string>, sizes array<int>, docs binary, counts binary"
MAX_SHARD_DOCS = 1 << 16
BLOCK_DOCS = 64
# A posting list is long if it contains more than this fraction of the shard's documents.
LONG_LIST_FRACTION = 1 / 128
# A long list uses block-max pruning if more than this fraction of the batch's queries contain its term.
QUERIED_FRACTION = 1 / 16
# Number of longest posting lists used as features when reordering documents.
ORDERING_LISTS = 256
CHUNK_POSTINGS = 4
SCORES_PER_PASS = 1 << 22
# Scores are rounded so that ties do not depend on summation order.
DECIMALS = 6

_EMPTY_HITS = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
_ROUNDING_STEP = 10.0**-DECIMALS


class BM25Params(NamedTuple):
    """Query-independent BM25 parameters. `mean_length` is the average document length over the whole corpus."""

    k1: float
    b: float
    mean_length: float

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            counts
            * (self.k1 + 1)
            / (counts + self.k1 * (1 - self.b + self.b * lengths / self.mean_length))
        )


class QueryBlock(NamedTuple):
    """A batch of queries in CSR layout.

    Query `n` has the `codes` and `weights` from `offsets[n]` to `offsets[n + 1]`. Each code is an index into `terms`.
    """

    ids: np.ndarray
    offsets: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    weights: np.ndarray


def build_shard(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one `SHARD_SCHEMA` row with each term's document frequency and all postings in term order."""
    words = extract_search_terms(texts)
    free_arrow_memory()
    terms, docs, counts = words.tally()
    lists = {
        "ids": ids,
        "lengths": words.lengths,
        "terms": words.vocabulary,
        "sizes": np.bincount(terms).astype("i4"),
    }
    packed = {
        "docs": [docs.astype("<u2").tobytes()],
        "counts": [counts.astype("<u4").tobytes()],
    }
    return pa.record_batch(
        {
            name: build_list_array(values, [len(values)])
            for name, values in lists.items()
        }
        | packed
    )


class Shard:
    """An in-memory shard with precomputed BM25 impacts and block maxima for its long posting lists."""

    def __init__(self, record: pa.StructScalar, params: BM25Params):
        ids, lengths, sizes = (
            record[name].values.to_numpy() for name in ("ids", "lengths", "sizes")
        )
        # Append an empty sentinel list for terms that are missing from the shard.
        self.terms = record["terms"].values
        sizes = np.append(sizes, 0)
        docs = np.frombuffer(record["docs"].as_buffer(), "<u2")
        impacts = params.impacts(
            np.frombuffer(record["counts"].as_buffer(), "<u4"), lengths.take(docs)
        )

        long_terms = np.flatnonzero(sizes > max(LONG_LIST_FRACTION * len(ids), 1))
        long_terms = long_terms[np.argsort(-sizes[long_terms])]
        self.long_number = np.full(len(sizes), len(long_terms), np.int32)
        self.long_number[long_terms] = np.arange(len(long_terms))
        postings = concat_ranges(
            lengths_to_offsets(sizes)[long_terms], sizes[long_terms]
        )
        list_ids = np.repeat(np.arange(len(long_terms)), sizes[long_terms])

        ordering_postings = postings[: np.searchsorted(list_ids, ORDERING_LISTS)]
        doc_features = np.zeros(
            (len(ids), min(len(long_terms), ORDERING_LISTS)), np.float32
        )
        doc_features[docs[ordering_postings], list_ids[: len(ordering_postings)]] = (
            impacts[ordering_postings]
        )
        order = _order_by_similarity(doc_features)
        self.ids = np.pad(ids[order], (0, -len(ids) % BLOCK_DOCS)).reshape(
            -1, BLOCK_DOCS
        )
        doc_to_block, doc_to_offset = np.divmod(
            np.argsort(order).astype(np.uint16), BLOCK_DOCS
        )

        blocks = doc_to_block[docs[postings]]
        offsets = doc_to_offset[docs[postings]]
        self.blocks = _BlockMaxIndex(
            (len(self.ids), len(long_terms)),
            blocks,
            list_ids,
            offsets,
            impacts[postings],
        )
        self.postings = _PostingLists(
            (doc_to_offset * len(self.blocks) + doc_to_block).take(docs), impacts, sizes
        )
        self.blocks_opened = 0

    def search(
        self, queries: QueryBlock, top_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, document ids and scores of hits that enter the top k.

        `top_scores` holds each query's best scores in ascending order. It is updated in place, so the next shard is
        searched with higher thresholds.
        """
        term_indices = pc.index_in(queries.terms, self.terms)
        if term_indices.null_count == len(term_indices):
            return
        terms = term_indices.fill_null(len(self.terms)).to_numpy()

        batch_size = max(1, SCORES_PER_PASS // max(self.ids.size, self.blocks.n_lists))
        buffer = np.empty(
            (min(batch_size, len(queries.ids)), BLOCK_DOCS, len(self.blocks))
        )
        for start in range(0, len(queries.ids), batch_size):
            offsets, batch_scores = (
                queries.offsets[start : start + batch_size + 1],
                top_scores[start : start + batch_size],
            )
            codes, weights = (
                values[offsets[0] : offsets[-1]]
                for values in (queries.codes, queries.weights)
            )
            hits = self._walk(
                offsets - offsets[0],
                terms.take(codes),
                weights,
                batch_scores,
                buffer[: len(batch_scores)],
            )
            rows, ids, scores = map(np.concatenate, zip(_EMPTY_HITS, *hits))
            candidates = np.flatnonzero(scores >= batch_scores[rows, 0])
            top = candidates[
                top_k_indices_per_query(
                    rows[candidates],
                    ids[candidates],
                    scores[candidates],
                    top_scores.shape[1],
                )
            ]
            yield start + rows[top], ids[top], scores[top]

    def _walk(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        top_scores: np.ndarray,
        short_sums: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run block-max WAND for a batch of queries, yielding hits block by block.

        Query `n` has the shard-local `terms` and the `weights` from `offsets[n]` to `offsets[n + 1]`.
        """
        list_ids = self.long_number.take(terms)
        n_lists = self.blocks.n_lists
        bounded_lists = np.flatnonzero(
            np.bincount(list_ids)[:n_lists] > QUERIED_FRACTION * len(top_scores)
        )
        list_to_column = np.full(n_lists + 1, len(bounded_lists))
        list_to_column[bounded_lists] = np.arange(len(bounded_lists))
        columns = list_to_column.take(list_ids)
        long_idx = np.flatnonzero(columns < len(bounded_lists))
        short_idx = np.flatnonzero(columns == len(bounded_lists))
        long_weights = np.zeros((len(top_scores), len(bounded_lists)))
        long_weights[
            np.arange(len(top_scores)).repeat(
                np.diff(np.searchsorted(long_idx, offsets))
            ),
            columns[long_idx],
        ] = weights[long_idx]
        short_maxima = self.postings.add_up(
            np.searchsorted(short_idx, offsets),
            terms[short_idx],
            weights[short_idx],
            short_sums,
        )

        upper_bounds = (
            short_maxima
            + self.blocks.maxima[:, bounded_lists] @ long_weights.T
            + _ROUNDING_STEP
        )
        weights_f32 = long_weights.astype(np.float32)
        # All terms are non-negative, so rounding lowers a sum by at most one part in 2**24 per operation.
        error_factor = np.float64(1 + (len(bounded_lists) + 4) * 2.0**-23)
        for block in np.argsort(-upper_bounds.sum(axis=1)):
            rows = np.flatnonzero(upper_bounds[block] > top_scores[:, 0])
            if not len(rows):
                continue
            self.blocks_opened += len(rows)
            impacts = self.blocks.open(block, list_to_column, len(bounded_lists))
            thresholds = top_scores[rows, 0] - _ROUNDING_STEP
            approx_scores = (
                impacts.astype(np.float32) @ weights_f32.take(rows, axis=0).T
            )
            candidates = np.flatnonzero(
                approx_scores.max(axis=0) * error_factor + short_maxima[block, rows]
                > thresholds
            )
            refined_bounds = (
                approx_scores.T[candidates] * error_factor
                + short_sums[rows[candidates], :, block]
            ).max(axis=1)
            rows = rows[candidates[refined_bounds > thresholds[candidates]]]
            if not len(rows):
                continue
            scores = (
                long_weights[rows] @ impacts.T + short_sums[rows, :, block]
            ).round(DECIMALS)
            top_scores[rows] = np.sort(np.hstack([top_scores[rows], scores]))[
                :, BLOCK_DOCS:
            ]
            hit_rows, hit_docs = np.nonzero(
                (scores >= top_scores[rows, :1]) & (scores > 0)
            )
            yield rows[hit_rows], self.ids[block, hit_docs], scores[hit_rows, hit_docs]


class _BlockMaxIndex:
    """Long-list postings grouped by block. `maxima` holds the maximum impact of each list in each block."""

    def __init__(
        self,
        shape: tuple[int, int],
        blocks: np.ndarray,
        list_ids: np.ndarray,
        offsets: np.ndarray,
        impacts: np.ndarray,
    ):
        self.maxima = np.zeros(shape)
        self.n_lists = shape[1]
        np.maximum.at(
            self.maxima.ravel(),
            blocks.astype(np.intp) * self.n_lists + list_ids,
            impacts,
        )
        order = np.argsort(blocks, kind="stable")
        self.starts = lengths_to_offsets(np.bincount(blocks, minlength=len(self)))
        self.lists = list_ids[order]
        self.places = offsets[order]
        self.impacts = impacts[order]

    def __len__(self) -> int:
        return len(self.maxima)

    def open(self, block: int, list_to_column: np.ndarray, width: int) -> np.ndarray:
        """Return a block's dense impact matrix, with one row per document and columns given by `list_to_column`.

        Lists mapped to column `width` are excluded.
        """
        block_slice = slice(*self.starts[block : block + 2])
        matrix = np.zeros((width + 1) * BLOCK_DOCS)
        matrix[
            list_to_column.take(self.lists[block_slice]) * BLOCK_DOCS
            + self.places[block_slice]
        ] = self.impacts[block_slice]
        return matrix.reshape(-1, BLOCK_DOCS)[:width].T


class _PostingLists:
    """Posting lists padded to fixed-size chunks, so NumPy copies whole chunks instead of gathering single postings."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray, sizes: np.ndarray):
        self.n_chunks = -(-sizes // CHUNK_POSTINGS)
        self.starts = lengths_to_offsets(self.n_chunks)
        positions = concat_ranges(self.starts[:-1] * CHUNK_POSTINGS, sizes)
        shape = (self.starts[-1], CHUNK_POSTINGS)
        self.docs = np.zeros(shape, docs.dtype)
        self.impacts = np.zeros(shape)
        # Padding has zero impact. Spread it across documents to avoid a data dependency between additions.
        self.docs[:] = np.arange(CHUNK_POSTINGS)
        self.docs.ravel()[positions], self.impacts.ravel()[positions] = docs, impacts
        self.read = 0

    def add_up(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Fill `sums` with the summed weighted impacts and return their maxima, indexed by (block, query).

        `sums` is indexed by (query, offset in block, block).
        """
        n_chunks = self.n_chunks.take(terms)
        maxima = np.empty((len(sums), sums.shape[2]))
        chunks = concat_ranges(self.starts.take(terms), n_chunks)
        weights = weights.repeat(n_chunks)[:, None]
        self.read += len(chunks) * CHUNK_POSTINGS
        # Process one query at a time so that its sums stay in the CPU cache.
        for query_sums, query_maxima, (start, end) in zip(
            sums, maxima, pairwise(lengths_to_offsets(n_chunks)[offsets].tolist())
        ):
            docs = self.docs.take(chunks[start:end], axis=0)
            term_scores = self.impacts.take(chunks[start:end], axis=0)
            term_scores *= weights[start:end]
            query_sums.fill(0)
            np.add.at(
                query_sums.ravel(), docs.ravel().astype(np.intp), term_scores.ravel()
            )
            np.maximum.reduce(query_sums, out=query_maxima)
        return np.ascontiguousarray(maxima.T)


def _order_by_similarity(features: np.ndarray) -> np.ndarray:
    """Return a row order that keeps block maxima low by recursively bisecting along the principal direction."""
    if len(features) <= BLOCK_DOCS:
        return np.arange(len(features))
    centred = features - features.mean(axis=0)
    projection = centred.sum(axis=1)
    for _ in range(4):
        projection = centred @ (np.sign(projection) @ centred)
    halves = np.split(
        np.argsort(projection), [-(-len(features) // (2 * BLOCK_DOCS)) * BLOCK_DOCS]
    )
    return np.concatenate(
        [half[_order_by_similarity(features[half])] for half in halves]
    )
