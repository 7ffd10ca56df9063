"""Score document quality with a k-nearest-neighbour classifier in a latent semantic space.

The model is fitted on a bounded sample of labelled documents and broadcast. Scoring is a single pass with no shuffle,
in which every document is compared exactly with every training example, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.arrays import build_list_array, iter_text_chunks
from riskloom.llm.frames import map_arrays
from riskloom.llm.terms import N_TERMS, term_counts
from riskloom.runtime import materialize, release

PRODUCTS_PER_BLOCK = 1 << 20
# Cosine similarities within this tolerance differ only by rounding error and count as ties.
TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A k-NN model holding IDF weights (`rarity`), latent axes, and the training examples' unit vectors and labels."""

    rarity: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> QualityModel:
        """Fit a model from term counts, using the leading right singular vectors of the TF-IDF matrix as axes."""
        blocks = np.array_split(counts, counts.size // PRODUCTS_PER_BLOCK + 1)
        idf = (
            np.log(
                (1 + len(counts))
                / (1 + sum(np.count_nonzero(block, axis=0) for block in blocks))
            )
            + 1
        )
        gram_matrix = np.zeros((len(idf), len(idf)))
        for tfidf in (_normalize_rows(np.sqrt(block) * idf) for block in blocks):
            gram_matrix += tfidf.T @ tfidf
        eigenvalues, axes = np.linalg.eigh(gram_matrix)
        axes = np.ascontiguousarray(
            axes[:, np.flatnonzero(eigenvalues > TIE_TOLERANCE)[-dimensions:]]
        )
        model = cls(idf, axes, axes[:0], labels.astype(np.float64), neighbours)
        return model._replace(
            examples=np.vstack([model.embed(block) for block in blocks])
        )

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _normalize_rows((np.sqrt(counts) * self.rarity) @ self.axes)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's k nearest examples, including all ties at rank k."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        threshold = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - TIE_TOLERANCE, TIE_TOLERANCE
        )
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= threshold), len(self.labels)
        )
        weights = cosines[rows, neighbour_idx]
        total, positive = (
            np.bincount(rows, values, len(vectors))
            for values in (weights, weights * self.labels[neighbour_idx])
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(vectors), self.labels.mean()),
            where=total > 0,
        ).round(9)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    dimensions: int = 48,
    neighbours: int = 15,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a quality model on at most `max_examples` labelled documents, sampled deterministically by id hash.

    The limit bounds the data collected (`N_TERMS` counts per example) and broadcast (`dimensions` values per example
    and per term). Labels other than 0 and 1 are ignored, as are null ids and ids with conflicting labels. Duplicate
    rows count once.
    """
    texts = docs.select(as_column(id_column).alias("id"), as_column(text).alias("text"))
    sampled_labels = (
        labels.select(
            as_column(id_column).alias("id"),
            as_column(label).cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    features = {
        "hash": F.xxhash64("text"),
        "counts": map_arrays(_count_terms_in_batches, F.col("text"), "array<int>"),
    }
    featurized = materialize(
        texts.join(F.broadcast(sampled_labels), "id").withColumns(features).drop("text")
    )
    sample = (
        featurized.dropDuplicates(["id", "hash"])
        .orderBy("hash", "id")
        .limit(max_examples)
        .toArrow()
    )
    release(featurized)
    counts = pc.list_flatten(sample["counts"]).to_numpy().reshape(-1, N_TERMS)
    return QualityModel.from_counts(
        counts, sample["label"].to_numpy(), dimensions, neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add or overwrite the columns `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    Every row is returned. A score depends only on the full text, so duplicates get the same score. Text that is similar
    to no example, such as null or blank text, gets the fraction of positive examples, or 0.5 if there are no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    score = map_arrays(
        lambda arrays: _score_batches(arrays, QualityModel(*broadcast_model.value)),
        as_column(text),
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _iter_term_counts(arrays: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    return map(term_counts, iter_text_chunks(arrays, row_bytes=N_TERMS))


def _count_terms_in_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for counts in _iter_term_counts(arrays):
        yield build_list_array(
            counts.astype(np.int32).ravel(), np.full(len(counts), N_TERMS)
        )


def _score_batches(
    arrays: Iterator[pa.Array], model: QualityModel
) -> Iterator[pa.Array]:
    block_rows = max(PRODUCTS_PER_BLOCK // (len(model.labels) + 1), 1)
    for vectors in map(model.embed, _iter_term_counts(arrays)):
        blocks = (
            vectors[start : start + block_rows]
            for start in range(0, len(vectors), block_rows)
        )
        yield pa.array(np.concatenate([model.vote(block) for block in blocks]))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows in place. Rows with a near-zero norm are set to zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return np.divide(rows, np.where(norms > TIE_TOLERANCE, norms, np.inf), out=rows)
