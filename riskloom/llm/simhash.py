"""Find near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before any comparison, then partitioned into small cells so that every pair within the
Hamming distance threshold shares a cell. Each cell is self-joined using a binary trie and emits only a spanning forest
of its matches, so a dense cluster produces no more edges than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.functions.names import as_column
from riskloom.llm.arrays import run_start_mask, iter_text_chunks, rebatch_by_group
from riskloom.llm.components import connected_components
from riskloom.llm.frames import map_arrays, row_key, unused_column_name
from riskloom.llm.hamming_trie import find_component_roots
from riskloom.runtime import materialize

HASH_SEED = 42
CELL_ROWS = 1024
ROWS_PER_TRAVERSAL = 1 << 16


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half of the shingles.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by a space. Repeated shingles count
    each time, and a shorter text forms a single shingle. Null and blank texts have the fingerprint 0.
    """
    return map_arrays(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        as_column(text).cast("binary"),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within a Hamming distance of `max_distance` are grouped transitively. Null and blank texts share
    the fingerprint 0, which is matched like any other. Duplicate rows are preserved, and rows with the same id are
    each grouped by their own text. Null ids sort last, so `component_id` is null only if all ids in the group are.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, shingle_words, id_column, text)
    )
    components = _assign_components(fingerprints, max_distance)
    groups = fingerprints.join(
        components.join(materialize(_select_representatives(components)), "root"),
        "fingerprint",
    )
    return groups.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 3,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`, choosing the smallest id."""
    key_column = unused_column_name(docs, "key")
    row_number_column = unused_column_name(docs, "place")
    components = _assign_components(
        _fingerprint_documents(docs, shingle_words, id_column, text), max_distance
    )
    representatives = _select_representatives(components).select(
        F.col("leader").alias(key_column)
    )
    tiebreaker = F.to_json(
        F.struct(*(as_column(name) for name in docs.columns if name != text))
    )
    # Identical join key types let the window reuse the join's partitioning, so the texts are shuffled only once.
    return (
        docs.withColumn(
            key_column,
            row_key(id_column, text).cast(representatives.schema[key_column].dataType),
        )
        .join(representatives, key_column)
        .withColumn(
            row_number_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
        )
        .filter(F.col(row_number_column) == 1)
        .drop(key_column, row_number_column)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (`one`, `other`) spanning the graph of distinct `fingerprints` at most `max_distance` bits apart."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15 bits")
    cells = _partition_into_cells(
        fingerprints, max_distance + 1, max_cell_rows
    ).repartition("mask", "bits")
    unsigned_order = F.col("fingerprint") < 0, "fingerprint"
    return cells.sortWithinPartitions("mask", "bits", *unsigned_order).mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "one long, other long"
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_column: str, text: str
) -> DataFrame:
    return docs.select(
        row_key(id_column, text).alias("key"),
        simhash_fingerprint(text, shingle_words).alias("fingerprint"),
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest row key (`first`) and its component `root`."""
    nulls_last = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    roots = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    joined = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first")["key"].alias("leader"))


def _partition_into_cells(
    fingerprints: DataFrame, n_blocks: int, max_cell_rows: int
) -> DataFrame:
    """Partition fingerprints into cells whose members have the same `bits` under a `mask`.

    By the pigeonhole principle, a pair that differs in fewer than `n_blocks` bits matches on at least one whole block.
    The same holds for a cell's unmasked bits, so cells larger than `max_cell_rows` are split repeatedly, until fewer
    than `n_blocks` unmasked bits remain.
    """
    pending, masks, cells = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refinement_map = F.create_map(
            *(
                F.lit(value)
                for mask in masks
                for value in (mask, _refine_mask(mask, n_blocks))
            )
        )
        refined_masks = refinement_map.cast("map<long, array<long>>")[F.col("mask")]
        assigned = pending.select("fingerprint", F.explode(refined_masks).alias("mask"))
        assigned = assigned.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        assigned = materialize(assigned.distinct()) if cells else assigned
        needs_split = (F.col("count") > max_cell_rows) & (
            64 - F.bit_count("mask") >= n_blocks
        )
        oversized_cells = materialize(
            assigned.groupBy("mask", "bits").count().filter(needs_split)
        )
        masks = [
            row.mask for row in oversized_cells.select("mask").distinct().collect()
        ]
        cells.append(
            assigned.join(oversized_cells, ["mask", "bits"], "left_anti")
            if masks
            else assigned
        )
        pending = assigned.join(oversized_cells, ["mask", "bits"], "left_semi")
    return reduce(DataFrame.unionByName, cells)


def _refine_mask(mask: int, n_blocks: int) -> np.ndarray:
    """Split the unset bits of `mask` evenly into `n_blocks` blocks and return `mask` ORed with each block."""
    bits = np.int64(1) << np.arange(64)
    return np.array(
        [
            np.bitwise_or.reduce(block) | mask
            for block in np.array_split(bits[bits & mask == 0], n_blocks)
        ]
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_group(batches, ["mask", "bits"], ROWS_PER_TRAVERSAL):
        values = cells["fingerprint"].to_numpy()
        cell_starts = np.flatnonzero(
            run_start_mask(cells["mask"].to_numpy(), cells["bits"].to_numpy())
        )
        roots = values[
            find_component_roots(values.view(np.uint64), cell_starts, max_distance)
        ]
        yield pa.record_batch(
            {"one": values[roots != values], "other": roots[roots != values]}
        )


def _fingerprint_batches(
    arrays: Iterator[pa.Array], shingle_words: int
) -> Iterator[pa.Array]:
    for texts in iter_text_chunks(arrays):
        yield pa.array(
            [
                _compute_simhash(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
