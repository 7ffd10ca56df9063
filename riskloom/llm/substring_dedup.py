"""Exact substring deduplication at the word level, using matching statistics over sharded FM-indexes.

Searching every document in every shard would be quadratic, so sharding is content-based. A window's *anchor* is its
minimizer: the smallest hash among its word n-grams. Consecutive windows with the same anchor form a *passage*.
Identical windows have identical anchors, so a passage is searched only in its anchor's shard, and is skipped if that
anchor occurs once. Hashes are used only for routing; duplicates are detected by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    position_in_run,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
    rebatch_by_group,
)
from riskloom.llm.fm_index import FMIndex
from riskloom.llm.frames import (
    left_join_as_struct,
    map_arrays,
    row_key,
    with_struct_fields,
)
from riskloom.llm.words import EncodedWords, join_words, join_word_ranges, split_words
from riskloom.runtime import materialize, release, session_settings

GROUP_PASSAGES = 1024
SHARD_PASSAGES = 16_384
PASSAGE_WINDOWS = 64
# An odd constant near 2**64 / golden ratio, used to combine word hashes into an n-gram hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Delete each step's shuffle files as soon as its table is written instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    group_passages: int = GROUP_PASSAGES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the input.

    Occurrences are ordered by document id, then by position. Every row is returned with `n_words`, `n_removed`,
    `removed_spans` (zero-based word ranges, `stop` exclusive) and `kept_text` (the remaining words, joined by spaces).
    Existing columns with these names are overwritten.

    A null text has no words. Null ids sort last, and different texts with the same id are ordered by hash. Duplicate
    rows tie in this order, so they get the same result. `group_passages` affects performance only: an anchor with
    more passages than that is salted across several shards.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = docs.select(
        row_key(id_column, text).alias("key"), as_column(text).alias("text")
    )
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        spans = _find_duplicate_spans(texts, window, group_passages)
    joined, match_column = left_join_as_struct(docs, row_key(id_column, text), spans)
    text_with_spans = F.struct(
        as_column(text).alias("text"), F.col(match_column)["spans"].alias("spans")
    )
    return with_struct_fields(
        joined, map_arrays(_remove_spans, text_with_spans, _RESULT_SCHEMA)
    ).drop(match_column)


def _find_duplicate_spans(
    texts: DataFrame, window: int, group_passages: int
) -> DataFrame:
    """Return the possibly overlapping `spans` that cover the duplicate windows of each `key`."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    anchors = materialize(
        texts.mapInArrow(
            partial(_extract_anchors, window=window),
            f"{key_ddl}, start int, stop int, anchor long, uses int",
        )
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("total"))
        .filter(F.col("total") > 1)
    )
    # The square-root cap keeps both the salt buckets and each window's second-round group far below the anchor's total.
    n_salts = F.ceil(F.least(F.col("total") / group_passages, F.sqrt("total")))
    salted_key = F.xxhash64("anchor", F.pmod(F.xxhash64("key", "start"), n_salts))
    span = F.struct(
        "start", "stop", salted_key.alias("group"), (n_salts > 1).alias("is_part")
    )
    candidates = materialize(
        anchors.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )
    release(anchors, repeated_anchors)

    def search_passages(df: DataFrame) -> DataFrame:
        shards = df.repartition("group").sortWithinPartitions("group")
        return shards.mapInArrow(
            partial(_search_shards, window=window),
            f"{key_ddl}, start int, stop int, text string",
        )

    passages = texts.join(candidates, "key").mapInArrow(
        _extract_passages,
        f"{key_ddl}, start int, group long, is_part boolean, text string",
    )
    first_round = materialize(search_passages(passages))
    # A second round compares each window's first occurrences across salt buckets.
    unresolved = first_round.filter(F.col("text").isNotNull())
    second_round = search_passages(
        unresolved.withColumns({"group": F.xxhash64("text"), "is_part": F.lit(False)})
    )
    duplicates = first_round.filter(F.col("text").isNull()).unionByName(second_round)
    spans = materialize(
        duplicates.groupBy("key").agg(
            F.collect_set(F.struct("start", "stop")).alias("spans")
        )
    )
    release(candidates, first_round)
    return spans


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per passage, with its anchor and the number of times the anchor occurs in it."""
    ngram_size = max(window * 2 // 5, 1)
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words = EncodedWords.of(docs["text"])
        n_windows = np.maximum(words.lengths - window + 1, 0)
        doc_starts = lengths_to_offsets(words.lengths)[:-1]
        if not n_windows.any():
            continue
        hashes = _sliding_reduce(
            lambda acc, x: acc * HASH_MULTIPLIER + x,
            words.vocabulary_hashes()[words.codes],
            ngram_size,
        )
        window_starts = concat_ranges(doc_starts, n_windows)
        doc_indices = np.repeat(np.arange(len(docs)), n_windows)
        anchors = _sliding_reduce(np.minimum, hashes, window - ngram_size + 1)[
            window_starts
        ]
        is_passage_start = (
            position_in_run(run_start_mask(doc_indices, anchors)) % PASSAGE_WINDOWS == 0
        )
        is_new_occurrence = is_passage_start | (hashes[window_starts - 1] == anchors)
        first_windows = np.flatnonzero(is_passage_start)
        start = window_starts[first_windows] - doc_starts[doc_indices[first_windows]]
        yield pa.record_batch(
            {
                "key": docs["key"].take(doc_indices[first_windows]),
                "start": start.astype(np.int32),
                "stop": (
                    start
                    + np.diff(first_windows, append=len(window_starts))
                    + window
                    - 1
                ).astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "uses": np.add.reduceat(
                    is_new_occurrence, first_windows, dtype=np.int32
                ),
            }
        )


def _sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    return reduce(combine, np.lib.stride_tricks.sliding_window_view(values, width).T)


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words, lengths = split_words(docs["text"])
        spans = docs["spans"].flatten()
        doc_indices, starts, stops = _spans_to_word_ranges(docs["spans"], lengths)
        fields = {name: spans.field(name) for name in ("start", "group", "is_part")}
        texts = join_word_ranges(words, starts, stops - starts)
        yield pa.record_batch(
            {"key": docs["key"].take(doc_indices), **fields, "text": texts}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans with null `text`, and unresolved windows of salted groups with their `text`."""
    for shard in rebatch_by_group(batches, ["group"], SHARD_PASSAGES):
        passage_indices, offsets, is_duplicate, words = _find_duplicate_windows(
            shard, window
        )
        starts = (shard["start"].to_numpy()[passage_indices] + offsets).astype(np.int32)
        run_starts = np.flatnonzero(run_start_mask(passage_indices, is_duplicate))
        first_windows = run_starts[is_duplicate[run_starts]]
        last_windows = (
            np.append(run_starts[1:], len(passage_indices))[is_duplicate[run_starts]]
            - 1
        )
        unresolved = np.flatnonzero(
            ~is_duplicate
            & shard["is_part"].to_numpy(zero_copy_only=False)[passage_indices]
        )
        widths = np.full(len(unresolved), window)
        codes = words.codes[
            concat_ranges(
                lengths_to_offsets(words.lengths)[passage_indices[unresolved]]
                + offsets[unresolved],
                widths,
            )
        ]
        for first, last, text in (
            (first_windows, last_windows, pa.nulls(len(first_windows), pa.string())),
            (unresolved, unresolved, join_words(words.vocabulary.take(codes), widths)),
        ):
            key = shard["key"].take(passage_indices[first])
            yield pa.record_batch(
                {
                    "key": key,
                    "start": starts[first],
                    "stop": starts[last] + window,
                    "text": text,
                }
            )


def _find_duplicate_windows(
    shard: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, EncodedWords]:
    """Build an FM-index of the first occurrence of each distinct passage, and query it with all passages.

    Returns each window's passage index, offset within the passage and duplicate flag, plus the passages' encoded words.
    """
    words = EncodedWords.of(shard["text"])
    bounds = lengths_to_offsets(words.lengths)
    lengths = words.lengths
    passage_positions = (
        _rank_document_keys(shard["key"]) << 32 | shard["start"].to_numpy()
    )
    word_positions = concat_ranges(passage_positions, lengths)
    sort_order = np.argsort(passage_positions)
    distinct = sort_order[
        np.unique(
            shard["text"].dictionary_encode().indices.to_numpy()[sort_order],
            return_index=True,
        )[1]
    ]
    word_indices = concat_ranges(bounds[distinct], lengths[distinct])
    index = FMIndex(
        words.codes[word_indices], lengths[distinct], word_positions[word_indices]
    )

    # One backward search resolves a fully duplicated passage. Only windows outside that match need their own search.
    match_lengths = index.matching_statistics(
        words.codes, word_positions, bounds[1:], lengths
    )
    passage_indices = np.repeat(np.arange(len(shard)), lengths - window + 1)
    offsets = position_in_run(run_start_mask(passage_indices))
    is_duplicate = offsets >= (lengths - match_lengths)[passage_indices]
    ends = (bounds[passage_indices] + offsets + window)[~is_duplicate]
    is_duplicate[~is_duplicate] = (
        index.matching_statistics(
            words.codes, word_positions, ends, np.full(len(ends), window)
        )
        == window
    )
    return passage_indices, offsets, is_duplicate, words


def _rank_document_keys(keys: pa.StructArray) -> np.ndarray:
    id_ranks, hash_ranks = (
        pc.rank(field, tiebreaker="dense").to_numpy().astype(np.int64)
        for field in keys.flatten()
    )
    return np.unique(id_ranks << 32 | hash_ranks, return_inverse=True)[1]


def _spans_to_word_ranges(
    spans: pa.ListArray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's document index and its start and stop offsets in the flattened word array."""
    doc_indices = np.repeat(np.arange(len(spans)), list_lengths(spans))
    offsets = lengths_to_offsets(lengths)[doc_indices]
    flat_spans = spans.flatten()
    return (
        doc_indices,
        offsets + flat_spans.field("start").to_numpy(),
        offsets + flat_spans.field("stop").to_numpy(),
    )


def _remove_spans(arrays: Iterator[pa.StructArray]) -> Iterator[pa.Array]:
    for docs in (
        array[row_slice]
        for array in arrays
        for row_slice in iter_text_slices(array.field("text"))
    ):
        words, lengths = split_words(docs.field("text"))
        _, starts, stops = _spans_to_word_ranges(docs.field("spans"), lengths)
        start_counts, stop_counts = (
            np.bincount(positions, minlength=len(words) + 1)[:-1]
            for positions in (starts, stops)
        )
        is_removed = np.cumsum(start_counts - stop_counts) > 0
        bounds = lengths_to_offsets(lengths)
        removed_indices = np.flatnonzero(is_removed)
        n_removed = np.diff(np.searchsorted(removed_indices, bounds))
        doc_indices = np.repeat(np.arange(len(docs)), n_removed)
        run_starts = np.flatnonzero(
            run_start_mask(
                doc_indices, removed_indices - np.arange(len(removed_indices))
            )
        )
        start = removed_indices[run_starts] - bounds[doc_indices[run_starts]]
        endpoints = start.astype(np.int32), (
            start + np.diff(run_starts, append=len(removed_indices))
        ).astype(np.int32)
        merged_spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        yield pa.record_batch(
            {
                "n_words": lengths.astype(np.int64),
                "n_removed": n_removed,
                "removed_spans": build_list_array(
                    merged_spans,
                    np.bincount(doc_indices[run_starts], minlength=len(docs)),
                ),
                "kept_text": join_words(words.filter(~is_removed), lengths - n_removed),
            }
        ).to_struct_array()
