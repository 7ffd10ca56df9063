"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def free_arrow_memory() -> None:
    """Release unused memory from Arrow's memory pool.

    The pool retains freed memory, which NumPy and DuckDB cannot use, and Python workers are reused across tasks.
    """
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def position_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return each row's 0-based position within its run."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(np.where(is_start, indices, 0))


def top_k_indices_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores, breaking ties by ascending id."""
    order = np.lexsort((ids, -scores, queries))
    return order[position_in_run(run_start_mask(queries[order])) < k]


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each, treating nulls as empty."""
    joined = pc.binary_join(
        build_list_array(texts.cast(pa.binary()).fill_null(b""), [len(texts)]), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), byte_lengths(texts)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most `budget`. A row over budget gets its own slice."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` without splitting a text, counting `row_bytes` of overhead per row."""
    return slice_by_budget(byte_lengths(texts) + row_bytes, chunk_bytes)


def iter_text_chunks(
    arrays: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES, row_bytes: int = 0
) -> Iterator[pa.Array]:
    """Split text batches into chunks so that working memory is independent of Spark's batch size."""
    return (
        texts[row_slice]
        for texts in arrays
        for row_slice in iter_text_slices(texts, chunk_bytes, row_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `batch_size` rows without splitting a group. The input must be sorted by `keys`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(
            run_start_mask(*(buffer[key].to_numpy() for key in keys))
        )
        start = 0
        while (next_group := np.searchsorted(group_starts, start + batch_size)) < len(
            group_starts
        ):
            yield buffer[start : group_starts[next_group]]
            start = group_starts[next_group]
        buffer = buffer[start:]
    if buffer is not None and len(buffer):
        yield buffer
