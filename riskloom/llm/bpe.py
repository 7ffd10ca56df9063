"""Encode and decode text with a given byte-level BPE vocabulary.

No shuffle is required. Each partition pre-tokenizes its texts into words, applies BPE merges in DuckDB once per
distinct word in a batch, and concatenates the word tokens for each text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskloom.functions.names import as_column
from riskloom.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    slice_by_budget,
    iter_text_chunks,
    utf8_bytes,
)
from riskloom.llm.bpe_merging import ROWS_PER_QUERY, BpeMerger
from riskloom.llm.frames import map_arrays, with_struct_fields

# Pre-tokenization pattern used by public byte-level vocabularies. Tokens never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
BATCH_BYTES = 40 << 20


class Vocabulary(NamedTuple):
    """Lookup tables used by `BpeMerger`. Their size depends on the rank file, not on the corpus."""

    tokens: pa.Table
    merges: pa.Table
    ranks_ascend: bool

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a file with one base64-encoded token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {
                base64.b64decode(token_b64): int(rank)
                for token_b64, rank in filter(None, lines)
            }
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary in which any two tokens that concatenate to a third merge at that token's rank."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        splits = (
            (token[:index], token[index:], token)
            for token in ranks
            for index in range(1, len(token))
        )
        merges = [
            [ranks[part] for part in split]
            for split in splits
            if split[0] in ranks and split[1] in ranks
        ]
        return cls(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "spelling": list(ranks)}
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["head", "tail", "merged"],
            ),
            all(_has_monotonic_merge_ranks(token, ranks) for token in ranks),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add or replace the `token_ids` column with the token ranks of the full text, without special tokens.

    All rows are preserved and encoded independently. A null or empty text produces no tokens. Invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    return docs.withColumn(
        "token_ids",
        _map_with_merger(docs, vocabulary, _encode, _to_valid_utf8(text), "array<int>"),
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add or replace the `decoded` column with the bytes decoded from the token ids.

    Null lists, null ids and out-of-vocabulary ids produce no bytes.
    """
    return docs.withColumn(
        "decoded",
        _map_with_merger(docs, vocabulary, _decode, as_column(token_ids), "binary"),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    result = _map_with_merger(
        docs,
        vocabulary,
        _round_trip,
        _to_valid_utf8(text),
        "token_ids array<int>, decoded binary",
    )
    return with_struct_fields(docs, result)


def _to_valid_utf8(text: str) -> Column:
    return F.make_valid_utf8(as_column(text))


def _map_with_merger(
    docs: DataFrame,
    vocabulary: Vocabulary,
    kernel: Callable,
    values: Column,
    result_type: str,
) -> Column:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BpeMerger(*broadcast_vocabulary.value)) as merger:
            yield from kernel(arrays, merger)

    return map_arrays(apply_kernel, values, result_type)


def _encode(arrays: Iterator[pa.Array], merger: BpeMerger) -> Iterator[pa.ListArray]:
    for texts in iter_text_chunks(arrays, BATCH_BYTES):
        fragments, counts = zip(*map(_split_fragments, iter_text_chunks([texts])))
        fragments = pa.chunked_array(fragments).dictionary_encode().combine_chunks()
        tokens = _encode_fragments(fragments.dictionary, merger)
        counts = np.concatenate(counts)
        offsets = lengths_to_offsets(counts)
        for row_slice in slice_by_budget(counts, ROWS_PER_QUERY):
            yield _concat_lists(
                tokens.take(
                    fragments.indices[
                        offsets[row_slice.start] : offsets[row_slice.stop]
                    ]
                ),
                counts[row_slice],
            )


def _decode(arrays: Iterator[pa.Array], merger: BpeMerger) -> Iterator[pa.Array]:
    return map(merger.decode, arrays)


def _round_trip(arrays: Iterator[pa.Array], merger: BpeMerger) -> Iterator[pa.Array]:
    for tokens in _encode(arrays, merger):
        yield pa.StructArray.from_arrays(
            [tokens, merger.decode(tokens)], ["token_ids", "decoded"]
        )


def _split_fragments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into fragments, and return them with the fragment count per text.

    Splits fall before a space followed by non-whitespace, and between an ASCII letter and an ASCII non-letter. The split
    pattern always starts a word at these positions, so the much slower regex only has to run on distinct fragments.
    """
    data, lengths = utf8_bytes(texts)
    text_offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))[
        data[spaces + 1]
    ]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return fragments, np.diff(np.searchsorted(boundaries, text_offsets))


def _pretokenize(fragments: pa.StringArray) -> pa.ListArray:
    """Split each fragment into words using the split pattern. Most fragments are a single word and skip the regex.

    Letter classification depends on the regex engine's Unicode version. The one in `tokenizers` matches tiktoken's.
    """
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    list_type = pa.list_(pa.string())
    is_single_word = pc.match_substring_regex(fragments, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    words = [
        build_list_array(
            fragments.filter(is_single_word), np.ones(is_single_word.sum(), int)
        )
    ]
    for chunk in iter_text_chunks([fragments.filter(~is_single_word)], ROWS_PER_QUERY):
        words.append(
            pa.array(
                [
                    [word for word, _ in split(fragment)]
                    for fragment in chunk.to_pylist()
                ],
                list_type,
            )
        )
    return pa.concat_arrays(words).take(
        np.argsort(np.argsort(~is_single_word, kind="stable"))
    )


def _encode_fragments(fragments: pa.StringArray, merger: BpeMerger) -> pa.ListArray:
    words = _pretokenize(fragments)
    dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    return _concat_lists(
        merger.encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
        list_lengths(words),
    )


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )


def _has_monotonic_merge_ranks(token: bytes, ranks: dict[bytes, int]) -> bool:
    """Return whether a token's bytes merge in non-decreasing rank order, as in a vocabulary trained with BPE."""
    parts = [bytes([value]) for value in token]
    prev_rank = -1
    while pairs := [
        (ranks[pair], i)
        for i, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
        if pair in ranks
    ]:
        rank, i = min(pairs)
        if rank < prev_rank:
            return False
        parts[i : i + 2], prev_rank = [parts[i] + parts[i + 1]], rank
    return True
