"""Tokenization shared by the text operators. Words are delimited by ASCII whitespace (0x20 and 0x09-0x0D)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from riskloom.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_lengths(word_lists)


def join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Rebuild texts from the output of `split_words`, with one space between words."""
    return pc.binary_join(build_list_array(words, lengths), pa.scalar(" ", words.type))


def join_word_ranges(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join each range of words into a space-separated string."""
    return join_words(words.take(concat_ranges(starts, lengths)), lengths)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Codes are indices into the batch's own vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (codes, text indices, counts), sorted by code and then by text index."""
        pairs, counts = np.unique(
            self.codes.astype(np.int64) << 32 | self.owners(), return_counts=True
        )
        return pairs >> 32, pairs.astype(np.uint32), counts

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each vocabulary entry. Unlike codes, hashes are consistent across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64, len(word_bytes))


def extract_search_terms(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase runs of letters, marks and digits. Each distinct word is split only once."""
    words = EncodedWords.of(texts)
    vocab_terms = EncodedWords.of(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    terms = build_list_array(vocab_terms.codes, vocab_terms.lengths).take(words.codes)
    lengths = np.diff(terms.offsets.to_numpy()[lengths_to_offsets(words.lengths)])
    return EncodedWords(terms.flatten().to_numpy(), vocab_terms.vocabulary, lengths)
