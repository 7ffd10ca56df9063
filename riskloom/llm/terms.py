"""Hashed term-count features that capture both the content and the style of a text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import lengths_to_offsets, run_start_mask, utf8_bytes
from riskloom.llm.words import EncodedWords

# A word's shape is a bitmask of the character classes it contains. All other ASCII characters share one extra class.
CHARACTER_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    bytes(range(128, 256)),
]
LENGTH_BIN_EDGES = [2, 4, 8, 16]
N_SHAPES = 2 << len(CHARACTER_CLASSES)
WORD_BUCKETS, SHAPE_PAIR_BUCKETS = 512, 509
FAMILY_SIZES = [
    WORD_BUCKETS,
    N_SHAPES * (len(LENGTH_BIN_EDGES) + 1),
    SHAPE_PAIR_BUCKETS,
    N_SHAPES,
    N_SHAPES,
]
N_TERMS = sum(FAMILY_SIZES)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return one row of `N_TERMS` counts per text, computed over the full text.

    The feature families are hashed words, word shapes by length bin, shape bigrams, consecutive repeated words, and
    repeated word bigrams.
    """
    words = EncodedWords.of(texts)
    codes = words.codes
    doc_indices = words.owners()
    vocab_size = max(len(words.vocabulary), 1)
    shapes, length_bins = _compute_word_shapes(words.vocabulary)
    bigram_ends = np.flatnonzero(~run_start_mask(doc_indices))
    bigram_docs = doc_indices[bigram_ends]
    left_codes = codes[bigram_ends - 1]
    right_codes = codes[bigram_ends]
    bigrams = np.sort(
        (bigram_docs * vocab_size + left_codes) * vocab_size + right_codes
    )
    repeated_bigrams = bigrams[~run_start_mask(bigrams)]
    feature_families = [
        (
            doc_indices,
            (words.vocabulary_hashes() % WORD_BUCKETS).astype(np.int64)[codes],
        ),
        (doc_indices, (length_bins * N_SHAPES + shapes)[codes]),
        (
            bigram_docs,
            (shapes[left_codes] * N_SHAPES + shapes[right_codes]) % SHAPE_PAIR_BUCKETS,
        ),
        (
            bigram_docs[left_codes == right_codes],
            shapes[right_codes[left_codes == right_codes]],
        ),
        (repeated_bigrams // vocab_size**2, shapes[repeated_bigrams % vocab_size]),
    ]
    return np.hstack(
        [
            np.bincount(rows * size + terms, minlength=len(texts) * size).reshape(
                -1, size
            )
            for (rows, terms), size in zip(feature_families, FAMILY_SIZES)
        ]
    )


def _compute_word_shapes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    byte_to_class = np.full(256, 1 << len(CHARACTER_CLASSES), np.int32)
    for bit, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters)] = 1 << bit
    data, lengths = utf8_bytes(vocabulary)
    return np.bitwise_or.reduceat(
        byte_to_class[data], lengths_to_offsets(lengths)[:-1]
    ), np.digitize(lengths, LENGTH_BIN_EDGES)
