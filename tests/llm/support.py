"""Test data helpers and reference implementations of the corpus operators. All text in these tests is synthetic."""

import random
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from riskloom.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def as_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        str(word_id).translate(str.maketrans("0123456789", "aeioulmnst"))
        for word_id in word_ids
    )


def reference_simhash(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_words]).encode(), 42)
        for start in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def close_pairs(values, max_distance):
    """Return the index pairs of all unsigned values whose Hamming distance is at most `max_distance`."""
    values = np.array(values, np.uint64)
    distances = (np.bitwise_count(values[:j] ^ value) for j, value in enumerate(values))
    return [
        (i, j)
        for j, row_distances in enumerate(distances)
        for i in np.flatnonzero(row_distances <= max_distance)
    ]
