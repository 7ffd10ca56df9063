import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import hamming_trie, queries
from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    generate_random_text,
    as_multiset,
    close_pairs,
    make_dataframe,
    reference_simhash,
    reference_connected_components,
)


def generate_clustered_hashes(count):
    """Generate 64-bit hashes by random bit-flip walks, with some steps exceeding the Hamming distance threshold."""
    rng, hashes = random.Random(0), [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        hashes.append(
            rng.choice(hashes) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    return np.unique(np.array(hashes, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_join_emits_each_close_pair_once_per_cell(max_distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 500)
    hashes = generate_clustered_hashes(400)
    tries = hamming_trie.CompressedTries(
        np.concatenate([hashes, hashes[:1], hashes]),
        np.array([0, len(hashes), len(hashes) + 1]),
    )
    actual = (
        sorted(pair)
        for batch in tries.close_pairs(max_distance)
        for pair in zip(*batch)
    )
    pairs = close_pairs(hashes, max_distance)
    assert as_multiset(actual) == as_multiset(
        (i + offset, j + offset) for i, j in pairs for offset in (0, len(hashes) + 1)
    )


@pytest.mark.parametrize("cell_rows", [1024, 30], ids=["whole cells", "split cells"])
def test_hamming_edges_yield_same_components_as_brute_force(spark, cell_rows):
    hashes = generate_clustered_hashes(600)
    signed_hashes = hashes.view(np.int64).tolist()
    edges = find_hamming_edges(
        make_dataframe(spark, [[value] for value in signed_hashes], "fingerprint long"),
        3,
        cell_rows,
    ).collect()
    expected = [(signed_hashes[i], signed_hashes[j]) for i, j in close_pairs(hashes, 3)]
    assert reference_connected_components(
        signed_hashes, edges
    ) == reference_connected_components(signed_hashes, expected)


def test_connected_components_of_long_chain_and_star_graph(spark, like_a_cluster):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (1001, 1000),
        (1000, 1001),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        make_dataframe(spark, edges, "one long, other long")
    ).collect()
    assert as_multiset(actual) == as_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_query_matches_brute_force(spark, large_dir):
    ids, texts = zip(
        *queries.read_table(spark, large_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        ids, [(ids[i], ids[j]) for i, j in close_pairs(fingerprints, 3)]
    )
    assert len(set(roots.values())) < len(set(fingerprints)) < len(ids)
    expected = (
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    )
    assert as_multiset(
        queries.near_duplicates(spark, large_dir).collect()
    ) == as_multiset(expected)


def test_fingerprints_of_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "Two\x0bWORDS ",
        "a b c d",
        "Ä ä\x1c b",
        generate_random_text(1, 200_000),
    ]
    rows = (
        make_dataframe(spark, enumerate(texts))
        .select("text", simhash_fingerprint("text"), F.xxhash64(F.lit("two words")))
        .collect()
    )
    assert all(
        fingerprint % 2**64 == reference_simhash(text) for text, fingerprint, _ in rows
    )
    assert [
        text for text, fingerprint, spark_hash in rows if fingerprint == spark_hash
    ] == ["Two\x0bWORDS "]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "a b"),
        (4, "A  B"),
        (4, "A  B"),
        (5, "a b"),
        (5, "alone"),
        (None, "unnamed"),
        (7, None),
        (6, ""),
    ]
    docs = make_dataframe(
        spark,
        [(*row, 1, 2) for row in rows],
        "doc_id long, text string, key int, place int",
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert as_multiset(groups) == as_multiset(
        [(None, 4), (4, 4), (4, 4), (5, 4), (5, 5), (None, None), (7, 6), (6, 6)]
    )
    expected = [(4, "A  B"), (5, "alone"), (None, "unnamed"), (6, "")]
    assert as_multiset(drop_near_duplicates(docs).collect()) == as_multiset(
        (*row, 1, 2) for row in expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_dataframe(spark, [])).collect() == []
