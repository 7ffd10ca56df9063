import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from riskloom.llm.bm25 import build_index, search
from riskloom.llm.inverted_index import QueryBlock, BM25Params, Shard, build_shard
from tests.llm.support import generate_random_text, as_multiset, make_dataframe

QUERY_SCHEMA = "query_id long, text string"


def brute_force_bm25(docs, queries, k):
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    docs = [(doc_id, count_terms(text)) for doc_id, text in docs if doc_id is not None]
    doc_freqs = Counter(term for _, doc_tf in docs for term in doc_tf)
    avg_doc_length = sum(doc_tf.total() for _, doc_tf in docs) / len(docs)
    idf = {
        term: math.log1p((len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }
    for query_id, text in queries:
        query_tf, scored_docs = count_terms(text), []
        for doc_id, doc_tf in docs:
            length_norm = 1.2 * (0.25 + 0.75 * doc_tf.total() / avg_doc_length)
            score = sum(
                query_tf[term]
                * idf[term]
                * doc_tf[term]
                * 2.2
                / (doc_tf[term] + length_norm)
                for term in query_tf.keys() & doc_tf
            )
            scored_docs += [(-round(score, 6), doc_id)] if score else []
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored_docs)[:k], 1)
        )


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"),
    [(1 << 20, 10_000), (2_000, 300)],
    ids=["few shards", "many"],
)
def test_matches_exhaustive_search(spark, shard_bytes, block_terms):
    rng = random.Random(0)
    texts = [
        f"{generate_random_text(n, rng.randrange(40), 12)} {generate_random_text(-n, rng.randrange(30), 900)}"
        for n in range(500)
    ]
    docs = [(i * 37 % 1009, text) for i, text in enumerate(texts + [texts[3]] * 250)]
    queries = list(enumerate(texts[:25] + ["a", "E, e; E!"]))
    index = build_index(make_dataframe(spark, docs), shard_bytes=shard_bytes)
    results_df = search(
        index, make_dataframe(spark, queries, QUERY_SCHEMA), 5, block_terms=block_terms
    )
    assert as_multiset(results_df.collect()) == as_multiset(
        brute_force_bm25(docs, queries, 5)
    )


def test_prunes_blocks_below_score_threshold():
    texts = ["red " * (1 + n % 9) + "pad" for n in range(128)] + [
        "red " + "blue " * 30
    ] * 896
    shard_record = build_shard(
        pa.array(range(1024)), pa.array(texts)
    ).to_struct_array()[0]
    shard = Shard(shard_record, BM25Params(1.2, 0.75, 20))
    query = QueryBlock(
        np.array([0]),
        np.array([0, 1]),
        pa.array(["red"]),
        np.array([0]),
        np.array([1.0]),
    )
    [(_, doc_ids, _)] = shard.search(query, np.zeros((1, 3)))
    assert doc_ids.tolist() == [8, 17, 26]
    assert shard.blocks_opened <= 2 < len(shard.blocks)


def test_bounds_frequent_minority_language_terms_without_reading_postings():
    texts = ["rot " * (1 + n % 9) + "und" for n in range(32)] + ["red and blue"] * 992
    shard_record = build_shard(
        pa.array(range(1024)), pa.array(texts)
    ).to_struct_array()[0]
    shard = Shard(shard_record, BM25Params(1.2, 0.75, 20))
    query = QueryBlock(
        np.array([0]),
        np.array([0, 1]),
        pa.array(["rot"]),
        np.array([0]),
        np.array([1.0]),
    )
    [(_, doc_ids, _)] = shard.search(query, np.zeros((1, 3)))
    assert doc_ids.tolist() == [8, 17, 26]
    assert shard.postings.read == 0


def test_float32_rounding_does_not_drop_hits_at_threshold():
    shard_record = build_shard(
        pa.array(range(256)),
        pa.array([generate_random_text(n, 40, 12) for n in range(256)]),
    ).to_struct_array()[0]
    shard = Shard(shard_record, BM25Params(1.2, 0.75, 40))
    term_ids = np.tile(np.arange(len(shard.terms)), 200)
    weights = np.random.default_rng(0).uniform(1, 1000, len(term_ids))
    queries = QueryBlock(
        np.arange(200),
        np.arange(201) * len(shard.terms),
        shard.terms,
        term_ids,
        weights,
    )
    top_scores = np.zeros((200, 1))
    [(_, initial_hits, _)] = shard.search(queries, top_scores)
    [(_, hits_at_threshold, _)] = shard.search(queries, top_scores)
    assert (
        len(initial_hits) == 200 and hits_at_threshold.tolist() == initial_hits.tolist()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_random_text(1, 300_000) + " Näedle"
    docs = [
        (1, None),
        (2, ""),
        (3, "tie"),
        (3, "tie"),
        (4, "tie"),
        (None, "tie"),
        (5, long_text),
        (6, "?!"),
    ]
    queries = [
        (1, None),
        (2, " "),
        (3, "unheard"),
        (4, "tie"),
        (5, "NÄEDLE."),
        (6, long_text),
    ]
    docs_df = make_dataframe(
        spark,
        [(*doc, 1, 2) for doc in docs],
        "doc_id long, text string, id int, score int",
    )
    queries_df = make_dataframe(
        spark, [*queries, (None, "tie"), (7, "tie"), (7, "tie näedle")], QUERY_SCHEMA
    )
    expected = brute_force_bm25(docs, [*queries, (7, "tie tie näedle")], 10)
    assert as_multiset(
        search(build_index(docs_df), queries_df).collect()
    ) == as_multiset(expected)


def test_empty_inputs_return_no_results(spark):
    assert (
        search(
            build_index(make_dataframe(spark, [])),
            make_dataframe(spark, [(1, "word")], QUERY_SCHEMA),
        ).collect()
        == []
    )
    assert (
        search(
            build_index(make_dataframe(spark, [(1, "word")])),
            make_dataframe(spark, [], QUERY_SCHEMA),
        ).collect()
        == []
    )
