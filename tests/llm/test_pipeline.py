from collections import Counter

import corpus_pipeline
from riskloom.llm import bpe, queries
from riskloom.runtime import materialize
from tests.llm.support import (
    generate_random_text,
    as_multiset,
    close_pairs,
    make_dataframe,
    reference_simhash,
    reference_connected_components,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark, small_dir, vocabulary):
    *text_outputs, tokenized = stage_results(
        spark, queries.read_table(spark, small_dir, "documents"), small_dir
    )
    _, filtered, cleaned, deduplicated, mixed = (
        result.collect() for result in text_outputs
    )

    retained_ids = {row.doc_id for row in filtered}
    labels = queries.read_table(spark, small_dir, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.99 * len(labels)

    site_counts = Counter(
        line
        for line, _ in {
            (line.strip(), row.source)
            for row in filtered
            for line in row.text.split("\n")
        }
    )
    del site_counts[""]
    expected_texts = (
        "\n".join(
            line for line in row.text.split("\n") if site_counts[line.strip()] < 10
        )
        for row in filtered
    )
    assert as_multiset((row.text, row.n_chars) for row in cleaned) == as_multiset(
        (text, len(text)) for text in expected_texts
    )
    assert as_multiset(cleaned) != as_multiset(filtered)

    pairs = close_pairs([reference_simhash(row.text) for row in cleaned], 3)
    roots = reference_connected_components(
        retained_ids, [(cleaned[i].doc_id, cleaned[j].doc_id) for i, j in pairs]
    )
    assert (
        as_multiset(deduplicated)
        == as_multiset(row for row in cleaned if roots[row.doc_id] == row.doc_id)
        != as_multiset(cleaned)
    )

    assert set(mixed) < set(deduplicated) and 1 < max(as_multiset(mixed).values()) <= 3
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert abs(words_after - words_before) < 0.02 * words_before

    decoded = bpe.decode(tokenized, vocabulary).select("doc_id", "decoded").collect()
    assert as_multiset(decoded) == as_multiset(
        (row.doc_id, row.text.encode()) for row in mixed
    )
    rerun = corpus_pipeline.run(spark, small_dir)
    assert rerun.count() == len(mixed) and rerun.exceptAll(tokenized).isEmpty()


def test_handles_edge_case_rows_and_column_collisions(spark, tiny_dir):
    filtered = corpus_pipeline.keep_good_documents(
        spark, queries.read_table(spark, tiny_dir, "documents"), tiny_dir
    )
    text_a, text_b = (
        row.text for row in filtered.dropDuplicates(["lang"]).limit(2).collect()
    )
    rows = [
        (None, text_a),
        (1, text_b),
        (1, text_b),
        (2, None),
        (3, ""),
        (4, generate_random_text(0, 200_000)),
    ]
    extra_columns = [
        "score",
        "document",
        "size",
        "quality",
        "copies",
        "epoch",
        "n_lines",
        "key",
    ]
    schema = ", ".join([DOCUMENT_SCHEMA, *(f"{name} string" for name in extra_columns)])
    results = stage_results(
        spark,
        make_dataframe(
            spark, [(*row, None, None, None, *extra_columns) for row in rows], schema
        ),
        tiny_dir,
    )
    mixed = results[-2].collect()
    assert as_multiset(
        (row.doc_id, row.text) for row in mixed if row.doc_id != 4
    ) == as_multiset([(None, text_a), (1, text_b), (2, None)])
    assert all(list(row[5:]) == extra_columns for row in mixed)
    assert results[-1].filter("doc_id = 2").first().token_ids == []


def test_empty_table(spark, tiny_dir):
    assert all(
        result.isEmpty()
        for result in stage_results(
            spark, make_dataframe(spark, [], DOCUMENT_SCHEMA), tiny_dir
        )
    )
