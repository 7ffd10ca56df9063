import pytest
from pyspark.sql import functions as F

from riskloom.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from tests.llm.support import as_multiset, make_dataframe

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_removes_only_lines_meeting_site_threshold(spark):
    rows = [
        (1, "menu\nfirst\n\nhouse rule", "a"),
        (2, "house rule\n  menu\t\r\n\nsecond \nmenu", "a"),
        (3, "house rule\nmenu\n", "b"),
        (4, "menu", "c"),
    ]
    assert as_multiset(
        remove_boilerplate(make_dataframe(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA), 3)
        .drop("source")
        .collect()
    ) == as_multiset(
        [
            (1, "first\n\nhouse rule", 4, 1),
            (2, "house rule\n\nsecond ", 5, 2),
            (3, "house rule\n", 3, 1),
            (4, "", 1, 1),
        ]
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    lines = spark.range(1490, 1510).select(
        F.col("id").cast("string").alias("text"), F.col("id").alias("doc_id")
    )
    docs = lines.withColumn("source", F.explode(F.sequence(F.lit(1), "doc_id")))
    occurrences = extract_line_occurrences(
        docs.withColumn("source", F.concat_ws("-", "text", "source"))
    )
    exact_counts = occurrences.groupBy("line_hash").count()
    sketches = build_site_sketches(occurrences).join(exact_counts, "line_hash")
    assert (
        sketches.where(
            (F.hll_sketch_estimate("sketch") >= 1500) != (F.col("count") >= 1500)
        ).count()
        > 0
    )
    boilerplate = find_boilerplate_lines(occurrences, 1500).join(
        exact_counts, "line_hash"
    )
    assert sorted(row["count"] for row in boilerplate.collect()) == list(
        range(1500, 1510)
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "menu\nkept", None),
        (None, "other\nmenu", None),
        (1, "twice\nmenu", "a"),
        (1, "twice\nmenu", "a"),
        (1, "other", None),
        (2, None, "b"),
        (3, "", "b"),
        (4, "own\nmenu\n" * 100_000 + "end", "b"),
    ]
    docs = make_dataframe(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        f"{DOCUMENT_WITH_SOURCE_SCHEMA}, lines int, key int, n_lines int",
    )
    cleaned = remove_boilerplate(docs, 2)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    expected_texts = [
        "kept",
        "other",
        "twice",
        "twice",
        "other",
        None,
        "",
        "own\n" * 100_000 + "end",
    ]
    expected = zip(expected_texts, [2, 2, 2, 2, 1, 0, 1, 200_001], [1] * 8, [2] * 8)
    assert as_multiset(
        cleaned.select("text", "n_lines", "lines", "key").collect()
    ) == as_multiset(expected)


def test_empty_table_and_no_python_udfs_in_plan(spark, capsys):
    cleaned = remove_boilerplate(make_dataframe(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA))
    assert cleaned.collect() == []
    cleaned.explain(extended=True)
    build_site_sketches(extract_line_occurrences(cleaned)).explain(extended=True)
    plans = capsys.readouterr().out
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))


def test_rejects_site_threshold_of_one(spark):
    with pytest.raises(ValueError):
        find_boilerplate_lines(
            extract_line_occurrences(
                make_dataframe(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)
            ),
            1,
        )
