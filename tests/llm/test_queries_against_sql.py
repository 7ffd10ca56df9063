import duckdb
import pytest

from riskloom.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql", "order"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL, ["doc_id"]),
        (
            queries.similar_documents,
            queries_sql.SIMILAR_DOCUMENTS_SQL,
            ["query_id", "rank"],
        ),
        (queries.boilerplate_removal, queries_sql.BOILERPLATE_REMOVAL_SQL, ["doc_id"]),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL, ["page_id"]),
    ],
    ids=[
        "repeated passages",
        "similar documents",
        "boilerplate removal",
        "url verdicts",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql, order):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql).order(", ".join(order)).to_arrow_table().to_pylist()
    assert (
        query(spark, small_dir).orderBy(*order).toArrow().to_pylist() == expected != []
    )
