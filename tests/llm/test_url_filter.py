"""Tests for URL filtering. All URLs and rules are synthetic."""

import itertools

import pytest

from riskloom.llm.queries import URL_RULES
from riskloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.support import as_multiset, make_dataframe

LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/fr/" + "b/" * 50_000
CASES = [
    (
        "https://WWW.Example.COM/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://net/es/?u=http://a.com/", "net", "/es/", "net/es/", "block"),
    ("http://Ä.net:80/es/", "Ä.net:80", "/es/", None, "allow"),
    ("http://a.\n.net/fr/\n", "a.\n.net", "/fr/\n", "net/fr/", "block"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/fr/", "block"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_handles_edge_case_urls_duplicate_rows_and_column_collisions(spark):
    pages = make_dataframe(
        spark, [(case[0], 1, 2) for case in CASES * 2], "url string, host int, key int"
    )
    result = apply_url_rules(pages, make_dataframe(spark, URL_RULES, RULE_SCHEMA))
    assert as_multiset(result.filter("key = 2").drop("key").collect()) == as_multiset(
        CASES * 2
    )


def test_rule_precedence_and_edge_case_rules(spark):
    rules = [
        ("a.org", "/x", "allow"),
        ("org", "/xyz", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
        ("b.org", "", "block"),
        (None, "/", "block"),
        ("c.org", "/", "maybe"),
    ]
    pages = make_dataframe(
        spark, [["http://a.org/xyz"], ["http://b.org"], ["http://c.org/"]], "url string"
    )
    result = apply_url_rules(
        pages, make_dataframe(spark, rules, RULE_SCHEMA), default="block"
    )
    expected = [("a.org/x", "allow"), ("b.org", "block"), (None, "block")]
    assert as_multiset(result.select("rule", "verdict").collect()) == as_multiset(
        expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_full_digests_resolve_hash_prefix_collisions(spark):
    rules = [(f"s{number}.org", "/p", "block") for number in range(0, 1000, 2)]
    urls = [
        [f"http://w.s{number}.org/{path}"]
        for number, path in itertools.product(range(300), "pq")
    ]
    result = apply_url_rules(
        make_dataframe(spark, urls, "url string"),
        make_dataframe(spark, rules, RULE_SCHEMA),
        prefix_bytes=1,
    )
    blocked = dict(result.filter("verdict = 'block'").select("url", "rule").collect())
    assert blocked == {
        f"http://w.s{number}.org/p": f"s{number}.org/p" for number in range(0, 300, 2)
    }


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_dataframe(spark, [], "url string"),
            make_dataframe(spark, URL_RULES, RULE_SCHEMA),
        ).collect()
        == []
    )
    unmatched = apply_url_rules(
        make_dataframe(spark, [["http://a.com/"]], "url string"),
        make_dataframe(spark, [], RULE_SCHEMA),
    )
    assert as_multiset(unmatched.collect()) == {
        ("http://a.com/", "a.com", "/", None, "allow"): 1
    }
