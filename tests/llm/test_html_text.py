import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_blocks import parse_text_blocks
from riskloom.llm.html_text import (
    create_example_pages,
    extract_main_text,
    fit_block_tree,
)
from tests.llm.support import generate_random_text, as_multiset, make_dataframe

ONE = generate_random_text(1, 40)
TWO = generate_random_text(2, 25)
NOISE = generate_random_text(3, 60)
MENU = '<ul><li><a href="/">Home</a><li><a href="/more">All other pages</a></ul>'
# Synthetic layouts held out from the tree's training data, mapped to their expected main text.
LAYOUTS = {
    f"<nav>{MENU}</nav><article><h1>Hi</h1><p>{ONE}<div class='ad-slot'>{NOISE}</div><p>No.</article><aside>{NOISE}": (
        f"Hi {ONE} No."
    ),
    f"<body class='sidebar-left'><div id='cookieNotice'>{NOISE}</div><div class='post tag-ads'><p>{ONE}<p>{TWO}"
    f"<div class='comments'><div class='content'>{NOISE}</div></div></div><div>{NOISE}</div>": f"{ONE} {TWO}",
    f"{MENU}<h1>A title of five words</h1><div>{ONE}</div><div>{TWO}</div>{MENU}<div>All rights reserved</div>": (
        f"A title of five words {ONE} {TWO}"
    ),
    f"<form><header>{NOISE}</header><main><p>{ONE}</p><p hidden>{NOISE}</p></main></form>": ONE,
    f"<div id='content-sidebar-wrap'><article><h1>Hi</h1><p>{NOISE}</article><div id='sidebar'>{ONE}": f"Hi {NOISE}",
    f"<title>{NOISE}</title><script>a='</p>'</script><style>p{{}}</style><!-- {NOISE} --><p>{ONE}</p>": ONE,
    "<article><p>Fi<b>sh</b>&nbsp;&amp;\n\tchips<br>&#x1F41F; &lt;b&gt; &amp;amp;</p>": "Fish & chips 🐟 <b> &amp;",
    f"<article><p class='notice'>{NOISE}<p>{ONE}</div></span>": ONE,
    f"<div>{ONE}</div><div>Quite so.</div><div>{TWO}</div><div>Top</div>": f"{ONE} Quite so. {TWO}",
    ONE: ONE,
    MENU: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(create_example_pages(spark))


def test_query_extracts_article_text_from_each_page(spark, small_dir):
    expected = []
    for page in queries.read_table(spark, small_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert as_multiset(queries.main_texts(spark, small_dir).collect()) == as_multiset(
        expected
    )


def test_held_out_layouts(spark, tree):
    extracted = extract_main_text(
        make_dataframe(spark, [[page] for page in LAYOUTS], "html string"), tree
    ).collect()
    assert {row.html: row.text for row in extracted} == LAYOUTS
    assert all(row.n_chars == len(row.text) for row in extracted)


def test_tree_learns_from_training_labels(spark):
    labelled_pages = [
        [f"<p>{ONE}<p><a>¶{TWO}</a><p>short"],
        ["<p><a>¶x</a><p>y"],
        ["<p>z<p><a>¶two words</a>"],
    ]
    fitted_tree = fit_block_tree(make_dataframe(spark, labelled_pages, "html string"))
    page = make_dataframe(spark, [[f"<p>{NOISE}<p><a>only links</a>"]], "html string")
    assert extract_main_text(page, fitted_tree).first().text == "only links"


def test_handles_edge_case_rows_and_column_collisions(spark, tree):
    long_page = "<article>" + "<div><b>word " * 50_000 + "end"
    pages = [None, "", "<", long_page, "<article>twin", "<article>twin"]
    pages_df = make_dataframe(
        spark, [(page, 1, 2) for page in pages], "html string, blocks int, text int"
    )
    extracted = extract_main_text(pages_df, tree).select("blocks", "text", "n_chars")
    assert as_multiset(extracted.collect()) == {
        (1, "", 0): 3,
        (1, "word " * 50_000 + "end", 250_003): 1,
        (1, "twin", 4): 2,
    }


def test_empty_tables(spark, tree):
    empty_df = make_dataframe(spark, [], "html string")
    assert extract_main_text(empty_df, tree).collect() == []
    assert fit_block_tree(empty_df) is False


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;?='\" \0x9", "p", "li", "a", "nav", "script", "class", "CDATA"]
        )
    )
)
def test_malformed_html_yields_normalized_blocks(fragments):
    for text, word_count, link_density, *_ in parse_text_blocks("".join(fragments)):
        assert (
            text.split(" ") == text.split()
            and word_count == len(text.split())
            and 0 <= link_density <= 1
        )


def test_overlong_character_reference():
    assert (
        parse_text_blocks("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;")[0][0]
        == "�A"
    )
