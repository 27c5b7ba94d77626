"""Test frequency-based and markup-based boilerplate removal, and malformed HTML. All pages are synthetic."""

import re
from html import unescape

import pytest

from ledgertape.llm import extraction, queries
from ledgertape.llm.markup import parse_page
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def extract_texts(spark, pages) -> list[str]:
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        text
        for _, text in collect_rows(
            extraction.extract_main_text(pages_df), "page_id", "text"
        )
    ]


def make_non_semantic_page(article: str, class_suffix: int = 0) -> str:
    return f'<div class="k{class_suffix}"><p>Welcome</p><p>Shop</p></div><div>{article}</div><div>All rights kept</div>'


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    actual = collect_rows(queries.main_text(spark, sample_dir))
    assert [row[:4] for row in actual] == sorted(expected)
    assert any(row[4] for row in actual)


@pytest.mark.parametrize(
    "scale", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_removes_non_semantic_template_only_on_host_where_it_recurs(spark, scale):
    articles = [
        f"<p>{generate_text(n, 8)} <b>and</b> more</p>"
        + "<p>A shared quote</p>" * (n < 3)
        for n in range(9)
    ]
    pages = [
        (f"https://{'Aa'[n % 2]}.example:80/{n}", make_non_semantic_page(article, n))
        for n, article in enumerate(articles)
    ]
    with settings(spark, scale):
        *same_host, other_host = extract_texts(
            spark, [*pages, ("http://b.example/", make_non_semantic_page("Alone"))]
        )
    assert same_host == [
        f"{generate_text(n, 8)} and more" + "\n\nA shared quote" * (n < 3)
        for n in range(9)
    ]
    assert other_host == "Welcome\n\nShop\n\nAlone\n\nAll rights kept"


def test_removes_boilerplate_inside_articles_but_keeps_duplicate_pages(spark):
    articles = ["Copied"] * 20 + ["First", "Second"]
    pages = [
        f"<nav>{n}</nav><article><p>{article}<p>Tell a friend</article>"
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, [("//a.example/", html) for html in pages]) == articles


def test_removes_boilerplate_from_single_page_using_markup(spark):
    boilerplate = """<header>Site</header><div id="cookie-notice">Accept</div><div class="x ad">Buy</div><aside>See</aside>
        <form><label>Name</label></form><section class="comments"><article>Nice</article></section><p hidden>No</p>"""
    expected_by_html = {
        f'<div class="has-sidebar">Top {boilerplate}<main><h1>Head</h1>A <button>Go</button>text{boilerplate}': "Head\n\nA text",
        f'<body class="nav">{boilerplate}<p><a href="/">Home</a> | <a>About</a><p>Read <a>this</a><footer>End': "Read this",
        f'<form>{boilerplate}<div class="sidebar-left"><article><h1>Wrapped</h1></article></div></form>': "Wrapped",
    }
    assert extract_texts(spark, [(None, html) for html in expected_by_html]) == list(
        expected_by_html.values()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt; &#233;&copy;<br>c</p>", ["a b &lt; é© c"]),
        ("<P>un<B>clos</b>ed<p>next</i></div>last", ["unclosed", "next", "last"]),
        (
            '<script>x = "</p><p>";</script ><style>p {}</style><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        (
            "<p title='a > b' data-x=\"it's\">1 < 2</p><img alt=it's>end",
            ["1 < 2", "end"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ('kept<script src="x"/> too<a href="cut', ["kept too"]),
        ("kept<!-- cut", ["kept"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert parse_page(html).blocks == blocks


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(0, 60_000)
    url = "http://a.example/"
    cases = [
        (1, url, None, ""),
        (2, None, "", ""),
        (None, "not a url", "bare text", "bare text"),
        (3, url, "<div>" * 20_000 + long_text, long_text),
        (3, url, "<p>same id", "same id"),
        *[(4, url, "<p>repeated", "repeated")] * 3,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    actual = collect_rows(
        extraction.extract_main_text(pages_df), "page_id", "url", "text"
    )
    assert actual == sort_rows((page_id, url, text) for page_id, url, _, text in cases)
    assert extract_texts(spark, []) == []
