"""Tests for HTML article extraction. Apart from the sample data, all pages are synthetic."""

import re
import time
from html import unescape

import pytest

from tests.building import create_df, read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns
from textwarden.llm import queries
from textwarden.llm.html_extraction import select_content_paths, extract_articles
from textwarden.llm.page_outline import Outline

PAGE_SCHEMA = "page_id long, url string, html string"
FILLER = " ".join(prose(0, 60))
LINKS = "<li><a href=1>one</a><li><a href=2>two</a>"


def extract_article_text(html: str) -> str:
    outline = Outline(html)
    return outline.text_at([outline.best_path()])


def make_themed_page(page_id: int, article: str, sidebar: str) -> str:
    """Build a page whose CSS class names do not indicate which element holds the article."""
    return f'<body><div class="x p-{page_id}"><p>{article}</div><div class="y"><p>{sidebar}</div>'


def test_query_extracts_every_article(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.html_extraction(spark, sample), expected)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<P>a<B>b</b>\n c<p>&lt;p&gt; &amp;amp;&#233;<br>d</i></div>",
            "ab c <p> &amp;é d",
        ),
        (
            '<p title="1 > 0">a < b<!-- <p>no --><script>"</p>"</SCRIPT ><p>c<a hre',
            "a < b c",
        ),
        ("<title>no</title><style>p{}</style>bare text", "bare text"),
        (
            "<article><header><h1>a</h1></header><div><p>b c d e f</div></article>",
            "a b c d e f",
        ),
        (
            "<article><p>a<div class='ad-slot'>no</div><form>no</form><p hidden>no<p>b",
            "a b",
        ),
        (f"<article>a<ul>{LINKS}</ul><ul><li>b<li>c</ul>", "a one two b c"),
        (f"<article>a<ul class=menu>{LINKS}</ul><ul><li>b<li>c</ul>", "a b c"),
        (
            f"<article>a<ul role=navigation>{LINKS}</ul><nav><ul>{LINKS}</ul></nav>b",
            "a b",
        ),
        (
            "<article>a<table><tr><td><a href=1>b</a> <a href=2>cdefg</a></table>",
            "a b cdefg",
        ),
        (f"<div>no</div><article><h1>a</h1>{LINKS}</article>", "a one two"),
        (
            f"<nav>no</nav><div><ul>{LINKS}</ul><ul>{LINKS}</ul></div>",
            "one two one two",
        ),
        (f"<body><ul>{LINKS * 50}</ul><div>a</div>", "a"),
        (
            "<article><p><a href=1>a</a> b</p><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            "<form><div class='has-sidebar'><div><p>a</div><nav>no</nav></div></form>",
            "a",
        ),
        (
            f"<main><p>short post</main><div id=comments><div class=comment>{FILLER}",
            "short post",
        ),
        (f"<div class=col-4>no</div><div class=col-8>{FILLER}</div>", FILLER),
        (f"<div>no</div><div>{FILLER}</div><div id=extra>no</div>", FILLER),
        (f"<div class=part>{FILLER}</div>no<div class=part>end</div>", f"{FILLER} end"),
        (
            f"<body>no<div><h1>a</h1><div class=entry>{FILLER}</div></div>",
            f"a {FILLER}",
        ),
        (
            "<div>no</div><article class='post tag-social category-ads'><p>a b c",
            "a b c",
        ),
        (
            "<div class='entry has-sidebar comments-open'><p>a<div class=comments>no</div>",
            "a",
        ),
        (
            "<article>a<div class='no-print ad'>no</div><p aria-hidden=true>no<p>b",
            "a b",
        ),
        ("<article>a<p style='DISPLAY: NONE'>no</p><video>no</video><p>b", "a b"),
        (
            f"<article>a<div><div><div><p>{FILLER}</div></div></div><p>end",
            f"a {FILLER} end",
        ),
        (
            f"<div><section>{FILLER}</section><section id=z>end</section></div>no",
            f"{FILLER} end",
        ),
        (f"<body><section>{FILLER}</section><section>no</section>", FILLER),
        (
            f"<div class=post><div class=post-header><h1>a</h1></div>{FILLER}</div>",
            f"a {FILLER}",
        ),
        (
            "<article><pre><span class=comment># a</span></pre><span class=comment>no",
            "# a",
        ),
        ("<article><h2 id=related-work>a</h2><p>b<h2 id=comments>no</h2>", "a b"),
        ("<nav>no</nav><footer>no</footer>", ""),
        ("<footer><div><p>no</div></footer><article></article>", ""),
    ],
)
def test_extracts_article_from_single_page(html, expected):
    assert extract_article_text(html) == expected


@pytest.mark.parametrize(
    "unit", ["<p>word", "<div>word", "</b>word ", "<b>word ", "<a b='>word "]
)
def test_parses_long_and_malformed_pages_in_linear_time(unit):
    start_time = time.process_time()
    assert extract_article_text(f"<article>{unit * 40_000}<p>end").endswith("end")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 10_000], ids=["salted join", "broadcast"]
)
def test_host_path_overrides_page_path_for_short_articles(
    spark, like_a_cluster, max_broadcast_bytes
):
    articles = [" ".join(prose(n, 200)) if n < 3 else f"Brief {n}." for n in range(10)]
    pages = [
        (n, f"https://user@News.example:8080/{n}", make_themed_page(n, article, FILLER))
        for n, article in enumerate(articles)
    ]
    fallback_cases = {
        (
            10,
            "http://news.example/about",
            "<section>Another layout</section>",
        ): "Another layout",
        (11, "http://other.example/", make_themed_page(11, "Brief.", FILLER)): FILLER,
    }
    pages = create_df(spark, PAGE_SCHEMA, [*pages, *fallback_cases])
    assert_same_rows(
        select_content_paths(pages), [("news.example", ["body>div.p-*.x"])]
    )
    result_df = extract_articles(pages, max_broadcast_bytes).select("page_id", "text")
    assert_same_rows(result_df, enumerate([*articles, *fallback_cases.values()]))


def test_keeps_link_only_article_at_host_content_path(spark):
    articles = [" ".join(prose(n, 200)) for n in range(2)]
    posts = [*articles, LINKS, f"<ul>{LINKS}</ul>"]
    pages = [
        (n, "http://a.example", make_themed_page(n, post, FILLER))
        for n, post in enumerate(posts)
    ]
    result_df = extract_articles(create_df(spark, PAGE_SCHEMA, pages)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, enumerate([*articles, "one two", "one two"]))


def test_link_only_page_has_no_best_path():
    assert Outline(f"<body><ul>{LINKS}</ul>").best_path() is None


def test_pages_with_same_template_share_best_path_regardless_of_tag_classes():
    pages = [
        f"<article class='post post-{len(tag)} tag-{tag}'>{FILLER}"
        for tag in ("ads", "boats")
    ]
    assert {Outline(page).best_path() for page in pages} == {"article.post.post-*"}


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    text_by_page = {
        (None, None, "<p>🐍"): "🐍",
        (1, "no address", None): "",
        (2, "http://a.example", ""): "",
        (
            3,
            "http://a.example",
            "<div class=x>one</div><nav><div class=y>two</div></nav>",
        ): "one",
    }
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [*text_by_page] * 2), "host", "text", "paths"
    )
    expected = [(*page[:2], text, len(text)) for page, text in text_by_page.items()]
    assert_same_rows(extract_articles(pages_df), expected * 2)


def test_handles_empty_input(spark):
    assert extract_articles(create_df(spark, PAGE_SCHEMA, [])).isEmpty()
