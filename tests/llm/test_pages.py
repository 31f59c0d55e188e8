"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelines.llm import page_differencing, queries
from carelines.llm.html_lines import Role, extract_lines
from carelines.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from carelines.operators.staging import create_local_frame
from tests.building import rows
from tests.conftest import sample_folder
from tests.llm.corpus import sort_rows, with_conflicting_columns


def extract_text_rows(spark, pages) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_local_frame(spark, pages, "page_id long, url string, html string")
    )
    return rows(extract_main_text(pages_df), "page_id", "text")


def make_non_semantic_page(template: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Welcome to the {template}</div>{body}<div>All rights of the {template} reserved</div>"


def story_paragraphs(number: int) -> list[str]:
    return [f"Story number {number}", f"What happened on day {number}, at some length."]


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;<P>  two\n\t<b>wo</b>rds<br>more ",
            ["a & b! <p>", "two words more"],
        ),
        (
            '<script>let a = "</p><p>x";</script><style>p {}</style><title>t</title><!-- <p>c -->kept',
            ["kept"],
        ),
        ('<p title="a > b">1 < 2</p><p>cut off<scr', ["1 < 2", "cut off"]),
        ("<p>before<script>never closed", ["before"]),
        ("<nav><ul><li>a<li>b</nav></div></p>text<footer>f", ["text"]),
        (
            "<p>outside<article><header><h1>Title</h1></header><p>in<aside>a</aside></article>",
            ["Title", "in"],
        ),
        (
            '<article><p>in<div class="user-comments"><article><p>rude</article></div><p>on</article>',
            ["in", "on"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">a</div><div id=ad_1>b</div><p hidden>c',
            ["a"],
        ),
        (
            '<div class="content-sidebar"><h1>Title</h1><p>The story<div class=sidebar>a</div>',
            ["Title", "The story"],
        ),
        (
            "<div id=header><h1>Site</h1></div><p>The story<div id=comments>A longer comment",
            ["The story"],
        ),
        (
            "<form><p>search<main><p>a<form><button>b</button></form></main></form>",
            ["a"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">About us</a></div><p>See <a href=x>this</a> too',
            ["See this too"],
        ),
        (
            '<article><p>Start<section id="search-algorithms"><p>a</section><p id=search>b',
            ["Start", "a", "b"],
        ),
        (
            "<div><p>The story, which is longer</div><article><h2>Teaser",
            ["The story, which is longer", "Teaser"],
        ),
        (
            "<form><p>search<article><h1>Title</h1><p>in<form><p>reply</form></article><p>more</form>",
            ["Title", "in"],
        ),
        (
            '<p>a <span class="ad">b <span>c</span> d</span>e<span hidden>f</span><img hidden> g',
            ["a e g"],
        ),
        ("<p>a<i hidden>never closed<p>b", ["a", "b"]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><p>&nbsp;</p>", ["a", "b", "c"]),
    ],
)
def test_extracts_content_lines_from_markup(markup, expected):
    assert [
        line.text for line in extract_lines(markup) if line.role is not Role.FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<", "<a b='", "</p>", "<!--", "<script ", "<a b=c ", "&#"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert len(extract_lines(piece * 50_000)) <= 1


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 6), max_size=30), st.lists(st.integers(0, 6), max_size=30)
)
def test_alignment_is_longest_common_subsequence(left, right):
    dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            dp[i + 1][j + 1] = (
                dp[i][j] + 1
                if left_item == right_item
                else max(dp[i][j + 1], dp[i + 1][j])
            )
    pairs = longest_common_subsequence(left, right)
    assert len(pairs) == dp[-1][-1] and all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("broadcast_bytes", [0, page_differencing.BROADCAST_BYTES])
def test_removes_template_of_each_site_section(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(page_differencing, "BROADCAST_BYTES", broadcast_bytes)
    pages = [
        (
            page_id,
            f"https://Site.example:8080/{section}/{page_id}?x=1",
            make_non_semantic_page(section, *story_paragraphs(page_id)),
        )
        for page_id, section in enumerate(["news", "shop", "wiki"] * 100)
    ]
    assert extract_text_rows(spark, pages) == [
        (page_id, "\n\n".join(story_paragraphs(page_id))) for page_id, *_ in pages
    ]


def test_preserves_shared_content_in_duplicate_pages_and_articles(spark):
    duplicate_html = make_non_semantic_page("blog", *story_paragraphs(1))
    shared_html = "<p>A paragraph that both quote</p><div>Tell a friend</div>"
    pages = [
        *(
            (page_id, f"http://a.example/post/1#{page_id}", duplicate_html)
            for page_id in (1, 2, 3)
        ),
        (
            4,
            "http://a.example/post/2",
            make_non_semantic_page("blog", *story_paragraphs(2)),
        ),
        *(
            (
                page_id,
                f"http://b.example/{page_id}",
                f"<!-- {page_id} --><div>Same story</div>",
            )
            for page_id in (5, 6)
        ),
        *(
            (
                page_id,
                f"http://c.example/{page_id}",
                f"<article><h1>Title {page_id}</h1>{shared_html}",
            )
            for page_id in (7, 8)
        ),
    ]
    assert [text.split("\n\n") for _, text in extract_text_rows(spark, pages)] == [
        *[story_paragraphs(1)] * 3,
        story_paragraphs(2),
        *[["Same story"]] * 2,
        *([f"Title {page_id}", "A paragraph that both quote"] for page_id in (7, 8)),
    ]


def test_removes_large_template_and_preserves_near_duplicate_content(spark):
    template = "".join(f"<div>Line {i} of the template</div>" for i in range(30))
    path_prefix = "x" * 300
    stories = [[f"Story {i}"] for i in range(3)] + [
        [*story_paragraphs(7), ending] for ending in ("Seen twice", "Print")
    ]
    paths = ["a", "b", "c", "d/7", "d/7/print"]
    pages = [
        (
            page_id,
            f"http://a.example/{path_prefix}/{path}",
            template + "".join(f"<div>{line}</div>" for line in story),
        )
        for page_id, (path, story) in enumerate(zip(paths, stories))
    ]
    assert [
        text.split("\n\n") for _, text in extract_text_rows(spark, pages)
    ] == stories


def test_resolves_ambiguous_class_names_using_neighboring_pages(spark):
    def make_page(page_id: int, class_name: str) -> tuple:
        body = f"<p>{story_paragraphs(page_id)[1]}<div class='{class_name}'>Box {page_id}</div>"
        return (
            page_id,
            f"http://a.example/{page_id}",
            f"<article>{body}<div class='share-this'>{page_id} likes</div>",
        )

    actual = extract_text_rows(
        spark,
        [
            make_page(1, "social-impact"),
            make_page(2, "search-algorithms"),
            make_page(3, "summary"),
        ],
    )
    assert actual == [
        (page_id, f"{story_paragraphs(page_id)[1]}\n\nBox {page_id}")
        for page_id in (1, 2, 3)
    ]


def test_neighbor_selection_and_template_removal_match_brute_force_per_host(spark):
    rng = random.Random(6)
    random_urls = {
        f"h{rng.randrange(30) ** 2 // 100}.example/{''.join(rng.choices('abc', k=7))}"
        for _ in range(150)
    }
    urls = sorted({*random_urls, "lone.example/a", "two.example/a", "two.example/b"})
    # Shared lines have a fixed order, so the longest common subsequence of two pages equals their intersection.
    lines = [
        [*(f"common {n}" for n in range(8) if rng.random() < 0.7), f"own {url}"]
        for url in urls
    ]
    expected = []
    for page_id, url in enumerate(urls):
        prefixes = {
            other: commonprefix([url, urls[other]])
            for other in range(len(urls))
            if other != page_id
        }
        ranked = sorted(
            (-len(prefix), abs(other - page_id), other)
            for other, prefix in prefixes.items()
            if "/" in prefix
        )
        template = (
            set.intersection(*(set(lines[other]) for *_, other in ranked[:2]))
            if ranked
            else set()
        )
        expected.append(
            (
                page_id,
                "\n\n".join(line for line in lines[page_id] if line not in template),
            )
        )
    pages = [
        (page_id, f"http://{url}", "<p>".join(lines[page_id]))
        for page_id, url in enumerate(urls)
    ]
    assert extract_text_rows(spark, rng.sample(pages, len(pages))) == expected


def test_edge_case_pages_fall_back_to_markup_only_extraction(spark):
    long_html = "<p>line" * 30_000
    cases = [
        (1, None, "<p>no url<p>twin", "no url\n\ntwin"),
        (2, "", "<p>blank url<p>twin", "blank url\n\ntwin"),
        (3, "http://a.example/", None, ""),
        (4, "http://a.example/", "", ""),
        (None, "http://alone.example/x", "<p>twin<nav>menu</nav>", "twin"),
        *[(5, "http://b.example/" + "x" * 5000, "repeated row", "repeated row")] * 2,
        (6, "http://long.example/1", long_html, "\n\n".join(["line"] * 30_000)),
        (
            7,
            "http://long.example/2",
            long_html + "<p>end",
            "\n\n".join(["line"] * 30_000 + ["end"]),
        ),
    ]
    assert extract_text_rows(spark, [case[:3] for case in cases]) == sort_rows(
        (case[0], case[3]) for case in cases
    )
    assert extract_text_rows(spark, []) == []


def test_sample_page_text_matches_article_content(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    folder = sample_folder("sf0.01")
    pages = rows(queries.read_table(spark, folder, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        rows(queries.page_texts(spark, folder), "page_id", "text", "n_chars")
        == expected
    )
