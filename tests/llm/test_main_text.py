"""Tests for main text extraction by page diffing. All sites and user comments are synthetic."""

from __future__ import annotations

import html
import re
from functools import cache
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import alignment, jobs
from rowtide.llm.html_lines import page_lines
from rowtide.llm.main_text import article_text, extract_main_text
from tests.compare import to_multiset
from tests.llm.corpus import LONG_TEXT, random_prose, with_clashing_columns


def make_pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def make_unmarked_page(section: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><p>Welcome to {section}</p><p>Home | Archive</p>{body}<p>All rights kept by {section}</p></div>"


@settings(deadline=None)
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            lcs_length(i + 1, j + 1) + 1
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    with patch.object(alignment, "_STRIP", 4):
        indices = sorted(alignment.lcs_indices(left, right))
    remaining = iter(right)
    assert len(indices) == lcs_length(0, 0) and all(
        left[index] in remaining for index in indices
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>T</title><script>if (a<b) x='</p>'</script><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        (
            "<p>A&amp;B &lt;i&gt; &#233;&nbsp;\n x<b>y</b>z<br>next<P TITLE='a>b'>1 < 2",
            "A&B <i> é xyz next 1 < 2",
        ),
        (
            "<nav>Menu</nav><div class='top ad'>Buy</div><p>Text<aside>More</aside><form>Name</form></i></div>",
            "Text",
        ),
        (
            "<header>Site</header><article><header><h1>Head</h1></header><p>Body<footer>Tags</footer>",
            "Head Body",
        ),
        (
            "<article><p>Short</p><div id=comments><p>A far longer remark</p></div><article>Reply</article>",
            "Short",
        ),
        (
            "<p>Today's offer</p><h1>Head</h1><article>Body text</article><article>Teaser</article>",
            "Head Body text",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>See <a href=/b>this</a> page",
            "See this page",
        ),
        (
            "<div>Offer</div><div><h1>Head</h1><p>The story</p></div><div><p>A remark</p></div>",
            "Head The story",
        ),
        (
            "<div><h1>Head</h1><p>By me</p></div><div><p>The whole story</p></div>",
            "Head By me The whole story",
        ),
        ("<form><main><p>Kept<span hidden>not</span></p></main></form>", "Kept"),
        ("<div class='has-sidebar'><p>Kept</p></div><script>never closed <p>x", "Kept"),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_using_only_markup(page, expected):
    assert article_text(page_lines(page), set()) == expected


def test_diffing_removes_unmarked_boilerplate_per_section(spark):
    rows, expected = [], []
    for page_id in range(600):
        host = "big.example" if page_id % 3 else f"site{page_id % 10}.example"
        section = ["news", "shop"][page_id // 300]
        paragraphs = [random_prose(page_id, 25), "Home | Archive"][
            : 1 + (page_id == 7)
        ] + [random_prose(page_id + 1000, 10)]
        page = make_unmarked_page(f"{section} at {host}", paragraphs)
        rows.append(
            (page_id, f"https://{host}/{section}/{page_id * 7919 % 1000}?x=1#top", page)
        )
        expected.append((page_id, normalize_whitespace(" ".join(paragraphs)), 3))
    result = extract_main_text(make_pages(spark, rows))
    assert to_multiset(
        result.filter("page_id != 7").select("page_id", "text", "n_shared")
    ) == to_multiset(expected[:7] + expected[8:])
    assert result.filter("page_id = 7").first().text.count("Home | Archive") == 1


@pytest.mark.parametrize(
    "template",
    ["<p>Welcome</p>{}<p>All rights kept</p>", "{}"],
    ids=["template", "bare"],
)
@pytest.mark.parametrize("block", ["div", "div class=story-part", "article"])
def test_paired_page_keeps_all_article_parts(spark, template, block):
    rows = []
    expected = []
    end_tag = f"</{block.split()[0]}>"
    for page_id, word_counts in enumerate([(3, 40, 70, 4), (3, 70, 40, 4)]):
        heading, lead, middle, ending = parts = [
            random_prose(10 * page_id + i, count) for i, count in enumerate(word_counts)
        ]
        advert = f"<div class=ad>Offer {page_id}</div>"
        body = f"<{block}><h1>{heading}</h1><p>{lead}</p>{end_tag}{advert}<{block}><p>{middle}</p>{end_tag}<p>{ending}</p>"
        rows.append((page_id, f"http://a.example/{page_id}", template.format(body)))
        expected.append((page_id, normalize_whitespace(" ".join(parts)), 1 - page_id))
    assert to_multiset(
        extract_main_text(make_pages(spark, rows)).select(
            "page_id", "text", "partner_id"
        )
    ) == to_multiset(expected)


def test_keeps_shared_paragraphs_in_the_middle_of_each_article_part():
    part = "<div class=story-part><p>Read on<p>{}<p>A quote<p>{}</div>"
    lines = page_lines(part.format("One", "Two") + part.format("Three", "Four"))
    assert article_text(lines, {0, 2, 4, 6}) == "One A quote Two Three A quote Four"


@pytest.mark.parametrize(
    ("block", "chars"),
    [("div", 700), ("div class=story-part", 700), ("div class=story", 100)],
)
def test_unpaired_page_keeps_lead_and_body(block, chars):
    lead, body = "a" * 400, "b" * chars
    page = f"<{block}><h1>T</h1><p>{lead}</p></div><{block}><p>{body}</p></div>"
    assert article_text(page_lines(page), set()) == f"T {lead} {body}"


def test_handles_edge_case_pages(spark):
    first = make_unmarked_page("news", ["First story"])
    second = make_unmarked_page("news", ["Second story"])
    quote_template = "<article><h1>{}</h1><p>A well-known quote.</p><div class=x>Tell a friend</div></article>"
    cases = [
        (1, "http://a.example/1", first, "First story"),
        (2, "http://a.example/2", second, "Second story"),
        (3, "HTTPS://A.example/2?copy", second, "Second story"),
        (None, "http://a.example/3", first, "First story"),
        (
            4,
            "http://b.example/1",
            quote_template.format("One"),
            "One A well-known quote.",
        ),
        (
            5,
            "http://b.example/2",
            quote_template.format("Two"),
            "Two A well-known quote.",
        ),
        *[(6, "http://c.example/", "<p>Twice 😀", "Twice 😀")] * 2,
        (7, None, "<p>Same<p>No URL", "Same No URL"),
        (8, "not a url", "<p>Same<p>No host", "Same No host"),
        (9, "http://d.example/null", None, ""),
        (10, "http://d.example/empty", "", ""),
        (
            11,
            "http://e.example/long",
            make_unmarked_page("e", LONG_TEXT.split("\n")),
            normalize_whitespace(LONG_TEXT),
        ),
        (12, "http://e.example/short", make_unmarked_page("e", ["Short"]), "Short"),
    ]
    result = extract_main_text(make_pages(spark, [case[:3] for case in cases])).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(result) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_job_extracts_article_from_each_page(spark, data_dir):
    def extract_article(page: str) -> str:
        return normalize_whitespace(
            html.unescape(
                re.sub(
                    "<[^>]*>",
                    " ",
                    re.search("<article>(.*)</article>", page, re.DOTALL)[1],
                )
            )
        )

    expected = [
        (page.page_id, extract_article(page.html))
        for page in jobs.read_table(spark, data_dir, "pages").collect()
    ]
    assert to_multiset(
        jobs.page_main_text(spark, data_dir).select("page_id", "text")
    ) == to_multiset(expected)
