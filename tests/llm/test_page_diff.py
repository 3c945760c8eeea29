"""Tests for main text extraction from web pages. All sites and pages are synthetic."""

import re
from functools import cache
from html import unescape
from random import Random

import numpy as np
import pytest

from gaugeline.llm import jobs
from gaugeline.llm.corpus import read_table
from gaugeline.llm.html_lines import extract_lines
from gaugeline.llm.page_diff import extract_main_text, find_shared_lines
from tests.llm.corpora import collect_by_id, documents, prose, with_dirty_data


def pages(spark, rows):
    return documents(spark, rows).toDF("page_id", "url", "html")


def page(section: str, *paragraphs: str) -> str:
    """Build an HTML page that uses the same markup for boilerplate and article text."""
    lines = ["Home", f"More {section}", *paragraphs, "Write to us", "Home"]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        ('<p title="a > b">1 < 2 <a href=/x>and</a> 3 > 2', ["1 < 2 and 3 > 2"]),
        ("<nav><ul><li>a<li>b</nav>c<aside>d</aside><form>e</form><footer>f", ["c"]),
        (
            '<p class="ad top">a<p class="shadow has-sidebar">b <span hidden>c</span>d',
            ["b d"],
        ),
        ('<div id="comments"><article>a</article></div><p>b</div></b>c', ["b", "c"]),
        (
            "<header>a</header>b<article><header><h1>c</h1></header>d</article>e",
            ["c", "d"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_content_lines_from_html(html, expected):
    assert [line.text for line in extract_lines(html) if not line.furniture] == expected


def test_shared_lines_are_a_longest_common_subsequence():
    @cache
    def lcs_length(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = Random(0)
    for _ in range(300):
        page_lines, partner_lines = (
            rng.choices(range(5), k=rng.randrange(14)) for _ in range(2)
        )
        shared_lines = np.array(page_lines)[
            find_shared_lines(np.array(page_lines), np.array(partner_lines))
        ]
        partner_iter = iter(partner_lines)
        assert len(shared_lines) == lcs_length(tuple(page_lines), tuple(partner_lines))
        assert all(line in partner_iter for line in shared_lines)


def test_removes_boilerplate_shared_with_nearest_page(large_spark):
    article = prose("story", 80)
    many_lines = [f"Line {i}" for i in range(20_000)]
    article_template = (
        "<article><p>Stock phrase</p><div>Tell a friend</div><p>{}</p></article>"
    )
    rows = [
        (1, "https://a.example/news/1", page("news", "First", "Home")),
        (2, "http://A.example:80/news/2#top", page("news", *many_lines)),
        (3, "https://a.example/sport/1", page("sport", "Third")),
        (4, "https://a.example/sport/2", page("sport", article)),
        (5, "https://a.example/sport/2?print", page("sport", article)),
        (6, "https://a.example/sport/3", page("sport", "Sixth")),
        (7, "https://b.example/news/1", page("news", "Alone")),
        (8, None, "<p>No address"),
        (9, "https://c.example/1", article_template.format("One story")),
        (10, "https://c.example/2", article_template.format("Another")),
        (11, "https://d.example/1", None),
        (12, "https://d.example/2", ""),
    ]
    expected = {
        1: (["First", "Home"], 2),
        2: (many_lines, 1),
        3: (["Third"], 4),
        4: ([article], 3),
        5: ([article], 6),
        6: (["Sixth"], 5),
        7: (["Home", "More news", "Alone", "Write to us", "Home"], None),
        8: (["No address"], None),
        9: (["Stock phrase", "One story"], 10),
        10: (["Stock phrase", "Another"], 9),
        11: ([], None),
        12: ([], None),
    }
    result = extract_main_text(
        with_dirty_data(pages(large_spark, rows), "page_id", "html")
    )
    assert collect_by_id(result, "text", "partner_id") == {
        page_id: ("\n\n".join(lines), partner_id)
        for page_id, (lines, partner_id) in expected.items()
    }


def test_job_extracts_article_from_each_generated_page(spark, data_dir):
    expected = {}
    for page_id, (url, html) in collect_by_id(
        read_table(spark, data_dir, "pages"), "url", "html"
    ).items():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<.*?>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page_id] = (url, text, len(text))
    assert (
        collect_by_id(jobs.html_extraction(spark, data_dir), "url", "text", "n_chars")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_consecutive_duplicates_and_recrawls_are_paired_with_nearest_distinct_page(
    spark,
):
    article = prose("story", 80)
    duplicate_html = page("news", article)
    distinct_html = page("news", "Other")
    rows = [
        (1, "//a.example/about", distinct_html),
        (2, "//a.example/news/z", distinct_html),
    ]
    rows += [
        (page_id, f"//a.example/news/{page_id}", duplicate_html)
        for page_id in range(10, 40)
    ]
    expected = {10: (article, 1)} | dict.fromkeys(range(11, 40), (article, 2))
    # Duplicates sort after the recrawls, so pairing the first recrawl must skip both groups.
    recrawls = {40: article, 41: "Second", 42: "Third", 43: article}
    rows += [
        (page_id, "//b.example/a", page("news", text))
        for page_id, text in recrawls.items()
    ]
    rows += [
        (page_id, f"//b.example/b{page_id}", duplicate_html) for page_id in (44, 45, 46)
    ]
    rows += [(3, "//b.example/c", distinct_html)]
    expected |= {
        page_id: (recrawls.get(page_id, article), 3) for page_id in (40, 43, 44, 45, 46)
    }
    rows += [
        (page_id, f"//c.example/{page_id}", f"<div>{article}</div>")
        for page_id in (50, 51, 52)
    ]
    expected |= dict.fromkeys((50, 51, 52), (article, None))

    result = collect_by_id(extract_main_text(pages(spark, rows)), "text", "partner_id")
    assert {page_id: result[page_id] for page_id in expected} == expected
    assert [result[page_id][0] for page_id in (41, 42)] == ["Second", "Third"]
