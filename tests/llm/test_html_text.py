"""Tests for main text extraction across HTML layouts. All pages and reader comments are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.corpora import generate_text, read_table_rows
from tripatlas.llm import queries
from tripatlas.llm.html_text import (
    cluster_threshold,
    extract_pages,
    extract_main_text,
    gaussian_smooth,
)

LINES = ["A title", generate_text(1), "Short.", generate_text(2, 90), "End."]
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
TEASERS = "".join(
    f"<div><span><b>Tip</b></span> <i>{generate_text(n, 4)}</i></div>" for n in range(5)
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 120)}</p></div>" for n in range(6)
)
COMMENT_ARTICLES = COMMENTS.replace("div>", "article>")
MARKED_COMMENTS = f'<div id="comments">{COMMENTS}</div>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{TITLE}{BODY}</article>"
    f"<aside><p>{generate_text(3, 200)}</p></aside></main><footer>{generate_text(4)}</footer>",
    "unmarked": f"<div>{MENU}</div><div>{TITLE}{BODY}</div><div>{TEASERS}</div><div>Copyright someone</div>",
    "unmarked comments": f"<div>{MENU}</div><div>{TITLE}{BODY}</div><div><h3>Replies</h3>{COMMENTS}</div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{TEASERS}</table>",
    "title outside": f"<div>{MENU}</div><div>{TITLE}<div>{BODY}</div></div><div>{TEASERS}</div>",
    "comments inside": f'<article>{TITLE}{BODY}<section id="readerComments">{COMMENTS}</section></article>',
    "own header": f"<article><header>{TITLE}<p>By someone</p></header>{BODY}<footer>Tags</footer></article>",
    "wrapped in a form": f'<form><div class="sidebar-layout">{MENU}<div>{TITLE}{BODY}</div></div></form>',
    "with adverts": TITLE
    + '<div class="ad">Buy</div>'.join(
        f'<div class="t">{line}</div>' for line in LINES[1:]
    ),
    "divs as paragraphs": f"<div>{MENU}</div><div>{TITLE}{BODY.replace('p>', 'div>')}</div><div>Copyright</div>",
    "lead and sections": f"{MENU}<div>{TITLE}<p>{LINES[1]}</p><section><p>{LINES[2]}<p>{LINES[3]}</section><p>End.",
    "ends in a table": f"{MENU}<div>{TITLE}{BODY.replace('<p>End.</p>', '<table><tr><td>End.</table>')}</div>",
    "line breaks": f"<div>{MENU}</div><div>{TITLE}{'<br> <br/>'.join(LINES[1:])}</div>",
    "unclosed": f'<p class="notice">We use cookies<div>{TITLE}{BODY.replace("</p>", "")}<a href="/cut',
    "hidden": f'<div>{TITLE}<script>x("</p>")</script><p hidden>no</p><!-- no --><![odd]>{BODY}<button>Go</button>',
    "hidden from readers": f'<article>{TITLE}{BODY}<div aria-hidden="true">{generate_text(5)}</div></article>',
    "header of a post": f'<div class="post"><div class="post-header">{TITLE}</div><div>{BODY}</div></div>',
    "site name as h1": f"<div><h1>Site</h1><p>{generate_text(9, 40)}</p>{MENU}</div><div>{TITLE}{BODY}</div>",
    "comments as articles": f"<main><article>{TITLE}{BODY}</article><section>{COMMENT_ARTICLES}</section></main>",
    "comments as nested articles": f"<article>{TITLE}{BODY}<section>{COMMENT_ARTICLES}</section></article>",
    "article in an article": f"<article>{TITLE}<article>{BODY}</article></article>",
    "comments under a heading": f"<div>{TITLE}{BODY}<h3>6 Kommentare</h3>{COMMENTS}</div>",
    "comments by label": f'<article>{TITLE}{BODY}<section aria-label="Comments">{COMMENTS}</section></article>',
    "comments by microdata": f'<article>{TITLE}{BODY}<div itemprop="comment">{generate_text(5)}</div></article>',
    "inline advert": f'<article>{TITLE}<ins class="adslot">Buy now</ins>{BODY}</article>',
    "classes of state": f'<article class="comments-open">{TITLE}<div class="social-enabled">{BODY}</div></article>',
    "wrappers beside long comments": f'<form><div class="sidebar-layout">{TITLE}{BODY}</div></form>{MARKED_COMMENTS}',
    "sidebar with an h1": f"<aside><h1>About us</h1><p>{generate_text(3, 400)}</p></aside><div>{TITLE}{BODY}</div>",
    "comments with an h1": f'<div>{TITLE}{BODY}</div><section id="comments"><h1>Your say</h1>{COMMENTS}</section>',
    "form without an h1": f"<form><div>{MENU}</div><div>{TITLE.replace('h1', 'h2')}{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(
            f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}"
        ).split("\n")
        == LINES
    )


CONTINUATION_LINES = [generate_text(20), generate_text(21, 40), "Last."]
CONTINUATION_HTML = "".join(f"<p>{line}</p>" for line in CONTINUATION_LINES)
SPLIT_LAYOUTS = {
    "no classes": f"<main>{TITLE}<div>{BODY}</div><div>{CONTINUATION_HTML}</div></main>",
    "unlike classes": f'<div>{TITLE}<div class="a">{BODY}</div><div class="b">{CONTINUATION_HTML}</div></div><div>{BODY}</div>',
    "around an advert": f'<main>{TITLE}<div>{BODY}</div><div class="ad">Buy</div><div>{CONTINUATION_HTML}</div></main>',
    "at unlike depths": f"<div>{TITLE}<div><div>{BODY}</div></div><section>{CONTINUATION_HTML}</section></div>",
    "inside the first part": f"<div>{TITLE}{BODY}<div>{CONTINUATION_HTML}</div></div>",
    "wrapped headline": f"<div><div>{TITLE}</div><div>{BODY}</div><div>{CONTINUATION_HTML}</div></div>",
    "headline in the first part": f"<main><div>{TITLE}{BODY}</div><div>{CONTINUATION_HTML}</div></main>",
    "in the page itself": f"{TITLE}<div>{BODY}</div><div>{CONTINUATION_HTML}</div><div>Copyright</div><div>{BODY}</div>",
    "before teasers": f"<main>{TITLE}<div>{BODY}</div><div>{CONTINUATION_HTML}</div><div>{TEASERS}</div></main>",
    "before comments": f"<main>{TITLE}<div>{BODY}</div><div>{CONTINUATION_HTML}</div><div>{COMMENTS}</div></main>",
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_different_elements(layout):
    assert (
        extract_main_text(f"<html><body>{MENU}{SPLIT_LAYOUTS[layout]}").split("\n")
        == LINES + CONTINUATION_LINES
    )


def test_keeps_all_short_sections_of_equal_length():
    assert (
        extract_main_text(
            "<main><h1>T</h1><div><p>A</p><p>B</p></div><div><p>C</p><p>D</p></div></main>"
        )
        == "T\nA\nB\nC\nD"
    )


def test_comment_removal_stops_at_next_heading_and_keeps_discussion_section():
    article_sections = f'<h2>Responses</h2><p>{generate_text(5)}</p><section id="discussion"><h2>Discussion</h2><p>{generate_text(6)}</section>'
    page = f"<article>{TITLE}{BODY}<h2>Comments (6)</h2><h3>Newest</h3>{COMMENTS}{article_sections}</article>"
    assert extract_main_text(page).split("\n") == [
        *LINES,
        "Responses",
        generate_text(5),
        "Discussion",
        generate_text(6),
    ]


def test_normalizes_html_entities_inline_markup_and_whitespace():
    page = '<p> a&amp;b &lt;i&gt;&nbsp;\n c<b>d</b>e &#x1F600;<br>f <a href="/">g</a></p><pre>x\n\ty</pre>'
    assert extract_main_text(page) == "a&b <i> cde 😀 f g\nx y"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(4, 2.0), 1.5) == pytest.approx(2)
    assert gaussian_smooth(np.eye(21)[10], 1)[8:13] == pytest.approx(
        [0.054, 0.242, 0.399, 0.242, 0.054], abs=1e-3
    )
    assert cluster_threshold(np.array([9, 0, 1, 7, 2, 8.0])) == 7
    assert cluster_threshold(np.array([9, 6, 7, 8.0])) == 6


@given(
    st.lists(
        st.sampled_from(
            [*'<>/&# "!-[x', *"<p> </p> <div> </div> <main> <td> <h1> <svg>".split()]
        )
    )
)
@settings(max_examples=300, deadline=None)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_pages_table(spark, small_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        small_dir, "pages", ("page_id", "url", "html")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (page_id, url, text := "\n".join(filter(None, lines)), len(text))
        )
    assert_rows(queries.extract_main_text(spark, small_dir), expected)


def test_extract_pages_handles_edge_cases(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "bare text": "bare text",
        f"a&#{'9' * 5000};b": "a�b",
        "<div>" * 20_000 + "deep": "deep",
        "<p>line" * 30_000: "\n".join(["line"] * 30_000),
    }
    rows = [(None, None, page, "clash") for page in expected_by_page] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id int, url string, html string, text string"
    )
    assert_rows(
        extract_pages(pages_df),
        [(None, None, text) for text in expected_by_page.values()] * 2,
    )
    assert extract_pages(pages_df.limit(0)).collect() == []
