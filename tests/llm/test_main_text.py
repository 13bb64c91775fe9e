"""Tests for main text extraction on synthetic HTML pages, some deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.main_text import extract_main_text, main_text
from tests.helpers import assert_rows
from tests.llm.corpus import LONG_TEXT, generate_text

FIRST, SECOND, ASIDE, REMARK = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in enumerate((60, 50, 25, 200))
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE = "\n\n".join(["Title", FIRST, "Yes.", "More", SECOND, "End."])
LINKS = "<ul>" + "<li><a href='/x'>Somewhere else</a>" * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>Filed under things</footer></article><section id="comments"><article><p>{REMARK}
        </article></section></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>""",
    "named boxes": f"""<div class="cookieNotice">{ASIDE}</div><div class="page has-sidebar">
        <div class="text">{BODY}</div><div class="side-bar widget">{ASIDE}</div></div>
        <div class="user_comments"><p>{REMARK}</div>""",
    "nameless boxes": f"""<div class="k1">{ASIDE}</div><div class="b">{LINKS}</div>
        <div class="c">{BODY}</div><div class="d"><p>{REMARK}</p></div>
        <div class="e">Small print""",
    "bare boxes": f"<div>{ASIDE}</div><div>{BODY}</div><div><p>Small<p>print</div>",
    "a box per section": f"<div>{ASIDE}</div><div>{BODY.replace('<h2', '</div><div><h2')}</div>",
    "teasers": f"<article class=comments-open>{BODY}</article>"
    + f"<article><p>{REMARK}</article>",
    "named title": "<div class=entry-header>"
    + BODY.replace("</h1>", "</h1></div><div>"),
    "table": f"<table><tr><td>{LINKS}<td class=x>{BODY}<td class=y>{ASIDE}</table>",
    "flat": f"<p>Welcome</p>{LINKS}{BODY}{LINKS}<p>Small print</p>",
    "all in a form": f"<form>{LINKS}<div>{BODY}</div></form><form><p>{ASIDE}<button>Go</form>",
    "interrupted": "<div class=c>"
    + BODY.replace("<p>End", f"<div class=ad><p>{ASIDE}<p>a<p>b</div>{LINKS}<p>End")
    + "</div>",
    "title apart": "<div class=t>"
    + BODY.replace("</h1>", "</h1></div><div class=b>")
    + "</div>",
    "title in a header": "<article><header>"
    + BODY.replace("</h1>", "</h1><p>By me</header>"),
    "a box per paragraph": f"<div id=c>{BODY.replace('p>', 'div>')}</div>{LINKS}",
    "hidden parts": f"""<title>{ASIDE}</title><script>x = "</p><p>{ASIDE}"</script>
        <!-- <p>{ASIDE} --><article>{BODY}<p hidden>{ASIDE}
        <p style="display: none">{ASIDE}</p><STYLE>p {{}}</STYLE>""",
    "cut off in a tag": f'<article>{BODY}</article><footer class="a',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}"
    assert main_text(page) == ARTICLE
    assert main_text(page.replace("><", ">\n  <")) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<b>b</b>c<br>d&nbsp; </p>", "a bc d"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9; &am</p>", "<p> &amp; éé &am"),
        ("<p title='a>b'>1 < 2, and <a href=x>see</a> 3 > 2", "1 < 2, and see 3 > 2"),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (f"<div class=ad>{ASIDE}</div><article><h1>Hi</h1><p>Hi</article>", "Hi\n\nHi"),
        (f"<nav>{LINKS}</nav>{LINKS}<footer>{ASIDE}</footer>", ""),
        ("<td>one<br> <br/>two<br>three", "one\n\ntwo three"),
        ("no markup at all", "no markup at all"),
        ("<p>a<script>never closed <p>b", "a"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_blocks_are_decoded_and_normalized(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "flood", ["<div>", "<b>", "</i>", "<!--", "<a x='", "<", "<script "]
)
def test_repeated_malformed_markup_parses_in_linear_time(flood):
    assert main_text(f"<article>{BODY}</article>{flood * 30_000}").startswith(ARTICLE)


def test_whitespace_is_normalized_for_arbitrary_markup():
    tags = "p div article main h1 nav header form li td a b br script".split()
    fragments = [
        *[f"<{tag}>" for tag in tags],
        *[f"</{tag}>" for tag in tags],
        " x ",
        "<a href=x>",
        "<",
    ]

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from([*fragments, "<div class=ad>", FIRST]), max_size=30)
    )
    def assert_normalized(parts):
        text = main_text("".join(parts))
        assert all(block == " ".join(block.split()) for block in text.split("\n\n"))

    assert_normalized()


def test_handles_edge_case_pages(spark):
    long_page = "<article><p>" + LONG_TEXT.replace("\n", "<p>")
    rows = [(1, None), (2, ""), (None, BODY), (3, BODY), (3, BODY), (4, long_page)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    expected_texts = [
        "",
        "",
        ARTICLE,
        ARTICLE,
        ARTICLE,
        LONG_TEXT.replace("\n", "\n\n"),
    ]
    assert_rows(
        extract_main_text(pages_df),
        [(*row, text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
