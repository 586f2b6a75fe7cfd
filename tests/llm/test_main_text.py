"""Tests for main text extraction. All HTML pages are synthetic."""

import time

import pytest

from slotwise.llm.main_text import extract_main_text, extract_page_text
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id long, html string"
FIRST, SECOND = (
    " ".join([f"The {word} paragraph goes on for a while."] * 8)
    for word in ("first", "second")
)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(40))
    + "</ul>"
)


def test_finds_article_by_text_distribution_without_semantic_markup():
    page = f"""<body><div><div>Site name</div>{MENU_HTML}</div><div>We use cookies. <a href="/ok">Fine</a></div>
        <div><div><h2>Title</h2><div><p>{FIRST}</p></div><p>Yes.<p>No.<p>Maybe.
        <p><a href=x>A link.</a><p>{SECOND}<p>End.</div>
        <div><h3>Also read</h3><p>A short teaser of another story.</p></div></div>
        <div><p>A reader wrote:</p><p>I liked this very much.</p></div><div>All rights reserved.</div>"""
    assert extract_page_text(page) == "\n".join(
        ["Title", FIRST, "Yes.", "No.", "Maybe.", "A link.", SECOND, "End."]
    )


def test_extracts_article_split_across_two_regions():
    page = f"<section><h2>One</h2><p>{FIRST}</section>{MENU_HTML}<section><h2>Two</h2><p>{SECOND}</section>"
    assert extract_page_text(page) == "\n".join(["One", FIRST, "Two", SECOND])


def test_handles_table_layout_and_content_wrapper_with_sidebar_class():
    page = f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1><p>{FIRST}<td>Weather: fine<tr><td>All rights reserved</table>"
    assert extract_page_text(page) == f"Title\n{FIRST}"
    page = "<main><div class=ad>Buy</div><div class=content-sidebar><h1>Title</h1><p>Text<div class=sidebar>More"
    assert extract_page_text(page) == "Title\nText"


def test_removes_labelled_boilerplate_regardless_of_length():
    page = f"""<!DOCTYPE html><head><title>{FIRST}</title><style>p {{}}</style>
        <script>x = "</p><p>{FIRST}"</script></head>
        <body class="sidebar-left"><form><div class="page sidebar-right"><header><h1>Site</h1></header>
        <nav>{FIRST}</nav>
        <article class="post tag-social"><header><h1>Title</h1><p>By somebody</p></header>
        <p>Short<!-- <p>no</p> -->.</p>
        <div class="topAd">{FIRST}</div><p hidden>{FIRST}</p><p>Go <span class="share">Share</span>on.</p>
        <form><p>{FIRST}<input></form><section id="comments"><article><p>{SECOND}</p></article></section></article>
        <aside>{SECOND}</aside><div role="contentinfo">{SECOND}</div></div></form><footer>{SECOND}"""
    assert extract_page_text(page) == "Title\nShort.\nGo on."


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 comments:", "Comments (3)", "Leave a Reply", "Related posts"],
)
@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}</div><div>{}</div>",
        "<body>{}{}",
        "<article>{}{}</article>",
        "<main>{}<section>{}</section>",
    ],
)
def test_removes_long_unlabelled_comment_sections_by_heading(layout, heading):
    comments = (
        f"<h3>{heading}</h3><div><h4>A reader</h4><p>{SECOND}<p>{SECOND}</div>{SECOND}"
    )
    assert (
        extract_page_text(layout.format(f"<h1>Title</h1><p>{FIRST}</p>", comments))
        == f"Title\n{FIRST}"
    )


def test_keeps_article_text_after_related_stories_section():
    page = f"<article><h1>Title</h1><p>{FIRST}<h2>Related stories</h2><p>A teaser<h2>Part two</h2><p>{SECOND}"
    assert extract_page_text(page) == "\n".join(["Title", FIRST, "Part two", SECOND])


def test_keeps_sections_whose_headings_only_mention_comments():
    page = f"<nav>{FIRST}</nav><h2>Title</h2><h5>3 comments</h5><p>{FIRST}<h3>Comments on the draft</h3><p>{SECOND}"
    assert extract_page_text(page) == "\n".join(
        ["Title", "3 comments", FIRST, "Comments on the draft", SECOND]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b &lt;i&gt; &#233;&#x1F642; &copy; &nosuch;</p>",
            "a &amp; b <i> é🙂 © &nosuch;",
        ),
        (
            "<P> in<B>line</B>\n\t and  <a title='a>b'>linked</a> words<BR>next</P>",
            "inline and linked words\nnext",
        ),
        (
            "<p><b>never closed<br><p>1 < 2 and 3 > 2<p>cut off <a hre",
            "never closed\n1 < 2 and 3 > 2\ncut off",
        ),
        (
            "<article><p>&nbsp;</p><p>Hi</p></article><div>A much longer line outside.</div>",
            "Hi",
        ),
        ("<nav>Menu</nav><article></article><footer>Footer</footer>", ""),
        ("plain text", "plain text"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(7),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "<div>x", "</b>", "<b>", "&#0"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    extract_page_text(piece * 30_000)
    assert time.process_time() - start < 3


def test_preserves_all_input_rows_and_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, f"<p>{FIRST}" * 5000),
    ]
    texts = ["", "", "a", "a", "\n".join([FIRST] * 5000)]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA), "text")
    )
    assert_same_rows(
        extracted_df, [(*row, text, "odd. name") for row, text in zip(rows, texts)]
    )
    assert collect_rows(extract_main_text(make_df(spark, [], PAGE_SCHEMA))) == []
