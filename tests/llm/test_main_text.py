"""Tests for main-text extraction from synthetic HTML pages."""

import time

import pytest

from hearthbook.llm.html_page import Page
from hearthbook.llm.main_text import extract_main_text, select_content_paths
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
NOISE = generate_text(3, 300)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
MENU = "<ul><li><a href='/'>Home page</a><li><a href=/about/>About us</a></ul>"
TEMPLATES = [
    f"""<html><head><title>x</title><style>p {{}}</style><script>w("</p>")</script></head><body>
    <header><h1>Site</h1>{MENU}</header><nav>{MENU}</nav><div class="cookie-notice">{NOISE}</div>
    <main><article class="post has-comments tag-social"><header><h1>Title</h1><p>By me</p></header>
    <p>{ONE}</p><div class="adSlot-3">Buy</div><!-- <p>old</p> --><aside>{NOISE}</aside>
    <p>{TWO}<button>Share</button></p><form><label>Mail</label><input></form><footer>Tags</footer>
    <p hidden>no</p><div style="display: none">no</div></article>
    <section id="comments"><article><p>{NOISE}</p></article></section></main><footer>c</footer>""",
    f"""<div><div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>Small print</div></div>""",
    f"<div class=a><div class=t><h1>Title</h1></div><div class=b>{BODY}</div></div><div>End</div>",
    f"""<table><tr><td>{MENU}<td><h1>Title</h1><p><b>{ONE}<br><p>{TWO}<td>Side</table>""",
    f"<form><div id=content><h1>Title</h1>{ONE}<br> <br>{TWO}</div><div id=footer>x</div></form>",
    f"""<ARTICLE data-x="a>b"><h1>Title</h1><section>{ONE}</section><section>{TWO}""",
    f"""<div class="page sidebar-left"><article><h1>Title</h1>{BODY}</article></div><p>Stray""",
    f"""<div class=post><h1><a href=#>Title</a></h1><div class=post-content>{BODY}</div></div>""",
    f"{MENU}<h1>Title</h1>{BODY}<div><a href=/a>Terms</a> | <a href=/b>Privacy policy</a></div>",
    f"""<article class="post comments-open"><h1>Title</h1>{BODY}</article><p>Stray line""",
    f"<main><article><h1>Title</h1>{BODY}</article><div class=x7>{NOISE}</div></main>",
    f"""<article class="post comments-open"><h2>Title</h2>{BODY}</article>""",
    f"""<div class="layout sidebar-left"><div class=sidebar-left>{NOISE}</div>
    <article><h2>Title</h2>{BODY}</article></div>""",
    f"<form id=page><div id=content><h2>Title</h2>{BODY}</div><div id=footer>x</div></form>",
    f"""<article><h2 id="related-work">Title</h2>{BODY}<h2 id=comments>Say something</h2>""",
    f"""<article><h1>Title</h1><p>{ONE}</p><div><h4>Advertisement</h4><p>Buy</p></div><p>{TWO}</p>
    <section><h3>3 Comments</h3><div><p>{NOISE}</p></div></section></article>""",
]


@pytest.mark.parametrize("markup", TEMPLATES, ids=range(len(TEMPLATES)))
def test_extracts_article_without_boilerplate(markup):
    assert Page(markup).main_text() == f"Title\n\n{ONE}\n\n{TWO}"


def test_page_without_article_returns_empty_text():
    assert (
        Page(f"<article></article><div id=comments><article>{BODY}").main_text() == ""
    )
    content_path = Page(f"<div class=k>{BODY}</div>").best_path()
    assert (
        Page(f"<div class=k></div><div class=m>{BODY}</div>").main_text([content_path])
        == ""
    )


def test_ignores_form_with_boilerplate_class():
    assert (
        Page(
            f"<form class=newsletter><div class=content>{BODY}</div></form>"
        ).main_text()
        == ""
    )


@pytest.mark.parametrize(
    "part", ["<section>{}</section>", "<div class=story-text>{}</div>"]
)
def test_merges_multi_part_article(part):
    content_path = Page(part.format(BODY)).best_path()
    separator = "<div class=ad>Buy</div><h2>More</h2>"
    markup = f"{part.format(ONE)}{separator}{part.format(TWO)}{part.format(MENU)}<p>Small print"
    assert Page(markup).main_text([content_path]) == f"{ONE}\n\nMore\n\n{TWO}"


@pytest.mark.parametrize(
    "marks", ["class=text", "class='col-8 k'", "itemprop=articleBody", ""]
)
def test_merges_article_split_across_plain_divs(marks):
    wrap_in_div = f"<div {marks}>{{}}</div>".format
    content_path = Page(wrap_in_div(BODY)).best_path()
    markup = f"{wrap_in_div(TWO)}<div class=ad>Buy</div>{wrap_in_div(ONE)}{wrap_in_div(MENU)}<div>Small print</div>"
    assert Page(markup).main_text([content_path]) == f"{TWO}\n\n{ONE}"


def test_keeps_short_same_class_sibling_and_drops_hidden_sibling():
    first_div = f"<div class=text>{ONE}</div>"
    markup = f"{first_div}<div class=text>The end.</div><p>Stray</p><div class=text hidden>{TWO}</div>"
    assert Page(markup).main_text([Page(first_div).best_path()]) == f"{ONE}\n\nThe end."


def test_excludes_sidebar_column():
    page = Page(f"<div class=col-8>{BODY}</div><div class=col-4><p>About us</p></div>")
    assert page.main_text([page.best_path()]) == f"{ONE}\n\n{TWO}"


def test_preserves_comments_in_highlighted_code():
    markup = "<article><pre><button>Copy</button>x = 1 <span class='token comment'># one</span>"
    assert Page(markup).main_text() == "x = 1 # one"


def test_handles_html_entities_whitespace_and_inline_markup():
    markup = "<article><p> a&amp;b &lt;p&gt;\n&#233;&nbsp;<i>x</i>y 1 < 2<br>z</p><ul><li>i<li>j"
    assert Page(markup).main_text() == "a&b <p> é xy 1 < 2 z\n\ni\n\nj"


@pytest.mark.parametrize(
    "unit", ["<div>x", "<", "<a b='", "</p>", "<!--", "<b><p>", "<title ", "9"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    Page("&#" + unit * 100_000).main_text()
    assert time.process_time() - start_time < 10


def test_host_content_paths_override_page_heuristic(spark):
    def make_page_row(page_id, article, sidebar):
        markup = f"<div class='k x{page_id}'><p>{article}</p></div><div class=m><p>{sidebar}</p></div>"
        return page_id, f"https://{'A' if page_id % 2 else 'a'}.org/{page_id}", markup

    def make_alt_template_row(page_id):
        return page_id, "https://a.org/", f"<section><p>{TWO}</p></section>"

    rows = [make_page_row(page_id, ONE, "A teaser") for page_id in range(5)] + [
        make_page_row(5, "Short.", NOISE)
    ]
    rows += [
        make_alt_template_row(6),
        make_alt_template_row(7),
        (8, "https://b.org/", make_page_row(8, "Short.", NOISE)[2]),
    ]
    pages_df = pages(spark, rows)
    assert collect_sorted_rows(
        select_content_paths(pages_df).selectExpr("host", "size(paths)")
    ) == [("a.org", 2)]
    expected = [*[ONE] * 5, "Short.", TWO, TWO, NOISE]
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, BODY),
        (1, "x://h", None),
        (2, "x://h", ""),
        (3, "no url", MENU),
    ]
    rows += [(4, "x://h", "plain text")] * 2 + [(5, "x://h", BODY * 5000)]
    extracted_df = extract_main_text(with_conflicting_columns(pages(spark, rows)))
    body_text = f"{ONE}\n\n{TWO}"
    expected_texts = [
        body_text,
        "",
        "",
        "",
        "plain text",
        "plain text",
        "\n\n".join([body_text] * 5000),
    ]
    assert collect_sorted_rows(extracted_df) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()
