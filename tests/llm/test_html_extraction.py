"""Tests for HTML main-text extraction. All pages and hosts are synthetic."""

import time

import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tillbook.llm.html_extraction import (
    _infer_nesting,
    infer_templates,
    extract_main_text,
    extract_page_text,
)
from tillbook.llm.html_outline import ROOT_KEY, parse_outline

SCHEMA = "page_id long, url string, html string"


def extract_without_template(html: str) -> str:
    return extract_page_text(parse_outline(html), set(), {})


def make_unlabelled_page(page_id: int) -> tuple[str, str]:
    """Return the HTML and expected article text of a page with no semantic markup.

    The article can only be identified by comparison with other pages from the same host.
    """
    paragraphs = [
        prose(100 * page_id + k, 2 if page_id == 0 else 50)
        for k in range(1 + page_id % 4)
    ]
    paragraphs += ["A line that many articles have."] * (page_id % 5 > 0)
    links = "".join(
        f'<li><a href="/{k}">{prose(page_id + k, 1)}</a>'
        for k in range(3 + page_id % 3)
    )
    comments = "".join(
        f'<div class="f"><i>u{k}</i><p>{prose(page_id - k, 25)}</div>'
        for k in range(page_id % 7)
    )
    comments += f'<div class="h">{prose(page_id, 400)}</div>' * (page_id == 8)
    html = (
        f'<html><body><ul class="a">{links}</ul><div class="b">{prose(-page_id - 1, 12)}</div>'
        f'<div class="c" id="post-{page_id}"><h1>Title {page_id}</h1><div class="d">'
        f'<div class="n">{prose(7, 30)}</div><p>{"<p>".join(paragraphs)}<ul>{links}</ul></div>'
        f'<div class="e"><h3>Readers say</h3>{comments}</div></div><div class="g">{prose(8, 90)}</div>'
    )
    return html, " ".join([f"Title {page_id}", *paragraphs])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c &#233;\n\t d<br>e<p><b>f<p>1 < 2",
            "a &amp; bc é d e f 1 < 2",
        ),
        (
            '<script>x="</p><p>"</script><!-- <p>no --><p title="a>b">yes</p><style>p{}',
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><nav>menu</nav><article><header><h1>T</h1></header>"
            '<p>one <span class="ad">buy</span>two<button>ok</button></p><form>email</form>'
            '<div class="cookie-notice">crumbs</div><p><a href="/x">a link</a></p><p hidden>no</p>'
            '<section id="comments"><article><p>a very long reader comment</p></article></section>'
            "</article><aside>more</aside><footer>end</footer>",
            "T one two a link",
        ),
        (
            '<form><div class="with-sidebar"><h1>T</h1><p>body</p></div></form>',
            "T body",
        ),
        (
            "<div><section><p>first and longer</section><section><p>next",
            "first and longer next",
        ),
        ("<nav><a href='/'>home</a></nav><article></article><footer>end</footer>", ""),
        (
            '<h2 id="related-work">Work</h2><pre>x <i class="comment"># y</i></pre>',
            "Work x # y",
        ),
        (
            "<main><div><p>short</p></div><div id=x>no</div></main><div>much longer</div>",
            "short",
        ),
        ("plain text", "plain text"),
    ],
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x", "</p>", "<a b='", "<", "<!--", "<p class=ad>x"]
)
def test_pathological_markup_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    extract_without_template(unit * 30_000)
    assert time.process_time() - start_time < 5


def test_equivalence_classes_must_be_ordered_and_nested():
    classes = {1: 1, 2: 1, 3: 3, 4: 3}
    positions, invalid_classes = _infer_nesting([1, 3, 9, 4, 3, 4, 2], classes)
    assert not invalid_classes and positions[4] == (3, 1, 1)
    assert _infer_nesting([1, 3, 4, 4, 3, 2], classes)[1] == {3}
    assert _infer_nesting([1, 3, 2, 4], classes)[1] == {3}


def test_templates_separate_articles_from_unlabelled_boilerplate(spark):
    cases = {
        n: (f"https://Shop.example/{n}", *make_unlabelled_page(n)) for n in range(24)
    }
    assert sum(
        extract_without_template(html) != text for _, html, text in cases.values()
    ) == len(cases)
    long_text = prose(1, 200_000)
    duplicate_page = "http://copies.example/", "<div><p>same<p>page", "same page"
    cases |= dict.fromkeys(range(30, 36), duplicate_page)
    cases |= {
        40: (None, f"<p>{long_text}", long_text),
        41: ("//shop.example", None, ""),
        42: ("?", "", ""),
    }
    rows = [(n, *cases[n][:2]) for n in (*cases, 3)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "u", "<p>no id")], SCHEMA)
    )

    assert sorted(map(tuple, extract_main_text(pages_df).collect())) == [
        (n, cases[n][0], cases[n][2], len(cases[n][2])) for n in sorted((*cases, 3))
    ]
    template = {row.key: row for row in infer_templates(pages_df).collect()}
    assert {row.host for row in template.values()} == {"shop.example"}
    assert sum(row.is_text and not row.is_slot for row in template.values()) == 3
    root_class = template[ROOT_KEY].class_id
    assert all(
        (row.slot in template) != (row.class_id == root_class)
        for row in template.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
