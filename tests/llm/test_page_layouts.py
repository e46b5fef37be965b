"""Host-level extraction tests for common page layouts. All pages, ads and comments are synthetic."""

import pytest

from tests.llm.corpora import generate_text
from tests.llm.test_html_extraction import extract_main_texts

PAGE_COUNT = 12
# Each layout contains a title, a lead, a subheading and two paragraphs, in that order.
PLAIN_TEMPLATE = "<h2>{0}</h2><p>{1}</p><h3>{2}</h3><p>{3}</p><p>{4}</p>"
BODY_TEMPLATE = "<h3>{2}</h3><p>{3}</p><p>{4}</p>"
ARTICLE_TEMPLATES = {
    "plain": f"<div>{PLAIN_TEMPLATE}</div>",
    "topic in a class": f'<article class="post category-social">{PLAIN_TEMPLATE}</article>',
    "state in a class": f'<div class="content has-sidebar"><div>{PLAIN_TEMPLATE}</div></div>',
    "layout in a class": f'<div class="content-sidebar-wrap"><div>{PLAIN_TEMPLATE}</div></div>',
    "open for comments": f'<article class="post comments-open">{PLAIN_TEMPLATE}</article>',
    "named after the sidebar": f'<div class="main sidebar-left"><div>{PLAIN_TEMPLATE}</div></div>',
    "boxed sections": "<div><h1>{0}</h1><p>{1}</div><div><h2>{2}</h2><p>{3}<p>{4}</div>",
    "in a widget": f'<div class="widget"><div>{PLAIN_TEMPLATE}</div></div>',
    "sections of main": f"<main><section><h1>{{0}}</h1><p>{{1}}</section><section>{BODY_TEMPLATE}</main>",
    "bare sections": f"<section><h1>{{0}}</h1><p>{{1}}</section><section>{BODY_TEMPLATE}</section>",
    "section id": f'<article><h1>{{0}}</h1><p>{{1}}<section id="related-work">{BODY_TEMPLATE}</article>',
    "suspect class": f'<article><h1>{{0}}</h1><p>{{1}}<div class="social-impact">{BODY_TEMPLATE}</article>',
    "lead beside body": f'<div><h2>{{0}}</h2><p>{{1}}</p><div class="body">{BODY_TEMPLATE}</div></div>',
    "heading id": f"<div>{PLAIN_TEMPLATE}</div>".replace(
        "<h3>", '<h3 id="market-share">'
    ),
    "title in a header": f"<header><h1>{{0}}</h1></header><article><p>{{1}}</p>{BODY_TEMPLATE}</article>",
    "a box per paragraph": f"<div>{PLAIN_TEMPLATE}</div>".replace(
        "<p>", "<div class='text'><p>"
    ).replace("</p>", "</div>"),
}
PAGE_WRAPPERS = {
    "none": "{}",
    "page-wide form": "<form>{}</form>",
    "200 deep": "<div>" * 200 + "{}" + "</div>" * 200,
    "3000 deep": "<div>" * 3000 + "{}",
    "200 empty siblings": "<div></div>" * 200 + "{}",
    "200 constant siblings": "".join(f"<div>Line {i}</div>" for i in range(200)) + "{}",
    "200 unlike siblings": "".join(
        f"<div><p class=k{i:x}>{i}</div>" for i in range(200)
    )
    + "{}",
}


def texts(number):
    return [
        generate_text((number, i), n_words)
        for i, n_words in enumerate((6, 40, 3, 45, 50))
    ]


def marked(number, article):
    return f"""<header><h1>The Daily Test</h1></header><nav><a href="/">{generate_text(number, 3)}</a></nav>
        <div class="ad">{generate_text(("ad", number), 30)}</div>{article}
        <div class="sidebar"><p>{generate_text(("side", number), 60)}</div>
        <div id="comments"><h3>Comments</h3><p>{generate_text(("comment", number), 400)}</div>
        <footer>{generate_text(("footer", number), 20)}</footer>"""


def unmarked(number, article):
    links = "".join(
        f'<a href="/{i}">{generate_text((i, "link", number), 2)}</a> ' for i in range(6)
    )
    return f"""<div>{links}</div>{article}<div><p>{generate_text(("comment", number), 30)}</p></div>
        <div><h4>About us</h4><p>{generate_text("about", 300)}</p></div>"""


def assert_exact_articles(render_page, article, page_wrapper="{}"):
    pages = [
        page_wrapper.format(render_page(i, article.format(*texts(i))))
        for i in range(PAGE_COUNT)
    ]
    assert extract_main_texts(*pages) == [
        "\n\n".join(texts(i)) for i in range(PAGE_COUNT)
    ]


@pytest.mark.parametrize("site", [marked, unmarked])
@pytest.mark.parametrize("layout", ARTICLE_TEMPLATES)
def test_extracts_exact_article_from_common_layouts(site, layout):
    assert_exact_articles(site, ARTICLE_TEMPLATES[layout])


@pytest.mark.parametrize("site", [marked, unmarked])
@pytest.mark.parametrize("frame", PAGE_WRAPPERS)
def test_extraction_is_independent_of_dom_depth_and_width(site, frame):
    assert_exact_articles(site, ARTICLE_TEMPLATES["plain"], PAGE_WRAPPERS[frame])


def test_long_boilerplate_is_kept_without_other_pages_to_align():
    [extracted_text] = extract_main_texts(
        unmarked(0, ARTICLE_TEMPLATES["plain"].format(*texts(0)))
    )
    assert generate_text("about", 300) in extracted_text


def test_repeated_heading_is_kept_above_content_and_dropped_above_boilerplate():
    layout = "<article><h1>{0}</h1><p>{1}<h2>Method</h2><p>{3}<h2>More</h2><p>Sign up.</article>"
    expected = [
        "\n\n".join([*texts(i)[:2], "Method", texts(i)[3]]) for i in range(PAGE_COUNT)
    ]
    assert (
        extract_main_texts(*(layout.format(*texts(i)) for i in range(PAGE_COUNT)))
        == expected
    )


def test_boilerplate_only_page_returns_empty_text():
    assert extract_main_texts(*(marked(i, "") for i in range(3))) == [""] * 3


def test_drops_long_unmarked_comment_and_keeps_short_final_section():
    layout = "<div><h1>{0}</h1><p>{1}<p>{3}</div><div><h2>{2}</h2><p>{5}</div><div><p>{4}</div>"
    blocks_per_page = [[*texts(i), generate_text(i, 8)] for i in range(PAGE_COUNT)]
    expected = [
        "\n\n".join(blocks[i] for i in (0, 1, 3, 2, 5)) for blocks in blocks_per_page
    ]
    assert (
        extract_main_texts(*(layout.format(*blocks) for blocks in blocks_per_page))
        == expected
    )
