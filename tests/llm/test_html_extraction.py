"""Tests for HTML main-text extraction. All pages, ads and reader comments are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebook.llm.dom import parse_html
from duebook.llm.html_extraction import extract_main_text
from duebook.llm.queries import page_main_text, read_table
from duebook.llm.wrapper import PageWrapper, match_trees, build_layout_tree
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import frame, rows_of


def extract_main_texts(*pages):
    trees = [parse_html(page) for page in pages]
    return list(map(PageWrapper(trees).main_text, trees))


def article(number):
    return [
        generate_text(f"title {number}", 5),
        *(generate_text((number, i), 40) for i in range(2 + number % 3)),
    ]


def unmarked_page(number):
    """Build a page with no semantic tags or attributes to distinguish content from boilerplate."""
    title, *paragraphs = article(number)
    links = "".join(
        f'<a href="/{i}">{generate_text((i, number), 2)}</a> ' for i in range(5)
    )
    notice = "<div><p>We have moved.</p><h4>Read why</h4></div>" * (number % 2)
    return f"""{notice}<div><h2>The Daily Test</h2></div><div>{links}</div>
        <div><div><h1>{title}</h1><p>{"<p>".join(paragraphs)}<p>Tell your friends about us.</div>
        <div><h3>Readers say</h3><p>{generate_text(f"comment {number}", 25)}</div></div>
        <div>Printed on recycled electrons since the year of the first test.</div>"""


def make_pages_df(spark, *rows):
    return with_clashing_columns(
        frame(spark, "page_id LONG, url STRING, html STRING", *rows)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t b&nbsp;c <br>d</p>", ["a b c d"]),
        ("<p>un<b>bro</b>ken &amp;lt; &#x1F642; &eacute", ["unbroken &lt; 🙂 é"]),
        ("<div>a<p><b>b<p>c</div>d", ["a", "b", "c", "d"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<svg><svg></svg>x</svg></p></div>a <![odd[ b ]]> 1 < 2", ["a 1 < 2"]),
        (f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in parse_html(html).blocks()] == blocks


def test_tree_matching_prefers_larger_subtree_and_preserves_order():
    left = build_layout_tree([parse_html("<nav></nav><div><h1>a</h1><p>b</div>")])
    right = build_layout_tree(
        [parse_html("<div><p>x</div><div><h1>c</h1><p>d<p>e</div><nav></nav>")]
    )
    pairs = match_trees(left, right)
    assert [node.label for node, _ in pairs] == ["body", "div", "h1", "p"]
    assert pairs[1][1] is right.children[1]


def test_learns_template_without_semantic_markup():
    expected = ["\n\n".join(article(number)) for number in range(8)]
    assert extract_main_texts(*map(unmarked_page, range(8))) == expected
    assert "Tell your friends" in extract_main_texts(unmarked_page(0))[0]


def test_detects_variable_boilerplate_from_markup():
    page = """<body class="has-sidebar"><form><div class="with-sidebar">
        <header><h1>Site</h1></header>
        <main><article><header><h1>Title</h1><p>By someone</header><p>A first paragraph of some
        length, with <a href="/">a link</a> in it.<div class="adSlot">Buy now</div>
        <blockquote><p>A quotation.</blockquote><p><a href="/">Only a link</a>
        <section id="comments"><article>Me too</article></section></article></main>
        <aside>More</aside><div role="contentinfo">Legal</div></div></form>"""
    assert extract_main_texts(page)[0].split("\n\n") == [
        "Title",
        "A first paragraph of some length, with a link in it.",
        "A quotation.",
        "Only a link",
    ]


@pytest.mark.parametrize(
    ("html", "before_body"),
    [
        (
            '<div class="post"><div class="post-header"><h1>T</h1>By me</div><div>{}</div>',
            ["T"],
        ),
        (
            '<div id="header"><h1>Site</h1></div><div><p>One<p>Two<div><p>{}</div>',
            ["One", "Two"],
        ),
        (
            '<ul><li><a href="/">Home</a></ul><h1>T</h1><ul><li>Point</ul><p>{}',
            ["T", "Point"],
        ),
        ('<h1>T</h1><p hidden>x<p style="display: none">y<p>{}', ["T"]),
        (
            '<table><tr><td><a href="/">Home</a><td><h1>T</h1><p>{}<td>Weather</table>',
            ["T"],
        ),
    ],
)
def test_extracts_main_text_from_single_page_host(html, before_body):
    body = generate_text("body", 100)
    assert extract_main_texts(html.format(body))[0].split("\n\n") == [
        *before_body,
        body,
    ]


def test_near_duplicate_articles_are_not_treated_as_template():
    def make_page(*paragraphs):
        return f"<nav>Menu</nav><article><h1>Title</h1><p>{'<p>'.join(paragraphs)}</article>"

    variants = [[*article(1), edit] for edit in ("One.", "Two.", "Three.", "Three.")]
    expected = ["\n\n".join(["Title", *variant]) for variant in variants]
    assert (
        extract_main_texts(*(make_page(*variant) for variant in variants)) == expected
    )


def test_preserves_all_text_in_very_deep_and_wide_pages():
    deep = "".join(f"<div>w{i}" for i in range(5000))
    wide = "".join(f"<div>w{i}</div>" for i in range(5000))
    expected = "\n\n".join(f"w{i}" for i in range(5000))
    assert (
        extract_main_texts(f"<article>{deep}") == extract_main_texts(wide) == [expected]
    )


@given(
    st.lists(
        st.lists(st.sampled_from("<div> </div> <p> <h1> <li> <td> x y < &".split()))
    )
)
def test_extracted_blocks_are_subset_of_page_blocks(pages):
    pages = ["".join(page) for page in pages]
    for page, text in zip(pages, extract_main_texts(*pages), strict=True):
        assert set(text.split("\n\n")) <= {
            "",
            *(block.text for block in parse_html(page).blocks()),
        }


def test_splits_large_host_and_handles_edge_case_rows(spark):
    urls = ("https://Big.example/{}", "http://user@big.example:80/?page={}")
    site_rows = [(i, urls[i % 2].format(i), unmarked_page(i)) for i in range(60)]
    long_text = generate_text("long", 200_000)
    edge_cases = [
        (100, None, "<p>no url", "no url"),
        (101, "not a url", "<p>no host", "no host"),
        (102, "http://small.example", None, ""),
        (103, "http://small.example", "", ""),
        (None, "http://small.example", "<p>no id", "no id"),
        *[(104, "http://twin.example", "<p>twin", "twin")] * 3,
        (105, "http://long.example", f"<p>{long_text}", long_text),
    ]

    result = extract_main_text(
        make_pages_df(spark, *site_rows, *(row[:3] for row in edge_cases)), 20
    )

    expected = [
        (page_id, url, "\n\n".join(article(page_id))) for page_id, url, _ in site_rows
    ]
    expected += [(page_id, url, text) for page_id, url, _, text in edge_cases]
    assert sorted(rows_of(result), key=str) == sorted(expected, key=str)


def test_removes_template_from_rare_layout_on_large_host(spark):
    def make_recipe_page(number):
        title, *paragraphs = article(number)
        return f"<section><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<p>Rate this dish.</section>"

    unique_layout_page = f'{unmarked_page(400)}<div class="poll"></div>'
    pages = [
        *map(unmarked_page, range(388)),
        *map(make_recipe_page, range(388, 400)),
        unique_layout_page,
    ]
    rows = [(i, f"https://big.example/{i}", html) for i, html in enumerate(pages)]

    actual = rows_of(extract_main_text(make_pages_df(spark, *rows)), "page_id", "text")

    assert actual == [(i, "\n\n".join(article(i))) for i in range(401)]


def test_empty_table_returns_no_texts(spark):
    assert extract_main_text(make_pages_df(spark)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(html):
        inner_html = re.search(r"(?s)<article>(.*)</article>", html)[1]
        blocks = (
            re.sub(r"<[^>]*>", " ", part)
            for part in re.split(r"</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = rows_of(read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, text := extract_article_text(html), len(text))
        for page_id, url, html in pages
    ]
    assert rows_of(page_main_text(spark, sample_dir)) == expected
