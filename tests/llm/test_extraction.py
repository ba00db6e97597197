"""Tests for article extraction from HTML. All pages defined here are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    prose,
    deterministic_settings,
    read_sample_rows,
    with_conflicting_columns,
)
from vanewatch.llm.extraction import extract_articles, extract_main_texts
from vanewatch.llm.queries import page_articles

COOKIE_NOTICE = (
    "This site keeps notes on its visitors, and by reading on you agree to all of that and more. "
    * 6
)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><div class='cookie-bar'><p>{notice}</p></div><main>"
    "<article><header><h1>{title}</h1><p>By {name}</p></header>{first}<div class='ad'>{advert}</div>{rest}"
    "<footer>{menu}</footer></article><section id='comments'>{comments}</section></main><aside><p>{advert}</p></aside>",
    "meaningless_classes": "<div class='k1'><h1>Site</h1></div><div class='k2'>{menu}</div>"
    "<div class='k3'><p>{notice}</p></div><div class='k4'><div class='k5 n{number}'><h1>{title}</h1>"
    "<div class='k6'>{first}<div class='k7'>Please give generously</div>{rest}</div></div>"
    "<div class='k8'>{comments}</div><div class='k9'><p>{advert}</p></div></div>",
    "bare_divs": "<div>{menu}</div><div>{notice}</div><div>{advert}</div><div><div><h1>{title}</h1>{first}{rest}"
    "<p>Thanks for reading</p><div>{menu}</div></div><div>{comments}</div></div><div>All rights reserved</div>",
    "table": "<table><tr><td colspan=2>Site<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}<tr><td>{notice}",
    "flat": "<div>{menu}</div><h1>{title}</h1>{first}{rest}<div>{comments}</div><div>{advert}</div><p>{notice}</p>",
    "sections": "<form><div class='has-sidebar'><div>{menu}</div><div class='a'><h1>{title}</h1>"
    "<section>{first}</section><div class='b'>{menu}</div><section>{rest}</section></div>"
    "<div class='c'>{comments}</div></div></form>",
    "minor_heading": "<div id='a'><h1>Site</h1>{menu}</div><div id='b'><h2>{title}</h2>"
    "<div id='c'>{first}{rest}</div></div><div id='d'><h3>More</h3><p>{advert}</p></div><div id='e'>{notice}</div>",
    "comments_within": "<div>{menu}</div><article><h1>{title}</h1>{first}{rest}<div class='q'><h3>Your say</h3>"
    "{comments}</div></article><div>{notice}</div>",
}
PARAGRAPH_TEMPLATES = [
    "<p>{}</p>",
    "<p>{}",
    "<div class='t'>{}</div>",
    "{}<br><br>",
    "<div><p>{}</p></div>",
]
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <li> <article> <header> <td> <a <!-- ' = > x y".split()
)


def generate_site(
    layout: str, paragraph_template: str, num_pages: int, comment_words: int = 40
) -> tuple[list[str], list[str]]:
    """Generate pages and their expected articles. Menus, ads and comments vary by page and often exceed the article in length."""
    rng = random.Random(num_pages)
    pages = []
    articles = []
    for page_index in range(num_pages):
        title = prose(rng, 5)
        paragraphs = [
            prose(rng, rng.randrange(8, 60)) for _ in range(rng.randint(2, 6))
        ]
        parts = {
            "menu": "<ul>"
            + "".join(f"<li><a href='/'>{prose(rng, 3)}</a>" for _ in range(12))
            + "</ul>",
            "comments": "".join(
                f"<div><b>{prose(rng, 1)}</b><p>{prose(rng, comment_words)}</p></div>"
                for _ in range(rng.randrange(9))
            ),
            "first": paragraph_template.format(paragraphs[0]),
            "rest": "".join(map(paragraph_template.format, paragraphs[1:])),
        }
        advert, author = prose(rng, 15), prose(rng, 2)
        pages.append(
            layout.format(
                title=title,
                notice=COOKIE_NOTICE,
                advert=advert,
                name=author,
                number=page_index,
                **parts,
            )
        )
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


@pytest.mark.parametrize("paragraph", PARAGRAPH_TEMPLATES)
@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("size", [5, 40])
def test_removes_site_boilerplate(layout, paragraph, size):
    pages, articles = generate_site(LAYOUTS[layout], paragraph, size)
    assert extract_main_texts(pages) == articles


@pytest.mark.parametrize("names", [20, 1_000_000])
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div>{}</div>"])
def test_ignores_generated_class_names(paragraph, names):
    rng, (pages, articles) = random.Random(0), generate_site(
        LAYOUTS["bare_divs"], paragraph, 30
    )
    pages_with_classes = [
        re.sub(
            "<(div|p)>",
            lambda match: f"<{match[1]} class=x{rng.randrange(names)}>",
            page,
        )
        for page in pages
    ]
    assert extract_main_texts(pages_with_classes) == articles


@pytest.mark.parametrize("layout", LAYOUTS)
def test_excludes_comments_longer_than_the_article(layout):
    pages, articles = generate_site(LAYOUTS[layout], "<p>{}</p>", 12, comment_words=250)
    assert extract_main_texts(pages) == articles


def generate_interleaved_blocks(
    rng: random.Random, block_template: str, num_blocks: int
) -> tuple[str, list[str]]:
    """Return HTML that alternates paragraphs and blocks, along with its expected text lines."""
    lines = [prose(rng, 40)]
    markup = f"<p>{lines[0]}</p>"
    for _ in range(num_blocks):
        texts = [
            *(prose(rng, 6) for _ in range(block_template.count("{}"))),
            prose(rng, 40),
        ]
        markup = markup + f"{block_template}<p>{{}}</p>".format(*texts)
        lines = lines + texts
    return markup, lines


@pytest.mark.parametrize(
    "block",
    [
        "<div class=highlight><pre>{}</pre></div>",
        "<div><div>{}</div><pre>{}</pre></div>",
    ],
)
@pytest.mark.parametrize("layout", ["semantic", "comments_within"])
@pytest.mark.parametrize(
    "sizes",
    [[10], [32], [100], [10] * 5, [100] * 5, [10, 100, 31, 32, 3, 1_000]],
    ids=str,
)
def test_keeps_interleaved_blocks_regardless_of_count(layout, block, sizes):
    rng, pages, articles = random.Random(1), [], []
    page_templates, _ = generate_site(
        LAYOUTS[layout].replace("{first}", "@").replace("{rest}", ""), "{}", len(sizes)
    )
    for page_template, num_blocks in zip(page_templates, sizes, strict=True):
        markup, lines = generate_interleaved_blocks(rng, block, num_blocks)
        pages.append(page_template.replace("@", markup))
        articles.append(
            "\n".join([re.findall("<h1>(.*?)</h1>", page_template)[-1], *lines])
        )
    assert extract_main_texts(pages) == articles


def test_keeps_interleaved_blocks_in_similar_sibling_sections():
    rng = random.Random(2)
    sections = [
        generate_interleaved_blocks(rng, "<div class=highlight><pre>{}</pre></div>", 2)
        for _ in range(3)
    ]
    page = "<article><h1>t</h1>" + "".join(
        f"<section>{markup}</section>" for markup, _ in sections
    )
    assert extract_main_texts([page]) == [
        "\n".join(["t", *(line for _, lines in sections for line in lines)])
    ]


def test_handles_multiple_layouts_per_host():
    pages, articles = zip(
        *(
            generate_site(LAYOUTS[name], "<p>{}</p>", 6 + i)
            for i, name in enumerate(LAYOUTS)
        ),
        strict=True,
    )
    assert extract_main_texts(sum(pages, [])) == sum(articles, [])


@pytest.mark.parametrize("copies", [1, 6])
def test_extracts_single_article_from_semantic_markup(copies):
    (page,), articles = generate_site(LAYOUTS["semantic"], "<p>{}</p>", 1)
    assert (
        extract_main_texts([f"{page}<footer>Visit {i}</footer>" for i in range(copies)])
        == articles * copies
    )


def test_frequently_quoted_line_is_not_treated_as_boilerplate():
    pages, articles = generate_site(LAYOUTS["bare_divs"], "<p>{}</p>", 12)
    for i in range(0, 12, 2):
        pages[i] = pages[i].replace("</h1>", "</h1><p>A much quoted line</p>")
        articles[i] = articles[i].replace("\n", "\nA much quoted line\n", 1)
    assert extract_main_texts(pages) == articles


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F642; &amp;amp;", "a&b <i> é🙂 &amp;"),
        ("<p> <b>bo</b>ld\n\t<a href=x>link</a> </p>", "bold link"),
        (
            "<title>t</title><script>'</p><p>'</script><STYLE>p{}</STYLE ><!-- <p>c --><p title='>'>a<br>b",
            "a\nb",
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span> e<button>f</button><p style='display: none'>g",
            "a e",
        ),
        (
            "<article><h1>t</h1><p>a<ul><li>b<li>c</ul><blockquote><p>d</blockquote>",
            "t\na\nb\nc\nd",
        ),
        ("<article><h1>t</h1><p>a<table><tr><td>b<td>c", "t\na\nb\nc"),
        (
            "<nav><a href=x>menu</a><article><h1>t</h1><p>after a menu left open</article>",
            "t\nafter a menu left open",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article><h1></h1></article><footer>end</footer>",
            "",
        ),
        (
            "<h1>t</h1><div><p>a<div><p>b<div><p>c<div><p>divs left open",
            "t\na\nb\nc\ndivs left open",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>cut off<script>never closed<p>code", "cut off"),
    ],
    ids=lambda text: text[:20],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_main_texts([page]) == [text]


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_malformed_html_yields_subset_of_input_text(fragment_lists):
    for fragments, text in zip(
        fragment_lists,
        extract_main_texts(["".join(fragments) for fragments in fragment_lists]),
        strict=True,
    ):
        assert text.count("x") <= fragments.count("x")


def test_handles_edge_case_rows_and_host_split_into_groups(spark):
    pages, articles = generate_site(LAYOUTS["meaningless_classes"], "<p>{}</p>", 120)
    rows = [
        (i, f"https://Example.org:{i}/a", pages[i], articles[i]) for i in range(120)
    ]
    lines = [f"line {i}" for i in range(20_000)]
    rows += [rows[0], (None, None, None, ""), (None, "::", "", "")]
    rows += [(-1, "http://long.example", "<p>".join(lines), "\n".join(lines))]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    result = extract_articles(with_conflicting_columns(pages_df), group_pages=30)
    assert_same_rows(
        rows_of(result), [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_articles(pages_df.limit(0)).collect() == []


def test_sample_output_matches_article_element_text(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(rows_of(page_articles(spark, sample_dir)), expected)
