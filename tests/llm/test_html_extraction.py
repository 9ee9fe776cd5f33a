"""Tests for HTML template inference and main text extraction on synthetic sites."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import html_extraction, plans
from fundloom.llm.html_extraction import extract_main_text
from fundloom.llm.html_templates import place_classes, extract_without_template
from fundloom.llm.html_tokens import CLOSING, TEXT, Token, tokenise
from tests.helpers import make_df
from tests.llm.texts import prose, sorted_rows

SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(n: int) -> tuple[str, str]:
    """Return the HTML and article text of a page without semantic markup."""
    blocks = [prose((n, i), 60) for i in range(2 + n % 3)]
    html = (
        f"<div><a href=/>Home</a> {prose((n, 'teaser'), 5)}</div>"
        f"<div><h1>Title {n}</h1><div>Please subscribe to our paper today.</div>"
        f"<p>{blocks[0]}<div>{prose(('offer', n % 3), 12)}</div><p>{'<p>'.join(blocks[1:])}"
        f"<div>See <a href=/{n}>{prose((n, 'link'), 9)}</a></div></div>"
        f"<div>{prose('terms', 400)}</div><div>{prose((n, 'reader'), 30)}</div>"
    )
    return html, " ".join([f"Title {n}", *blocks])


def make_table_page(n: int) -> tuple[str, str]:
    """Return the HTML and article text of a table-layout page. Half the articles share a line."""
    blocks = [prose((n, "cell"), 150), *["All figures are invented."] * (n % 2)]
    return f"<table><tr><td>Day {n}<td>{'<br>'.join(blocks)}<td>Contact us", " ".join(
        blocks
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("just  text\n", ["just text"]),
        ("<p>a<b>b</b> <a href=x>c</a><br>d<p>e", ["ab c", "d", "e"]),
        ("<p>&amp;lt; &#233;&#x21; &copy 1 < 2 &nosuch;", ["&lt; é! © 1 < 2 &nosuch;"]),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT><p title="a>b">x<!-- <p>y --><style>z',
            ["x"],
        ),
        (
            "<p>a <span class=ad>buy</span>b<img class=ad> c<i hidden>no</i>",
            ["a", "b c"],
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>body",
            ["T", "body"],
        ),
        (
            "<div class=has-sidebar><p>kept</p><aside>no</aside><form>no</form></div>",
            ["kept"],
        ),
        (
            "<article>story</article><div id=comments><article>a longer remark</article>",
            ["story"],
        ),
        ("<nav>menu</nav><footer>end</footer>", []),
        ("<p>cut off <a href='x", ["cut off"]),
    ],
)
def test_extracts_text_without_template(html, blocks):
    assert extract_without_template(tokenise(html)) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <td> <nav> </ < > <!-- x".split())
    )
)
def test_tokens_are_well_nested_for_arbitrary_markup(fragments):
    open_elements = []
    for token in tokenise("".join(fragments)):
        if token.mark == CLOSING:
            assert open_elements.pop() == token.element
        elif token.mark != TEXT:
            open_elements.append(token.key)
    assert not open_elements


@pytest.mark.parametrize(
    ("keys", "valid"),
    [
        ([1, 4, 5, 4, 5, 2, 3], "ab"),
        ([1, 4, 5, 5, 4, 2, 3], "a"),
        ([1, 4, 2, 5, 3], "a"),
    ],
)
def test_equivalence_classes_must_be_ordered_and_nested(keys, valid):
    class_by_key = dict(enumerate("aaabb", 1))
    placements = place_classes([Token(key, "div", key) for key in keys], class_by_key)
    assert {placement.class_id for placement in placements} == set(valid)


@pytest.mark.parametrize("broadcast_bytes", [html_extraction.MAX_BROADCAST_BYTES, 0])
def test_templates_remove_boilerplate_missed_by_fallback(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [(f"https://A.example/{n}", *make_non_semantic_page(n)) for n in range(30)]
    cases += [(f"http://b.example:80/?{n}", *make_table_page(n)) for n in range(12)]
    cases += [
        ("https://a.example/other", "<main><p>Another layout</main>", "Another layout")
    ]
    pages = make_df(
        spark, SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    result = sorted(extract_main_text(pages.repartition(3)).collect())
    assert [row.text for row in result] == [text for *_, text in cases]
    assert [row.by_template for row in result] == [True] * 42 + [False]
    assert " ".join(extract_without_template(tokenise(cases[0][1]))) != cases[0][2]


def make_story_page(
    n: int, story_seed: object, n_blocks: int, edited: bool = False
) -> tuple[str, str]:
    """Return a uniquely titled page's HTML and article text. Only long stories get a subheading."""
    blocks = [prose((story_seed, i), 50) for i in range(n_blocks)]
    if edited:
        blocks[n % n_blocks] += f" Edit {n}."
    ending = ["In short", "All is well."] * (n_blocks > 10)
    html = (
        f"<div>Day {n}</div><article><h1>Title {n}</h1><div>Please subscribe today.</div>"
        f"<p>{'<p>'.join(blocks)}{'<h2>{}</h2><p>{}'.format(*ending) if ending else ''}</article>"
        f"<div><p>{prose('terms', 200)}<p>{prose('privacy', 200)}</div>"
    )
    return html, " ".join([f"Title {n}", *blocks, *ending])


def test_duplicate_articles_are_not_removed_as_boilerplate(spark):
    unique_pages = [make_story_page(n, n, 6) for n in range(100, 115)]
    sites = {
        "mostly": [make_story_page(n, "wire", 12) for n in range(57)]
        + unique_pages[:3],
        "long": [make_story_page(n, "wire", 400) for n in range(5)] + unique_pages,
        "edited": [make_story_page(n, "wire", 30, edited=True) for n in range(37)]
        + unique_pages[:3],
        "groups": [make_story_page(n, n % 3, 6) for n in range(18)],
        "only": [make_story_page(n, "wire", 12) for n in range(12)],
    }
    cases = [
        (f"http://{site}.example/", *page) for site in sites for page in sites[site]
    ]
    pages = make_df(
        spark, SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    result = sorted(extract_main_text(pages.repartition(3)).collect())
    # If a host has only one story, the subscription prompt is indistinguishable from the article.
    texts = [row.text for row in result[:-12]]
    texts += [row.text.replace(" Please subscribe today.", "") for row in result[-12:]]
    assert sum(text == article for text, (*_, article) in zip(texts, cases)) == 150
    assert [row.by_template for row in result] == [True] * 138 + [False] * 12


def test_duplicate_pages_do_not_leak_boilerplate(spark):
    cases = [make_non_semantic_page(n) for n in range(30)] + [
        make_non_semantic_page(0)
    ] * 150
    pages = make_df(
        spark,
        SCHEMA,
        [(n, "http://a.example", page[0]) for n, page in enumerate(cases)],
    )
    result = sorted(extract_main_text(pages).collect())
    assert [row.text for row in result] == [text for _, text in cases]


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 100_000)
    duplicate_row = (
        5,
        "http://copies.example/",
        "<article><h1>Same</h1><p>story</p></article>",
    )
    rows = [
        (1, None, "<p>no url"),
        (2, "not a url", None),
        (None, "http://x.example", ""),
    ]
    rows += [(4, "http://x.example", "<div>" * 5000 + long_text), *[duplicate_row] * 6]
    pages = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 text", "2 host", "3 row", "4 entries"
    )
    result = extract_main_text(pages)
    assert result.columns == [*pages.drop("text").columns, "text", "by_template"]
    expected = [
        (1, "no url"),
        (2, ""),
        (None, ""),
        (4, long_text),
        *[(5, "Same story")] * 6,
    ]
    assert sorted_rows(result.select("page_id", "text")) == sorted_rows(expected)
    assert extract_main_text(make_df(spark, SCHEMA, [])).collect() == []


def test_extracts_articles_from_generated_pages(spark, tables):
    expected = []
    for page in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(
        plans.extract_page_texts(spark, tables).drop("by_template")
    ) == sorted_rows(expected)
