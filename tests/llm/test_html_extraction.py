"""Tests for main-text extraction. All pages and hosts are synthetic, some deliberately malformed."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketrec.llm import queries
from basketrec.llm.dom import Page, align_layout, count_matched_nodes
from basketrec.llm.frames import read_corpus_table
from basketrec.llm.html_extraction import extract_main_text, induce_wrappers
from tests.llm.corpus import table, words
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# Page templates whose markup does not identify the main content.
LAYOUTS = [
    """<div class=a>Site name{menu}</div>{banner}<div class=b><div class=c><h1>{title}</h1>
    <div class=d>{paragraphs}<p>Thanks for reading.</p></div><div class=e>{comments}</div></div>
    <div class=f><p>{teaser}</p>{menu}</div></div><div class=g>{terms}</div>""",
    """<table><tr><td colspan=2>Site name<tr><td>{menu}<p>{teaser}<td><h1>{title}</h1>{paragraphs}
    <div class=e>{comments}</div><tr><td>{terms}</table>""",
    """<div>{menu}</div>{banner}<div><h1>{title}</h1>{paragraphs}</div><div>{teaser}</div>
    <div>{comments}</div><div>{terms}</div>""",
    """<form><header><h1>Site name</h1></header><main><article><header><h1>{title}</h1></header>
    {paragraphs}<div class=x>{terms}</div>{menu}<section>{comments}</section></article>
    <article><p>{teaser}</article></main></form>""",
    """<div class=a><h1>{title}</h1>{boxes}<div class=adSlot>{teaser}</div></div>
    <div class=b><p>{teaser} {teaser} {teaser} {teaser} {teaser} {teaser} {teaser} {teaser}""",
]


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Fill a layout with random content and return the HTML and expected article text."""

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(words(rng, rng.randint(min_words, max_words)))

    title = random_text(3, 6)
    paragraphs = [random_text(5, 90) for _ in range(rng.choice([1, 1, 3, 8]))]
    comment_template = "<div class=h><div class=i>{}</div><p>{}</p></div>"
    page = layout.format(
        title=title,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        boxes="".join(f"<div class=j>{paragraph}</div>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(1, 4)}</a>" for _ in range(5))
        + "</ul>",
        banner=rng.choice(["", "<div class=z>Sale today</div>"]),
        comments="".join(
            comment_template.format(random_text(1, 1), random_text(5, 60))
            for _ in range(rng.randrange(9))
        ),
        teaser=random_text(20, 30),
        terms="These terms never change. " * 60,
    )
    return page, " ".join([title, *paragraphs])


def test_wrappers_extract_articles_from_unlabelled_layouts_and_unseen_pages(spark):
    rng = random.Random(2)
    samples = [(n % 5, *generate_page(rng, LAYOUTS[n % 5])) for n in range(120)]
    rows = [
        (n, f"https://site{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(samples)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    extracted_df = extract_main_text(
        pages_df, induce_wrappers(pages_df.where("page_id < 80"))
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (n, sample[2]) for n, sample in enumerate(samples)
    ]


def find_mismatched_urls(spark, hosts: list[list[tuple[str, str]]]) -> list[str]:
    """Return the URLs of pages whose extracted text differs from the expected article."""
    samples_by_url = {
        f"//h{h}.example/{n}": p
        for h, host in enumerate(hosts)
        for n, p in enumerate(host)
    }
    pages_df = table(
        spark,
        [(0, url, page) for url, (page, _) in samples_by_url.items()],
        PAGES_SCHEMA,
    )
    actual = collect_sorted_rows(extract_main_text(pages_df), "url", "text")
    assert len(actual) == len(samples_by_url)
    return [url for url, text in actual if text != samples_by_url[url][1]]


def test_layout_used_by_one_percent_of_host_pages_gets_its_own_wrapper(spark):
    rng = random.Random(3)
    similar_layout = (
        LAYOUTS[0].replace("class=d", "class=k").replace("class=g", "class=m")
    )
    # This layout puts its boilerplate where the common layout puts the article.
    conflicting_layout = (
        "<div class=a>{terms}</div><div><h1>{title}</h1>{paragraphs}</div>"
    )
    layout_pairs = [(LAYOUTS[1], LAYOUTS[0]), (LAYOUTS[4], LAYOUTS[0])]
    layout_pairs += [(LAYOUTS[0], similar_layout), (LAYOUTS[4], conflicting_layout)]
    hosts = [
        [generate_page(rng, layout) for layout in [common] * 990 + [rare] * 10]
        for common, rare in layout_pairs
    ]
    assert find_mismatched_urls(spark, hosts) == []


def test_removes_host_boilerplate_from_page_with_unique_layout(spark):
    rng = random.Random(5)
    terms = "These terms never change. " * 60
    outlier_page = f"<section><h1>About</h1><h2>Us</h2><p>Hello</section><div class=g>{terms}</div>"
    host_pages = [generate_page(rng, LAYOUTS[0]) for _ in range(20)]
    assert (
        find_mismatched_urls(spark, [[*host_pages, (outlier_page, "About Us Hello")]])
        == []
    )


def build_article_page(
    title: str, elements: list[str], slogan: str = ""
) -> tuple[str, str]:
    """Wrap the elements in an article and return the HTML and expected article text."""
    body = f"<h1>{title}</h1>{''.join(elements)}"
    page = f"<article>{body}<p>Thanks for reading.</p><p class=s>{slogan}</p></article>"
    return page, " ".join(re.sub("<[^>]*>", " ", body).split())


def generate_html_elements(rng: random.Random, n: int, tag: str = "p") -> list[str]:
    return [f"<{tag}>{' '.join(words(rng, 12))}</{tag}>" for _ in range(n)]


def test_long_near_duplicates_do_not_cause_article_text_to_be_dropped(spark):
    rng = random.Random(6)
    long_body = generate_html_elements(rng, 185)
    short_body = generate_html_elements(rng, 6)
    mixed_tag_body = (
        long_body
        + generate_html_elements(rng, 2, "h2")
        + generate_html_elements(rng, 2, "blockquote")
    )
    unique_pages = [
        build_article_page(f"Other {n}", generate_html_elements(rng, 6))
        for n in range(20)
    ]
    duplicate_groups = [
        [
            build_article_page("Long", long_body + generate_html_elements(rng, 1))
            for _ in range(10)
        ],
        [
            build_article_page("Long", mixed_tag_body + generate_html_elements(rng, 1))
            for _ in range(10)
        ],
        [
            build_article_page(f"Edition {n}", long_body if n < 10 else short_body)
            for n in range(13)
        ],
    ]
    bodies = [generate_html_elements(rng, 6) for _ in range(10)] * 2 + [long_body] * 10
    all_duplicates = [
        build_article_page(f"Edition {n}", body) for n, body in enumerate(bodies)
    ]
    assert (
        find_mismatched_urls(
            spark,
            [*(group + unique_pages for group in duplicate_groups), all_duplicates],
        )
        == []
    )


def test_drops_rotating_slogans_but_keeps_unique_text_in_same_slot(spark):
    rng = random.Random(7)
    slogans = ["Read on"] * 14 + ["Stay tuned"] * 12 + ["Tell a friend"] * 3
    host_pages = [
        build_article_page(f"Story {n}", generate_html_elements(rng, 3), text)
        for n, text in enumerate(slogans)
    ]
    page, article = build_article_page(
        "Last", generate_html_elements(rng, 3), "A correction"
    )
    assert (
        find_mismatched_urls(spark, [[*host_pages, (page, f"{article} A correction")]])
        == []
    )


def test_sample_page_texts_match_article_elements(spark, larger_shop):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_corpus_table(spark, larger_shop, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, larger_shop)) == expected


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "just 1 < 2 text": "just 1 < 2 text",
        "<nav>menu</nav><script>a='<p>x'</script><!-- <p>y --><footer>z": "",
        "<P TITLE='a>b'>un<b>break</b>able<br>text": "unbreakable text",
        "caf&eacute; &#x1F600;\n &amp;lt;": "café 😀 &lt;",
        "<p>a <span class=ad>b <span>c</span> d</span>e <button>f</button><i hidden>g</i><a": "a e",
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "� A",
        "<div>" * 3000 + "deep": "deep",
        "<article>" + "<p>la" * 30_000: " ".join(["la"] * 30_000),
    }
    rows = [
        (None, url, page, 1, 2)
        for n, page in enumerate(cases)
        for url in (None, f"//h{n}/")
    ]
    pages_df = table(spark, rows * 3, f"{PAGES_SCHEMA}, text int, host int")
    actual = extract_main_text(pages_df).collect()
    assert len(actual) == 3 * len(rows)
    assert {(row.html, row.text, row.host) for row in actual} == {
        (*c, 2) for c in cases.items()
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "other, size",
    [
        ("<div><h2></h2><p></div><ul><li>", 6),
        ("<ul><li></ul><div><h2></h2><p>", 4),
        ("<p>", 1),
    ],
)
def test_tree_matching_preserves_order_and_ancestry(other, size):
    prototype = Page("<div><h2></h2><p><p></div><ul><li><li>").layout
    layout = Page(other).layout
    assert count_matched_nodes(layout, prototype) == size
    assert (
        len(
            set(align_layout(layout, prototype))
            & set(align_layout(prototype, prototype))
        )
        == size
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <li> <td> <nav> <svg> <a " = x'.split())
    )
)
def test_every_block_in_malformed_html_has_a_slot(fragments):
    page = Page("".join(fragments))
    slots = align_layout(page.layout, Page("<div><p>").layout)
    assert all(block.element.node < len(slots) for block in page.blocks)
