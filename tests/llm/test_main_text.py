"""Tests for main text extraction from HTML. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailtrail.llm import queries
from mailtrail.llm.html_outline import Outline
from mailtrail.llm.main_text import extract_main_text, extract_page_text
from tests.compare import rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    preserves_extra_columns,
    make_df,
    generate_text,
    add_extra_columns,
)

EXTRACTION_CASES = {
    "references and white space": (
        "<p> a&amp;lt;b \n&#x1F600;&nbsp;<b>c</b>d 1 < 2",
        "a&lt;b 😀 cd 1 < 2",
    ),
    "scripts and comments": (
        '<title>t</title><SCRIPT>a="</p><p>x"</script >a<!-- <p>b -->c',
        "ac",
    ),
    "open and stray tags": ("<ul><li>a<li><p><b>b<br><p>c</div></ul>d<p", "a\nb\nc\nd"),
    "a bracket in an attribute": ('<p title="a>b" x=it\'s>c</p>', "c"),
    "clutter by tag": (
        "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
        "a",
    ),
    "clutter by name": (
        '<div class="top-ad">x</div><div id=cookie_bar>y</div><div class=read>a',
        "a",
    ),
    "hidden parts": ('<p hidden>x<p style="display: none">y<p>a', "a"),
    "a list of links": (
        '<ul><li><a href="/">Home</a></ul><p>See <a href="/x">it</a>.',
        "See it.",
    ),
    "only the article": (
        "<p>x<article><header><h1>T</h1></header><p>a<p>a</article>y",
        "T\na\na",
    ),
    "reader comments": (
        '<article>a<div id="comments"><article>long reply</article></div>',
        "a",
    ),
    "a misleading wrapper": (
        '<div class="has-sidebar"><h1>T</h1>body<div class="sidebar">s',
        "T\nbody",
    ),
    "an endless number": ("&#" + "9" * 9000 + ";", "\ufffd"),
    "very deep nesting": ("<div>" * 50_000 + "a" + "</p>" * 50_000, "a"),
}


@pytest.mark.parametrize("case", EXTRACTION_CASES)
def test_extracts_text_from_single_page(case):
    page, expected = EXTRACTION_CASES[case]
    assert extract_page_text(Outline(page)) == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;a\n", "<p", "<a href", "</", "<!--", "<li>", "<nav>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text(Outline("".join(fragments)))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_page_texts_returns_full_article_text(spark, medium_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = rows(queries.read_corpus_table(spark, medium_data, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.page_texts(spark, medium_data)) == expected


def test_removes_unmarked_boilerplate_only_on_hosts_where_it_recurs(spark):
    banner = "<div><p>Join us</p><p>Today</p></div>"
    motto = "<p>Our motto</p>"
    cases_by_host = {
        "big": [(f"{banner}<p>{generate_text(n)}", generate_text(n)) for n in range(3)],
        "small": [
            (f"{banner}<p>{generate_text(n)}", f"Join us\nToday\n{generate_text(n)}")
            for n in range(2)
        ],
        "half": [
            (
                banner * (n % 2) + generate_text(n),
                "Join us\nToday\n" * (n % 2) + generate_text(n),
            )
            for n in range(6)
        ],
        "mirror": [
            (f"<nav>{n}</nav><div>{generate_text(0)}</div>", generate_text(0))
            for n in range(20)
        ],
        "always": [
            (f"<article><p>{generate_text(n)}</p>{motto}", generate_text(n))
            for n in range(10)
        ],
        "often": [
            (
                f"<article>{generate_text(n)}" + motto * (n < 12),
                generate_text(n) + "\nOur motto" * (n < 12),
            )
            for n in range(16)
        ],
    }
    cases = [
        (f"https://{host}/", *case)
        for host, host_cases in cases_by_host.items()
        for case in host_cases
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, url, markup) for n, (url, markup, _) in enumerate(cases)],
    )
    actual = rows(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(n, text) for n, (_, _, text) in enumerate(cases)]


def test_template_detection_finds_articles_without_semantic_markup(spark, large_data):
    pages_df = queries.read_corpus_table(spark, large_data, "pages")
    generic_html = F.regexp_replace("html", ' href="[^"]*"| class="ad"', "")
    for css_class, tag in zip("xyz", ("nav", "article", "footer")):
        generic_html = F.regexp_replace(
            generic_html, f"<{tag}>", f"<div class={css_class}>"
        )
        generic_html = F.regexp_replace(generic_html, f"</{tag}>", "</div>")
    result_df = extract_main_text(pages_df.withColumn("html", generic_html))
    assert rows(result_df, "page_id", "text") == rows(
        extract_main_text(pages_df), "page_id", "text"
    )


def test_removes_dynamic_boilerplate_by_position_and_preserves_article(spark):
    def make_page(n, article_id, extra_html=""):
        header = f"<div class=h><h1>T{article_id}</h1></div>"
        body = f"<div><p>{generate_text(article_id)}</div>"
        article = (
            f"<div id=post-{n}>{header}<div class=l>lead {article_id}</div>{body}</div>"
        )
        markup = f"<div class=w><div class=x>offer {n}</div>{article}{extra_html}</div><p>seen {n}"
        return markup, f"T{article_id}\nlead {article_id}\n{generate_text(article_id)}"

    corrected_markup, text = make_page(9, 9, "<div class=c>Corrected</div>")
    cases_by_host = {
        "news": [
            *(make_page(n, n) for n in range(4)),
            (corrected_markup, text + "\nCorrected"),
        ],
        "small": [
            (make_page(n, n)[0], f"offer {n}\n{make_page(n, n)[1]}\nseen {n}")
            for n in range(2)
        ],
        "copies": [make_page(n, min(n, 3)) for n in range(20)],
    }
    cases = [
        (f"https://{host}/", *case)
        for host, host_cases in cases_by_host.items()
        for case in host_cases
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, url, markup) for n, (url, markup, _) in enumerate(cases)],
    )
    actual = rows(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(n, text) for n, (_, _, text) in enumerate(cases)]


def test_removes_boilerplate_per_layout_within_a_host(spark):
    def make_titled_page(n, layout):
        article = f"<div class={layout}><h1>T{n}</h1><p>{generate_text(n)}</div>"
        return f"<div class=top{layout}>Menu {layout}</div>{article}<p class={layout}>offer {n}"

    near_duplicates = [
        (f"<p>{generate_text('same')}<p>take {n}", f"{generate_text('same')}\ntake {n}")
        for n in range(12)
    ]
    cases_by_host = {
        "three": [
            (make_titled_page(n, "xyz"[n % 3]), f"T{n}\n{generate_text(n)}")
            for n in range(36)
        ],
        "thirty": [
            (make_titled_page(n, "x" * (1 + n % 30)), f"T{n}\n{generate_text(n)}")
            for n in range(90)
        ],
        "untitled": [
            (f"<p>Notice {n % 3}<p>{generate_text(n)}", generate_text(n))
            for n in range(36)
        ]
        + near_duplicates,
    }
    cases = [
        (f"https://{host}/", *case)
        for host, host_cases in cases_by_host.items()
        for case in host_cases
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, url, markup) for n, (url, markup, _) in enumerate(cases)],
    )
    actual = rows(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(n, text) for n, (_, _, text) in enumerate(cases)]


def test_handles_nulls_long_page_duplicates_and_column_collisions(spark):
    long_text = generate_text(0, 200_000)
    input_rows = [
        (1, "x://a", None),
        (2, None, "<p>a"),
        (2, None, "<p>a"),
        (3, "", ""),
        (None, "x://a", long_text),
    ]
    result_df = extract_main_text(
        add_extra_columns(
            make_df(spark, PAGES_SCHEMA, input_rows), "text", "host", "_template"
        )
    )
    assert rows(result_df, "page_id", "text") == [
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, ""),
        (None, long_text),
    ]
    assert preserves_extra_columns(result_df, "host", "_template")


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = spark.sql("SELECT 'x://a' AS url, string(X'3C703E61FF') AS html")
    assert rows(extract_main_text(pages_df), "text") == [("a\ufffd",)]


def test_handles_empty_input(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()
