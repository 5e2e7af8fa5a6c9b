"""Tests for main text extraction from synthetic pages with semantic, non-semantic and malformed HTML."""

import html
import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from duebook.llm.html_extraction import extract_main_text, extract_page_text
from duebook.llm.jobs import page_texts
from tests.books import generate_mutations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
    make_prose,
    read_parquet_records,
)

FIRST, SECOND, OTHER = (make_prose(seed, 39) for seed in (1, 2, 3))
NAV_LINKS = '<div><a href="/">Home</a> | <a href="/news">All the news</a></div>'
SPAM_KEYWORDS = " ".join(["cheap watches"] * 15)


def test_removes_boilerplate_elements_containing_prose():
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{OTHER}</nav><div id="cookie-notice">{OTHER}</div>
        <article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}</p>
        <div class="ad">{OTHER}</div><script>var end = "</p>";</script><!-- <p>{OTHER}</p> -->
        <form><p>{OTHER}</p></form><p hidden>{OTHER}</p><p>Short.</p>{NAV_LINKS}<pre>{SPAM_KEYWORDS}</pre>
        <article>{OTHER}</article><section class="comments"><h1>Replies</h1>{OTHER}</section>
        </article><div>{OTHER}</div><aside>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        "Short.",
        SPAM_KEYWORDS,
    ]


@pytest.mark.parametrize("around", ["", "<table><tr><td>"])
@pytest.mark.parametrize(
    "spam", ["<p>{}</p>", "<div>{}</div>", "<div>{}. Buy now!</div>"]
)
def test_removes_keyword_spam_inside_article_element(around, spam):
    page = f"{around}<article><h1>T</h1><p>{FIRST}</p>{spam.format(SPAM_KEYWORDS)}<p>End.</article>"
    assert extract_page_text(page).split("\n") == ["T", FIRST, "End."]


@pytest.mark.parametrize(
    "opening", ["<ul><li><p>", "<table><tr><td>", "<pre>", "<p><code>"]
)
def test_keeps_lists_tables_and_code_without_stop_words(opening):
    page = f"<article><h1>T</h1><p>{FIRST}</p>{opening}{SPAM_KEYWORDS}</article>"
    assert extract_page_text(page).split("\n") == ["T", FIRST, SPAM_KEYWORDS]


def test_keeps_sentences_in_unknown_language():
    foreign_text = " ".join(["Tänään sataa paljon lunta."] * 8)
    assert (
        extract_page_text(f"<article><p>{FIRST}<p>{foreign_text}")
        == f"{FIRST}\n{foreign_text}"
    )
    assert (
        extract_page_text(f"<article><h1>T</h1><div>{foreign_text}")
        == f"T\n{foreign_text}"
    )


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    page = f"""<div>Log in</div>{NAV_LINKS}<div><h2>Heading</h2></div>
        <div><p>Lead.</p><p>{FIRST}</p><div>Between.</div><p>{SECOND}</p><ul><li>Last.</ul></div>
        <div>Print this page</div><div>{SPAM_KEYWORDS}</div><div>Imprint</div>{NAV_LINKS}"""
    assert extract_page_text(page).split("\n") == [
        "Heading",
        "Lead.",
        FIRST,
        "Between.",
        SECOND,
        "Last.",
    ]


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<article>a &amp;amp; &lt;b&gt; &#233;&#x20AC; &copy</article>",
            "a &amp; <b> é€ ©",
        ),
        ("<ARTICLE><P>\n un<B>closed\t<I>tags<P>next", "unclosed tags\nnext"),
        ("<main>one<br>line<br/> <br>two<hr>three</main>", "one line\ntwo\nthree"),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></div></article>d", "a\nb\nc"),
        ('<article><p class="ad">buy<p title="a>b">kept</p></article>', "kept"),
        ('<article>see <a href="/">this</a> for more</article>', "see this for more"),
        (
            '<form><div class="sidebar-layout"><article><h1>T</h1>a</article></div></form>',
            "T\na",
        ),
        ("<article><h1>T</h1>a</article><article><h2>Teaser</h2>b</article>", "T\na"),
        ("<article>&#" + "9" * 5000 + ";&#0000000065;</article>", "�A"),
        ("<article>a<![if x]><svg/> b<!-- never closed <p>c", "a b"),
        ("<article>1 < 2" + "<a b " * 100_000, "1 < 2"),
        (
            f"<div><h1>T</h1><p>{FIRST}<p>{SECOND}</div><div>{OTHER}",
            f"T\n{FIRST}\n{SECOND}",
        ),
        ("<div>" * 20_000 + FIRST, FIRST),
        (f"{NAV_LINKS}<div>Not found</div><footer>{OTHER}", ""),
        ('<h1><a href="/">Site</a></h1>', ""),
    ],
    ids=lambda text: text[:30],
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_page_text(page) == expected


BODY = f"<p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
BODY_OF_DIVS = BODY.replace("p>", "div>")
READER_COMMENTS = f"<div><div>A reader</div><p>{OTHER}</p></div>" * 12

LAYOUTS = {
    "body in a box of its own": f"<div><h1>T</h1><div>{BODY}</div></div><div>{READER_COMMENTS}</div>",
    "title in a box too": f"<div><div><h1>T</h1></div><div>{BODY}</div></div>{READER_COMMENTS}",
    "a box for each paragraph": f"<div><h1>T</h1>{BODY_OF_DIVS}</div><div>{READER_COMMENTS}</div>",
    "table cells": f"<table><tr><td>{OTHER}<td><h1>T</h1>{BODY}<td>{OTHER}</table>",
    "title above the article": f'<h1>T</h1><p>By someone</p><div class="postBody">{BODY}</div>',
    "remarks within main": f"<main><div><h1>T</h1><div>{BODY}</div></div>{READER_COMMENTS}</main>",
    "remarks under a heading": f"<article><h1>T</h1>{BODY}<h2>12 Comments</h2>{READER_COMMENTS}</article>",
    "heading in a box": f"<main><h1>T</h1>{BODY}<div><h3>Kommentare</h3></div>{READER_COMMENTS}</main>",
    "camel case": f'<article><h1>T</h1>{BODY}<div ID="userComments">{READER_COMMENTS}</div></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("site", ["<div>Site</div>", "<div><h1>Site</h1></div>"])
def test_removes_unmarked_prose_around_article(layout, site):
    page = f"{site}{NAV_LINKS}<div>{OTHER}</div>{LAYOUTS[layout]}<div>{OTHER}</div><div>Imprint</div>"
    assert extract_page_text(page).split("\n") == ["T", FIRST, "Part", SECOND, "End."]


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<div><h1>T</h1>{OTHER}</div><div><p>{FIRST}<p>{SECOND}",
            ["T", OTHER, FIRST, SECOND],
        ),
        (
            f"<div><section><h1>T</h1><div>{f'<p>{FIRST}' * 3}</div></section><section>{SECOND}",
            ["T", FIRST, FIRST, FIRST, SECOND],
        ),
        (
            "<article><h1>Comments</h1>a<p>2 comments<p>b",
            ["Comments", "a", "2 comments", "b"],
        ),
        ("<article>a<h2>Comments on it</h2>b", ["a", "Comments on it", "b"]),
        ("<article>a<div><h3>Comments (1)</h3>no</div>b", ["a", "b"]),
        (
            '<body class="ads"><main>a <i class="ad">buy</i><i class="comment"># b</i>',
            ["a # b"],
        ),
        (f"<div><p>{FIRST}<h1>T</h1><p>{SECOND}</div>", [FIRST, "T", SECOND]),
        (
            f"<article><p>{FIRST}<p>{SECOND}</article><h1>More</h1>{OTHER * 3}",
            [FIRST, SECOND],
        ),
        (
            f"<main><p>{FIRST}<p>{SECOND}</main><div><h1>Join us</h1>Now",
            [FIRST, SECOND],
        ),
    ],
    ids=lambda page: str(page)[:30],
)
def test_does_not_truncate_article(page, expected):
    assert extract_page_text(page).split("\n") == expected


def test_fuzzed_markup_does_not_raise():
    seed_page = '<!DOCTYPE a><![CDATA[x]]><article><p class="a">b &#65;<a href=c>d</a><br/><?e?></p>'
    for page in generate_mutations([seed_page], "<>/![]&#;\"'=- \0", 3000):
        assert "\n\n" not in extract_page_text(page)


def test_preserves_block_order_in_random_layouts():
    tags = "div section article main h1 h2 p td header".split() + ['a href="/"']
    fragments = [
        *map("<{}>".format, tags),
        *map("</{}>".format, tags),
        "<h2>Comments</h2>",
    ]
    rng = random.Random(0)
    for _ in range(3000):
        texts = (
            f"<hr>{i} {rng.choice(['', FIRST])}<hr>" for i in range(rng.randrange(9))
        )
        page = "".join(
            "".join(rng.choices(fragments, k=rng.randrange(4))) + text for text in texts
        )
        block_ids = re.findall(r"\d", extract_page_text(page))
        assert block_ids == sorted(set(block_ids))


def test_handles_edge_cases_and_empty_input(spark):
    pages = make_edge_case_documents(spark).withColumn(
        "html", concat(lit("<article>"), "text")
    )
    texts = [row["text"] for row in collect_edge_case_results(extract_main_text(pages))]
    assert texts == [" ".join((text or "").split()) for text in EDGE_CASE_TEXTS]
    assert extract_main_text(
        make_documents_from_texts(spark, []), html="text"
    ).isEmpty()


def test_job_extracts_article_from_every_page(spark, corpus_dir):
    for row, page in zip(
        collect_sorted_by_id(page_texts(spark, corpus_dir)),
        read_parquet_records(corpus_dir, "pages"),
    ):
        blocks = re.split(
            "</?p>|</h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        assert tuple(row.values()) == (page["page_id"], page["url"], text, len(text))
