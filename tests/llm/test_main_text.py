"""Tests for main text extraction. The HTML pages are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import generate_text, run_sql
from tests.support import rows
from vitrine.llm.main_text import extract_main_text
from vitrine.llm.queries import page_main_texts

A = generate_text(1, 60)
B = generate_text(2, 70)
NOISE = generate_text(3, 50)
MENU = (
    "<div><ul>" + "<li><a href='/x'>Some section of the site</a>" * 12 + "</ul></div>"
)
SECTIONS = "".join(
    f"<div><div>{section}</div></div>"
    for section in (
        f"<h1>Title</h1><p>{B}",
        f"<p>{A}" * 12,
        f"<p>{B}",
        f"<h2>End</h2><p>{B}",
    )
)
SECTIONS_TEXT = "\n".join(["Title", B, *[A] * 12, B, "End", B])
CASES = {
    "no hints, only distribution": (
        f"<div>Site name</div>{MENU}<div><div>Buy now!</div></div>"
        f"<div><h1>Title</h1></div><div><p>{A}<p>Short.<p>{B}<p>End.</div>"
        f"<div><div>Imprint</div></div>{MENU}<div>© 2024 Somebody</div>",
        f"Title\n{A}\nShort.\n{B}\nEnd.",
    ),
    "two surges": (
        f"<div>{A}</div>{MENU}<div>ad</div>{MENU}<div>{B}</div>",
        f"{A}\n{B}",
    ),
    "a lone comment far below": (
        f"<div>{f'<p>{A}' * 6}</div>{MENU}<div><p>{B}</div>",
        "\n".join([A] * 6),
    ),
    "a short lead and ending in nested divs": (MENU + SECTIONS + MENU, SECTIONS_TEXT),
    "short regions beyond a menu or furniture": (
        f"<div>{NOISE} {NOISE}</div>{MENU}{SECTIONS}<footer>Imprint</footer><div>{NOISE} {NOISE}",
        SECTIONS_TEXT,
    ),
    "a teaser in an article of its own": (
        f"<article>{SECTIONS}</article><article>{NOISE} {NOISE}</article>",
        SECTIONS_TEXT,
    ),
    "declared furniture": (
        f"<body class='has-sidebar'><header>{NOISE}</header><div id='cookie-bar'>{NOISE}</div>"
        f"<article><header><h1>Title</h1></header><p>{A}</p><div class='ad box'>{NOISE}</div>"
        f"<p hidden>{NOISE}<p>Bye.</p><form><p>{NOISE}</form><article>{NOISE}</article></article>"
        f"<aside>{NOISE}</aside><div class=comments><article>{NOISE}</article></div>"
        f"<div>{NOISE}</div><footer>{NOISE}</footer>",
        f"Title\n{A}\nBye.",
    ),
    "scripts, comments and attributes": (
        "<!DOCTYPE html><title>T</title><script>'</p><p>x'</script><STYLE>p{}</STYLE>"
        "<!-- <p>gone</p> --><p title='a > b'>kept</p><![endif]><svg/><p>too",
        "kept\ntoo",
    ),
    "references and spacing": (
        "<p> a&amp;b\n &lt;i&gt; &#x1F600;&nbsp;&amp;lt; <b>bo</b>ld 1 < 2<br>next </p>",
        "a&b <i> 😀 &lt; bold 1 < 2\nnext",
    ),
    "links in an article": (
        f"<main><p>{A}<ul><li><a href=x>Source</a></ul></main>",
        f"{A}\nSource",
    ),
    "a page inside a form": (
        f"<form>{MENU}<div><h1>Title</h1><p>{A}</div></form>",
        f"Title\n{A}",
    ),
    "a misleading wrapper": (
        f"<div class='nav-open'><article><h1>Title</h1><p>{A}</article><aside>{NOISE}</aside>",
        f"Title\n{A}",
    ),
    "names that mean no furniture": (
        f"<h2 id=social-life>Social life</h2><p>{A}<pre>x <span class=comment># why</span></pre>",
        f"Social life\n{A}\nx # why",
    ),
    "only a menu": (MENU, ""),
    "cut off": (f"<p>{A}</p><a href='x", A),
    "empty": ("", ""),
    "null": (None, ""),
    "very deep": ("<div>" * 50_000 + A + "</span>" * 50_000, A),
    "very long": (f"<p>{A}" * 5_000, "\n".join([A] * 5_000)),
    "hostile": ("<p>x &#" + "9" * 5_000 + ";" + "<a <!--" * 50_000, "x �"),
}


@pytest.fixture(scope="module")
def extracted(table):
    pages_df = table("pages", [(None, name, page) for name, (page, _) in CASES.items()])
    return dict(
        rows(extract_main_text(pages_df.withColumn("text", lit(1))), "url", "text")
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_extracts_article_blocks_from_supplied_pages(spark, supplied_tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = run_sql("SELECT page_id, html FROM pages ORDER BY 1", supplied_tables)
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        rows(page_main_texts(spark, supplied_tables), "page_id", "text", "n_chars")
        == expected
    )


def test_returns_non_null_text_for_every_page(spark, text_dir):
    texts = rows(page_main_texts(spark, text_dir), "text")
    assert None not in texts and [(len(texts),)] == run_sql(
        "SELECT count(*) FROM pages", text_dir
    )
