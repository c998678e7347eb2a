"""Tests for HTML text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventkeep.llm import queries
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.html_text import extract, extract_articles
from tests.llm.corpora import paragraph, with_clashing_columns
from tests.support import get_physical_plan, collect_rows

BLOCKS = [paragraph(seed, size) for seed, size in enumerate([60, 3, 45, 80])]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
ARTICLE = "\n".join(["Title", *BLOCKS])
LINKS = "<ul>" + "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(8)) + "</ul>"
LONG_NOISE = f"<p>{paragraph(9, 400)}</p>"

LAYOUTS = {
    "no names at all": f"""
        <div>{LINKS}</div><div><div><h1>Title</h1>{PARAGRAPHS}</div>
        <div><h3>More</h3>{LINKS}<p>Buy this now</p></div></div><div>Imprint {LINKS}</div>""",
    "a table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{PARAGRAPHS}<tr><td>Imprint</table>",
    "the headline apart": f"<div>{LINKS}</div><div><h1>Title</h1><div>{PARAGRAPHS}</div></div>",
    "sections": f"<div>{LINKS}</div><div><h1>Title</h1>"
    f"<section><p>{BLOCKS[0]}<p>{BLOCKS[1]}</section>"
    f"<section><p>{BLOCKS[2]}<p>{BLOCKS[3]}</section></div>",
    "long comments": f"""
        <header><h1>Site</h1></header><main><article><header><h1>Title</h1></header>{PARAGRAPHS}
        </article>
        <section id="userComments"><article>{LONG_NOISE * 3}</article></section></main>""",
    "chrome inside": f"""
        <div class="cookie-notice">{LONG_NOISE}</div><article><h1>Title</h1><aside>aside</aside>
        <div class="ad">advert</div>{PARAGRAPHS}<form><label>Email</label></form>{LINKS}
        <p hidden>unseen</p><script>write("<p>code</p>")</script><footer>tags</footer></article>""",
    "a wrapper with a suspect name": f"""
        <form><div class="has-sidebar"><div><h1>Title</h1>{PARAGRAPHS}</div>
        <div class="sidebar">about us</div></div></form>""",
    "an article with topics for classes": f"""
        <article class="post category-social has-comments"><h1>Title</h1>{PARAGRAPHS}</article>
        <div id="comments">{LONG_NOISE}</div>""",
    "a wrapper that mentions its sidebar": f"""
        <div class="layout-with-sidebar"><div><h2>Title</h2>{PARAGRAPHS}</div>
        <div class="sidebar-with-border">{LONG_NOISE}</div></div>""",
    "a form around the whole page": f"<form>{LINKS}<div><h2>Title</h2>{PARAGRAPHS}</div></form>",
    "a post with a header": f"""
        <header><h1>Site</h1>{LINKS}</header>
        <div class="post"><header><h1>Title</h1></header>{PARAGRAPHS}</div>""",
    "a headline in a box": f"""
        {LINKS}<div><div class="entry-header"><h1><i>Ti</i>tle</h1></div>
        <div class="entry-content">{PARAGRAPHS}</div></div>""",
    "a site whose name is the only headline": f"""
        <div><div><h1>Site</h1></div>{LINKS}<div><h2>Title</h2>{PARAGRAPHS}</div></div>""",
    "comments as inner articles": f"""
        <article><h1>Title</h1>{PARAGRAPHS}
        <section><article>{LONG_NOISE}</article><article>Nice</article></section></article>""",
    "comments that only a heading announces": f"""
        <div><h1>Title</h1>{PARAGRAPHS}</div><div> <h3>3 Responses</h3>{LONG_NOISE * 3}</div>""",
    "the shadow of a longer teaser": f"""
        <article><h1>Title</h1>{PARAGRAPHS}</article><article>{LONG_NOISE * 2}</article>""",
    "inline and labelled chrome": f"""
        <article><h1>Title</h1><span class="advert">buy</span>{PARAGRAPHS}
        <div aria-label="Advertisement">buy</div><p style="DISPLAY: NONE">unseen</p>
        <div role="search">find</div></article>""",
    "a titled section": f'<section aria-label="Social policy"><h2>Title</h2>{PARAGRAPHS}</section>',
    "misnested formatting": f"""
        <font><div class="sidebar">about</font> us</div>
        <b><div><h1>Title</b></h1>{PARAGRAPHS}</div><div>Imprint</div>""",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{'<br><br>'.join(BLOCKS)}</div><div>Bye</div>",
    "very deep": "<div>" * 20_000 + f"<h1>Title</h1>{PARAGRAPHS}",
}

FRAGMENTS = {
    "": "",
    "just  text": "just text",
    "<p> a\n\t<b>b</b>c <i> d </i> </p>": "a bc d",
    "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; a&nbsp;b &copy</p>": "<b> &amp; é😀 a b ©",
    '<p>see <a href="/x">this page</a> for more</p>': "see this page for more",
    f"<p>&#{'9' * 5000};</p>": "\ufffd",
    '<h2 id="related-work">a</h2><pre><span class="comment"># b</span></pre>': "a\n# b",
    "<p><b>one<br><p>two": "one\ntwo",
    '<p>text</p><div class="cut': "text",
    "<p>text</p><!-- never closed": "text",
    "<![bogus]><p>1 < 2</p>": "1 < 2",
    "<div><h1>Syntax</h1><h2>Comments</h2><p>Use #</p></div>": "Syntax\nComments\nUse #",
    "<form><h2>Sign in</h2><label>Name</label></form>": "",
    "<title>only a title</title><style>p {}</style>": "",
    f"<nav>{LINKS}</nav><footer>all chrome</footer>": "",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert (
        extract(f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize("fragment", FRAGMENTS, ids=lambda fragment: fragment[:30])
def test_decodes_text_and_emits_one_line_per_block(fragment):
    assert extract(fragment) == FRAGMENTS[fragment]


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? &# ; p li a td svg script article x".split())
    )
)
def test_handles_arbitrary_malformed_markup(tokens):
    assert all(
        line and line == line.strip(" ")
        for line in extract("".join(tokens)).splitlines()
    )


def test_extracts_article_blocks_from_every_sample_page(spark, sample_dir):
    def expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = collect_rows(read_dataset(spark, sample_dir, "pages"))
    result = queries.page_articles(spark, sample_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert collect_rows(result) == [
        (n, url, expected_text(x), len(expected_text(x))) for n, url, x in pages
    ]


def test_handles_null_duplicate_and_very_long_pages(spark):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "<p>word</p>" * 50_000, "old")] * 2,
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "id int, html string, text string")
    )
    expected = [(None, ""), (1, ""), *[(2, "\n".join(["word"] * 50_000))] * 2]
    assert collect_rows(extract_articles(pages), "id", "text") == expected
    assert extract_articles(pages.limit(0)).isEmpty()
