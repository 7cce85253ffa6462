"""Main text of pages. All pages are made up for the tests."""

from __future__ import annotations

from html import escape

import pytest

from clickcart.llm.pages import main_text, with_main_text

PROSE = ("The bears of the valley are up in the early morning, and they sleep in the shade of the trees "
         "when it is too hot for them.")
MORE = "In the autumn they look for berries & nuts, which are the best food that they can find <here>."
SHORT = "Then comes winter."
MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/the'>The bears and the trees</a></ul></nav>"
JUNK = [
    MENU,
    "<header><h2>The Forest Paper</h2><p>All the news that is of interest to the people of the valley, "
    "in one place and for free.</p></header>",
    '<div class="sidebar-left"><p>Most read in the last week: the story of the man that was not there at all '
    "when the bears came.</p></div>",
    '<section id="comments"><article><p>I was there too and it was the best day of my life, you have to see it '
    "when you are near.</p></article></section>",
    "<form><label>Your name</label><input name=q><select><option>One<option>Two</select></form>",
    '<div id="cookieNotice">We use cookies for the best of all experiences that you can have on this site, and '
    "to show you adverts.</div>",
    "<script>document.write('<p>' + the + '</p>')</script><style>p > b {color: red}</style>",
    "<footer>&copy; The Forest Paper</footer>",
    "<!-- <p>a comment of the editor that is not to be seen by the readers of the page</p> -->",
    '<p hidden>The text that is not to be seen by any of the readers of the page until they ask for it.</p>',
]


def paragraphs(*texts: str) -> str:
    return "".join(f"<p>{escape(t)}</p>" for t in texts)


@pytest.mark.parametrize("junk", JUNK)
@pytest.mark.parametrize("around", ["<article>{}</article>", '<main class="page">{}</main>',
                                    '<div class="page has-sidebar">{}</div>', "{}"])
def test_article_comes_back_whatever_stands_around_it(junk, around):
    article = around.format("<h1>Bears</h1>" + paragraphs(PROSE, SHORT, MORE))
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{junk}{article}{junk}</body></html>"
    assert main_text(page) == f"Bears {PROSE} {SHORT} {MORE}"


@pytest.mark.parametrize("junk", [j for j in JUNK if "<header>" not in j])
def test_junk_inside_of_an_article_is_left_out(junk):
    page = f"<article><h1>Bears</h1>{paragraphs(SHORT)}{junk}{paragraphs(MORE)}</article>"
    assert main_text(page) == f"Bears {SHORT} {MORE}"


def test_open_blocks_follow_their_nearest_neighbours():
    links = "<p><a href=x>one</a> <a href=y>two</a></p>"
    keywords = "<p>" + "bear tree berry " * 10 + "</p>"
    page = f"{links}<p>Near the menu</p><p>Of the text</p><p>{PROSE}</p><p>Last</p><h2>Tags</h2>{keywords}"
    assert main_text(page) == f"Of the text {PROSE} Last"


def test_white_space_references_and_inline_tags():
    page = "<p>  A&nbsp;b<b>c</b>d &lt;p&gt;\n\t&#101;nd<br>of &amp;amp; it &unknown; &copy</p>"
    assert main_text(f"<article>{page}</article>") == "A bcd <p> end of &amp; it &unknown; ©"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("  \n ", ""), ("Only words", "Only words"), ("<article></article>", ""), (MENU, ""),
    ("<p>Unclosed <b>bold<p>and more</div></p>", "Unclosed bold and more"),
    ("<article><p title='a > b'>In</p><p title='never closed>Lost</p></article>", "In"),
    ("<article><div><a href=x>Go</div><p>A link ends with its block.</article>", "A link ends with its block."),
    ("2 < 3 and <3", "2 < 3 and <3")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_very_long_pages_take_time_in_proportion():
    text = " ".join([PROSE] * 20_000)
    assert main_text(f"<article><p>{text}</p></article>") == text
    for piece in ("<a ", "<!--", '<p class="', "<div>", "</div>", "<script>", "&"):
        main_text(piece * 50_000)


def test_tables_of_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, f"<p>{PROSE}", "x"), (3, f"<p>{PROSE}", "x"), (None, "a", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = [(r.page_id, r.text) for r in with_main_text(pages).collect()]
    assert found == [(1, ""), (2, ""), (3, PROSE), (3, PROSE), (None, "a")]
    assert with_main_text(pages.limit(0)).collect() == []
