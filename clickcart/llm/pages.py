"""The main text of web pages: blocks judged by two passes of rules.

A page is read into *blocks*, the texts between tags that start a new line. The
first pass decides what the markup and the words settle: blocks of menus,
footers, forms, adverts or reader comments and blocks that consist of links are
not main text; long blocks with many stop words are. The second pass gives each
block left open, mostly short ones, the decision of its nearest decided
neighbour, and a heading that of the text below it.

An ``article`` or ``main`` element that holds the page's text settles more: its
blocks are main text however short, and blocks outside of it are not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.text import text_column

# Quotes only enclose a value after an equals sign. What never closes lasts to the end of the page.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+(?:>|\Z)"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"
    # Elements whose content is not markup, left out with it.
    rf"|<(?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]){ATTRIBUTES}"
    r".*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})", re.IGNORECASE | re.DOTALL)

# Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOTS = frozenset("article main".split())
# Elements that hold no main text.
UNWANTED = frozenset("aside button dialog footer form head menu nav search select svg template".split())
# Elements of which a new one ends the one that is open.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])(?!\s*=\s*["']?until-found)|aria-hidden\s*=\s*["']?true"""
                    r"""|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Parts of class names, ids and roles that mark what is not main text.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice notices notification pager pagination popup promo promotion related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget".split())
# A name with one of these, such as has-sidebar, tells about a page's layout.
LAYOUT_NAMES = frozenset("has no page with without".split())

# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the "
    "their they this to was we were which with you "
    "aber als auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach "
    "nicht noch sich sie sind und von war wie wird zu zum "
    "au aux avec ce ces dans du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa "
    "se son sont sur un une vous "
    "al como con de del el ella era esta este ha las lo los más no o para pero por se sin sobre su sus también "
    "una y ya".split())
WORD = re.compile(r"[^\W\d_]+")

# A block of this many words is long; this share of stop words makes it a text in sentences.
LONG_WORDS = 15
STOP_SHARE = 0.25
# The share of a block's characters in links from which it is a menu; inside an article, all but a few.
LINKED_SHARE = 1 / 3
ARTICLE_LINKED_SHARE = 0.9


@dataclass
class Block:
    """``root`` numbers the outermost article or main element around the block, from 1; 0 is none."""

    heading: bool
    unwanted: bool
    root: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def marks_unwanted(name: str, attributes: str, in_root: bool) -> bool:
    """Whether an element's name or attributes say that it holds no main text."""
    if name in UNWANTED or name == "header" and not in_root:
        return True
    if "=" not in attributes and "hidden" not in attributes.lower() or name in ("html", "body"):
        return False
    for groups in NAMES.findall(attributes):
        for label in "".join(groups).split():
            parts = {p.lower() for p in NAME_PART.findall(label)}
            if parts & UNWANTED_NAMES and not parts & LAYOUT_NAMES:
                return True
    return bool(HIDDEN.search(attributes))


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page that have a text, in page order."""
    blocks = [Block(False, False, 0)]
    # Open elements as (name, unwanted, root), and how many of each name are open.
    stack: list[tuple[str, bool, int]] = [("", False, 0)]
    opened: dict[str, int] = {}
    # ``link`` is the number of elements open where the current link began, 0 outside of links.
    link = roots = place = 0

    def add(text: str) -> None:
        blocks[-1].pieces.append(text)
        if link:
            blocks[-1].linked += len(text)

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    for tag in MARKUP.finditer(html):
        if tag.start() > place:
            add(unescape(html[place:tag.start()]))
        place = tag.end()
        if not tag["name"]:
            continue
        name, ends = tag["name"].lower(), bool(tag["end"])
        if name == "a":
            link = 0 if ends else len(stack)
        elif name == "br":
            add("\n")
        if name not in BLOCKS and name not in UNWANTED:
            continue
        if ends:
            if opened.get(name):
                while stack[-1][0] != name:
                    close()
                close()
        elif name != "hr":
            while stack[-1][0] == "p" and name in BLOCKS or stack[-1][0] in SIBLINGS.get(name, ()):
                close()
            _, unwanted, root = stack[-1]
            unwanted = unwanted or marks_unwanted(name, tag["attributes"], root > 0)
            if name in ROOTS and not root and not unwanted:
                root = roots = roots + 1
            stack.append((name, unwanted, root))
            opened[name] = opened.get(name, 0) + 1
        if link > len(stack):  # a link ends with the element around it
            link = 0
        blocks.append(Block(stack[-1][0] in HEADINGS, *stack[-1][1:]))
    add(unescape(html[place:]))
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text]


def decided(block: Block) -> bool | None:
    """Whether a block outside of articles is main text; None if its words don't tell."""
    if block.unwanted or block.linked > LINKED_SHARE * len(block.text):
        return False
    words = WORD.findall(block.text.lower())
    if len(words) >= LONG_WORDS:
        return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words)
    return False if "©" in block.text else None


def inherited(blocks: list[Block], known: list[bool | None]) -> list[bool]:
    """Decisions for all blocks: open ones take that of the nearest decided one, headings of the next.

    Between two equally near ones main text wins, and so it does on a page without any decided block.
    """
    after: list[tuple[int, bool] | None] = [None] * len(known)
    near = None
    for i in range(len(known) - 1, -1, -1):
        near = after[i] = (i, known[i]) if known[i] is not None else near
    result, before = [], None
    for i, (block, own) in enumerate(zip(blocks, known)):
        if own is not None:
            before = (i, own)
            result.append(own)
        elif block.heading and after[i]:
            result.append(after[i][1])
        else:
            sides = [(abs(i - side[0]), not side[1]) for side in (before, after[i]) if side]
            result.append(not min(sides)[1] if sides else True)
    return result


def main_text(html: str) -> str:
    """The blocks of main text, with single spaces inside and between them."""
    blocks = page_blocks(html)
    wanted = [b for b in blocks if not b.unwanted]
    inside = [b for b in wanted if b.root]
    one = len({b.root for b in inside}) == 1
    if inside and (one or 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in wanted)):
        kept = [b for b in inside if b.linked <= ARTICLE_LINKED_SHARE * len(b.text)]
    else:
        kept = [b for b, keep in zip(blocks, inherited(blocks, [decided(b) for b in blocks])) if keep]
    return " ".join(b.text for b in kept)


def extracted_text(html: str | Column = "html") -> Column:
    """The main text of a column of whole pages.

    It is empty for null and empty pages and for those without main text; a page
    without markup is one block. Pages are read one by one, so repeated rows
    get equal texts, and a page's time grows in proportion to its length.
    """
    return text_column(lambda: lambda page: main_text(page.decode("utf-8", "replace")), "string", html)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of column ``html``, in place of any column of that name."""
    return pages.withColumn("text", extracted_text())
