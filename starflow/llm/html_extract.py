"""HTML extraction: a minimum cut separates a page's main text from its boilerplate.

A page becomes a row of text blocks. Costs from the block's surroundings and its text say
how likely it is content; they are the capacities of its edges to the two terminals. Blocks
that follow each other are joined by smoothness edges, stronger if they are close in the
page's element tree. The minimum cut is the labelling that contradicts the least of this.
As the edges form a chain, it is found in time that grows with the number of blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.common import read_table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never read.
HIDDEN_TAGS = frozenset("script style noscript template title textarea svg iframe object canvas audio video annotation annotation-xml".split())
# Elements, roles and words in class names or ids that mark boilerplate or content.
BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog head".split())
BOILERPLATE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert form menu menubar toolbar".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notification alert popup modal overlay newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead toolbar share sharing social comment comments commentlist respond replies disqus discussion related "
    "recommended widget pagination pager search skip copyright disclaimer".split()
)
# Of these, the words for what gathers readers' replies or other pages' articles.
GATHERING_WORDS = frozenset("comment comments commentlist respond replies disqus discussion related recommended".split())
# Of these, what a part of an article may be about, and so be named after.
TOPIC_WORDS = frozenset(
    "alert banner consent cookie cookies copyright disclaimer discussion login menu navigation notice notification promotion related search social".split()
)
# Words for a part's shape, which may stand beside a boilerplate word.
SHAPE_WORDS = frozenset("area bar block body box button buttons container content form group inner item items link links list post posts section text unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A class such as no-sidebar or with-comments says what is around an element, not what it is.
LAYOUT_WORDS = frozenset("has no with without".split())
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset("article content post entry story maintext bodytext".split())

# Capacities: what it costs to contradict an element's mark, a linked text, running text, a neighbour.
MARKED, LINKED, RUNNING, SHORT = 8.0, 3.0, 2.5, 0.5
NEAR, FAR = 1.0, 0.3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(?P<bad>/?[a-zA-Z][^>]*)>|(?P<text>[^<]+|<)""",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Block:
    """A text block: its text, how much of it is linked, what its elements say, its block element and the one around that."""

    text: str
    linked: int
    mark: int
    element: int
    around: int


@dataclass
class Element:
    """An opened element: its tag, attributes and parent, and how it stands to the page's articles.

    ``holds`` says that it is or wraps an article or main element, ``runs`` that running text
    lies in it. ``later`` is 2 if an article or main element began before it (for an article:
    if it lies in another article), 1 if only running text came before it. ``block`` and
    ``around`` are the innermost block elements at it, itself included.
    """

    tag: str
    rest: str
    parent: int
    holds: bool
    later: int
    block: int
    around: int
    runs: bool = False


def _names_boilerplate(e: Element, name: str, value: str, outer: int) -> bool:
    """Whether a class or id names an element as boilerplate.

    What holds an article is boilerplate only if it gathers replies or further articles
    after the page's own; other words there describe the layout. Inside marked content
    (``outer`` above 0) parts are named after what they are about: there a name counts only if
    no other word is in it, a heading's id never, and a topic only for parts without running text.
    """
    tokens = [{w.lower() for w in _WORDS.findall(token)} for token in value.split()]
    if outer > 0 and not e.holds:
        if name == "id" and e.tag in HEADINGS:
            return False
        # A class for notices is a style; an id, or the class of a whole section, is a subject.
        topics = TOPIC_WORDS if e.runs and (name == "id" or e.tag == "section") else frozenset()
        tokens = [t for t in tokens if t <= BOILERPLATE_WORDS | SHAPE_WORDS and not t & topics]
    words = {w for token in tokens if not token & LAYOUT_WORDS for w in token}
    if not e.holds:
        return bool(words & BOILERPLATE_WORDS) and e.tag not in ("body", "html")
    return bool(e.later and words & GATHERING_WORDS or e.later > 1 and BOILERPLATE_WORDS.intersection(value.lower().split()))


def _mark_of(e: Element, outer: int) -> int:
    """1 if an element marks content, -1 for boilerplate, otherwise what its parent says."""
    if e.tag in BOILERPLATE_TAGS or e.tag == "header" and outer <= 0:
        return -1
    if e.rest and "=" in e.rest:
        for name, value in _NAMES.findall(e.rest):
            name, value = name.lower(), value.strip("\"'")
            if name == "role" and value.lower() in BOILERPLATE_ROLES:
                return -1
            if name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
                return -1
            if name in ("class", "id"):
                if _names_boilerplate(e, name, value, outer):
                    return -1
                if outer == 0 and CONTENT_WORDS & {w.lower() for w in _WORDS.findall(value)}:
                    return 1
    return 1 if e.tag in CONTENT_TAGS and outer >= 0 else outer


def is_running(text: str, linked: int) -> bool:
    """Whether a text is long and mostly unlinked."""
    return len(text) > 80 and 2 * linked < len(text)


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Broken markup is read as far as it makes sense."""
    found: list[tuple[str, int, int]] = []
    elements = [Element("", "", 0, False, 0, 0, 0)]
    stack: list[tuple[str, int]] = [("", 0)]
    # How many elements of each tag are open, and the tags that are not closed any more.
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    parts: list[str] = []
    linked = began = 0

    def flush() -> None:
        nonlocal linked, began
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append((text, linked, stack[-1][1]))
            if is_running(text, linked):
                began = max(began, 1)
                elements[stack[-1][1]].runs = True
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        """Close the innermost open element of a tag, and with it what was left open inside."""
        while True:
            last, _ = stack.pop()
            opened[last] -= 1
            if last == tag:
                return

    at = 0
    while m := _TOKEN.match(page, at):
        at = m.end()
        if text := m["text"]:
            parts.append(text)
            linked += len(text) * (opened["a"] > 0)
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCK_TAGS:
            flush()
        if m["close"]:
            if opened[tag]:
                close(tag)
            continue
        if tag in HIDDEN_TAGS and not m["rest"].endswith("/"):
            end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            if not end:
                endless.add(tag)
            at = end.end() if end else len(page) if tag in ("script", "style", "title", "textarea") else at
            continue
        if tag in VOID_TAGS or m["rest"].endswith("/"):
            continue
        if tag in BLOCK_TAGS and stack[-1][0] != tag and opened["p"] or tag == stack[-1][0] and tag in ("p", "li", "option", "dt", "dd", "tr", "td"):
            # A new block ends an open paragraph.
            close("p" if tag not in ("li", "option", "dt", "dd", "tr", "td") or tag != stack[-1][0] else tag)
        parent, number = stack[-1][1], len(elements)
        block, around = elements[parent].block, elements[parent].around
        element = Element(tag, m["rest"], parent, False, began, *((number, block) if tag in BLOCK_TAGS else (block, around)))
        if tag in CONTENT_TAGS and not any(opened[t] for t in BOILERPLATE_TAGS):
            element.later = 2 * (tag == "article" and opened[tag] > 0)
            element.holds = True
            began = 2
        opened[tag] += 1
        stack.append((tag, number))
        elements.append(element)
    flush()
    # An element's mark depends on what it holds, so marks are given once all is read.
    for e in reversed(elements[1:]):
        elements[e.parent].holds |= e.holds
        elements[e.parent].runs |= e.runs
    marks = [0]
    for e in elements[1:]:
        marks.append(_mark_of(e, marks[e.parent]))
    return [Block(text, linked, marks[n], elements[n].block, elements[n].around) for text, linked, n in found]


def is_framed(blocks: list[Block]) -> bool:
    """Whether marks tell a page's content: at least half of its unlinked text, boilerplate aside, is marked as such."""
    sizes = {0: 0, 1: 0, -1: 0}
    for b in blocks:
        sizes[b.mark] += len(b.text) - b.linked
    return sizes[1] > 0 and sizes[1] >= sizes[0]


def capacities(b: Block, framed: bool) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content.

    Being short counts against a text only beside other evidence: links, a mark, or content
    marked elsewhere (``framed``). Without any, it is as good as running text.
    """
    linked, short = 2 * b.linked >= len(b.text), len(b.text) <= 80
    content = MARKED * (b.mark > 0) + RUNNING * (not linked and not (short and (framed or b.mark)))
    boilerplate = MARKED * (b.mark < 0) + LINKED * linked + SHORT * (short and (framed or linked or b.mark != 0))
    return content, boilerplate


def closeness(a: Block, b: Block) -> float:
    """The smoothness between neighbouring blocks: strong if they have the same parent element."""
    return NEAR if a.around == b.around or a.element == b.element else FAR


def minimum_cut(terminals: list[tuple[float, float]], edges: list[float]) -> list[bool]:
    """Which nodes of a chain stay on the source side of its minimum cut; of equal cuts, the one that keeps least.

    ``terminals`` holds each node's capacities from the source and to the sink, ``edges`` those
    between each node and the next. A node stays if every cut without it costs more than the best.
    """

    def cheapest(ends: list[tuple[float, float]], edges: list[float]) -> list[tuple[float, float]]:
        """The least cut of the chain before each node, if that node is kept and if it is not."""
        kept = dropped = 0.0
        costs = [(kept, dropped)]
        for (source, sink), edge in zip(ends, edges, strict=False):
            kept, dropped = kept + sink, dropped + source
            kept, dropped = min(kept, dropped + edge), min(dropped, kept + edge)
            costs.append((kept, dropped))
        return costs

    before, after = cheapest(terminals, edges), cheapest(terminals[::-1], edges[::-1])[::-1]
    return [
        b[0] + a[0] + sink < b[1] + a[1] + source - 1e-6
        for (source, sink), b, a in zip(terminals, before, after, strict=False)
    ]


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty for a NULL or empty page."""
    blocks = text_blocks(page or "")
    edges = [closeness(a, b) for a, b in pairwise(blocks)]
    framed = is_framed(blocks)
    kept = minimum_cut([capacities(b, framed) for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, kept, strict=True) if content)


@F.pandas_udf(T.StringType())
def _main_text_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(p) for p in batch], dtype=object)


def extract_main_text(page: Column) -> Column:
    """The main text of an HTML page."""
    return _main_text_of(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every crawled page: page_id, url, text, n_chars."""
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
