"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text.  A classifier states what it costs to call a
block content or boilerplate; these costs are the capacities from the source and
to the sink.  Neighbouring blocks, and blocks under the same element, are joined
by edges, so that they part only where the costs outweigh them.  The cut of the
smallest total capacity, found by maximum flow, labels all blocks at once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import columns, pieces, record_batch

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.DOTALL,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = {"script", "style", "title", "noscript", "template", "iframe", "svg", "textarea", "select", "button", "object"}
# A slash that ends a tag, and not a value without quotes.
_SELF_CLOSED = re.compile(r"(?<!=)(?:^|[\s\"']|(?:^|[\s\"'])[^\s\"'=]+)/\Z")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold blocks; their names and classes say what is in them.
_CONTAINERS = {
    "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "dialog", "menu",
    "ul", "ol", "dl", "table", "blockquote", "figure", "details", "fieldset",
}
_BLOCKS = _CONTAINERS | _HEADINGS | {"p", "li", "dt", "dd", "tr", "pre", "hr", "figcaption", "address", "summary", "caption"}
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
# Of those, the ones that some sites put around a whole page.
_WRAPPING_TAGS = {"form", "dialog", "menu"}
_CONTENT_TAGS = {"article", "main"}
# Words in the classes, ids and roles of elements without content.
_BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "cta", "discussion", "footer", "gdpr",
    "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
    "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that name an article or a part of it.
_CONTENT_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
# A name with one of these tells of something elsewhere on the page: ``with-sidebar``.
_ELSEWHERE = {"with", "has", "no", "without"}
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SENTENCE_END = re.compile(r"[.!?:\u2026\u3002\uff01\uff1f][\"'\u00bb\u201c\u201d\u2019)\]]*\Z")

# What each feature of a block adds to the cost of calling it boilerplate, and
# the capacities of edges, in one unit.
_PLACES = {"boilerplate": -9.0, "named": -7.0, "content": 5.0, "likely": 1.5, "": 0.0}
_BESIDE_ARTICLE = -4.0
_ANY_BLOCK = -0.3
_PER_100_CHARS, _MOST_FOR_LENGTH = 1.0, 3.0
_SENTENCE = 0.6
_KINDS = {"h1": 2.5, "p": 0.6} | dict.fromkeys(_HEADINGS - {"h1"}, 0.4)
_MOSTLY_LINKS = -2.5
_NEXT_BLOCK = 0.4
_NEXT_PLACE = 0.1
_SAME_ELEMENT = 0.8


@dataclass
class _Element:
    """An element that holds blocks, and what its own tag and names say.

    ``chars``, ``heading`` and ``articles`` count what is inside: text outside
    links, whether the first ``h1`` is, and elements that say they are articles.
    """

    tag: str
    parent: _Element | None = None
    named: bool = False
    article: bool = False
    likely: bool = False
    chars: int = 0
    heading: bool = False
    articles: int = 0
    place: str = ""
    last_block: int = -1


@dataclass
class Block:
    text: str
    linked: int
    kind: str
    element: _Element
    edges: dict[int, float] = field(default_factory=dict)

    def cost(self, beside_article: bool) -> float:
        """What it costs to call the block boilerplate; negative: to call it content.

        ``beside_article`` says that the page has an article elsewhere, which
        speaks against all but its title.
        """
        size, place = len(self.text), self.element.place
        cost = _ANY_BLOCK + _PLACES[place] + _KINDS.get(self.kind, 0.0)
        cost += min(size / 100 * _PER_100_CHARS, _MOST_FOR_LENGTH)
        cost += _SENTENCE if _SENTENCE_END.search(self.text) else 0.0
        cost += _MOSTLY_LINKS if self.linked * 2 > size else 0.0
        return cost + (_BESIDE_ARTICLE if beside_article and place in ("", "likely") and self.kind != "h1" else 0.0)


def _names_boilerplate(words: set[str]) -> bool:
    """Whether a name says so: ``site-footer`` does; ``with-sidebar`` and ``entry-header`` do not."""
    said = words & _BOILERPLATE_WORDS
    return bool(said) and words.isdisjoint(_ELSEWHERE) and not (said == {"header"} and words & (_CONTENT_WORDS - {"main"}))


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names = [
        {word.lower() for word in _WORDS.findall(name)} for found in _NAMES.findall(attributes) for name in "".join(found).split()
    ]
    named = tag != "body" and any(map(_names_boilerplate, names))
    article = not named and (tag in _CONTENT_TAGS or any(words in ({"article"}, {"main"}) for words in names))
    likely = not named and any(words & _CONTENT_WORDS and words.isdisjoint(_ELSEWHERE) for words in names)
    return _Element(tag, parent, named, article, likely, articles=int(article))


def _place(elements: list[_Element]) -> None:
    """Decide for each element, parents first, what kind of place it is.

    The name of an element counts for nothing where it wraps the page: where
    all articles are inside or, on a page without any, the main heading and
    most of the text.
    """
    page = elements[0]
    for e in reversed(elements[1:]):
        e.parent.chars += e.chars
        e.parent.heading |= e.heading
        e.parent.articles += e.articles
    for e in elements[1:]:
        around = e.articles == page.articles if page.articles else e.heading and 2 * e.chars > page.chars
        above = e.parent.place
        tagged = e.tag in _BOILERPLATE_TAGS and not (around and e.tag in _WRAPPING_TAGS)
        if above == "boilerplate" or (tagged and not (e.tag == "header" and above == "content")):
            e.place = "boilerplate"
        elif above == "named" or (e.named and not around):
            e.place = "named"
        elif above == "content" or e.article:
            e.place = "content"
        else:
            e.place = "likely" if e.likely else above


def blocks(html: str) -> list[Block]:
    """The page's blocks in order, with edges to the blocks they stand near."""
    found: list[Block] = []
    elements = [_Element("")]
    stack = elements[:]
    text: list[str] = []
    at = linked = 0
    in_link = headed = False
    kind = ""

    def finish() -> None:
        nonlocal linked, headed
        words = " ".join("".join(text).split())
        if words:
            element = stack[-1]
            block = Block(words, linked, kind, element)
            if element.last_block >= 0:
                block.edges[element.last_block] = _SAME_ELEMENT
            element.last_block = len(found)
            element.chars += max(0, len(words) - linked)
            if kind == "h1" and not headed:
                element.heading = headed = True
            found.append(block)
        text.clear()
        linked = 0

    def read(end: int) -> None:
        nonlocal linked
        if end > at:
            text.append(unescape(html[at:end]))
            linked += len(text[-1]) if in_link else 0

    mark = _MARKUP.search(html)
    while mark:
        read(mark.start())
        at = mark.end()
        tag, closes = (mark["tag"] or "").lower(), mark["end"]
        if tag == "svg" and _SELF_CLOSED.search(mark["attributes"]):
            pass  # has no content, so nothing behind it is hidden
        elif tag in _HIDDEN and not closes:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
            text.append(" ")
        elif tag == "a":
            in_link = not closes
        elif tag in _BLOCKS:
            finish()
            kind = "" if closes else tag
            if tag in _CONTAINERS and closes:
                if tag in {e.tag for e in stack}:
                    while stack.pop().tag != tag:
                        pass
            elif tag in _CONTAINERS:
                stack.append(_opened(tag, mark["attributes"], stack[-1]))
                elements.append(stack[-1])
        elif tag in ("br", "td", "th", "img"):
            text.append(" ")
        mark = _MARKUP.search(html, at)
    read(len(html))
    finish()
    _place(elements)
    for i, (before, block) in enumerate(pairwise(found)):
        same = before.element.place == block.element.place
        block.edges[i] = block.edges.get(i, 0) + (_NEXT_BLOCK if same else _NEXT_PLACE)
    return found


def minimum_cut(costs: list[float], edges: list[dict[int, float]]) -> set[int]:
    """Nodes on the source's side of the minimum cut.

    A positive cost is capacity from the source, a negative one to the sink;
    ``edges[i]`` has the capacity, in both directions, from ``i`` to others.
    Flow is pushed from each node with supply to the nearest one with demand.
    A node from which no demand can be reached stays so: it is on the source's
    side and is not searched again.
    """
    room: list[dict[int, float]] = [{} for _ in costs]
    for i, near in enumerate(edges):
        for j, capacity in near.items():
            room[i][j] = room[i].get(j, 0) + capacity
            room[j][i] = room[j].get(i, 0) + capacity
    left, kept = list(costs), set()
    for start in range(len(costs)):
        while left[start] > 0 and start not in kept:
            came, queue, goal = {start: start}, deque([start]), -1
            while queue and goal < 0:
                i = queue.popleft()
                for j, capacity in room[i].items():
                    if capacity > 1e-12 and j not in came and j not in kept:
                        came[j] = i
                        if left[j] < 0:
                            goal = j
                            break
                        queue.append(j)
            if goal < 0:
                kept |= came.keys()
                break
            path = [goal]
            while path[-1] != start:
                path.append(came[path[-1]])
            path.reverse()
            flow = min(left[start], -left[goal], *(room[i][j] for i, j in zip(path, path[1:])))
            for i, j in zip(path, path[1:]):
                room[i][j] -= flow
                room[j][i] += flow
            left[start] -= flow
            left[goal] += flow
    return kept


def main_text(html: str) -> str:
    """The page's content, a line for each block."""
    found = blocks(html)
    chars = dict.fromkeys(_PLACES, 0)
    for b in found:
        chars[b.element.place] += len(b.text)
    beside = chars["content"] > chars[""] + chars["likely"]
    kept = minimum_cut([b.cost(beside) for b in found], [b.edges for b in found])
    return "\n".join(b.text for i, b in enumerate(found) if i in kept)


_TEXTS = columns("page_id long, url string, text string")


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text_column=2):
        texts = [main_text(h or "") for h in piece.column(2).to_pylist()]
        yield record_batch(_TEXTS, piece.column(0), piece.column(1), texts)


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row; the text is empty where a page has no content.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends.  NULL pages are empty ones.
    """
    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string")).mapInArrow(
        _extract, _TEXTS
    )
