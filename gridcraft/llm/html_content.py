"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is a list of text blocks.  A linear classifier weighs what speaks for or against
each block: the elements around it, words in their class and id, its length and its share
of link text.  The weight becomes the block's capacity to the source (content) or the sink
(boilerplate).  Neighbouring blocks, and blocks next to each other in the same container,
are tied by smaller capacities.  The minimum cut then drops single odd blocks to the side
of their surroundings, while clear ones keep their own.

Wrappers are often named after what they hold besides the article ("has-sidebar"), and some
sites put the whole page into a form.  So a name or form tag says nothing about an element
that holds the page's main element: the article or similar with the most text of its own or,
on pages without one, whatever holds more than half of the text.

Scripts, styles, comments, titles and form fields are no text.  White space inside a block
becomes one blank, character references are decoded, and blocks are joined by an empty
line.  Nothing else is dropped or cut.  Null and empty pages, and pages without content,
give an empty text; broken markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text.
SILENT = "script|style|noscript|template|svg|iframe|select|textarea|title|object|canvas|button"
#: Those that "/>" leaves empty.  The others hold plain text, in which only an end tag counts.
EMPTIED = "noscript|template|svg|select|object|canvas|button"
#: Elements that end a block.
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                  "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
                  "thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What an element says about the text in it.
TAG_WEIGHT = {"article": 3.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0, "dialog": -8.0,
              "header": -8.0}
CONTENT_NAMES = frozenset("article content entry main post story text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promoted promotion recommended related replies reply search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription teaser toolbar widget".split())
CONTENT_WEIGHT, BOILERPLATE_WEIGHT = 2.0, -8.0
#: Bias, weight of each word up to a full paragraph, of a full link share, of a heading.
BIAS, WORD_WEIGHT, PARAGRAPH_WORDS, LINK_WEIGHT, HEADING_WEIGHT = -1.0, 0.06, 50, -3.0, 0.5
NEXT_TIE, CONTAINER_TIE = 0.4, 0.4

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{EMPTIED})(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    rf"|<(?P<silent>{SILENT})(?=[\s/>])[^>]*>.*?(?:</(?P=silent)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*>|(?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Element:
    tag: str
    number: int
    above: int
    names: frozenset[str] = frozenset()
    size: int = 0       # characters of text in it, without links
    good: float = 0.0
    bad: float = 0.0


@dataclass(slots=True)
class Block:
    text: str
    container: int
    inside: int
    weight: float
    link_share: float


@dataclass(slots=True)
class _Reader:
    """Collects the elements and blocks of a page."""
    elements: list[Element] = field(default_factory=lambda: [Element("", 0, 0)])
    open: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def __post_init__(self) -> None:
        self.open.append(self.elements[0])

    def flush(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            words, links = text.count(" ") + 1, min(1.0, self.linked / len(text))
            weight = BIAS + WORD_WEIGHT * min(words, PARAGRAPH_WORDS)
            weight += HEADING_WEIGHT * any(e.tag in ("h1", "h2", "h3", "h4") for e in self.open[-2:])
            container = next(e for e in reversed(self.open) if e.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "a", "b", "span"))
            self.open[-1].size += round(len(text) * (1 - links))
            self.blocks.append(Block(text, container.number, self.open[-1].number, weight, links))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK:
            self.flush()
            self._end_implied("li" if tag == "li" else "p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names: frozenset[str] = frozenset()
        if "=" in attributes and tag not in ("html", "body", "a"):
            names = frozenset(n for found in _NAMES.findall(attributes) for n in _NAME_PARTS.findall("".join(found).lower()))
        self.elements.append(Element(tag, len(self.elements), self.open[-1].number, names))
        self.open.append(self.elements[-1])

    def _end_implied(self, tag: str) -> None:
        """A new paragraph or list item ends an open one of the same container."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in BLOCK:
                return

    def end(self, tag: str) -> None:
        if tag in BLOCK:
            self.flush()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if tag not in BLOCK and self.open[at].tag in BLOCK:
                return

    def text(self, text: str) -> None:
        self.parts.append(text)
        if any(e.tag == "a" for e in self.open[-3:]):
            self.linked += len(text)


def _around_main(elements: list[Element]) -> set[int]:
    """The main element and those around it."""
    for e in reversed(elements[1:]):
        elements[e.above].size += e.size
    main = [e for e in elements if (e.tag in ("article", "main") or e.names & CONTENT_NAMES) and not e.names & BOILERPLATE_NAMES]
    at = max(main, key=lambda e: e.size, default=None)
    if at is None or not at.size:
        at = next(e for e in reversed(elements) if 2 * e.size > elements[0].size or not e.number)
    around = {0}
    while at.number:
        around.add(at.number)
        at = elements[at.above]
    return around


def weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Add to each block's weight what the elements around it say."""
    around = _around_main(elements)
    for e in elements[1:]:
        above = elements[e.above]
        weight = TAG_WEIGHT.get(e.tag, 0.0)
        if e.tag == "header" and above.good or weight < 0 and e.number in around:  # an article's own heading, or a wrapper
            weight = 0.0
        good, bad = above.good + max(weight, 0.0), min(above.bad, weight)
        if e.names & BOILERPLATE_NAMES and e.number not in around and not (e.tag in ("article", "main") or e.names & CONTENT_NAMES and above.good):
            bad = min(bad, BOILERPLATE_WEIGHT)
        elif e.names & CONTENT_NAMES:
            good += CONTENT_WEIGHT
        e.good, e.bad = min(good, 5.0), bad
    for block in blocks:
        e = elements[block.inside]
        block.weight += (e.bad or e.good) + LINK_WEIGHT * block.link_share * (0.5 if e.good >= CONTENT_WEIGHT else 1)


def page_blocks(html: str) -> list[Block]:
    reader, markup = _Reader(), html.rfind(">") + 1
    for token in _TOKEN.finditer(html, 0, markup):
        if token["text"]:
            reader.text(token["text"])
        elif token["tag"]:
            (reader.end(token["tag"].lower()) if token["end"] else reader.start(token["tag"].lower(), token["attributes"]))
    reader.text(html[markup:].partition("<")[0])
    reader.flush()
    weigh(reader.elements, reader.blocks)
    return reader.blocks


def content_side(weights: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source side of the minimum cut.

    A positive weight is a node's capacity from the source, a negative one to the sink.
    Flow runs along shortest paths from nodes with supply left to nodes with demand left.
    """
    links: list[dict[int, float]] = [{} for _ in weights]
    for a, b, capacity in ties:
        links[a][b] = links[a].get(b, 0.0) + capacity
        links[b][a] = links[b].get(a, 0.0) + capacity
    left = list(weights)
    while True:
        before: dict[int, int] = {n: -1 for n, w in enumerate(left) if w > 1e-9}
        queue, pushed, cut_off = deque(before), False, set()
        while queue:
            node = queue.popleft()
            if (above := before[node]) >= 0 and (above in cut_off or links[above][node] <= 1e-9):
                cut_off.add(node)  # a path found since has used up the way here
                continue
            for other, capacity in links[node].items():
                if capacity <= 1e-9 or other in before:
                    continue
                before[other] = node
                queue.append(other)
                if left[other] < -1e-9:
                    path = [other]
                    while before[path[-1]] >= 0:
                        path.append(before[path[-1]])
                    flow = min(left[path[-1]], -left[other], *(links[b][a] for a, b in zip(path, path[1:])))
                    if flow > 1e-9:
                        pushed = True
                        left[path[-1]] -= flow
                        left[other] += flow
                        for a, b in zip(path, path[1:]):
                            links[b][a] -= flow
                            links[a][b] += flow
        if not pushed:
            return [n in before for n in range(len(weights))]


def main_text(html: str | None) -> str:
    blocks = page_blocks(html or "")
    ties, last = [], {}
    for n, block in enumerate(blocks):
        if n:
            ties.append((n - 1, n, NEXT_TIE))
        if block.container in last:
            ties.append((last[block.container], n, CONTAINER_TIE))
        last[block.container] = n
    content = content_side([b.weight for b in blocks], ties)
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract(html: Column) -> Column:
    """The main text of a page."""
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return text(html)
