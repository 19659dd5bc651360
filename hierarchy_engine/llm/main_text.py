"""The main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text regions. Each region has a cost for either label,
from its place in the document, the names on its elements, its length and its
share of link text. Neighbours and regions under one parent are tied to each
other by smoothness costs. The cheapest labelling of a page is a minimum cut of
this graph, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page. Those of the first kind hold no elements: unclosed, they run to its end.
_RAW = "script|style|title|textarea|iframe"
_HIDDEN = "noscript|template|select|button|svg|object|math"
# A quote opens a value only after the equals sign; elsewhere it is an ordinary character.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.S | re.I,
)
_HIDDEN_TAGS = re.compile(rf"<!--.*?(?:-->|\Z)|<script(?=[\s/>]).*?</script\s*>|<(/?)({_HIDDEN})(?=[\s/>])({_ATTRIBUTES})>", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("head nav footer aside form menu dialog".split())
_BODY = frozenset("article main".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote figcaption dd dt".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in names that mark boilerplate wherever they stand, and words that also name parts of an article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|respond|sidebar|nav(?:bar|igation)?|breadcrumbs?|pagination|pager|masthead|toolbar|widget|complementary|contentinfo)"
    r"(?:$|[\s_-])",
    re.I,
)
_DOUBTFUL_NAMES = re.compile(
    r"(?:^|[\s_-])(?:header|footer|related|recommended|search|login|menu|replies|share|sharing|social)(?:$|[\s_-])", re.I
)
# "with-sidebar" describes what stands beside an element, not the element.
_BESIDE = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|without|no)[_-][^\s_-]+", re.I)
_BODY_NAMES = re.compile(r"(?:^|[\s_-])(?:article(?:-?body)?|main|content|post|entry|story)(?:$|[\s_-])", re.I)


@dataclass
class _Element:
    name: str
    place: float  # evidence for content (above 0) or boilerplate (below 0) from here upwards
    number: int


@dataclass
class Region:
    """Neighbouring texts of one kind of element under one parent."""

    parent: int
    name: str
    place: float
    texts: list[str] = field(default_factory=list)
    size: int = 0
    linked: int = 0


def _place(name: str, attributes: str, above: float) -> float:
    """Sure boilerplate stays so all the way down. A doubtful name only lowers the evidence, and the text decides."""
    if above <= -12:
        return above
    if name in _ASIDE or (name == "header" and above <= 0):
        return -12.0
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    names = _BESIDE.sub("", names)
    if name in _BODY:
        return 6.0
    if not names or name in ("body", "html") or name in _HEADINGS:
        return above
    if _ASIDE_NAMES.search(names):
        return -12.0
    if above == 0 and _BODY_NAMES.search(names):
        above = 6.0
    return above - 6.0 if _DOUBTFUL_NAMES.search(names) else above


def _is_empty(name: str, attributes: str) -> bool:
    """Whether a tag is a whole element: only drawings and formulas can end in their own tag."""
    return name in ("svg", "math") and attributes.endswith("/")


def _hidden_ends(page: str) -> dict[int, int]:
    """Where each hidden element that is closed starts and ends; an unclosed one hides nothing."""
    opened: dict[str, list[int]] = {}
    ends: dict[int, int] = {}
    for tag in _HIDDEN_TAGS.finditer(page):
        name = (tag[2] or "").lower()
        if tag[1]:
            if opened.get(name):
                ends[opened[name].pop()] = tag.end()
        elif name and not _is_empty(name, tag[3]):
            opened.setdefault(name, []).append(tag.start())
    return ends


def regions(page: str) -> list[Region]:
    """The text regions of a page in order. White space is one space, character references are decoded."""
    found: list[Region] = []
    stack = [_Element("", 0.0, 0)]
    pieces: list[str] = []
    linked = count = at = 0

    def close_text() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            k = len(stack) - 1
            while k and stack[k].name in _INLINE:
                k -= 1
            own, parent = stack[k], stack[max(0, k - 1)].number
            last = found[-1] if found else None
            if last is None or (last.parent, last.name, last.place) != (parent, own.name, own.place):
                last = Region(parent, own.name, own.place)
                found.append(last)
            last.texts.append(text)
            last.size += len(text)
            last.linked += min(linked, len(text))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if any(e.name == "a" for e in stack[-3:]):
                linked += len(text)

    hidden = _hidden_ends(page)
    while tag := _MARKUP.search(page, at):
        add(page[at : tag.start()])
        at = hidden.get(tag.start(), tag.end())
        name = (tag[3] or "").lower()
        if not name or tag.start() in hidden or _is_empty(name, tag[4]):
            continue
        if name in _INLINE and name not in _VOID:
            if tag[2]:
                if stack[-1].name == name:
                    stack.pop()
            else:
                count += 1
                stack.append(_Element(name, _place(name, tag[4], stack[-1].place), count))
            continue
        if name in _VOID:
            pieces.append(" ")
            continue
        close_text()
        if tag[2]:
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if open_at:
                del stack[open_at:]
            continue
        # A new block ends an open paragraph, and a list item or cell ends the one before it.
        ends = ("p",) if name not in ("li", "td", "th", "tr", "dd", "dt", "option") else ("p", name)
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].name in ends:
                del stack[k:]
                break
            if stack[k].name not in _INLINE:
                break
        count += 1
        stack.append(_Element(name, _place(name, tag[4], stack[-1].place), count))
    add(page[at:])
    close_text()
    return found


def _evidence(region: Region) -> float:
    """Cost of calling the region boilerplate, less the cost of calling it content."""
    links = region.linked / region.size
    prose = 2.0 if region.name in _PROSE else 0.0
    return region.place + prose + min(3.0, region.size / 100) - 1.5 - 6.0 * links


def minimum_cut(sources: list[float], sinks: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut.

    ``sources`` and ``sinks`` are capacities from the source and to the sink,
    ``ties`` capacities in both directions. Each round fills all shortest paths
    at once. Most ties join neighbours, so a page takes few rounds.
    """
    n = len(sources)
    source, sink = n, n + 1
    ends: list[int] = []  # edge e leads to ends[e], and e ^ 1 leads back
    left: list[float] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def join(i: int, j: int, there: float, back: float) -> None:
        edges[i].append(len(ends))
        edges[j].append(len(ends) + 1)
        ends.extend((j, i))
        left.extend((there, back))

    for i, (a, b) in enumerate(zip(sources, sinks)):
        join(source, i, a, 0.0)
        join(i, sink, b, 0.0)
    for i, j, weight in ties:
        join(i, j, weight, weight)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            i = queue.popleft()
            for e in edges[i]:
                if left[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[i] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        i = source
        while True:
            if i == sink:
                least = min(left[e] for e in path)
                for e in path:
                    left[e] -= least
                    left[e ^ 1] += least
                full = next(k for k, e in enumerate(path) if left[e] <= 1e-9)
                i = ends[path[full] ^ 1]
                del path[full:]
            while tried[i] < len(edges[i]):
                e = edges[i][tried[i]]
                if left[e] > 1e-9 and level[ends[e]] == level[i] + 1:
                    break
                tried[i] += 1
            if tried[i] < len(edges[i]):
                path.append(e)
                i = ends[e]
            elif i == source:
                break
            else:
                i = ends[path.pop() ^ 1]
                tried[i] += 1


def main_text(page: str | None) -> str:
    """The content regions of a page, joined by one space; empty if there are none."""
    found = regions(page or "")
    evidence = [_evidence(r) for r in found]
    ties, last_of = [], {}
    for i, region in enumerate(found):
        if i:
            # A heading belongs to what it stands above.
            ties.append((i - 1, i, 2.0 if found[i - 1].name in _HEADINGS else 0.5))
        if region.parent in last_of:
            ties.append((last_of[region.parent], i, 2.0))
        last_of[region.parent] = i
    content = minimum_cut([max(0.0, e) for e in evidence], [max(0.0, -e) for e in evidence], ties)
    return " ".join(text for region, kept in zip(found, content) if kept for text in region.texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null, empty or text-free page gives an empty text. Repeated rows each give one.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
