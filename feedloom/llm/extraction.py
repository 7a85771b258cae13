"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Attributes: a quote opens a value only right after an equals sign, and only if it is closed.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{_ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|template|noscript|svg|title|textarea|iframe|select)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>"
    r"|<[!?][^>]*+>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？；：،؟]")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An opened tag that ends an open one of its kind, as their end tags may be left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PAGE_PARTS = frozenset("nav footer aside button menu dialog".split())
#: Tags and names that mean page furniture. A class, id or role counts if it holds such a word and else only vague ones.
_FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
_VAGUE = frozenset(
    "area bar block bottom box col column container content global inner item left list main outer page panel primary right "
    "secondary section site slot thread top unit wrap wrapper".split()
)
_MAIN = frozenset(("article", "main"))
_PAGE = frozenset(("html", "body"))
#: What the ratio of text in named furniture is multiplied by.
FURNITURE_SHARE = 1 / 16


@lru_cache(maxsize=4096)
def furniture_name(tag: str, names: str) -> str:
    """The kind of page furniture that a tag or one of its class, id and role names means: "header", "other" or ""."""
    kind = "other" if tag in _FURNITURE else ""
    for name in names.split():
        words = {w for w in re.split(r"[^a-z]+", name) if w} - _VAGUE
        if words == {"header"}:
            kind = kind or "header"
        elif words and words - {"header"} <= _FURNITURE:
            kind = "other"
    return kind


class Element:
    """An open tag of a page, with what its text counts as."""

    __slots__ = ("furniture", "headline", "link", "main", "named", "out", "parent", "path", "size", "tag")

    def __init__(self, tag: str, names: str, parent: Element | None):
        self.tag, self.parent, self.size = tag, parent, 0
        self.path = f"{parent.path if parent else ''}/{tag}{'.' + names if names else ''}"
        self.main = tag in _MAIN or parent is not None and parent.main
        self.link = tag == "a" or parent is not None and parent.link
        self.out = tag in _PAGE_PARTS or tag == "header" and not self.main or parent is not None and parent.out
        kind = "" if tag in _PAGE else furniture_name(tag, names)
        self.named = kind == "other" or kind == "header" and not self.main
        self.headline = tag == "h1"
        self.furniture = False


class Node(NamedTuple):
    """A run of text with its block in page order and the innermost element around it."""

    block: int
    text: str
    element: Element

    @property
    def path(self) -> tuple[str, bool]:
        """The root-to-leaf tag path, and whether it is in furniture."""
        return self.element.path, self.element.furniture


def text_nodes(html: str) -> list[Node]:
    """The texts of a page in their elements, without scripts, styles, comments, navigation and footers.

    An element named like furniture counts as such unless it holds most of the page's text or a headline (h1).
    """
    stack = [Element("html", "", None)]
    elements = [*stack]
    nodes: list[Node] = []
    block = at = 0

    def say(text: str) -> None:
        if text and not stack[-1].out:
            nodes.append(Node(block, unescape(text), stack[-1]))

    for m in _PIECE.finditer(html):
        say(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in _INLINE:
            block += 1
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in _VOID or m[4].endswith("/") and tag not in _INLINE and tag not in ("p", "div"):
            continue
        ends = _CLOSES.get(tag, ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends or stack[i].tag == "p" and tag not in _INLINE:
                del stack[i:]
                break
            if stack[i].tag not in _INLINE and stack[i].tag not in ends:
                break
        names = " ".join(filter(None, (x for n in _NAMES.findall(m[4]) for x in n))).lower() if "=" in m[4] else ""
        stack.append(Element(tag, names, stack[-1]))
        elements.append(stack[-1])
    say(html[at:])
    for n in nodes:
        n.element.size += len(n.text.strip())
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.headline |= e.headline
    for e in elements[1:]:
        e.furniture = e.parent.furniture or e.named and not e.headline and 2 * e.size <= elements[0].size
    return nodes


def _with_gaps(nodes: list[Node], kept: list[bool]) -> list[bool]:
    """Keep as well what belongs to the containers of kept texts, such as short list items and table cells.

    All that lies between kept texts of one container stays. So does what comes
    before or after them, apart from blocks of links, if they are most of the
    container's text and it isn't the whole page. Furniture never does.
    """
    spans: dict[Element, list[int]] = {}
    for i, n in enumerate(nodes):
        if kept[i]:
            e = n.element
            while e.tag in _INLINE and e.parent:
                e = e.parent
            for holder in filter(None, (e, e.parent)):
                span = spans.setdefault(holder, [i, i, 0])
                span[1] = i
                span[2] += len(n.text.strip())
    told = {n.block for n in nodes if not n.element.link}
    out = [*kept]
    for i, n in enumerate(nodes):
        e = None if kept[i] or n.element.furniture else n.element
        while e and not out[i]:
            if e in spans:
                first, last, size = spans[e]
                out[i] = first < i < last or e.tag not in _PAGE and 2 * size > e.size and n.block in told
            e = e.parent
    return out


def main_text(html: str | None, share: float = 0.4) -> str:
    """The article of a page, its blocks in page order joined by one space.

    For each tag path, text length and punctuation per node are fused into one
    ratio; ratios are smoothed over neighbouring nodes, so that a heading counts
    with its paragraphs, and paths that reach ``share`` of the page's best are
    kept, with the short texts that belong to them. Names of page furniture lower
    a path's ratio. Where the page marks its main element, a path inside counts
    fourfold and nothing outside is kept.
    """
    every = text_nodes(html or "")
    nodes = [n for n in every if not n.text.isspace()]
    main = any(n.element.main for n in nodes)
    if main:
        nodes = [n for n in nodes if n.element.main]
    if not nodes:
        return ""
    paths = [n.path for n in nodes]
    size: dict[tuple[str, bool], list[int]] = defaultdict(lambda: [0, 0, 0])
    for n, p in zip(nodes, paths, strict=True):
        s = size[p]
        s[0] += 1
        s[1] += len(n.text)
        s[2] += len(_PUNCTUATION.findall(n.text))
    ratio = {p: math.log1p(length / k) + math.log1p(marks / k) for p, (k, length, marks) in size.items()}
    own = [ratio[p] for p in paths]
    smooth: dict[tuple[str, bool], float] = defaultdict(float)
    for i, p in enumerate(paths):
        near = own[max(0, i - 1) : i + 2]
        smooth[p] += (own[i] + sum(near) / len(near)) / 2 / size[p][0] * (FURNITURE_SHARE if p[1] else 1)
    best = max(smooth.values())
    kept = _with_gaps(nodes, [smooth[p] * (4 if main else 1) >= share * best for p in paths])
    chosen = {id(n) for n, k in zip(nodes, kept, strict=True) if k}
    blocks: dict[int, list[str]] = defaultdict(list)
    for n in every:
        if id(n) in chosen or n.text.isspace():
            blocks[n.block].append(n.text)
    return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def extracted(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``html`` replaced by the page's main text, named ``text``.

    A null or empty page and one without an article have an empty text. Pages may be of any
    length; each is held in memory by one task.
    """
    others = [c for c in pages.columns if c not in (html, text)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([main_text(x.as_py()) for x in b.column(b.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], names=[*b.schema.names[:-1], text])

    rows = pages.select(*others, html)
    schema = rows.drop(html).schema.add(text, "string")
    return rows.mapInArrow(read, schema)
