"""Main text of raw web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A classifier says how much each block looks like content
or boilerplate; that is the cost of labelling it otherwise. Neighbouring blocks, and blocks
next to each other under one parent element, pay when their labels differ. The cheapest
labelling of all blocks together is a minimum cut, found with maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.words import text_slices
from replyscope.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL,
)
# A whole attribute, so that nothing inside a value is taken for a name.
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

# Elements without a text of their own, up to their end tag.
UNREAD = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object"}
# Those whose content is never markup: without an end tag they reach to the end of the page.
RAW = {"script", "style", "title", "textarea", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements and names of classes, ids and roles that speak for or against the text inside.
BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog", "head"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
BOILERPLATE_NAMES = {
    "comment", "comments", "complementary", "contentinfo", "disqus", "popup", "promo", "promotion", "recommended", "related",
    "replies", "sponsor", "sponsored", "widget",
}
# These also name what a wrapper has beside its text, as in "has-sidebar".
LAYOUT_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer",
    "form", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "search", "share",
    "sharing", "sidebar", "social", "subscribe", "toolbar",
}

# Evidence, in log odds of being content.
INSIDE_CONTENT, INSIDE_LAYOUT, INSIDE_BOILERPLATE, HIDDEN = 4.0, -5.5, -6.0, -8.0
START, PER_CHARACTER, MOST_FOR_LENGTH, ALL_LINKS = -1.0, 1 / 60, 3.0, -4.0
# Costs of different labels for neighbours on the page, and for neighbours under one parent.
NEIGHBOURS, SIBLINGS = 0.4, 0.6


@dataclass
class Element:
    """An open element: what it and its ancestors say about the text inside."""

    tag: str
    parent: int
    number: int
    context: float
    linked: bool


@dataclass
class Block:
    """A block's text, its log odds of being content, and its parent element."""

    text: str
    evidence: float
    parent: int


def _context(tag: str, rest: str, outer: float) -> float:
    """Evidence for text in an element; the innermost element that says anything decides."""
    names: set[str] = set()
    for name, *values in ATTRIBUTE.findall(rest) if rest else ():
        name, value = name.lower(), "".join(values).lower()
        if name in ("hidden", "aria-hidden"):
            if value != "false":
                return HIDDEN
        elif name in ("class", "id", "role"):
            names.update(re.split(r"[^a-z]+", value))
    if outer == HIDDEN:
        return HIDDEN
    if tag in ("html", "body"):
        # Their names tell what else is on the page; a body also ends a head left open.
        return INSIDE_CONTENT if names & CONTENT_NAMES else 0.0
    if tag == "main":
        return INSIDE_CONTENT
    if tag in BOILERPLATE_TAGS or names & BOILERPLATE_NAMES or (tag == "header" and outer <= 0):
        return INSIDE_BOILERPLATE
    # Within boilerplate an article is a teaser, but not within a wrapper that only names the layout.
    if tag == "article" and outer > INSIDE_BOILERPLATE:
        return INSIDE_CONTENT
    if tag == "form" or names & LAYOUT_NAMES:
        return min(outer, INSIDE_LAYOUT)
    return INSIDE_CONTENT if outer >= 0 and names & CONTENT_NAMES else outer


def page_blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text in page order."""
    blocks: list[Block] = []
    stack = [Element("", -1, 0, 0.0, False)]
    opened: Counter = Counter()
    endless: set[str] = set()  # elements without a further end tag on the page
    parts: list[str] = []
    linked, at, count = 0, 0, 0

    def take(text: str) -> int:
        if text:
            parts.append(unescape(text))
        return len(text) if stack[-1].linked else 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            share = min(1.0, linked / len(text))
            evidence = START + min(MOST_FOR_LENGTH, len(text) * PER_CHARACTER) + ALL_LINKS * share
            owner = next(e for e in reversed(stack) if e.tag not in INLINE)
            blocks.append(Block(text, evidence + owner.context, owner.parent))
        parts.clear()
        linked = 0

    def pop(tag: str) -> None:
        while opened[tag]:
            last = stack.pop()
            opened[last.tag] -= 1
            if last.tag == tag:
                return

    while m := MARKUP.search(html, at):
        linked += take(html[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if m["end"]:
            pop(tag)
        elif tag in UNREAD:
            if tag in endless or (tag == "svg" and m["rest"].endswith("/")):
                continue
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            if end:
                at = end.end()
            elif tag in RAW:
                at = len(html)
            else:
                endless.add(tag)
        elif tag not in VOID and not m["rest"].endswith("/"):
            if tag not in INLINE:
                pop("p")  # a paragraph ends where the next block begins
            top = stack[-1]
            count += 1
            context = _context(tag, m["rest"], top.context)
            stack.append(Element(tag, top.number, count, context, top.linked or tag == "a"))
            opened[tag] += 1
    linked += take(html[at:])
    close()
    return blocks


def minimum_cut(evidence: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes at the least total cost: ``|evidence|`` for going against it, and each link whose ends differ.

    Nodes whose evidence outweighs all their links are settled first, and their links become
    evidence for their neighbours. Maximum flow decides the rest.
    """
    weight = list(evidence)
    near: list[dict[int, float]] = [{} for _ in weight]
    for a, b, cost in links:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    label: list[bool | None] = [None] * len(weight)
    queue = deque(range(len(weight)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(weight[i]) >= sum(near[i].values()):
            label[i] = weight[i] > 0
            for j, cost in near[i].items():
                weight[j] += cost if label[i] else -cost
                del near[j][i]
                queue.append(j)
            near[i] = {}
    left = [i for i, known in enumerate(label) if known is None]
    # Flow runs from nodes with evidence for content, over links, to nodes with evidence against.
    sources = [i for i in left if weight[i] > 0]
    while True:
        came: dict[int, int] = {i: i for i in sources if weight[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    if weight[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(-weight[end], weight[path[-1]], *(near[a][b] for a, b in steps))
        weight[end] += flow
        weight[path[-1]] -= flow
        for a, b in steps:
            near[a][b] -= flow
            near[b][a] += flow
    for i in left:
        label[i] = i in came
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """The content blocks of a page joined by one blank; empty for a null or empty page."""
    blocks = page_blocks(html) if html else []
    links, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            links.append((i - 1, i, NEIGHBOURS))
        if block.parent in latest:
            links.append((latest[block.parent], i, SIBLINGS))
        latest[block.parent] = i
    labels = minimum_cut([b.evidence for b in blocks], links)
    return " ".join(b.text for b, content in zip(blocks, labels) if content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    A null or empty page, or one without content, has an empty text. Repeated rows and rows
    without an id are answered each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
                )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(read_table(spark, base, "pages"))
