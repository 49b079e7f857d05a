"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. A classifier over a block's containers, links and length says
what it costs to call it content or boilerplate. These costs are edges to the two terminals of a
graph; neighbours on the page and in the element tree are tied together, so that a short paragraph
follows its article. The cheapest labelling is the minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*|[^>]*)>""", re.DOTALL)
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "template", "noscript", "svg", "head", "title", "textarea", "select", "button", "iframe", "object", "canvas"}
RAW = {"script", "style", "textarea", "title", "iframe"}
EMPTY = {"br", "hr", "img", "meta", "link", "input", "wbr", "source", "col", "area", "base", "embed", "track"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
#: Elements, and parts of class, id and role names, that hold boilerplate or the article.
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "privacy", "promo", "related", "replies", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
CONTENT_TAGS = {"article", "main"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
#: Log-odds of the classifier, and the ties between neighbours.
IN_BOILERPLATE, IN_CONTENT, START, PER_LENGTH, LINKED = -8.0, 4.0, -1.0, 0.5, -4.0
ADJACENT, SIBLINGS = 0.4, 0.4


class Block:
    def __init__(self, holder: int, odds: float):
        self.holder, self.odds, self.parts, self.linked = holder, odds, [], 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _kind(tag: str, attributes: str) -> float:
    """The log-odds that an element adds for what it holds."""
    names = {p.lower() for _, value in ATTRIBUTE.findall(attributes) for p in NAME_PART.findall(value)}
    if tag in BOILERPLATE_TAGS or names & BOILERPLATE_NAMES and tag not in ("html", "body", *CONTENT_TAGS):
        return IN_BOILERPLATE
    return IN_CONTENT if tag in CONTENT_TAGS or names & CONTENT_NAMES else 0.0


def blocks(page: str) -> list[Block]:
    """Runs of text between block elements, with the classifier's log-odds for their containers."""
    page = UNFINISHED.sub("", page)
    stack: list[tuple] = [("", 0, START, False)]  # tag, number, log-odds, hidden
    found, number, place, linked = [Block(0, START)], 0, 0, 0

    def read(until: int) -> None:
        if place < until and not stack[-1][3]:
            text = html.unescape(page[place:until])
            found[-1].parts.append(text)
            if linked:
                found[-1].linked += len(text)

    match = TAG.search(page)
    while match:
        read(match.start())
        place, tag = match.end(), (match[2] or "").lower()
        if tag in ("br", "hr"):
            found[-1].parts.append(" ")
        elif tag and tag not in EMPTY:
            if match[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif not match[3].endswith("/") or tag not in UNSEEN:
                if tag in ("p", "li") and any(x[0] == tag for x in stack[-3:]) and stack[-1][0] not in ("ul", "ol"):
                    while stack.pop()[0] != tag:  # ends where the next one begins
                        pass
                number += 1
                own = _kind(tag, match[3])
                odds = min(stack[-1][2], stack[-1][2] + own) if own < 0 or stack[-1][2] <= IN_BOILERPLATE / 2 else max(stack[-1][2], START + own)
                stack.append((tag, number, odds, stack[-1][3] or tag in UNSEEN))
                if tag in RAW:
                    end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, place)
                    place = end.start() if end else len(page)
            linked = any(x[0] == "a" for x in stack) if tag == "a" or match[1] else linked
            if tag not in INLINE:
                holder = next(x for x in reversed(stack) if x[0] not in INLINE and x[0] not in ("p", "li"))
                found.append(Block(holder[1], next(x[2] for x in reversed(stack) if x[0] not in INLINE)))
        match = TAG.search(page, place)
    read(len(page))
    return [b for b in found if b.parts and not "".join(b.parts).isspace() and any(b.parts)]


def minimum_cut(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node is tied to the source by its log-odds if they are positive, else to the sink.
    """
    source, sink = len(odds), len(odds) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(odds) + 2)]
    for node, value in enumerate(odds):
        a, b = (source, node) if value > 0 else (node, sink)
        room[a][b], room[b][a] = abs(value), 0.0
    for a, b, weight in ties:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink not in came:
            return [node in came for node in range(len(odds))]
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The main text of one page; empty for NULL, empty and text-free pages."""
    found = blocks(page or "")
    texts = [b.text() for b in found]
    odds = [b.odds + PER_LENGTH * math.log1p(len(t) / 20) + LINKED * min(1, b.linked / max(1, len(t))) * (b.odds < IN_CONTENT / 2) for b, t in zip(found, texts)]
    ties, last = [(i, i + 1, ADJACENT) for i in range(len(found) - 1)], {}
    for number, block in enumerate(found):
        if block.holder in last:
            ties.append((last[block.holder], number, SIBLINGS))
        last[block.holder] = number
    return " ".join(t for t, kept in zip(texts, minimum_cut(odds, ties)) if kept and t)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the page's HTML."""
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(t.as_py()) for t in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])

    chosen = pages.select(*kept, html_col)
    return chosen.mapInArrow(extract, chosen.drop(html_col).withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
