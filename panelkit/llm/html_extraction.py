"""Main text of web pages, found by consensus among the pages of a host.

Pages of one host share a template, so the element holding the article has the same place on all of
them. Each page scores its ``article`` and ``main`` elements by how much running text they hold, or, if it
has none that matter, names the smallest container of all its running text; the scores are added up per
host and generalised path (tag names with classes, digits removed), and every page is then cut at its
host's best path. A page without any of its host's best paths uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelkit.storage import materialize

# A comment, a self-closed drawing, a raw-text element with its content, or a tag; attribute values may hold '>'.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that never hold article text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
# Class, id or role words of menus, page furniture, notices, adverts and reader comments.
_FURNITURE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "replies",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Words that only say how a piece of furniture is laid out, as in "comments-area".
_LAYOUT = {
    "area", "bar", "block", "box", "buttons", "container", "form", "inner", "item", "items", "links", "list", "outer",
    "posts", "section", "signup", "slot", "unit", "widget", "wrapper",
}
# Sections of an article have ids made from their headings too, so only these words tell them.
_SECTIONS = {"ad", "ads", "advert", "advertisement", "comment", "comments", "disqus", "newsletter", "replies"}
# Elements of the text itself: their ids are anchors made from headings, such as "related-work".
_TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
# The article's own header, which holds its title.
_OWN_HEADER = re.compile(r"\b(?:article|entry|post|story)[-_]+header\b")
# Words from which on a block is running text rather than a stray line such as a copyright mark.
_RUNNING = 8
_CONTAINERS = {"article", "main", "section", "div", "td", "body", "html"}
# Elements inside a line of text; all others end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# A start tag of the key closes an open element of the value, up to the nearest container.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
} | {
    tag: {"p"}
    for tag in ("p", "div", "article", "section", "main", "ul", "ol", "dl", "table", "pre", "blockquote", "header", "footer", "nav", "aside", "form", "h1", "h2", "h3", "h4", "h5", "h6", "hr")
}
_BREAKS_SEARCH = _CONTAINERS | {"ul", "ol", "table", "dl"}


def _names_furniture(tag: str, names: list[tuple[str, str]], within: bool) -> bool:
    """Whether class, id or role mark page furniture. One listed word in a name is enough outside an article;
    ``within`` one, where names also speak of its subject, the others must be layout words."""
    for kind, value in names:
        if kind == "id" and tag in _TEXT:
            continue
        if kind == "class":
            value = _OWN_HEADER.sub("", value)
        listed = _SECTIONS if kind == "id" and tag == "section" else _FURNITURE
        if within:
            listed = listed - {"header"}
        whole = kind != "role" and (within or (kind == "id" and tag == "section"))
        for name in value.split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & listed and (not whole or words <= listed | _LAYOUT):
                return True
    return False


class _Element:
    """An open element. ``block`` is the place in the stack of the innermost element that is no part of a line."""

    __slots__ = ("tag", "path", "skipped", "within", "block")

    def __init__(self, tag: str, attributes: str, parent: _Element | None, place: int):
        self.tag = tag
        names = [(k.lower(), (a or b or c).lower()) for k, a, b, c in _NAMES.findall(attributes)] if attributes else []
        classes = " ".join(v for k, v in names if k == "class").split()
        self.within = bool(parent and (parent.within or parent.tag == "article"))
        self.block = parent.block if parent and tag in _INLINE else place
        furniture = tag in _ASIDE or (tag == "header" and not self.within)
        furniture = furniture or (tag not in ("html", "body", "article", "main") and _names_furniture(tag, names, self.within))
        self.skipped = furniture or bool(parent and parent.skipped)
        step = ".".join([tag, *sorted({re.sub(r"\d+", "", c) for c in classes})])
        self.path = f"{parent.path}>{step}" if parent and tag in _CONTAINERS else parent.path if parent else step


class _Stack(list):
    """The open elements, and where each tag stands among them, so that no end tag searches them all."""

    def __init__(self) -> None:
        super().__init__([_Element("html", "", None, 0)])
        self.places: dict[str, list[int]] = defaultdict(list)

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def open(self, tag: str, attributes: str) -> None:
        closed = _CLOSES.get(tag)
        if closed and (place := self.last(closed)) and place >= self.last(_BREAKS_SEARCH):
            self.close(place)
        if tag != "html":
            self.places[tag].append(len(self))
            self.append(_Element(tag, attributes, self[-1], len(self)))

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self) > place:
            self.places[self.pop().tag].pop()

    def end(self, tag: str) -> None:
        place = self.last([tag])
        # An inline end tag without its start inside the same block closes nothing.
        if place and not (tag in _INLINE and self[-1].block > place):
            self.close(place)


def text_blocks(page: str) -> Iterator[tuple[str, str, int, bool]]:
    """The page's blocks of text in order, as (container path, text, characters inside links, whether it is
    a main heading), without page furniture. White space is collapsed; empty blocks are left out."""
    stack = _Stack()
    held: list[str] = []
    linked = 0

    def flush() -> tuple[str, str, int, bool] | None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        out = (stack[-1].path, text, linked, any(e.tag == "h1" for e in stack[-4:])) if text and not stack[-1].skipped else None
        held.clear()
        linked = 0
        return out

    at = 0
    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            held.append(page[at : mark.start()])
            if any(e.tag == "a" for e in stack[-4:]):
                linked += mark.start() - at
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            block = flush()
            if block:
                yield block
        if mark[2]:
            stack.end(tag)
        elif tag not in _VOID:
            stack.open(tag, mark[4])
    held.append(page[at:])
    block = flush()
    if block:
        yield block


def container_scores(blocks: Iterable[tuple[str, str, int, bool]]) -> dict[str, float]:
    """How well containers fit as the page's article. Text inside links counts against a block.

    ``article`` and ``main`` take what lies inside; a block counts fully for its own container and half
    for the next one out. Where they hold less than a third of the text, the article can be spread over
    several containers, so only the smallest one around all running text and main headings scores.
    """
    scores: dict[str, float] = defaultdict(float)
    every: list[list[str]] = []
    running: list[list[str]] = []
    headings: list[list[str]] = []
    inside = outside = 0
    for path, text, linked, heading in blocks:
        worth = max(0, len(text) - 2 * linked)
        steps = path.split(">")
        every.append(steps)
        if heading:
            headings.append(steps)
        elif worth and text.count(" ") + 1 >= _RUNNING:
            running.append(steps)
        named = [i for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")]
        if named:
            steps = steps[: named[-1] + 1]
            worth *= 2
            inside += worth
        else:
            outside += worth
        for share in (1.0, 0.5):
            if steps:
                scores[">".join(steps)] += worth * share
                steps = steps[:-1]
    if inside and inside >= outside:
        return scores
    around = running + headings if running else every
    return {">".join(commonprefix(around)): 1.0} if around else {}


def main_text(page: str, paths: list[str]) -> str:
    """Blocks under the first of ``paths`` that the page has, else under its own best container,
    joined by one space."""
    blocks = list(text_blocks(page))
    for path in (*paths, None):
        if path is None:
            own = container_scores(blocks)
            path = min(own, key=lambda p: (-own[p], p), default="")
        found = [text for at, text, *_ in blocks if at == path or at.startswith(path + ">")]
        if found:
            return " ".join(found)
    return ""


def _host(url):
    """The host of an address in lower case, without ``www.``; empty for a null address."""
    return F.coalesce(F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), r"^www\.", ""), F.lit(""))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            scores = container_scores(text_blocks(page or ""))
            # A page's votes add up to one, so that long pages do not decide alone.
            total = sum(scores.values()) or 1.0
            # Pages without a host share no template, so each is left to its own best container.
            for path, score in scores.items() if host else ():
                votes[host, path] += score / total
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()), pa.array(votes.values(), pa.float64())],
            ["host", "path", "votes"],
        )


def host_paths(pages: DataFrame, url: str = "url", page: str = "html", best: int = 3) -> DataFrame:
    """Each host's ``best`` container paths, most votes first: columns ``host`` and ``paths``."""
    votes = pages.select(_host(F.col(url)).alias("host"), page).mapInArrow(_vote, "host string, path string, votes double")
    totals = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))), 1, best)
    return totals.groupBy("host").agg(ranked["path"].alias("paths"))


@F.pandas_udf(StringType())
def _extract(paths: pd.Series, pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p or "", [] if k is None else list(k)) for k, p in zip(paths, pages)], dtype=object)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """All rows with a new column ``text``: the page's article without menus, furniture, forms,
    scripts and comments. A null or empty page gives an empty text. An existing column of that name
    is replaced."""

    # Stored first, so that its size is known: Spark broadcasts it only when it is small.
    hosts = materialize(host_paths(pages, url, page))
    rows = pages.select(F.struct("*").alias("row"), _host(F.col(url)).alias("host")).join(hosts, "host", "left")
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c.lower() != text.lower()]
    return rows.select(*kept, _extract("paths", f"row.{page}").alias(text))
