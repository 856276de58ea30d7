"""Main text of web pages."""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]+))?""")

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "title", "object", "canvas"}
#: Elements that only surround the article.
AROUND = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "fieldset", "datalist", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption",
} | AROUND
#: Elements that end an open element of the same kind when they begin.
REPEATED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
#: Words in class, id and role attributes that mark what surrounds an article.
SIGNS = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "navbar",
    "navigation", "newsletter", "notice", "notification", "pagination", "popup", "replies", "sidebar", "sponsor", "sponsored",
    "subscribe",
}
#: Words that often do, but also occur around parts of an article.
HINTS = {
    "banner", "discussion", "login", "menu", "modal", "nav", "overlay", "pager", "promo", "promotion", "recommended", "related", "reply",
    "search", "share", "sharing", "signup", "social", "toolbar", "widget",
}
#: A name that begins so says what else is on the page, as in "has-sidebar".
ELSEWHERE = {"has", "with", "no", "without", "hide", "show"}

#: What a text counts in an element with a hint, and the points that it must still earn to stay:
#: as many as a plain paragraph of 100 characters.
HINTED, LEAST_POINTS = 0.25, 2
HIDDEN, SURROUNDS, MAY_SURROUND = 3, 2, 1

#: Containers up to so many levels above a text receive points for it.
REACH = 50


def _doubt(tag: str, attributes: str, in_article: bool) -> int:
    """How surely the element is not part of an article: hidden or made to surround one, named so, or with a hint at it."""
    if tag in AROUND or (tag == "header" and not in_article):
        return HIDDEN
    if not attributes:
        return 0
    doubt = 0
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return HIDDEN
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return HIDDEN
        if name in ("class", "role") or (name == "id" and not re.fullmatch("h[1-6]", tag)):
            if tag in BLOCKS and tag not in ("html", "body", "main"):
                names = [re.split(r"[^a-z0-9]+", n) for n in value.split()]
                words = {w for n in names if n[0] not in ELSEWHERE for w in n}
                doubt = max(doubt, SURROUNDS if words & SIGNS else MAY_SURROUND if words & HINTS else 0)
    return doubt


class _Page:
    """A page's block elements as a tree, and its text blocks in page order."""

    def __init__(self, source: str):
        self.parents, self.tags, self.doubts = [-1], ["root"], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[int, str, bool, bool]] = [(0, "root", False, False)]
        self.n_open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.link = 0
        at = 0
        while match := MARKUP.search(source, at):
            self._text(source[at : match.start()])
            at = match.end()
            tag = (match[2] or "").lower()
            if tag in RAW and not match[1] and not match[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag:
                self._tag(tag, bool(match[1]), match[3])
        self._text(source[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self.open[-1][2]:
            text = html.unescape(text) if "&" in text else text
            self.parts.append(text)
            self.linked += len(text) if self.link else 0

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.open[-1][0], text, min(self.linked, len(text))))
            self.parts = []
        self.linked = 0

    def _close(self, tags: set[str], until: set[str] = frozenset()) -> None:
        if not any(self.n_open[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][1] in tags:
                self._end_block()
                self.n_open.subtract(tag for _, tag, *_ in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth][1] in until:
                return

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self.link = 0 if closing else 1
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._text(" ")
        elif closing:
            if tag in BLOCKS:
                self._end_block()
            self._close({tag})
        else:
            inside, in_article = self.open[-1][2:]
            doubt = _doubt(tag, attributes, in_article)
            drop = inside or (tag not in BLOCKS and doubt == HIDDEN)
            if tag not in BLOCKS and drop == inside:
                return
            if tag in BLOCKS:
                self._close({"p"}, {"td", "th", "button"})
                if tag in REPEATED:
                    self._close({"td", "th"} if tag in ("td", "th") else {"dt", "dd"} if tag in ("dt", "dd") else {tag}, REPEATED[tag])
                self._end_block()
                self.parents.append(self.open[-1][0])
                self.tags.append(tag)
                self.doubts.append(doubt)
                self.open.append((len(self.tags) - 1, tag, drop, in_article or tag in ("article", "main")))
            else:
                self.open.append((self.open[-1][0], tag, drop, in_article))
            self.n_open[tag] += 1


def _points(text: str, in_links: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))


def _summed_up(page: _Page, own: list[float]) -> list[float]:
    """Own values of each element plus those of all elements in it."""
    total = list(own)
    for node in range(len(total) - 1, 0, -1):
        total[page.parents[node]] += total[node]
    return total


def _weights(page: _Page) -> list[float]:
    """What the text of each element counts: 0 if it is dropped, less than 1 if its names hint at that.

    Doubts don't hold against an element with the article. If too little text is left without the elements whose
    names say that they surround articles, the article must be in one of them: then such names are
    mere hints. A hint doesn't hold against most of the page's text; a form may surround a whole page.
    """
    own_length, own_points = [0] * len(page.tags), [0.0] * len(page.tags)
    for node, text, in_links in page.blocks:
        own_length[node] += len(text)
        own_points[node] += _points(text, in_links)
    length, points = _summed_up(page, own_length), _summed_up(page, own_points)
    doubted = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        doubted[node] = page.doubts[node] > 0 or (parent >= 0 and doubted[parent])
    articles = [n for n, tag in enumerate(page.tags) if tag in ("article", "main") and length[n]]
    holds = set()
    node = max(articles, key=lambda n: (not doubted[n], length[n]), default=-1)
    while node >= 0:
        holds.add(node)
        node = page.parents[node]
    for certain in (SURROUNDS, HIDDEN):
        weights = [1.0] * len(page.tags)
        for node, parent in enumerate(page.parents):
            doubt, weight = page.doubts[node], 1.0
            most = 2 * length[node] > length[0] and (doubt < certain or page.tags[node] in ("form", "fieldset"))
            if doubt and node not in holds and not most:
                weight = HINTED if doubt < certain and HINTED * points[node] >= LEAST_POINTS else 0.0
            weights[node] = weight * (weights[parent] if parent >= 0 else 1.0)
        if sum(w * p for w, p in zip(weights, own_points)) >= LEAST_POINTS or SURROUNDS not in page.doubts:
            break
    return weights


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in page order, joined by single spaces.

    Every text block earns points for its length and commas, fewer the more of it is link text,
    and passes them on to the elements around it: all to its container, half to the next one,
    then a third and so on. The container with most points holds the article; an enclosing
    ``article`` or ``main`` element counts as a whole. Siblings of the container stay if they
    earned a fifth of its points or are running text. Elements that surround articles are left out,
    and those whose names hint at that count less. Null, empty and textless pages give "".
    """
    if not source:
        return ""
    page = _Page(source)
    weights = _weights(page)
    blocks = [block for block in page.blocks if weights[block[0]]]
    points = [0.0] * len(page.tags)
    own_length, own_linked = [0] * len(page.tags), [0] * len(page.tags)
    for node, text, in_links in blocks:
        score = _points(text, in_links) * weights[node]
        container = node if page.tags[node] in ("div", "article", "section", "main", "body", "root") else page.parents[node]
        share = 1
        while container >= 0 and share <= REACH:
            points[container] += score / share
            container, share = page.parents[container], share + 1
        own_length[node] += len(text)
        own_linked[node] += in_links
    if not blocks:
        return ""
    length, linked = _summed_up(page, own_length), _summed_up(page, own_linked)
    best = max(range(len(points)), key=lambda n: points[n] * (1 - linked[n] / max(length[n], 1)))
    node = best
    while node >= 0:
        if page.tags[node] in ("article", "main"):
            best = node
            break
        node = page.parents[node]
    around = page.parents[best]
    kept = {best}
    for node, parent in enumerate(page.parents):
        if parent == around and node != best and length[node]:
            links = linked[node] / length[node]
            if points[node] >= 0.2 * points[best] or (page.tags[node] in ("p", "blockquote", "pre", "ul", "ol", "table", "h1", "h2", "h3") and links < 0.25):
                kept.add(node)
    inside = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        inside[node] = node in kept or (parent >= 0 and inside[parent])
    return " ".join(text for node, text, _ in blocks if inside[node] or node == around)


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length in code points."""

    @F.pandas_udf("string")
    def extracted(sources: pd.Series) -> pd.Series:
        return sources.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(F.col(source))).withColumn("n_chars", F.length("text").cast("long"))


def main_text_of_pages(spark: SparkSession, base: str) -> DataFrame:
    """The article of every stored page."""
    pages = corpus_table(spark, base, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
