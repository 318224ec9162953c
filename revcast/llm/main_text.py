"""The main text of web pages, found as the maximum-scoring run of a page.

Words score positive and tags negative.  How much a tag costs is learned from
pages that label their own article with an ``article`` or ``main`` element: tags
that surround articles cost much, tags within them little.  One linear scan then
finds the best contiguous region of any page, labelled or not.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text.
LEFT_OUT = frozenset("script style noscript template nav footer aside form button select textarea svg iframe head title dialog menu".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
BLOCKS = (
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
#: Words of which names for the parts beside an article are made, in a class, id or role, and those that may stand with them.
SIDE_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-?bar|comments?|disqus|respond|cookies?|consent|gdpr|notices?|alert|newsletter|subscribe"
    r"|signup|share|sharing|social|related|recommended|breadcrumbs?|pagination|menu|nav|navbar|navigation|footer|masthead|popup|modal|overlay|complementary|contentinfo|search)"
)
PLACE_WORD = r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|page|posts?|right|section|site|slot|stories|top|unit|widget|wrapper|\d+)"
#: The whole name must be made of them: ``related-links`` is beside the article, ``related-work`` need not be.
SIDE_PARTS = re.compile(rf"(?:^|\s)(?:{PLACE_WORD}[_-])*{SIDE_WORD}(?:[_-](?:{SIDE_WORD}|{PLACE_WORD}))*(?=\s|$)")
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))",
    re.S,
)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/>]|$)", re.I)
NOT_DISPLAYED = re.compile(r"(?:^|\s)style\s*=\s*(?:\"[^\"]*|'[^']*|[^\s>]*)display\s*:\s*none", re.I)


#: Class names such as ``has-sidebar`` tell about the page, not about the element's content.
ABOUT_PAGE = re.compile(r"(?:^|(?<=\s))(?:has|with|no)-\S+")
#: Elements whose content isn't shown as text, whatever it holds.
UNSEEN = RAW | frozenset("noscript template button select svg iframe head".split())
CELLS = frozenset("td th".split())
TABLE_PARTS = CELLS | frozenset("table caption tr tbody thead tfoot".split())
ARTICLES = ("article", "main")
#: Elements whose names tell what they are about, not where they stand.
NEVER_BESIDE = INLINE | TABLE_PARTS | frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Open elements that a start tag ends, as their end tags may be left out, and those that it doesn't look beyond.
ENDED_BY = {
    "li": (frozenset(["li"]), frozenset("ul ol menu table td th".split())),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset("dl table td th".split()))),
    **dict.fromkeys(CELLS, (CELLS, frozenset(["tr", "table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset("tbody thead tfoot".split()), frozenset(["table"]))),
}
ENDS_PARAGRAPH = frozenset([*BLOCKS, *"aside footer form nav menu dialog".split()]) - TABLE_PARTS - frozenset("html body legend".split()) | {"table"}


def is_side_part(name: str, attributes: str, in_article: bool) -> bool:
    if name in LEFT_OUT or name == "header" and not in_article:
        return True
    if len(attributes) < 4 or name in ("html", "body", "article", "main"):
        return False
    if HIDDEN.search(QUOTED.sub('""', attributes)) or NOT_DISPLAYED.search(attributes):
        return True
    values = "" if name in NEVER_BESIDE else " ".join("".join(m) for m in ATTRIBUTE.findall(attributes)).lower()
    return bool(values and SIDE_PARTS.search(ABOUT_PAGE.sub(" ", values)))


class OpenElements:
    """The elements open at a place of a page, and where the parts beside the article end."""

    def __init__(self):
        self.stack: list[tuple[str, int, bool]] = []  # name, number of the start tag, whether it is a side part
        self.counts: Counter[str] = Counter()
        self.article = -1  # start tag of the last article that isn't within another
        self.skipped: dict[int, tuple[int, int]] = {}  # start tag: the tag and the place at which the page goes on

    def in_article(self) -> bool:
        return self.counts["article"] + self.counts["main"] > 0

    def start(self, name: str, number: int, side_part: bool) -> None:
        if name in ARTICLES and not self.in_article() and not any(self.counts[unseen] for unseen in UNSEEN):
            self.article = number
        self.stack.append((name, number, side_part))
        self.counts[name] += 1

    def end(self, names: frozenset[str], beyond: frozenset[str] | None, here: tuple[int, int], after: tuple[int, int]) -> None:
        """End the innermost element with one of the names, and all within it, unless
        one of ``beyond`` (None: any but inline elements) lies between.  The page goes
        on ``after`` it, and ``here`` for elements without an end tag."""
        if not any(self.counts[name] for name in names):
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            name = self.stack[depth][0]
            if name in names:
                self.cut(depth, here, after)
                return
            if name not in INLINE if beyond is None else name in beyond:
                return

    def cut(self, depth: int, here: tuple[int, int], after: tuple[int, int]) -> None:
        for place, (name, first, side_part) in enumerate(self.stack[depth:]):
            self.counts[name] -= 1
            if side_part and (name in UNSEEN or self.article < first):  # what holds the article isn't beside it
                self.skipped[first] = here if place else after
        del self.stack[depth:]


def pieces(page: str) -> Iterator[tuple[str, str]]:
    """(tag name, "") and ("", text) in turn, without the parts beside the article.
    Closing tags start with a slash."""
    tags, at, elements = [], 0, OpenElements()
    while found := MARKUP.search(page, at):
        at = found.end()
        name, closing, attributes = (found[2] or "").lower(), bool(found[1]), found[3] or ""
        number = len(tags)
        here, after = (number, found.start()), (number + 1, at)
        tags.append((found.start(), at, name, closing))
        if not name:
            continue
        if closing:
            elements.end(frozenset([name]), None if name in INLINE else frozenset() if name in TABLE_PARTS else CELLS, here, after)
            continue
        if name in ENDS_PARAGRAPH and elements.counts["p"]:
            elements.end(frozenset(["p"]), None, here, here)
        if name in ENDED_BY:
            elements.end(*ENDED_BY[name], here, here)
        side_part = is_side_part(name, attributes, elements.in_article())
        if name in VOID or attributes.endswith("/>") and name not in RAW:
            if side_part:
                elements.skipped[number] = after
            continue
        elements.start(name, number, side_part)
        if name in RAW:
            close = re.compile(f"</{name}[\\s/>]", re.I).search(page, at)
            at = close.start() if close else len(page)
    rest = len(tags), len(page)
    elements.cut(0, rest, rest)
    at, number = 0, 0
    while number < len(tags):
        start, end, name, closing = tags[number]
        if start > at:
            yield "", page[at:start]
        at = end
        if number in elements.skipped:
            if name not in INLINE:
                yield "hr", ""  # a part beside the article still ends the block before it
            number, at = elements.skipped[number]
            continue
        if name:
            yield ("/" if closing else "") + name, ""
        number += 1
    if at < len(page):
        yield "", page[at:]


def blocks(page: str) -> Iterator[tuple[list[str], str]]:
    """The block-level tags before each block of text, and the text with single spaces."""
    tags: list[str] = []
    text: list[str] = []
    for tag, words in pieces(page):
        if not tag:
            text.append(html.unescape(words))
        elif tag == "br":
            text.append(" ")
        elif tag.lstrip("/") not in INLINE:
            if joined := " ".join("".join(text).split()):
                yield tags, joined
                tags = []
            text = []
            tags.append(tag)
    yield tags, " ".join("".join(text).split())


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the longest of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best and i + 1 - start > found[1] - found[0]:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, costs: dict[str, float]) -> str:
    """The best region's blocks, joined by line feeds."""
    texts, scores = [], []
    for tags, text in blocks(page):
        scores += [-sum(costs.get(tag, costs[""]) for tag in tags), float(text.count(" ") + 1 if text else 0)]
        texts += ["", text]
    start, end = best_run(scores)
    return "\n".join(text for text in texts[start:end] if text)


def tag_costs(pages: DataFrame) -> dict[str, float]:
    """Costs in words of each block-level tag, from all pages that label their article.

    A tag costs the words that would be gained wrongly by crossing it: the mean
    length of unlabelled stretches, times the odds that the tag lies at or outside
    the article's edge."""
    known = {name: k for k, name in enumerate([*BLOCKS, *("/" + name for name in BLOCKS), ""])}

    def count(batches):
        totals = np.zeros((len(known), 2), np.int64)
        outside_words = 0
        for batch in batches:
            for page in batch["html"]:
                if not re.search(r"<(?:article|main)[\s>]", page, re.I):
                    continue
                inside = 0
                for tags, text in blocks(page):
                    for tag in tags:
                        edge = tag.lstrip("/") in ("article", "main")
                        inside += (-1 if tag[0] == "/" else 1) * edge
                        totals[known.get(tag, known[""]), int(inside > 0 and not edge)] += 1
                    outside_words += 0 if inside > 0 else text.count(" ") + bool(text)
        yield pd.DataFrame({"tag": [*known, "words"], "outside": [*totals[:, 0], outside_words], "inside": [*totals[:, 1], 0]})

    counted = pages.select("html").where("html is not null").mapInPandas(count, "tag string, outside long, inside long")
    rows = {r[0]: (r[1], r[2]) for r in counted.groupBy("tag").agg(F.sum("outside"), F.sum("inside")).collect()}
    edges = sum(rows.get(tag, (0, 0))[0] for tag in ("article", "/article", "main", "/main"))
    stretch = 25 + 4 * rows.get("words", (0, 0))[0] / max(1, edges)
    costs = {}
    for tag in known:
        outside, inside = rows.get(tag, (0, 0))
        # Of tags seen on both sides, those within articles decide: a paragraph costs little anywhere.
        costs[tag] = stretch * (outside + 0.01) / (outside + 100 * inside + 1)
    return costs


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns page_id, url and text, one row for each page: blocks in page order,
    joined by line feeds, white space within a block as one space, character
    references decoded.  Null and empty pages, and pages without main text, give an
    empty text.  Other columns are ignored; an empty table gives no rows.
    """
    costs = tag_costs(pages)

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(lambda x: main_text(x, costs))

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
