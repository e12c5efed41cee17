"""Main text of web pages: text-to-tag ratio per line, smoothed, then split into two clusters.

The page's parser events are read in one stream and cut into lines at block elements, as pages often
hold no line ends.  A line's ratio is its text length against its tags.  The ratios are smoothed with a
Gaussian and split at the threshold between a low and a high cluster, which shows where the content
lies.  Elements that never hold content (menus, headers of the page, forms, scripts, comments and so
on) are left out by name or by class.  If article or main elements hold most of the region's text, those
that it touches are taken instead, whole.  Within the region every line is kept, short ones too.

Forms and elements left out by class may also be wrappers of the layout.  One that holds the page's
largest article or main element stays, and on pages without such elements one that holds most of the text.

Null pages are empty, and pages without text give an empty text.  Paragraphs, list items and table cells
that are never closed end where the next one starts, as in HTML; other elements end with the page, or where
an enclosing element closes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import by_slice, empty_text, read_table

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_CONTENT = frozenset("nav footer aside script style noscript template head title iframe object svg canvas button select "
                       "textarea dialog menu".split())
CONTENT = frozenset(("article", "main"))
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                           "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
# By started element: the open elements that it ends, and those that shield what lies outside them.
ENDS = {
    **dict.fromkeys(ENDS_PARAGRAPH, (("p",), ("table", "td", "th", "caption", "button", "object", "template"))),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot"), ("table",))),
}
# Class, id or role names of elements that hold no content: one or more of these words and nothing else.
NO_CONTENT_NAMES = re.compile(
    r"(?:^|\s)(?:(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|gdpr|nav\w*|menu|breadcrumbs?|sidebar|footer|"
    r"comments?|disqus|respond|replies|share|sharing|social|related|newsletter|subscribe|popup|modal|search|login|masthead|"
    r"contentinfo|complementary|dialog|alert)(?:[_-](?=\w)|(?=\s|$)))+(?=\s|$)", re.I)
SMOOTHING = 1.0


class Lines(HTMLParser):
    """Collects lines: pieces of text, number of tags, and the outermost content element around them (or -1).

    A piece comes with the possible wrappers around it, which are judged once the page is read.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[str, tuple[int, ...]]], int, int]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(lambda: [-1])  # of the open elements, by name
        self.blocks = [-1]
        self.text: list[tuple[str, tuple[int, ...]]] = []
        self.around: tuple[int, ...] = ()
        self.articles: list[tuple[int, ...]] = []
        self.tags = self.hidden = self.content = self.wrappers = 0

    def end_line(self) -> None:
        """Close the current line."""
        if any(not x.isspace() for x, _ in self.text):
            self.lines.append((self.text, self.tags, len(self.articles) - 1 if self.content else -1))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in ENDS:
            ended, shields = ENDS[tag]
            place = max(self.places[x][-1] for x in ended)
            if place > max(self.places[x][-1] for x in shields):
                self.close_from(place)
        self.tags += not self.hidden
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if attrs else ""
        hides = tag in NO_CONTENT or (tag == "header" and not self.content) or any(k == "hidden" for k, _ in attrs)
        wraps = tag == "form" or (tag not in CONTENT and tag not in ("html", "body") and bool(names)
                                  and NO_CONTENT_NAMES.search(names) is not None)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append((tag, hides, wraps))
        self.hidden += hides
        if wraps:
            self.around += (self.wrappers,)
            self.wrappers += 1
        if tag in CONTENT:
            if not self.content:
                self.articles.append(self.around)
            self.content += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.hidden
        if tag not in INLINE:
            self.end_line()
        place = self.places[tag][-1]
        # The end of an inline element leaves blocks that were opened inside it.
        if place >= 0 and (tag not in INLINE or place > self.blocks[-1]):
            self.close_from(place)

    def close_from(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        while len(self.open) > place:
            name, hides, wraps = self.open.pop()
            self.places[name].pop()
            if name not in INLINE:
                self.blocks.pop()
            self.hidden -= hides
            self.content -= name in CONTENT
            if wraps:
                self.around = self.around[:-1]

    def shown(self) -> list[tuple[str, int, int]]:
        """Text, number of tags and content element of the lines outside elements that hold no content."""
        kept: set[int] = set()
        if self.wrappers:
            held, sizes = [0] * self.wrappers, [0] * len(self.articles)
            for pieces, _, article in self.lines:
                for text, around in pieces:
                    for k in around:
                        held[k] += len(text)
                    if article >= 0:
                        sizes[article] += len(text)
            if any(sizes):
                kept.update(self.articles[sizes.index(max(sizes))])
            else:
                total = sum(len(text) for pieces, _, _ in self.lines for text, _ in pieces)
                kept.update(k for k, n in enumerate(held) if 2 * n > total)
        lines = ((" ".join("".join(x for x, around in pieces if kept.issuperset(around)).split()), tags, article)
                 for pieces, tags, article in self.lines)
        return [x for x in lines if x[0]]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append((data, self.around))


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """True for the lines from the first to the last whose smoothed ratio is in the high cluster.

    The low cluster reaches up to a third of the high one's mean at most: pages may be all content.
    """
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * SMOOTHING ** 2))
    spread = lambda x: np.convolve(x, kernel, mode="full")[3:3 + len(x)]
    smooth = spread(ratios) / spread(np.ones(len(ratios)))
    high = smooth >= smooth.mean()
    for _ in range(20):
        if high.all():
            break
        high, before = smooth >= (smooth[high].mean() + smooth[~high].mean()) / 2, high
        if (high == before).all():
            break
    found = np.flatnonzero(high | (smooth >= smooth[high].mean() / 3))
    place = np.arange(len(ratios))
    return (place >= found[0]) & (place <= found[-1])


def main_text(html: str) -> str:
    """The lines of the content region, joined by one space."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.shown()
    if not lines:
        return ""
    sizes, articles = np.array([len(t) for t, _, _ in lines]), np.array([a for _, _, a in lines])
    region = content_lines(sizes / np.maximum([n for _, n, _ in lines], 1))
    inside = region & (articles >= 0)
    if 2 * sizes[inside].sum() > sizes[region].sum():
        region = np.isin(articles, articles[inside])
    return " ".join(t for (t, _, _), kept in zip(lines, region) if kept)


def page_texts(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page, its main ``text`` and the text's length ``n_chars``."""
    source = pages.select(*keep, empty_text(html).alias("_html"))

    def work(b: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(x) for x in b.column("_html").to_pylist()]
        return pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    kinds = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(by_slice(work, "_html"), f"{kinds}, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
