"""The main text of web pages, by how much text each line has for its tags.

A standard-library parser turns a page into events, and the events into lines: stretches between
block elements. Lines of an article have much text and few tags, menus and notices the reverse.
The ratios are smoothed along the page, so that a short paragraph between long ones counts with
them, and a threshold parts them into two clusters. The smallest element around nearly all text of
the upper cluster is the article, and all of its lines belong to it, short ones too. Elements whose
names or classes say that they aren't part of an article never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seasoncast.llm.arrays import slices

BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
             "legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
BARRED = set("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class, id or role that say the same of any other element.
BARRED_WORDS = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus "
                   "footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promotion related replies search share "
                   "sharing sidebar sidebars signup skip social sponsor sponsored subscribe subscription teaser toolbar widget widgets".split())
#: What says so of an <article>, whose classes often name topics.
BARRED_ARTICLES = {"ad", "comment", "comments", "promo", "related", "replies", "reply", "sponsored", "teaser"}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = BLOCKS - HEADINGS - {"hr", "li", "p"}
SIGMA = 1.5
SHARE = 0.9


class _Element:
    """An open or closed element that can hold lines."""

    __slots__ = ("barred", "first", "last", "name", "parent", "text")

    def __init__(self, name: str, parent: int, barred: bool, first: int):
        self.name, self.parent, self.barred = name, parent, barred
        self.first, self.last, self.text = first, first, 0


class PageLines(HTMLParser):
    """The lines of a page with their tags, link text and enclosing element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("page", -1, False, 0)]
        self.open = [0]
        self.names_open: Counter[str] = Counter()
        self.lines: list[str] = []
        self.tags: list[int] = []
        self.linked: list[int] = []
        self.headings: list[str] = []
        self.heading = ""
        self.parts: list[str] = []
        self.count = self.links = self.anchors = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(text)
            self.tags.append(self.count)
            self.linked.append(self.links)
            self.headings.append(self.heading)
            self.count = self.links = 0
        self.parts.clear()
        self.heading = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.count += 1
        if tag == "a":
            self.anchors = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in HEADINGS:
            self.heading = tag
        if tag in BLOCKS and self.names_open["p"] or tag == "li" and self.elements[self.open[-1]].name == "li":
            # A paragraph ends where the next block starts, closed or not.
            self.close_element("p" if tag != "li" or self.names_open["p"] else "li")
        if tag in ARTICLES and self.names_open["nav"]:
            self.close_element("nav")
        if tag in VOID or not attrs and tag in ("a", "b", "em", "i", "li", "p", "span", "strong"):
            return
        barred = tag in BARRED or _is_barred(tag, attrs)
        if barred or tag in CONTAINERS:
            self.end_line()
            self.elements.append(_Element(tag, self.open[-1], barred, len(self.lines)))
            self.open.append(len(self.elements) - 1)
            self.names_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("script", "style", "iframe", "svg"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.count += 1
        if tag == "a":
            self.anchors = 0
        if self.names_open[tag]:
            self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all in it. Stray end tags in an article close nothing around it."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[depth]].name
            if name == tag:
                self.end_line()
                for closed in self.open[depth:]:
                    self.elements[closed].last = len(self.lines)
                    self.names_open[self.elements[closed].name] -= 1
                del self.open[depth:]
                return
            if name in ARTICLES and tag not in ("article", "body", "html", "main"):
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.anchors:
            self.links += len(data)

    def finish(self) -> None:
        self.close()
        self.end_line()
        for element in self.open:
            self.elements[element].last = len(self.lines)


def _is_barred(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    words = BARRED_ARTICLES if tag == "article" else BARRED_WORDS
    for name, value in attrs:
        if name in ("class", "id", "role") and value and not words.isdisjoint(re.split(r"[^a-z]+", value.lower())):
            return True
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
    return False


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the kernel is cut and weighed anew."""
    reach = int(3 * sigma)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma ** 2))
    weight = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weight


def threshold(values: np.ndarray) -> float:
    """The cut that parts values into the two clusters with the least variance within."""
    order = np.sort(values)
    sizes = np.arange(1, len(order))
    if not len(sizes):
        return -np.inf
    sums = np.cumsum(order)
    between = (sums[:-1] / sizes - (sums[-1] - sums[:-1]) / (len(order) - sizes)) ** 2 * sizes * (len(order) - sizes)
    best = int(np.argmax(between))
    return (order[best] + order[best + 1]) / 2


def main_text(html: str | None) -> str:
    """Blocks of the page's article, with an empty line between them; empty if there is none."""
    if not html:
        return ""
    # A page may break off inside a tag; what is left of the tag isn't text.
    rest = html.rfind(">") + 1
    cut = re.compile("<[a-zA-Z/!]").search(html, rest)
    page = PageLines()
    page.feed(html[:cut.start()] if cut else html)
    page.finish()
    if not page.lines:
        return ""
    size = np.array([len(x) for x in page.lines])
    before = np.append(0, np.cumsum(size))
    free = np.ones(len(size), bool)
    for element in page.elements:
        element.text = int(before[element.last] - before[element.first])
    marked = max((e for e in page.elements if e.name in ARTICLES and not e.barred), key=lambda e: e.text, default=None)
    for element in page.elements:
        if element.name == "header" and not _within(page.elements, element, ARTICLES):
            element.barred = True
        # A wrapper may be named after what else it holds ("has-sidebar"), or be a form around the page.
        wraps = (element.name == "form" and 2 * element.text > before[-1]
                 or marked and element.name not in BARRED and element.first <= marked.first and marked.last <= element.last)
        if element.barred and not wraps:
            free[element.first:element.last] = False
    if not free.any():
        return ""
    ratio = np.log1p(np.where(free, size - np.minimum(page.linked, size), 0) / np.maximum(page.tags, 1))
    scores = smooth(ratio)
    content = free & (scores >= min(threshold(scores), scores[free].max()))
    body = np.append(0, np.cumsum(np.where(content, size, 0)))
    needed = SHARE * body[-1]
    held = [e for e in page.elements if body[e.last] - body[e.first] >= needed]
    region = min(held, key=lambda e: (e.last - e.first, e.name not in ARTICLES))
    article = _within(page.elements, region, ARTICLES)
    heading = np.array([x in HEADINGS for x in page.headings]) & free
    while not article and region.parent >= 0 and heading[:region.first].any() and not heading[region.first:region.last].any():
        region = page.elements[region.parent]
    region = article or region
    kept = free.copy()
    kept[:region.first] = kept[region.last:] = False
    if not article:
        # Nothing marks the article: leave out lists of links and what lies before and after the text.
        kept &= content | (2 * np.minimum(page.linked, size) <= size)
        lines = np.flatnonzero((content | heading) & kept)
        kept[:lines[0]] = kept[lines[-1] + 1:] = False
    return "\n\n".join(line for line, keep in zip(page.lines, kept, strict=True) if keep)


def _within(elements: list[_Element], element: _Element, names: set[str]) -> _Element | None:
    """The element itself or the nearest one around it that has one of the names."""
    while element.name not in names:
        if element.parent < 0:
            return None
        element = elements[element.parent]
    return element


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page's whole ``html``, without menus, headers, footers, notices, adverts, forms and comments.

    Returns per row ``page_id``, ``url`` and ``text``: its blocks in the order of the page, white space
    inside each as one space, an empty line between them. Null and empty pages, and pages without an
    article, have an empty text. Rows may repeat; other columns are ignored.
    """
    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(_extract, schema)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(x.as_py()) for x in batch.column("html")]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})
