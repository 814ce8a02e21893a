"""Main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page's events into lines, one per block
element, each with its text and its number of tags. Lines in elements that are
never content (menus, forms, scripts, adverts, reader comments and so on) are left out.
The ratios of text to tags of the rest are smoothed with a Gaussian kernel, and
a threshold between their two clusters finds the regions of content, which stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tbody tfoot thead title tr ul""".split())
SPACES = frozenset("br td th img".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_CONTENT = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript object script select
    style svg template textarea title""".split())
# Words in an element's class, id or role that mark it as no part of the article.
MARKS = frozenset("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disclaimer disqus footer header masthead menu modal nav navbar
    navigation newsletter notice notices notification pagination popup promo promoted promotion related replies respond search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split())
READERS = frozenset("comment comments disqus replies respond".split())
# Class names such as no-sidebar and with-sidebar describe a layout, and article-header is the article's own.
LAYOUT = frozenset("has no with without".split())
HEADERS = frozenset({"header", "masthead"})
OWN = frozenset("article content entry h1 h2 h3 h4 h5 h6 post section story".split())
# Words that go with a mark in the id of a page element: site-header, comment-list. An id with any other
# word, such as related-work, is the anchor of a section of the text.
AROUND = frozenset("""a area bar block body bottom box btn button buttons card cards center col column container content div dfp
    element entries feed fixed form global google gpt grid group holder inner item items left links list main middle mobile modules
    on outer page panel placeholder popular post posts primary recent right row secondary section side signup site slot sticky stories
    sub text the thread toggle top unit up wrap wrapper zone""".split())
WORD = re.compile(r"[a-z]+")
REGIONS = frozenset({"article", "main"})
REPEATED = frozenset("dd dt li option tr".split())  # end where the next one begins
LISTS = frozenset("datalist dl menu ol select table ul".split())  # what holds them


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    block: int  # the innermost block element around it
    linked: bool  # whether all of its text is in links


class LeftOut:
    """What a marked element holds, apart from elements that are never content."""

    def __init__(self, number: int, readers: bool, in_region: bool) -> None:
        self.number, self.readers = number, readers
        self.regions = int(in_region)
        self.text = self.region_text = self.blocks = self.depth = 0
        self.main = False
        self.hidden = ""

    def start(self, tag: str) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
        elif tag in NEVER_CONTENT:
            self.hidden, self.depth = tag, 1
        else:
            self.blocks += tag in BLOCKS
            self.regions += tag in REGIONS
            self.main |= tag == "main"

    def end(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = ""
        elif tag in REGIONS and self.regions:
            self.regions -= 1

    def data(self, data: str) -> None:
        if not self.hidden:
            size = len(data.strip())
            self.text += size
            self.region_text += size if self.regions else 0


class PageLines(HTMLParser):
    """Collects the lines of a page. ``wrappers`` are the numbers of marked elements that stay."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.number = 0  # of the element, by start tags
        self.left_out: list[LeftOut] = []
        self.marked: LeftOut | None = None  # the one that is being left out
        self.parents = [0]  # of each block element; 0 is the page
        self.names = [""]
        self.blocks = [0]  # the open ones
        self.in_link = False
        self.linked = True
        self.lines: list[Line] = []
        self.words: list[str] = []
        self.tags = 0
        self.skipped = ""  # the element that is being left out, and the open ones inside it
        self.inside: list[str] = []
        self.skipped_number = 0
        self.regions: list[int] = [0]  # enclosing article or main elements, the outermost one counts
        self.made = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append(Line(text, self.tags, self.regions[min(1, len(self.regions) - 1)], self.blocks[-1], self.linked))
            self.tags = 0
        self.words = []
        self.linked = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.number += 1
        if self.skipped and self.ends_before(tag):
            self.skipped, self.marked = "", None
        if self.skipped:
            if tag not in EMPTY and (tag in BLOCKS or tag in NEVER_CONTENT or tag == self.skipped):
                self.inside.append(tag)
            if self.marked:
                self.marked.start(tag)
            return
        if tag in BLOCKS or tag in NEVER_CONTENT:
            self.end_line()
        elif tag in SPACES:
            self.words.append(" ")
        self.tags += 1
        in_region = len(self.regions) > 1
        marks = self.marks(tag, attrs, in_region) if attrs and self.number not in self.wrappers else None
        hidden = (tag in NEVER_CONTENT or (tag == "header" and not in_region)) and self.number not in self.wrappers
        if hidden or marks:
            if tag not in EMPTY:
                self.skipped, self.inside, self.skipped_number = tag, [], self.number
                if marks and "hidden" not in marks and tag not in NEVER_CONTENT:
                    self.marked = LeftOut(self.number, not READERS.isdisjoint(marks), in_region)
                    self.left_out.append(self.marked)
            return
        if tag in REGIONS:
            self.made += 1
            self.regions.append(self.made)
        if tag == "a":
            self.in_link = True
        elif tag in BLOCKS and tag not in EMPTY:
            last = self.names[self.blocks[-1]]
            if last == "p" or (last == tag and tag in REPEATED):
                self.blocks.pop()
            self.parents.append(self.blocks[-1])
            self.names.append(tag)
            self.blocks.append(len(self.names) - 1)

    def ends_before(self, tag: str) -> bool:
        """Whether the element that is being left out has no end tag and ends where ``tag`` begins."""
        if self.skipped == "p":
            return tag in BLOCKS
        if self.skipped in REPEATED:
            return tag == self.skipped and LISTS.isdisjoint(self.inside)
        return self.skipped == "nav" and tag in REGIONS

    @staticmethod
    def marks(tag: str, attrs: list[tuple[str, str | None]], in_region: bool) -> set[str]:
        """The words that mark an element as no part of the article."""
        found: set[str] = set()
        if tag in ("html", "body", "article", "main"):
            return found
        for name, value in attrs:
            if name == "hidden":
                found.add(name)
            elif name in ("class", "id", "role"):
                for own in (value or "").lower().split():
                    words = WORD.findall(own)
                    marks = MARKS.intersection(words)
                    if name == "id" and not (MARKS | AROUND).issuperset(words):
                        continue
                    if marks and words[0] not in LAYOUT and not (
                            marks <= HEADERS and (in_region or tag in OWN or not OWN.isdisjoint(words))):
                        found |= marks
        return found

    def new_wrappers(self) -> set[int]:
        """Elements that were left out though they hold the main element, or most of the text
        or of the articles: their marks describe the layout around these."""
        text = sum(len(line.text) for line in self.lines) + sum(x.text for x in self.left_out)
        in_regions = sum(len(line.text) for line in self.lines if line.region) + sum(x.region_text for x in self.left_out)
        return {x.number for x in self.left_out if x.main or (
            x.blocks and not x.readers and (2 * x.text > text or 2 * x.region_text > in_regions))}

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.inside:
                del self.inside[len(self.inside) - 1 - self.inside[::-1].index(tag):]
            elif tag == self.skipped or self.is_open(tag):
                ended, self.skipped, self.marked = self.skipped, "", None
                if tag != ended:
                    self.handle_endtag(tag)
                return
            if self.marked:
                self.marked.end(tag)
            return
        self.tags += 1
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_line()
            at = next((n for n in range(len(self.blocks) - 1, 0, -1) if self.names[self.blocks[n]] == tag), 0)
            if at:
                del self.blocks[at:]
        if tag in REGIONS and len(self.regions) > 1:
            self.regions.pop()

    def is_open(self, tag: str) -> bool:
        """Whether an element around the one that is being left out ends here, and that one with it.
        An end tag of a paragraph inside another block has no element of its own, and the end of the page says nothing."""
        return tag != "body" and (tag != "p" or self.skipped not in BLOCKS) and any(self.names[n] == tag for n in self.blocks)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.words.append(data)
            self.linked &= self.in_link or data.isspace()
        elif self.marked:
            self.marked.data(data)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios under a Gaussian kernel; the first and last value continue outside."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def threshold(values: np.ndarray, rounds: int = 20) -> float:
    """The middle between the means of the lower and the upper cluster."""
    cut = float(values.min() + values.max()) / 2
    for _ in range(rounds):
        low, high = values[values < cut], values[values >= cut]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else cut
        if moved == cut:
            break
        cut = float(moved)
    return cut


def content_region(page: PageLines, chosen: np.ndarray) -> list[bool]:
    """Which lines are in the innermost element that holds all ``chosen`` ones and is more than
    a single line. Lists of nothing but links before or after the chosen lines are menus."""
    def sums(values: list[bool]) -> list[int]:
        total = [0] * len(page.parents)
        for line, value in zip(page.lines, values, strict=True):
            total[line.block] += int(value)
        for n in range(len(total) - 1, 0, -1):
            total[page.parents[n]] += total[n]
        return total

    held, linked = sums([True] * len(page.lines)), sums([line.linked for line in page.lines])
    menu = [False] * len(held)
    for n in range(1, len(held)):
        menu[n] = menu[page.parents[n]] or (page.names[n] in ("ul", "ol") and linked[n] == held[n])
    picked = [bool(c) and not menu[line.block] for line, c in zip(page.lines, chosen, strict=True)]
    if not any(picked):
        return chosen.tolist()
    around = sums(picked)
    region = max(n for n in range(len(held)) if around[n] == around[0] and (held[n] > 1 or not n))
    inside = [n == region for n in range(len(held))]
    for n in range(region + 1, len(held)):
        inside[n] = inside[page.parents[n]]
    first, last = picked.index(True), len(picked) - 1 - picked[::-1].index(True)
    return [inside[line.block] and (first < n < last or not menu[line.block]) for n, line in enumerate(page.lines)]


def read_page(html: str) -> PageLines:
    """The page with all wrappers of its text, which can lie inside each other."""
    wrappers: frozenset[int] = frozenset()
    while True:
        page = PageLines(wrappers)
        page.feed(html)
        page.close()
        page.end_line()
        new = page.new_wrappers() if page.left_out else set()
        if page.skipped in BLOCKS and not page.lines:  # it has no end tag, and the page's text follows inside it
            new.add(page.skipped_number)
        if not new:
            return page
        wrappers |= new


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if there are none.

    An article or main element is content as a whole when any of its lines is
    selected, so its short lines stay. Without such elements that holds for the
    element around all selected lines.
    """
    page = read_page(html or "")
    lines = page.lines
    if not lines:
        return ""
    if len({line.region for line in lines}) == 1 and lines[0].region:
        return "\n".join(line.text for line in lines)
    ratios = smoothed(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    chosen = ratios >= threshold(ratios)
    regions = {line.region for line, content in zip(lines, chosen, strict=True) if content and line.region}
    if regions:
        return "\n".join(line.text for line in lines if line.region in regions)
    return "\n".join(line.text for line, content in zip(lines, content_region(page, chosen), strict=True) if content)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without its html, plus text (the main text) and n_chars (its code points).

    Null and empty pages have an empty text. Columns of ``pages`` that have a
    result's name are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*kept, "text", "n_chars"])

    schema = pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*kept, html).mapInArrow(extract, schema)
