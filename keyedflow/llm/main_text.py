"""The main text of web pages, without the menus, notices and other matter around it.

A page is read as a stream of parser events and cut into lines at block elements.  Running text has
many characters for each tag, menus and captions few.  That ratio, smoothed over neighbouring
lines, is split at its standard deviation, and the lines above it show which part of the page is
the content.  All lines of that part are kept, short ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that never have an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin and end lines.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements whose text is never part of an article.
_ASIDE = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object
    option script select style svg template textarea title video audio""".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in a class or id that tell of matter around an article.
_HINTS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion disqus footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice notices pagination popup promo promotion recommended related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split())
_HEADER_HINTS = frozenset(["header", "masthead"])
_CLOSES_P = frozenset("""address article aside blockquote center details div dl fieldset figure footer form h1 h2
    h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
_SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                 "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_LISTS = frozenset(["ul", "ol", "dl", "table", "select"])
_PARTS = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])")
# Taken out beforehand: the parser reads what is never closed again from each of its parts.
_UNSEEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.DOTALL | re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!?]")
SMOOTHING = 1.0  # standard deviation of the kernel, in lines
MENU_LINES = 3  # so many lines of links in a row are a menu


class _Element:
    """An open element: what its lines inherit from it."""

    __slots__ = ("tag", "parent", "aside", "hints", "article", "score")

    def __init__(self, tag: str, parent: _Element | None, attrs: list[tuple[str, str | None]]) -> None:
        self.tag, self.parent, self.score = tag, parent, 0.0
        self.article = tag if tag in ("article", "main") else parent.article if parent else None
        self.aside = tag in _ASIDE or bool(parent and parent.aside)
        self.hints: tuple[_Element, ...] = parent.hints if parent else ()
        values = dict(attrs)
        if values.get("role") == "main" and not self.article:
            self.article = "main"
        words = {w.lower() for k in ("class", "id") for w in _PARTS.split(values.get(k) or "")}
        # An article's own header holds its title.
        header = not self.article and (tag == "header" or not _HEADER_HINTS.isdisjoint(words))
        hidden = "hidden" in values or values.get("aria-hidden") == "true"
        if tag not in ("html", "body") and (
                header or hidden or values.get("role") in _ROLES or not _HINTS.isdisjoint(words)):
            self.hints = (*self.hints, self)


class _Line:
    __slots__ = ("text", "tags", "linked", "element")

    def __init__(self, text: str, tags: int, linked: int, element: _Element) -> None:
        self.text, self.tags, self.linked, self.element = text, tags, linked, element


class _Lines(HTMLParser):
    """Collects the lines of a page that are not in an element of ``_ASIDE``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, [])]
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.linked, self.open[-1]))
            self.tags = 0
        self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append("\n")
        if tag == "a":
            self.links = 1
        if tag in _INLINE or tag in _VOID:
            if tag == "hr":
                self.end_line()
            return
        self.end_line()
        if tag in _CLOSES_P and self.open[-1].tag == "p":
            self.open.pop()
        elif tag in _SELF_CLOSING:
            self._close(_SELF_CLOSING[tag], _LISTS)
        self.open.append(_Element(tag, self.open[-1], attrs))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = 0
        if tag in _INLINE or tag in _VOID:
            return
        self.end_line()
        self._close((tag,), ())

    def _close(self, tags: tuple[str, ...], within: Iterable[str]) -> None:
        """Close the innermost open element of ``tags`` with all in it, unless one of ``within`` is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].aside:
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def _readable(html: str) -> str:
    """The page without scripts, styles and comments, and without a tag that its end cuts off."""
    html = _UNSEEN.sub("", html)
    cut = _TAG_START.search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


def _smoothed(ratios: np.ndarray, width: float) -> np.ndarray:
    reach = int(np.ceil(3 * width))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weights


def _without_hinted(lines: list[_Line]) -> list[_Line]:
    """Leave out lines below an element whose name tells of other matter, unless most of the page is in it."""
    chars: dict[_Element, int] = {}
    for line in lines:
        for hint in line.element.hints:
            chars[hint] = chars.get(hint, 0) + len(line.text)
    half = sum(len(line.text) for line in lines) / 2
    in_article = any(line.element.article and not line.element.hints for line in lines)
    dropped = {hint for hint, n in chars.items() if in_article or n <= half}
    return [line for line in lines if dropped.isdisjoint(line.element.hints)]


def _without_menus(lines: list[_Line]) -> list[_Line]:
    """Leave out runs of lines that are links and little else."""
    kept, run = [], []
    for line in [*lines, None]:
        if line and line.linked > 0.8 * len(line.text):
            run.append(line)
            continue
        if len(run) < MENU_LINES:
            kept += run
        run = []
        if line:
            kept.append(line)
    return kept


def _region(lines: list[_Line], content: np.ndarray) -> list[_Line]:
    """The part of the page that holds most of its content lines."""
    total = sum(len(line.text) for line, good in zip(lines, content) if good)
    for kinds in (("article",), ("article", "main")):
        inside = [line.element.article in kinds for line in lines]
        held = sum(len(line.text) for line, good, in_it in zip(lines, content, inside) if good and in_it)
        if held * 2 > total:
            return [line for line, in_it in zip(lines, inside) if in_it]
    # No element is marked as the article: take the one that holds most content directly, or
    # one level further down.
    best = lines[0].element
    for line, good in zip(lines, content):
        if good:
            holder = line.element.parent or line.element
            for element, share in ((holder, 1.0), (holder.parent, 0.5)):
                if element:
                    element.score += share * len(line.text)
                    if element.score > best.score:
                        best = element
    return [line for line in lines if _within(line.element, best)]


def _within(element: _Element | None, holder: _Element) -> bool:
    while element is not None and element is not holder:
        element = element.parent
    return element is holder


def main_text(html: str | None) -> str:
    """The text of a page's article: its blocks in order, joined by one space.

    Character references are decoded, and white space within a block becomes one space.  A null or
    empty page gives an empty text.
    """
    parser = _Lines()
    parser.feed(_readable(html or ""))
    parser.close()
    parser.end_line()
    lines = _without_menus(_without_hinted(parser.lines))
    if not lines:
        return ""
    ratios = _smoothed(np.array([len(line.text) / max(line.tags, 1) for line in lines]), SMOOTHING)
    return " ".join(line.text for line in _region(lines, ratios >= ratios.std()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the ``main_text`` of ``html`` in ``text`` for every page.

    Ids and addresses may be null or repeated; other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(html) for html in batch["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
