"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped, each block element giving a line of text.  Adverts, forms and
the like are left out; menus, footers and other parts that frame a page leave blank
lines behind, as does all text around an article element that holds most of the text.
Text lengths are then summed over a sliding window of lines: where the sum surges from
nothing a stretch of text begins, where it dives to nothing the stretch ends.  The
stretches that are long enough, or else the longest, are the main text, and so are
those of an article element or, on pages without one, of the element around most text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import replace_columns

#: Lines in a window.
WINDOW_LINES = 3
#: Characters in a window from which on a stretch counts as main text.
SURGE_CHARS = 80

#: Elements whose content is no text at all.
_RAW = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "object", "math")
#: Elements that never hold an article.
_FURNITURE = frozenset("nav footer button select menu head".split())
#: Elements that hold no part of an article, unless they hold most of it.
_ASIDE = frozenset("header aside form dialog".split())
#: Class names, ids and roles that mark such parts.
_ASIDE_WORDS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"header|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notices?|outbrain|popup|promo\w*|related|repl(?:y|ies)|"
    r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|taboola|toolbar|widget)(?![a-z])"
)
#: Those of them that frame the page rather than interrupt the article.
_FRAME_WORDS = re.compile(r"(?<![a-z])(breadcrumbs?|contentinfo|footer|header|masthead|menu|nav(?:bar|igation)?|sidebar|toolbar)(?![a-z])")
#: Words by which a name tells how an element looks or what stands beside it, not what it is.
_STATES = re.compile(r"(?<![a-z])(has|is|no|not|with|without|open|closed|enabled|disabled)(?![a-z])")
#: Names of what readers wrote, which may be longer than the article.
_REPLIES = frozenset("comment comments disqus disqus_thread replies respond".split())
#: Elements that run within a line; every other tag ends the line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold an article, and those around it.
_ARTICLE = frozenset(("article", "main"))
_MAIN = _ARTICLE | {"body", "html"}
#: Elements at whose start an open paragraph ends.
_ENDS_PARAGRAPH = _ARTICLE | frozenset(
    "address aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li menu nav ol p pre section table ul".split()
)
#: Elements that end where the next of their kind starts, and the element around them all.
_SIBLINGS = {
    name: (kinds, around)
    for kinds, around in (
        (("li",), ("ul", "ol", "menu", "dir")),
        (("dt", "dd"), ("dl",)),
        (("td", "th"), ("tr", "table")),
        (("tr",), ("table",)),
        (("thead", "tbody", "tfoot"), ("table",)),
    )
    for name in kinds
}

#: Comments, elements without text, tags and declarations.  What is left open ends with the page, and a quotation mark
#: without a partner is a sign like any other, so no part of a page is searched twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(_RAW) + r")\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\">]+)*+)[^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: What an element is by its tag and names: part of the article; an insert or a frame, unless it holds most of the text;
#: a control or another thing that never is a part.
_PART, _INSERT, _FRAME, _CONTROL, _NO_PART = range(5)


def _role(name: str, attributes: str) -> int:
    if name in _MAIN:
        return _PART
    if name in _FURNITURE:
        return _CONTROL if name in ("button", "select") else _NO_PART
    role = _FRAME if name == "header" else _INSERT if name in _ASIDE else _PART
    for names in _NAMES.findall(attributes) if attributes else ():
        for word in names.strip("\"'").lower().split():
            if word in _REPLIES:
                return _NO_PART
            if _ASIDE_WORDS.search(word) and not _STATES.search(word):
                role = max(role, _FRAME if _FRAME_WORDS.search(word) else _INSERT)
    return role


class _Page:
    """The elements of a page, each after its parent, and its text in pieces.

    A piece is an element and text directly in it, or None where a line ends.
    Element 0 stands for the whole page.  Missing end tags are made up for as browsers do.
    """

    def __init__(self, page: str) -> None:
        self.names, self.parents, self.roles = [""], [0], [_PART]
        self.pieces: list[tuple[int, str | None]] = []
        self._open = [0]
        #: Places of open elements in ``_open``, by name, and of those that may be no part of the article.
        self._places: dict[str, list[int]] = {}
        self._asides: list[int] = []
        at = 0
        for token in _TOKEN.finditer(page):
            if token.start() > at:
                self.pieces.append((self._open[-1], page[at : token.start()]))
            at = token.end()
            name = (token[3] or "").lower()
            if not name:
                continue
            if name not in _INLINE:
                self.pieces.append((self._open[-1], None))
            if token[2]:
                self._end(name)
            elif name not in _VOID:
                self._start(name, token[4])
        self.pieces += [(self._open[-1], page[at:]), (0, None)]

    def _last(self, names: tuple[str, ...]) -> int:
        return max((self._places[x][-1] for x in names if self._places.get(x)), default=0)

    def _close(self, place: int) -> None:
        while len(self._open) > max(place, 1):
            self._places[self.names[self._open.pop()]].pop()
        while self._asides and self._asides[-1] >= place:
            self._asides.pop()

    def _end(self, name: str) -> None:
        if name in ("body", "html"):
            self._close(1)
        elif (place := self._last((name,))) and (name in _ARTICLE or place > self._last(("article", "main"))):
            self._close(place)

    def _start(self, name: str, attributes: str) -> None:
        if head := self._last(("head",)):
            self._close(head)
        if name in _ARTICLE and self._asides:
            self._close(self._asides[0])  # left open before the article
        if name in _ENDS_PARAGRAPH and (place := self._last(("p",))) > self._last(("td", "th", "caption", "button")):
            self._close(place)
        if name in _SIBLINGS:
            kinds, around = _SIBLINGS[name]
            if (place := self._last(kinds)) > self._last(around):
                self._close(place)
        role = _role(name, attributes)
        if name in _INLINE and role == _PART and not self._places.get(name):
            return
        if role != _PART:
            self._asides.append(len(self._open))
        self._places.setdefault(name, []).append(len(self._open))
        self.parents.append(self._open[-1])
        self._open.append(len(self.names))
        self.names.append(name)
        self.roles.append(role)

    def sizes(self, left_out: list[bool]) -> list[int]:
        """Characters of text in each element, without the elements left out."""
        sizes = [0] * len(self.names)
        for element, text in self.pieces:
            if text:
                sizes[element] += len(text.strip())
        for element in range(len(sizes) - 1, 0, -1):
            if not left_out[element]:
                sizes[self.parents[element]] += sizes[element]
        return sizes

    def articles(self) -> list[int]:
        """The article that each element is in, 0 if none."""
        articles = [0] * len(self.names)
        for element in range(1, len(articles)):
            articles[element] = element if self.names[element] in _ARTICLE else articles[self.parents[element]]
        return articles

    def skipped(self, articles: list[int]) -> list[bool]:
        """Whether each element is no part of the article.

        One that holds most of the article's text, or of a page without articles, is a part whatever its names say.
        """
        sizes = self.sizes([role >= _CONTROL for role in self.roles])
        has_article = any(sizes[article] for article in set(articles) - {0})
        skipped = [False] * len(sizes)
        for element in range(1, len(sizes)):
            parent, role = self.parents[element], self.roles[element]
            if role in (_INSERT, _FRAME) and (articles[element] or not has_article):
                most = sizes[element] >= SURGE_CHARS and 2 * sizes[element] > sizes[articles[element]]
                role = _PART if most else role
            skipped[element] = self.names[element] not in _ARTICLE and (skipped[parent] or role != _PART)
        return skipped

    def certain(self, articles: list[int], skipped: list[bool]) -> list[bool]:
        """Whether each element is in an article or, without articles, in the element around most of the text."""
        sizes = self.sizes(skipped)
        if any(sizes[article] for article in set(articles) - {0}):
            return [article > 0 for article in articles]
        around = max((x for x, size in enumerate(sizes) if not skipped[x] and 2 * size > sizes[0]), default=0)
        if 2 * sum(len(text.strip()) for element, text in self.pieces if text and element == around) > sizes[around]:
            paragraph = sizes[around]  # and not the whole article
            while around and sizes[around] == paragraph:
                around = self.parents[around]
        certain = [False] * len(sizes)
        for element in range(1, len(sizes)):
            certain[element] = certain[self.parents[element]] or element == around and self.names[element] not in _MAIN
        return certain


def text_lines(page: str) -> list[tuple[str, bool]]:
    """The page's text by lines, and whether each is certainly in the article; what frames the article leaves blank lines."""
    parsed = _Page(page)
    articles = parsed.articles()
    skipped = parsed.skipped(articles)
    certain = parsed.certain(articles, skipped)
    sizes = [0, 0]
    for element, text in parsed.pieces:
        if text and not skipped[element]:
            sizes[articles[element] > 0] += len(text.strip())
    only_articles = sizes[1] > sizes[0]
    blank = [("", False)] * WINDOW_LINES
    lines: list[tuple[str, bool]] = []
    line: list[str] = []
    inside = False
    for element, text in parsed.pieces:
        around = only_articles and not articles[element]
        if text is not None and not skipped[element] and not around:
            line.append(text)
            inside = inside or certain[element]
            continue
        if words := " ".join(html.unescape("".join(line)).split()):
            lines.append((words, inside))
        line.clear()
        inside = False
        framing = skipped[element] and parsed.roles[element] in (_FRAME, _NO_PART) and not certain[element]
        if (framing or around) and lines and lines[-1][0]:
            lines += blank
    return lines


def main_text(page: str, surge: int = SURGE_CHARS) -> str:
    """The lines between the points where text surges and dives, joined by spaces.

    A stretch between such points counts from ``surge`` characters in a window on, or if it
    is certainly in the article; without either, the longest does.
    """
    lines = text_lines(page)
    lengths = np.array([len(x) for x, _ in lines], np.int64)
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW_LINES, np.int64))[WINDOW_LINES - 1 :]
    flowing = np.concatenate([[False], sums > 0, [False]])
    edges = np.flatnonzero(flowing[1:] != flowing[:-1])
    surges, dives = edges[::2], edges[1::2]
    certain = np.array([inside for _, inside in lines])
    peaks = np.maximum.reduceat(sums, surges)
    kept = (peaks >= min(surge, peaks.max())) | np.logical_or.reduceat(certain, surges)
    surges, dives = surges[kept], dives[kept]
    if not certain.any():  # An article directly in the page's body: what lies between its stretches belongs to it.
        surges, dives = surges[:1], dives[-1:]
    return " ".join(x for start, stop in zip(surges, dives) for x, _ in lines[start:stop] if x)


def extract_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """Append ``text``, the main text of each whole page; an input column ``text`` is replaced.

    A null, empty or textless page gives an empty text.  Repeated rows get equal texts.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for page in batches:
            yield pa.array([main_text(value or "") for value in page.to_pylist()], pa.string())

    return replace_columns(pages, text=extract(F.col(f"`{markup}`")))
