"""Main text of web pages, found by where the text lies on the page.

Markup is stripped to lines, one for each block such as a heading or paragraph.
Lines of menus, adverts, forms and other page furniture count as empty. Sums of
text length over a sliding window of lines then rise steeply where the article
begins and fall to nothing where it ends; all text between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that start a new line.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag, or whose end tag may be missing.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_BLOCK = "p"
_FURNITURE = frozenset("aside button dialog footer form head menu nav select title".split())
_CONTAINERS = frozenset(["article", "main"])
# Names by which pages mark such parts in class, id and role.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|shar(?:e|ing)"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[^a-z])", re.I)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>
    |<[!?/a-z][^>]*(?:>|\Z)""", re.I | re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WINDOW = 3


class _Open:
    """The elements open at a place of the page. Counts by name keep each step
    short, however many elements a page never closes."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, bool]] = []
        self.count: Counter[str] = Counter()
        self.furniture = 0

    def push(self, name: str, furniture: bool) -> None:
        self.stack.append((name, furniture))
        self.count[name] += 1
        self.furniture += furniture

    def close(self, name: str) -> None:
        while self.count[name]:
            last, furniture = self.stack.pop()
            self.count[last] -= 1
            self.furniture -= furniture
            if last == name:
                return

    @property
    def contained(self) -> bool:
        return any(self.count[name] for name in _CONTAINERS)


def _lines(html: str) -> list[tuple[str, int, bool]]:
    """The lines of a page, as text, length of the text outside links, and
    whether the line lies in an article or main element. Page furniture gives
    empty lines."""
    lines: list[tuple[str, int, bool]] = []
    opened, pieces = _Open(), []
    plain, at = 0, 0

    def end_line() -> None:
        nonlocal plain
        text = "" if opened.furniture else " ".join("".join(pieces).split())
        lines.append((text, min(plain, len(text)), opened.contained))
        pieces.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        text = unescape(text)
        pieces.append(text)
        if not opened.count["a"]:
            plain += len(text)

    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name in _BLOCKS:
            end_line()
            if opened.stack and opened.stack[-1][0] == _CLOSED_BY_BLOCK:
                opened.close(_CLOSED_BY_BLOCK)
        if not name or name in _VOID or tag["rest"].endswith("/"):
            continue
        if tag["end"]:
            opened.close(name)
            continue
        names = " ".join(v for m in _NAMED.findall(tag["rest"]) for v in m) if tag["rest"] else ""
        # The header of an article holds its title; that of a page does not.
        furniture = name in _FURNITURE or (name == "header" and not opened.contained) or (
            name not in ("body", "html", *_CONTAINERS) and bool(_FURNITURE_NAMES.search(names)))
        opened.push(name, furniture)
    add(html[at:])
    end_line()
    return lines


def main_text(html: str) -> str:
    """The article of a page, with one line for each of its blocks."""
    lines = _lines(html)
    contained = any(inside and text for text, _, inside in lines)
    # Outside of an article element, lists of links are menus.
    length = np.array([len(t) if inside else 0 if contained else plain for t, plain, inside in lines])
    window = np.convolve(length, np.ones(_WINDOW, int))  # window[i]: the lines up to i
    full = np.concatenate([[0], window > 0, [0]])
    surges, dives = np.flatnonzero(np.diff(full) == 1), np.flatnonzero(np.diff(full) == -1)
    kept: list[str] = []
    for start, end in zip(surges, dives):
        # A stretch far below the page's highest window is a stray line.
        if contained or 10 * window[start:end].max() >= window.max():
            last = end - _WINDOW + 1
            kept += [t for t, _, inside in lines[start:last] if t and (inside or not contained)]
    return "\n".join(kept)


def _extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as column ``text``, in place of
    an earlier column of that name. Every page keeps its row; the text of a null
    page and of one without an article is empty."""
    # Declared nondeterministic so that Spark never computes it twice.
    return pages.withColumn("text", F.arrow_udf(_extracted, StringType()).asNondeterministic()(F.col("html")))
