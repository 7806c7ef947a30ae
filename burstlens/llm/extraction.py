"""Main text of web pages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import stored, text_chunks
from burstlens.operators.numbering import number_rows
from burstlens.session import ship_code

MAIN_TAGS = {"article", "main"}
#: Elements that never hold article text.
NOISE_TAGS = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
NOISE_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Words for menus, notices, adverts and comments, of which a class or id may consist.
NOISE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe",
}
#: Words that such names may hold besides.
PART_NAMES = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "icons", "item", "items",
    "links", "list", "main", "posts", "section", "signup", "site", "slot", "thread", "top", "unit", "widget", "wrapper",
}
COMMENT_NAMES = {"comment", "comments", "disqus"}
#: Elements whose id names a part of the page; on others, such as headings, it is the target of a link.
NAMED_BY_ID = {"div", "ol", "ul"}
#: Elements with code, where classes name the parts of a program.
CODE_TAGS = ("code", "pre")
#: Elements that stand in a line of text; all others begin and end a block.
INLINE_TAGS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}

#: Elements that end when one of these begins, as their end tags may be left out; every block also ends a paragraph.
IMPLIED_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}

#: Parameters of a URL that follow the visitor and don't choose the page.
_TRACKING = re.compile(r"(?:utm_\w+|[a-z]*clid|(?:php|j)?sess(?:ion)?_?id)(?:=|$)", re.IGNORECASE)

_name_words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _noise_words(names: str) -> frozenset[str]:
    """The words for noise in those of the names that say nothing else."""
    found = [{word.lower() for word in _name_words(name)} for name in names.split()]
    return frozenset().union(*(words & NOISE_NAMES for words in found if words <= NOISE_NAMES | PART_NAMES))


class _Named:
    """An element with a name for noise.  Its text counts only if an article stands in it."""

    def __init__(self, words: frozenset[str], outer: _Named | None):
        self.outer = outer
        self.comments = not COMMENT_NAMES.isdisjoint(words) or (outer is not None and outer.comments)
        self.holds_article = False


class _Page(HTMLParser):
    """Collects a page's text blocks, those of marked articles apart."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Tag; what it stands in: noise, a marked article, an element named for noise.
        self.open: list[tuple[str, bool, bool, _Named | None]] = []
        self.open_tags: Counter[str] = Counter()
        self.noise = self.main = False
        self.named: _Named | None = None
        self.lines: list[tuple[bool, list[tuple[_Named | None, str]]]] = []
        self.line: list[tuple[_Named | None, str]] = []
        self.marked = False
        self.feed(html)
        self.close()
        self.end_block()
        self.blocks: dict[bool, list[str]] = {True: [], False: []}
        for main, line in self.lines:
            text = " ".join("".join(data for named, data in line if named is None or named.holds_article).split())
            if text:
                self.blocks[main].append(text)

    def end_block(self) -> None:
        if self.line:
            self.lines.append((self.main, self.line))
            self.line = []

    def is_noise(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in NOISE_TAGS or (tag == "header" and not self.main):
            return True
        return (
            "hidden" in attributes
            or (attributes.get("role") or "").lower() in NOISE_ROLES
            or bool(_HIDDEN.search(attributes.get("style") or ""))
        )

    def enter_named(self, tag: str, attributes: dict[str, str | None]) -> None:
        """Note an element whose class or id says that it is noise."""
        if tag in ("html", "body") or any(self.open_tags[code] for code in CODE_TAGS):
            return
        words = _noise_words(attributes.get("class") or "")
        if tag in NAMED_BY_ID:
            words |= _noise_words(attributes.get("id") or "")
        if words:
            self.named = _Named(words, self.named)

    def enter_article(self) -> None:
        """Begin a marked article, unless it is a reader's comment on an earlier one."""
        if self.marked and self.named and self.named.comments:
            return
        self.main = self.marked = True
        around = self.named
        while around and not around.holds_article:
            around.holds_article = True
            around = around.outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS:
            self.end_block()
            self.end_implied(IMPLIED_ENDS.get(tag, set()) | {"p"})
        if tag in VOID_TAGS:
            return
        self.open.append((tag, self.noise, self.main, self.named))
        self.open_tags[tag] += 1
        if not self.noise:
            attributes = dict(attrs)
            self.noise = self.is_noise(tag, attributes)
            if tag in MAIN_TAGS and not self.noise:
                self.enter_article()
            elif attributes and not self.noise:
                self.enter_named(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if self.open_tags[tag]:
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self.leave(depth)

    def end_implied(self, tags: set[str]) -> None:
        """End the outermost of ``tags`` that only such elements and inline ones stand in."""
        first = None
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                first = k
            elif self.open[k][0] not in INLINE_TAGS:
                break
        if first is not None:
            self.leave(first)

    def leave(self, depth: int) -> None:
        """Close the element at ``depth`` and all inside it."""
        _, self.noise, self.main, self.named = self.open[depth]
        self.open_tags.subtract(tag for tag, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.noise:
            self.line.append((self.named, data))


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and every prefix of ``b``."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return row


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which items of ``a`` a longest common subsequence with ``b`` uses.

    Splits ``a`` in halves and ``b`` where the halves match best, so memory
    grows with the lines of the pages, not with their product.
    """
    used = np.zeros(len(a), bool)
    if len(a) == 1:
        used[0] = (b == a[0]).any()
    elif len(a) and len(b):
        half = len(a) // 2
        cut = int((_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        used[:half], used[half:] = common_lines(a[:half], b[:cut]), common_lines(a[half:], b[cut:])
    return used


def own_lines(lines: list[str], neighbours: Iterable[list[str] | None]) -> list[str]:
    """``lines`` without those shared with a neighbour.  A neighbour that
    shares all of them is a copy of the page and says nothing about its frame."""
    shared = np.zeros(len(lines), bool)
    for other in neighbours:
        number = {line: k for k, line in enumerate(dict.fromkeys([*lines, *(other or [])]))}
        mine, theirs = (np.array([number[x] for x in page], np.int64) for page in (lines, other or []))
        common = common_lines(mine, theirs)
        if not common.all():
            shared |= common
    return [line for line, out in zip(lines, shared, strict=True) if not out]


def _address(url: str | None) -> tuple[str, str, str]:
    """Host, path and the parameters that choose the page."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return "", url or "", ""
    return parts.netloc.lower(), parts.path, "&".join(p for p in parts.query.split("&") if not _TRACKING.match(p))


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, "html"):
        texts, lines = [], []
        for html in chunk.column("html"):
            page = _Page(html.as_py() or "")
            texts.append("\n".join(page.blocks[True]) if page.marked else None)
            lines.append(None if page.marked else page.blocks[False])
        hosts, paths, queries = zip(*map(_address, chunk.column("url").to_pylist()), strict=True)
        yield pa.RecordBatch.from_pydict(
            {
                "row": chunk.column("row"),
                "page_id": chunk.column("page_id"),
                "url": chunk.column("url"),
                "host": pa.array(hosts),
                "path": pa.array(paths),
                "query": pa.array(queries),
                "text": pa.array(texts, pa.string()),
                "lines": pa.array(lines, pa.list_(pa.string())),
            }
        )


def _drop_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(*(batch.column(c).to_pylist() for c in ("lines", "before", "after")), strict=True)
        texts = ["\n".join(own_lines(lines, around)) for lines, *around in pages]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments go by their markup; a class or id counts only where it says nothing
    else, and never for elements that hold an article.  A page that marks its article gives that
    article.  Of other pages, the lines that remain are compared with the
    pages of the same host whose URLs come just before and after; lines
    that a longest common subsequence shares belong to the site and go.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by a newline.  Null and empty pages give an empty
    text; pages without a usable URL are compared among themselves; repeated
    rows stay repeated.
    """
    ship_code()
    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html")
    parsed = rows.mapInArrow(
        _parse,
        f"row long, page_id {id_type}, url string, host string, path string, query string, text string, lines array<string>",
    )
    parsed = stored(parsed, "parsed-pages")
    unmarked = parsed.where("lines is not null")

    # One page for each address, as versions of a page say nothing about its frame, and one address for pages
    # with the same lines.  These are numbered by address, so that neighbours have neighbouring numbers.
    address = ["host", "path", "query"]
    versions = unmarked.select(*address, F.struct("row", F.xxhash64("lines").alias("content")).alias("version"))
    addresses = stored(versions.groupBy(*address).agg(F.min("version").alias("v")).select(*address, "v.*"), "addresses")
    different = addresses.groupBy("host", "content").agg(F.min(F.struct("path", "query", "row")).alias("first"))
    numbered = number_rows(different.select("host", "content", "first.*"), [F.col(c).asc() for c in address])
    shown = stored(numbered.join(unmarked.select("row", "lines"), "row"), "numbered-pages")
    sides = {
        name: shown.select((F.col("position") + step).alias("position"), "host", F.col("lines").alias(name))
        for name, step in (("before", 1), ("after", -1))
    }
    around = shown.select("position", "host", "content")
    for side in sides.values():
        around = around.join(side, ["position", "host"], "left")
    around = addresses.join(around, ["host", "content"]).select(*address, "before", "after")
    compared = (
        unmarked.join(around, address)
        .select("page_id", "url", "lines", "before", "after")
        .mapInArrow(_drop_shared, f"page_id {id_type}, url string, text string")
    )
    return parsed.where("lines is null").select("page_id", "url", "text").unionByName(compared)
