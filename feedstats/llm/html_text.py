"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one host are laid out by one template. Each page is compared with the page of its
host whose URL path is nearest: their lines are aligned by a longest common subsequence, and
lines that both have are template text and deleted. Markup helps where it speaks for itself:
menus, adverts, forms and the like go, and lines in an article element stay even if a
neighbour repeats them. A main element only narrows the page down: template text in it goes."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.operators.sizing import global_positions

# Elements without text of their own for a reader.
UNSEEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "button", "textarea"}
# Elements around the main text, and words in class, id or role that mark the same.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "popup", "modal", "overlay", "newsletter",
    "subscribe", "cookie", "cookies", "consent", "notice", "alert", "nav", "navbar", "navigation", "menu", "breadcrumb",
    "breadcrumbs", "pagination", "header", "footer", "sidebar", "complementary", "contentinfo", "related", "share",
    "sharing", "social", "search", "login", "comment", "comments", "disqus", "respond",
}
# Whole names that mark the same within an article, where a section may well be on notice boards,
# and those of adverts within a line.
ARTICLE_NAMES = AROUND_WORDS - {"header", "banner", "alert", "search"}
ADVERT_NAMES = {"ad", "ads", "advert", "advertisement", "sponsored", "promo"}
MAIN = {"main": 1, "article": 2}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end a line before and after them.
BLOCKS = AROUND | MAIN.keys() | HEADINGS | {
    "address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
# Paragraphs and void elements are often left open and hold no blocks.
UNNESTED = {"p", "hr", "li", "dt", "dd", "tr"}
VOID = {"area", "base", "br", "col", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# What becomes of the text in an element: it stays, goes, goes but for headings, or goes without
# ending the line around it.
KEPT, LEFT_OUT, HEADINGS_ONLY, UNSEEN_WITHIN = range(4)


class Lines(HTMLParser):
    """The blocks of text on a page, each with 2 if it is in an article element, 1 if it is
    only in a main element, and 0 elsewhere. Menus, adverts and other text around the main text
    are left out; of an article's own header the headings stay."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int, int]] = [("", KEPT, 0)]  # element, what becomes of its text, in main or article
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append((line, self.open[-1][2]))
        self.parts.clear()

    def fate(self, tag: str, names: set[str], before: int, inside: int) -> int:
        """What becomes of the text in a block."""
        if before == HEADINGS_ONLY and tag in HEADINGS:
            before = KEPT
        if before:
            return before
        if inside == 2:
            if tag == "header":
                return HEADINGS_ONLY
            return LEFT_OUT if tag in AROUND or names & ARTICLE_NAMES else KEPT
        words = {word for name in names for word in re.split(r"[^a-z]+", name)}
        return LEFT_OUT if tag in AROUND or tag not in ("html", "body", "article") and words & AROUND_WORDS else KEPT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = {name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()}
        _, fate, inside = self.open[-1]
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
        elif fate == UNSEEN_WITHIN or tag in UNSEEN or tag not in BLOCKS and names & ADVERT_NAMES:
            self.open.append((tag, UNSEEN_WITHIN, inside))
        elif tag not in BLOCKS:
            self.parts.append(" " if tag in ("td", "th") else "")
        else:
            self.end_line()
            if self.open[-1][0] == "p" or tag in UNNESTED and self.open[-1][0] in UNNESTED:
                self.open.pop()
                _, fate, inside = self.open[-1]
            self.open.append((tag, self.fate(tag, names, fate, inside), max(inside, MAIN.get(tag, 0))))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            name, fate, _ = self.open[k]
            if tag not in BLOCKS and fate != UNSEEN_WITHIN:
                return
            if name == tag:
                if fate != UNSEEN_WITHIN:
                    self.end_line()
                del self.open[k:]
                return
        if tag in BLOCKS:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    return Lines(html or "").lines


def common_subsequence(a: Sequence[int], b: Sequence[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    One bit for each line of ``b`` says that the subsequence up to it is no longer than without it.
    A line of ``a`` updates them all by one addition. Of the states along ``a`` only every 256th is
    kept, and those in between are worked out again on the way back, so memory stays small."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    everything = (1 << len(b)) - 1

    def states(bits: int, lines: Sequence[int]) -> Iterator[int]:
        for line in lines:
            met = bits & places.get(line, 0)
            bits = (bits + met | bits - met) & everything
            yield bits

    kept, bits = [], everything
    for start in range(0, len(a), 256):
        kept.append(bits)
        for bits in states(bits, a[start:start + 256]):
            pass
    shared, j = set(), len(b) - 1
    for part in range(len(kept) - 1, -1, -1):
        start = part * 256
        rows = [kept[part], *states(kept[part], a[start:start + 256])]
        for i in range(len(rows) - 2, -1, -1):
            # The last line of b that makes the subsequence longer; a[i] belongs to it if it didn't before.
            j = (~rows[i + 1] & (1 << j + 1) - 1).bit_length() - 1
            if j < 0:
                return shared
            if rows[i] >> j & 1:
                shared.add(start + i)
                j -= 1
    return shared


def main_text(lines: Sequence[tuple[str, int]], neighbour: Sequence[int]) -> str:
    """The lines of a page that stay, separated by an empty line: those in an article element,
    and those that the neighbour doesn't share. If the page has a main or article element,
    lines outside them go. Pages are only compared if that can decide about a line."""
    marked = any(inside for _, inside in lines)
    compared = any(inside == 1 or not marked for _, inside in lines)
    shared = common_subsequence([line_hash(line) for line, _ in lines], neighbour) if compared else ()
    return "\n\n".join(line for k, (line, inside) in enumerate(lines) if inside == 2 or k not in shared and (inside or not marked))


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode()) - (1 << 63)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [[line_hash(line) for line, _ in page_lines(html.as_py())] for html in batch.column("html")]
        columns = {name: batch.column(name) for name in ("page", "host", "path")}
        yield pa.RecordBatch.from_pydict({**columns, "lines": pa.array(hashes, pa.list_(pa.int64()))})


def nearest_pages(pages: DataFrame) -> DataFrame:
    """For each ``page`` up to two candidates for the nearest page of its ``host``: those
    before and after it in the order of paths, with their line hashes.

    All pages are numbered in one distributed order, so a host may have any number of
    them. Only line hashes are moved, not the pages."""
    outlines = pages.mapInArrow(_outlines, "page long, host string, path string, lines array<long>").dropDuplicates(["page"])
    placed = global_positions(outlines, [F.col("host"), F.col("path"), F.col("page")], kind="long")
    beside = placed.select(F.explode(F.array(F.col("position") - 1, F.col("position") + 1)).alias("position"),
                           F.col("host").alias("to_host"), F.struct("path", "lines").alias("near"))
    met = placed.select("position", "host", "page").join(beside, "position").where(F.col("host").eqNullSafe(F.col("to_host")))
    return met.groupBy("page").agg(F.sort_array(F.collect_list("near")).alias("near"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``, without its html.

    The text is that of the whole page: character references are decoded, white space in a
    block becomes one space, and blocks are joined by an empty line. A null or empty page
    gives an empty text. A page that is alone on its host has nothing deleted by comparison.
    Repeated rows are one page to their neighbours. Pages without a URL form one host."""
    kept = [c for c in pages.columns if c not in (html, name)]
    parts = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", 2)
    row = F.xxhash64(F.col(url), F.col(html))
    source = pages.select(row.alias("page"), F.lower(parts).alias("host"), path.alias("path"), F.col(html).alias("html"))
    near = nearest_pages(source).withColumnRenamed("page", "near__page").withColumnRenamed("near", "near__pages")
    joined = pages.select(*kept, F.col(html).alias("near__html"), path.alias("near__path"), row.alias("near__row"))
    joined = joined.join(near, F.col("near__row") == F.col("near__page"), "left").drop("near__row", "near__page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, own, others in zip(*(batch.column(f"near__{c}") for c in ("html", "path", "pages"))):
                own, others = own.as_py(), others.as_py() or []
                nearest = max(others, key=lambda other: len(commonprefix([own, other["path"]])), default={"lines": []})
                texts.append(main_text(page_lines(page.as_py()), nearest["lines"]))
            columns = {c: batch.column(c) for c in kept}
            yield pa.RecordBatch.from_pydict({**columns, name: pa.array(texts, pa.string())})

    return joined.mapInArrow(run, pages.select(*kept).withColumn(name, F.lit("")).schema)
