"""The main text of web pages, by comparing neighbouring pages of a site.

The different pages of one host are put in order of their paths, and each is compared with
the page whose path is nearest to its own.  The text lines of both are aligned by their
longest common subsequence; lines that both share belong to the site's frame and are
deleted.  Neighbours may quote the same passage in their articles, so lines inside an
article that the page marks are never deleted, and such an article is the main text.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuesift.llm.expressions import small_batches, stored

#: A tag's attributes up to its end.  Quotes count only around a value; one that is never closed runs to the page's end.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+|))*+(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|textarea|select|iframe|title)(?=[\s/>]){ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>{ATTRIBUTES})",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME = frozenset("head nav header footer aside form button menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Elements whose start ends an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Elements that end an open one of the same kind when they start, and the elements that bound the search for it.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
}
CELLS = frozenset("td th caption table button".split())
#: Words in a class, id or role that mark menus, notices, adverts and comments.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " cookie cookies footer menu nav navbar navigation newsletter notice notices popup promo promotion related search share"
    " sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words before a frame word that tell of a frame elsewhere on the page, as in "has-sidebar".
ELSEWHERE = frozenset("has have with without no not non is in show hide".split())


@dataclass
class Page:
    """Text lines of a page, which of them lie in a marked article, and whether that article is sure to be the page's own."""

    lines: list[str]
    marked: list[bool]
    certain: bool


def is_frame(attributes: str, in_article: bool) -> bool:
    """Whether an element's class, id or role names a part of the site's frame.

    Ids inside an article are often headings to jump to, so only comments count there.
    """
    for name, *values in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name not in ("class", "id", "role"):
            continue
        wanted = {"comments", "comment"} if name == "id" and in_article else FRAME_WORDS
        for value in "".join(values).lower().split():
            parts = re.split("[-_]+", value)
            if parts[0] not in ELSEWHERE and not wanted.isdisjoint(parts):
                return True
    return False


def read_page(source: str) -> Page:
    """The page's text blocks outside frame elements.

    White space inside a block is one space; character references are decoded.  Elements
    without an end tag end where HTML ends them: with their parent, or at the next item,
    cell or, for paragraphs, block.
    """
    blocks: list[tuple[str, bool]] = []
    pieces: list[str] = []
    #: Open elements: the tag, whether it lies in an article, and whether in a frame element.
    inside: list[tuple[str, bool, bool]] = [("", False, False)]
    at = articles = 0

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append((text, inside[-1][1]))
        pieces.clear()

    def end(tags: Container[str], bounds: Container[str]) -> None:
        for i in range(len(inside) - 1, 0, -1):
            if inside[i][0] in tags:
                del inside[i:]
                return
            if inside[i][0] in bounds:
                return

    for m in TOKEN.finditer(source):
        if not inside[-1][2]:
            pieces.append(source[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "br" and not inside[-1][2]:
            pieces.append(" ")
        if tag not in INLINE:
            end_block()
        if m["close"]:
            bounds = SIBLINGS[tag][1] if tag in SIBLINGS else () if tag == "table" else CELLS
            end({tag}, {t for t, *_ in inside} - INLINE if tag in INLINE else bounds)
            continue
        if tag in BLOCKS:
            end({"p"}, CELLS)
        if tag in SIBLINGS:
            end(*SIBLINGS[tag])
        if tag in VOID or tag in ("html", "body") or m["rest"].endswith("/"):
            continue
        _, article, frame = inside[-1]
        marks = tag not in ARTICLE and (tag in FRAME or is_frame(m["rest"], article))
        articles += tag in ARTICLE and not frame and not article
        inside.append((tag, article or (tag in ARTICLE and not frame), frame or marks))
    if not inside[-1][2]:
        pieces.append(source[at:])
    end_block()
    lines, marked = [text for text, _ in blocks], [in_article for _, in_article in blocks]
    return Page(lines, marked, articles == 1 and any(marked))


def common_lines(one: list, other: list) -> set[int]:
    """Places in `one` of a longest common subsequence of both lists.

    Each row of the usual table is one integer with a bit for every place in `one`.
    """
    places: dict[object, int] = {}
    for i, line in enumerate(one):
        places[line] = places.get(line, 0) | 1 << i
    everything = (1 << len(one)) - 1
    rows = [everything]
    other = [line for line in other if line in places]
    for line in other:
        row, match = rows[-1], places[line]
        rows.append(((row + (row & match)) | (row & ~match)) & everything)
    found, i, j = set(), len(one) - 1, len(other)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def main_lines(page: Page, shared: Container[int]) -> list[str]:
    """The page's article, or its lines less those `shared` with a neighbour.

    Several marked articles may be the page's own or teasers for others; they are the main
    text unless there is more text outside them.
    """
    article = [line for line, marked in zip(page.lines, page.marked) if marked]
    rest = [line for i, (line, marked) in enumerate(zip(page.lines, page.marked)) if not marked and i not in shared]
    size = lambda lines: sum(map(len, lines))
    return article if page.certain or size(article) > size(rest) else rest


def lines_shared_with_neighbours(pages: DataFrame) -> DataFrame:
    """`page`, `shared`: which lines of every different page its nearest neighbour has too.

    `pages` has `host`, `path`, `page` (a digest of the lines) and the lines' `codes`.
    Copies count once, at their first path.  The pages are sorted over all tasks; each task
    knows the last page before its own and the first one after.
    """
    different = pages.groupBy("host", "page", "codes").agg(F.min("path").alias("path"))
    order = ["host", "path", "page"]
    placed = different.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.select(*order, "codes", F.spark_partition_id().alias("range")))
    row, place = F.struct("host", "path", "codes"), F.struct(*order)
    edges = placed.groupBy("range").agg(F.min_by(row, place).alias("first"), F.max_by(row, place).alias("last")).orderBy("range").collect()
    nothing = (None, None, None)
    before = {r["range"]: tuple(last) for r, last in zip(edges, [nothing, *(e["last"] for e in edges)])}
    after = {r["range"]: tuple(first) for r, first in zip(edges, [*(e["first"] for e in edges[1:]), nothing])}

    def nearest(page: tuple, one: tuple, other: tuple) -> set[int]:
        """Lines shared with the neighbour whose path has more in common with the page's; the former on ties."""
        found = [n for n in (one, other) if n[0] == page[0]]
        common = lambda n: len(os.path.commonprefix([n[1], page[1]]))
        return common_lines(page[2], max(found, key=common)[2]) if found else set()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = page = name = end = None
        for part in parts:
            out = []
            for r in part.to_pylist():
                following = (r["host"], r["path"], r["codes"])
                if page:
                    out.append((name, sorted(nearest(page, one, following))))
                one, page, name, end = page or before[r["range"]], following, r["page"], after[r["range"]]
            yield record(out)
        if page:
            yield record([(name, sorted(nearest(page, one, end)))])

    def record(out: list[tuple]) -> pa.RecordBatch:
        names, shared = zip(*out) if out else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["page", "shared"])

    return placed.mapInArrow(batches, "page long, shared array<int>")


def main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` (blocks joined by blank lines) and `n_chars` of every page.

    A null or empty page has an empty text.  Pages without a url count as one host.
    Repeated rows stay, and all copies of a page on a host get the same text.
    """
    part = lambda i: F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)(.*)$", i)
    rows = pages.select("page_id", "url", F.lower(part(1)).alias("host"), part(2).alias("path"), F.col("html").cast("string"))
    read = "page_id long, url string, host string, path string, page long, codes array<long>, lines array<string>, marked array<boolean>, certain boolean"

    def parsed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = lambda text: xxhash.xxh64_intdigest(text) - 2**63
        for batch in small_batches(parts):
            found = [read_page(source.as_py() or "") for source in batch.column("html")]
            codes = [[code(line) for line in p.lines] for p in found]
            names = [code(f"{host} {c} {p.marked}") for host, c, p in zip(batch.column("host"), codes, found)]
            columns = [pa.array(names, pa.int64()), pa.array(codes, pa.list_(pa.int64())), pa.array([p.lines for p in found], pa.list_(pa.string()))]
            columns += [pa.array([p.marked for p in found], pa.list_(pa.bool_())), pa.array([p.certain for p in found], pa.bool_())]
            kept = ["page_id", "url", "host", "path"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], [*kept, "page", "codes", "lines", "marked", "certain"])

    def chosen(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            values = zip(*(batch.column(c).to_pylist() for c in ("lines", "marked", "certain", "shared")))
            texts = ["\n\n".join(main_lines(Page(*page), set(shared or ()))) for *page, shared in values]
            columns = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", "text", "n_chars"])

    pages = rows.mapInArrow(parsed, read)
    shared = lines_shared_with_neighbours(pages.select("host", "path", "page", "codes"))
    placed = pages.select("page_id", "url", "page", "lines", "marked", "certain").join(shared, "page", "left")
    return placed.drop("page").mapInArrow(chosen, "page_id long, url string, text string, n_chars long")
