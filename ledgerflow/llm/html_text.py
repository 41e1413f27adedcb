"""Main text of web pages: page structure, and runs repeated within a host.

A page is cut into blocks (paragraphs, headings, list items, ...). Parts that name
themselves are decided by that: menus, footers, adverts, forms, notices, comments
and the like are dropped, and an ``article`` or ``main`` element that has most of
what is left holds the text.

What a page has left is compared with the other pages of its host. The blocks of all
pages form one sequence with a suffix array (see :mod:`ledgerflow.llm.suffix_runs`).
Runs repeated across different pages are boilerplate, and unique ones are the text.
Copies of one article, which may differ in an advert or a date, count as one page.

Pages that mark no article are compared with each other, and :data:`PAGES` different
ones make a run boilerplate. Marked articles may well quote one passage, so there a run
must come from the host's template: it stands in :data:`ARTICLES` different articles or
more, and in :data:`SHARE` percent of all that the host has.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.suffix_runs import INTERVAL, passages
from ledgerflow.llm.words import small
from ledgerflow.session import checkpointed

PAGES = 3  # different pages of a host that share a run of boilerplate
ARTICLES = 10  # the same for runs inside marked articles
SHARE = 80  # least percentage of the host's different articles that hold such a run
COPIED = 75  # least percentage of a page's words in blocks of other pages that makes it a copy
RUN_WORDS = 5  # fewest words of such a run
BROADCAST = 10_000_000  # most bytes of found places that are sent to every executor

# Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|svg|textarea|iframe|object|title"
# A tag ends before the next one at the latest, so broken ones are not searched to the page's end.
_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*+)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_DROPPED = frozenset("head nav footer header aside form button select dialog menu".split())
# Of these, the ones that can lie around the article: page-wide forms, a page's header, menus left open.
_AROUND = frozenset(("form", "header", "nav"))
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
# Elements that a new one of the same kind closes when their end tag is missing.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([^\s=/>"']++)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Whole names, in a class, id or role, of what frames a page, and of what is not its own text.
_FRAME = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer header menu nav navbar navigation notice search sidebar widget "
    "main-menu main-nav site-footer site-header site-nav".split()
)
_FOREIGN = frozenset(
    "ad ads comment comments consent cookie cookies newsletter popup promo related share sharing social sponsored subscribe "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice newsletter-signup related-articles related-posts "
    "share-buttons social-links social-share".split()
)
_NEVER_BY_NAME = _MAIN | frozenset("html body h1 h2 h3 h4 h5 h6".split())
# Where a block lies: outside articles, in one, or in one inside a part of either kind.
_OUTSIDE, _ARTICLE, _FRAMED, _ENCLOSED = range(4)


def _named(attributes: str, in_article: bool) -> int:
    """Kind of part that an element's names make it, or 0."""
    names = {
        name for key, *values in _ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role") for name in "".join(values).lower().split()
    }
    if in_article:
        names.discard("header")  # it holds the title
    return _ENCLOSED if names & _FOREIGN or any(n.startswith("advert") for n in names) else _FRAMED if names & _FRAME else 0


def blocks(page: str) -> tuple[list[str], list[str]]:
    """Blocks of the page's own article, and other blocks of no named part, in page order.

    Without an article that holds most of the text, all blocks are other ones.
    An article inside a named part counts if it is longer than those outside, or,
    where the part is for comments, related pages and the like, if it is the only
    one.
    """
    found: list[tuple[int, str]] = []
    open_tags: list[tuple[str, int, int, int]] = []  # tag, kind of the named part around, kind of the dropped element around, where
    parts: list[str] = []
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((open_tags[-1][3] if open_tags else _OUTSIDE, text))

    for m in _PART.finditer(page):
        if m.start() > at and not (open_tags and (open_tags[-1][1] or open_tags[-1][2])):
            parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE and tag not in ("a", "span") or tag in _VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                close()
            continue
        named = 0 if m["end"] or not m["rest"] or tag in _NEVER_BY_NAME else _named(m["rest"], bool(open_tags) and open_tags[-1][3] > 0)
        if tag in _INLINE and not named and not any(t[0] == tag for t in open_tags[-1:]):
            continue
        if tag not in _INLINE:
            close()
        if m["end"]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    break
        else:
            if tag in _SELF_CLOSING and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            _, part, dropped, where = open_tags[-1] if open_tags else ("", 0, 0, _OUTSIDE)
            if tag in _DROPPED and not (tag == "header" and where):  # an article's own header holds its title
                dropped = max(dropped, _FRAMED if tag in _AROUND else _ENCLOSED)
            part = max(part, named)
            if tag in _MAIN:
                where = max(where, _ARTICLE if tag == "main" else max(part, dropped) or _ARTICLE)
                part = dropped = 0
            open_tags.append((tag, part, dropped, where))
    if not (open_tags and (open_tags[-1][1] or open_tags[-1][2])):
        parts.append(page[at:])
    close()
    size = [sum(len(text) for where, text in found if where == kind) for kind in range(4)]
    own = {_ARTICLE} | ({_FRAMED} if size[_FRAMED] > size[_ARTICLE] else set())
    if not any(size[kind] for kind in own):
        own = {_ENCLOSED}
    if sum(size[kind] for kind in own) <= size[_OUTSIDE]:  # teasers, say
        own = {_OUTSIDE, _ARTICLE} | own - {_ENCLOSED}
        return [], [text for where, text in found if where in own]
    return [text for where, text in found if where in own], [text for where, text in found if where == _OUTSIDE]


def _version(page: str) -> int:
    return xxhash.xxh3_64_intdigest(page.encode()) >> 1


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of every page, hashed with their host and whether an article holds them.

    ``articles`` stands for the host's marked articles; it is null on other pages.
    """
    names = ["doc_id", "version", "place", "line", "words", "articles"]
    for batch in small(batches):
        out: tuple[list, ...] = tuple([] for _ in names)
        for page_id, host, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
            article, other = blocks(page or "")
            version = _version(page or "")
            site = f"{host}\n{bool(article)}\n"
            articles = xxhash.xxh3_64_intdigest(site.encode()) >> 1 if article else None
            for place, text in enumerate(article or other):
                line = xxhash.xxh3_64_intdigest((site + text).encode()) >> 1
                for column, value in zip(out, (page_id, version, place, line, len(text.split()), articles), strict=True):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        texts = []
        for page, found in zip(batch.column("html").to_pylist(), batch.column("found").to_pylist(), strict=True):
            article, other = blocks(page or "")
            own = article or other
            if own and found:
                version = _version(page)
                covered = {place for runs in found if runs["version"] == version for place in runs["places"]}
                own = [text for place, text in enumerate(own) if place not in covered]
            texts.append("\n".join(own))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _originals(lines: DataFrame) -> DataFrame:
    """``(doc_id, version, articles, original)``: copies of one page have the same ``original``.

    A page that consists mostly of blocks of other pages is known by the longest of
    them, whatever else differs; any other page stands for itself.
    """
    often = lines.groupBy("line").agg((F.min("version") < F.max("version")).alias("shared")).filter("shared")
    longest = F.max(F.when(F.col("shared"), F.struct("words", "line")))
    common = F.sum(F.when(F.col("shared"), F.col("words")).otherwise(0))
    known = F.when(100 * common >= COPIED * F.sum("words"), longest["line"]).otherwise(F.col("version"))
    return lines.join(often, "line", "left").groupBy("doc_id", "version", "articles").agg(known.alias("original"))


def _sized(found: DataFrame) -> DataFrame:
    """``found``, marked for a broadcast if its measured size allows that: the pages then stay where they are."""
    places = F.aggregate("found", F.lit(0).cast("long"), lambda total, runs: total + 32 + 8 * F.size(runs["places"]))
    return F.broadcast(found) if (found.agg(F.sum(places + 32)).first()[0] or 0) <= BROADCAST else found


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (with ``html``).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed. A null or empty page, or one
    without text, has an empty text. Equal pages, and copies that differ in little,
    count as one when runs are compared. A page without a host in its URL is compared with others like it.
    Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    lines = checkpointed(
        pages.select("page_id", host.alias("host"), "html")
        .mapInArrow(_lines, "doc_id long, version long, place long, line long, words long, articles long")
        .distinct()
    )
    runs = passages(lines, RUN_WORDS)
    originals = checkpointed(_originals(lines))
    counts = originals.filter("articles IS NOT NULL").select("articles", "original").distinct().groupBy("articles").agg(F.count(F.lit(1)).alias("all"))
    pages_of_runs = runs.select(*INTERVAL, "doc_id", "version").distinct().join(originals, ["doc_id", "version"])
    shared = pages_of_runs.select(*INTERVAL, "articles", "original").distinct().groupBy(*INTERVAL, "articles").agg(F.count(F.lit(1)).alias("pages"))
    template = F.col("articles").isNull() | ((F.col("pages") >= ARTICLES) & (100 * F.col("pages") >= SHARE * F.col("all")))
    shared = checkpointed(shared.filter(F.col("pages") >= PAGES).join(counts, "articles", "left").filter(template).select(*INTERVAL))
    covered = runs.join(shared, INTERVAL).select("doc_id", "version", F.explode(F.sequence("place", F.expr("place + size - 1"))).alias("place"))
    places = covered.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
    found = checkpointed(places.groupBy("doc_id").agg(F.collect_list(F.struct("version", "places")).alias("found")).withColumnRenamed("doc_id", "_id"))
    rows = pages.select("page_id", "url", "html")
    return rows.join(_sized(found), F.col("page_id") == F.col("_id"), "left").select("page_id", "url", "html", "found").mapInArrow(_texts, "page_id long, url string, text string")
