"""The main text of web pages, without what a site's template repeats.

Each host's template is deduced from its pages (equivalence classes of tokens).
Tokens are the elements and the blocks of text, told apart by the elements around
them.  Those that occur equally often on each page form a class.  As whatever
encloses a token is on all of the token's pages, classes nest into a template.
Text that shares its class with markup belongs to the template.  All other text
fills the template's slots and is extracted, unless the markup around its slot
names it a menu, header, footer, sidebar, notice, advert, form or reader comment.

If anything is left inside an article or main element, only that is returned.
Elsewhere, blocks that are nothing but links go too.  A page of which over half
would be template is itself a copy of others and keeps its text.  So do pages
whose address names no host, and hosts with few pages.  Character references are
decoded, and any white space, also that between blocks, becomes one space.  A null
or empty page has an empty text, repeated rows stay, other columns are ignored,
and an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, declarations, elements whose content is no markup, tags, and text.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?/][^a-z>][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|textarea|title|xmp|iframe|noembed|noframes)\b[^>]*(?:>|\Z).*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
IN_HEAD = set("base link meta noscript template".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What a new element ends if it is still open: a row its cells, an item the one before.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements nested deeper belong to the one around them, as in browsers.
DEEPEST = 512

ASIDE_TAGS = set("aside button canvas datalist dialog fieldset footer form head header menu nav noscript object select svg template".split())
#: First or last words of class names, ids and roles.
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer form header "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo related respond search share sharing sidebar social sponsor sponsored subscribe widget".split()
)


class Place(NamedTuple):
    """An open element and what is known of text in it."""

    tag: str
    path: int
    aside: bool = False
    main: bool = False
    linked: bool = False


class Block(NamedTuple):
    token: int
    text: str
    main: bool
    linked: bool


def entered(outer: Place, tag: str, attributes: str) -> Place:
    names = [n for groups in NAMED.findall(attributes) for g in groups for n in g.lower().split()] if attributes else []
    path = xxhash.xxh64_intdigest(" ".join([tag, *names]), outer.path)
    main = outer.main or tag in ("article", "main") or "main" in names or "articlebody" in names
    if tag in ("html", "body", "article", "main"):
        aside = outer.aside
    elif outer.aside:
        # An article's title often stands in a header of its own.
        aside = not (tag in HEADINGS and outer.tag == "header" and outer.main)
    else:
        words = [re.split("[-_]+", n) for n in names]
        aside = tag in ASIDE_TAGS or any(w[0] in ASIDE_NAMES or w[-1] in ASIDE_NAMES and w[0] not in ("no", "has", "with") for w in words)
    return Place(tag, path, aside, main, outer.linked or tag == "a")


def blocks(page: str, markup: Counter | None = None) -> list[Block]:
    """The page's blocks of text outside of menus and the like; ``markup`` counts its elements by path."""
    found, pieces, linked = [], [], True
    opened, count = [Place("", 0)], Counter()
    block = opened[0]

    def leave(depth: int) -> None:
        while len(opened) > depth:
            count[opened.pop().tag] -= 1

    def finish() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(xxhash.xxh64_intdigest(text, block.path), text, block.main, linked))
        pieces, linked = [], True

    for token in TOKENS.finditer(page):
        text, tag = token["text"], token["tag"]
        if text is not None:
            if not opened[-1].aside:
                if not pieces:
                    block = next(p for p in reversed(opened) if p.tag not in INLINE)
                pieces.append(html.unescape(text) if "&" in text else text)
                linked = linked and (opened[-1].linked or text.isspace())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            finish()
        if token["end"]:
            if count[tag] > 0:
                leave(next(i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag))
            continue
        if count["head"] and tag not in IN_HEAD:
            leave(next(i for i, p in enumerate(opened) if p.tag == "head"))
        ends = ENDED.get(tag, set()) | (set() if tag in INLINE else {"p"})
        if any(count[t] > 0 for t in ends):
            depth = len(opened)
            while opened[depth - 1].tag in INLINE or opened[depth - 1].tag in ends:
                depth -= 1
            if any(p.tag in ends for p in opened[depth:]):
                leave(next(i for i in range(depth, len(opened)) if opened[i].tag in ends))
        place = entered(opened[-1], tag, token["attributes"])
        if markup is not None:
            markup[place.path] += 1
        if tag not in VOID and len(opened) < DEEPEST:
            opened.append(place)
            count[tag] += 1
    finish()
    return found


def main_text(page: str, template: set[int]) -> str:
    """The text in the slots of a page, given the tokens of its template's texts."""
    found = blocks(page)
    slots = [b for b in found if b.token not in template] if template else found
    if 2 * sum(len(b.text) for b in slots) < sum(len(b.text) for b in found):
        slots = found
    inside = [b for b in slots if b.main]
    return " ".join(b.text for b in inside or slots if inside or not b.linked)


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """For each ``host`` the texts of its template, as tokens in ``template``.

    ``pages`` has ``host``, ``page`` (a number that tells pages apart) and ``html``.
    Only classes found on ``least_pages`` pages or more count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows = []
                for row, page in enumerate(part.column("html").to_pylist()):
                    markup = Counter()
                    texts = Counter(b.token for b in blocks(page, markup))
                    rows += [(row, signed(t), n, is_text) for tokens, is_text in ((markup, False), (texts, True)) for t, n in tokens.items()]
                row, *columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                kept = part.select(["host", "page"]).take(pa.array(row, pa.int64()))
                types = (pa.int64(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns, types)], ["host", "page", "token", "times", "is_text"])

    tokens = pages.filter("host is not null and html is not null").select("host", "page", "html")
    tokens = tokens.mapInArrow(count, f"host {pages.schema['host'].dataType.simpleString()}, page long, token long, times int, is_text boolean")
    # Equal vectors of occurrences are told by a hash, to which each page adds its own part.
    vector = F.bit_xor(F.xxhash64("page", "times")).alias("vector")
    vectors = tokens.groupBy("host", "token", "is_text").agg(F.count("*").alias("pages"), F.sum("times").alias("times"), vector).filter(F.col("pages") >= least_pages)
    classes = vectors.groupBy("host", "pages", "times", "vector").agg(F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.count_if(~F.col("is_text")).alias("markup"))
    return classes.filter("markup > 0 and size(texts) > 0").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of all ``pages`` (``page_id``, ``url``, ``html``)."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.xxhash64(F.nullif(host, F.lit(""))).alias("host"), F.nullif(host, F.lit("")).isNotNull().alias("hosted"))
    pages = pages.withColumn("host", F.when(F.col("hosted"), F.col("host"))).drop("hosted")
    known = templates(pages.select("host", F.xxhash64("page_id", "url").alias("page"), "html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                both = zip(part.column("html").to_pylist(), part.column("template").to_pylist(), strict=True)
                texts = [main_text(page or "", {t % (1 << 64) for t in template or []}) for page, template in both]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    met = pages.join(known, "host", "left").select("page_id", "url", "html", "template")
    return met.mapInArrow(read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
