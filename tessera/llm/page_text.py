"""Main text of web pages.

Every page is compared with the page of the nearest URL on its host.  Lines
that both share, in the same order, belong to the site and not to the page.
Markup that says what it is helps: menus, footers, forms, adverts and the like
never count as text, and text in an article is safe, so that two copies of an
article don't delete each other.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import next_in_group
from tessera.session import ensure_checkpoint_dir

_REST = r"|<[!?][^>]*+>|[^<]++|<"
_OPEN = r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
_TOKEN = re.compile(_OPEN + r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>" + _REST, re.DOTALL)
# For what follows a quote that is never closed: tags end at the next ``>``.
_PLAIN_TOKEN = re.compile(_OPEN + r"([^>]*+)>" + _REST, re.DOTALL)
_TAG_START = re.compile(r"</?[a-zA-Z]|<[!?]")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title".split())  # their content is not markup
NOT_TEXT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object select "
                     "svg template".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Words in class, id or role that mark an element as furniture of the site.
FURNITURE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
                      "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav "
                      "navbar navigation newsletter notice notices pager pagination popup promo promoted "
                      "related replies search share sharing sidebar signup skip social sponsor sponsored "
                      "subscribe toolbar widget".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    named = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    return not FURNITURE.isdisjoint(re.split(r"[^a-z]+", named)) or bool(_HIDDEN.search(attributes))


class _OpenElements:
    """The open elements, and where in the stack each tag stands, so that a
    step never looks through the whole stack."""

    def __init__(self):
        self.stack: list[tuple[str, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.left_out = 0  # open elements whose text is left out

    def open(self, tag: str, out: bool) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, out))
        self.left_out += out

    def close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost ``tag`` with all inside it, unless one of
        ``within`` has been opened since."""
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        if any(self.places[w] and self.places[w][-1] > place for w in within):
            return
        while len(self.stack) > place:
            inner, out = self.stack.pop()
            self.places[inner].pop()
            self.left_out -= out


def text_blocks(page: str) -> tuple[list[str], bytes]:
    """The text of each block element in page order, white space collapsed,
    and for each whether it stands in an article (2), only in a ``main``
    element (1) or in neither (0).

    Furniture of the site is left out.  Elements that are never closed end
    with the element around them.  The time taken grows with the length of
    the page, whatever is wrong with its markup.
    """
    blocks: list[str] = []
    kinds = bytearray()
    texts: list[str] = []
    elements = _OpenElements()
    places = elements.places

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(texts))).strip()
        texts.clear()
        if text:
            blocks.append(text)
            kinds.append(2 if places["article"] else 1 if places["main"] else 0)

    position, token = 0, _TOKEN
    while match := token.match(page, position):
        if match[0] == "<" and _TAG_START.match(page, position):
            if token is _TOKEN:
                token = _PLAIN_TOKEN
                continue
            if not elements.left_out:  # no tag ends any more
                texts.append(page[position:])
            break
        position = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match[0][0] != "<" or match[0] == "<":
                if not elements.left_out:
                    texts.append(match[0])
            continue
        if tag == "br":
            texts.append(" ")
        elif tag not in INLINE:
            end_block()
        if match[1]:
            elements.close(tag)
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, position)
            position = end.start() if end else len(page)
            continue
        if tag in VOID or match[3].endswith("/"):
            continue
        if tag not in INLINE:
            elements.close("p", ("article", "main", "div", "td", "blockquote", "section", "button"))
        if tag == "li":
            elements.close("li", ("ul", "ol", "menu"))
        elements.open(tag, _is_furniture(tag, match[3], bool(places["article"] or places["main"])))
    end_block()
    return blocks, bytes(kinds)


def shared_lines(a: list, b: list) -> set[int]:
    """Indices in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Bit j of a row is clear where the subsequence grows at b[j], so a row of
    the usual table is one integer and takes a few operations.
    """
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        row, here = rows[-1], places.get(line, 0)
        rows.append((row + (row & here) | row & ~here) & full)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


# Bytes of each line's digest.  Two pages of 1,000 lines each confuse two of
# them once in 3 x 10^8 times.
DIGEST_BYTES = 6


def _digests(blocks: list[str]) -> bytes:
    return b"".join(hashlib.blake2b(b.encode(), digest_size=DIGEST_BYTES).digest() for b in blocks)


def _lines(digests: bytes) -> list[bytes]:
    return [digests[k:k + DIGEST_BYTES] for k in range(0, len(digests), DIGEST_BYTES)]


def _parsed(pages: DataFrame) -> DataFrame:
    """``pages`` (``row``, ``page_id``, ``url``, ``html``) with, in place of
    the html, the compressed ``text`` of all blocks, their ``kinds`` and their
    digests (``frame``)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, all_kinds, frames = [], [], []
            for page in batch.column("html"):
                blocks, kinds = text_blocks(page.as_py())
                texts.append(zlib.compress("\n".join(blocks).encode(), wbits=-15))
                all_kinds.append(kinds)
                frames.append(_digests(blocks))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "page_id", "url")), pa.array(texts, pa.binary()),
                 pa.array(all_kinds, pa.binary()), pa.array(frames, pa.binary())],
                names=["row", "page_id", "url", "text", "kinds", "frame"])

    return pages.mapInArrow(
        parse, "row bigint, page_id bigint, url string, text binary, kinds binary, frame binary")


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1))


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``row`` and ``partner``: of the pages before and after it in the URL
    order of its host, the one that shares more of the path."""
    path = F.regexp_extract("url", r"^(?:[a-zA-Z]+://[^/?#]*)?([^?#]*)", 1)
    keys = pages.select(_host("url").alias("host"), F.struct(path.alias("path"), "row").alias("here"))
    pairs = next_in_group(keys, "host", "here", "next").where("next is not null")
    steps = F.zip_with(F.split("here.path", "/"), F.split("next.path", "/"), lambda x, y: x.eqNullSafe(y))
    shared = F.coalesce(F.array_position(steps, F.lit(False)) - 1, F.lit(0))
    shared = F.when(shared < 0, F.size(steps)).otherwise(shared)
    one = pairs.select(F.col("here.row").alias("row"), F.col("next.row").alias("partner"), shared.alias("shared"))
    other = one.select(F.col("partner").alias("row"), F.col("row").alias("partner"), "shared")
    return one.unionByName(other).groupBy("row").agg(
        F.max(F.struct("shared", "partner"))["partner"].alias("partner"))


def _site_lines(parsed: DataFrame) -> DataFrame:
    """``row`` and the places of the blocks that the page of the nearest URL
    has too, in the same order (``shared``).  Pages without text are not
    compared.  Only digests are moved, not texts."""
    frames = parsed.where(F.length("frame") > 0).select("row", "url", "frame")
    theirs = frames.select(F.col("row").alias("partner"), F.col("frame").alias("theirs"))
    pairs = frames.select("row", "frame").join(nearest_pages(frames), "row").join(theirs, "partner")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [sorted(shared_lines(_lines(ours.as_py()), _lines(theirs.as_py())))
                      for ours, theirs in zip(batch.column("frame"), batch.column("theirs"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(shared, pa.list_(pa.int32()))],
                                             names=["row", "shared"])

    return pairs.select("row", "frame", "theirs").mapInArrow(compare, "row bigint, shared array<int>")


def own_blocks(blocks: list[str], kinds: bytes, shared: set[int]) -> list[str]:
    """The blocks of the page itself: those in its article, or else in its
    main element, or else those that are not ``shared`` with the nearest page.
    A page that shares all its blocks is a copy, not a frame around nothing,
    and keeps them."""
    if kind := max(kinds, default=0):
        return [b for b, k in zip(blocks, kinds) if k == kind]
    return [b for i, b in enumerate(blocks) if i not in shared] or blocks


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text``, the
    page's own blocks joined by line feeds, and ``n_site_lines``, how many
    blocks it shares with the page of the nearest URL (NULL if there is none).

    A NULL or empty html gives an empty text.  Pages without a URL are one
    host.  Every page is parsed once.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("page_id"),
                         F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    parsed = _parsed(pages).checkpoint()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for packed, kinds, shared in zip(*(batch.column(c) for c in ("text", "kinds", "shared"))):
                text = zlib.decompress(packed.as_py(), wbits=-15).decode()
                blocks = text.split("\n") if text else []
                texts.append("\n".join(own_blocks(blocks, kinds.as_py(), set(shared.as_py() or ()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), batch.column("n_site_lines")],
                names=["page_id", "url", "text", "n_site_lines"])

    n_site_lines = F.when(F.col("shared").isNotNull(), F.size("shared"))
    compared = parsed.select("row", "page_id", "url", "text", "kinds").join(_site_lines(parsed), "row", "left")
    return compared.select("page_id", "url", "text", "kinds", "shared", n_site_lines.alias("n_site_lines")).mapInArrow(
        choose, "page_id bigint, url string, text string, n_site_lines int")
