"""Main text of web pages.

A site's menus, notices and footers are the lines that a page shares with the
pages next to it. Pages are therefore put in order of host and URL path, each
page's lines are aligned with those of its neighbours by longest common
subsequence, and shared lines are deleted. Near copies of a page share its
story too and are passed over. Markup takes precedence where it speaks: an
``article`` or ``main`` element is the text, even if the next page quotes it,
and elements that are never text, such as menus and adverts, go even if no
other page has them.
"""

from __future__ import annotations

import html
import itertools
import pickle
import re
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)                                                  # comment
    |<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |(?P<broken></?[a-z!?][^>]*(?:>|\Z))                                   # also declarations""",
    re.I | re.S | re.X,
)

#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split()
)

#: Elements that hold the main text.
MAIN = {"article", "main"}

#: Elements that never do.
ASIDE = {"aside", "button", "dialog", "footer", "menu", "nav", "select"}

_WORD = (
    r"(?:ads?|advert(?:s|ising|isements?)?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|widget)"
)

#: Names in an element's class, id or role that say the same. Only whole names count: "no-sidebar" and "related-work" don't.
ASIDE_NAMES = re.compile(rf"""(?i)(?<![^\s"']){_WORD}(?:[-_]+{_WORD})*(?![^\s"'])""")

#: Readers' comments and adverts, which go whatever their length, also inside an article.
_EXTRA = re.compile(r"comments?|replies|disqus|ads?|adverts?|advertising|advertisements?|sponsor(?:s|ed)?")

#: Parts of a page around the text, which often have a longer name that ends like this.
_FRAME = re.compile(r"footer|masthead|menu|nav|navbar|navigation|breadcrumbs?|newsletter|sidebar")

#: Parts that turn a name around: an element "with-sidebar" is not the sidebar.
_NEGATIONS = {"has", "hide", "hidden", "no", "non", "not", "with", "without"}

_NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements that end where the next of their kind starts, unless one of their parents was opened since.
SIBLINGS = {
    name: (kind, parents)
    for kind, parents in [
        (("li",), ("ul", "ol", "menu")),
        (("dt", "dd"), ("dl",)),
        (("td", "th"), ("table",)),
        (("tr",), ("table",)),
    ]
    for name in kind
}

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


#: Pages that wait for a neighbour are held in memory up to this size.
WAITING_BYTES = 16_000_000


def _named(names: str) -> tuple[bool, bool]:
    """Whether an element's names call it a comment or advert, and whether they call it any other aside."""
    extra, aside = False, bool(ASIDE_NAMES.search(names))
    for name in re.split(r"[\s\"']+", names.lower()):
        parts = re.split(r"[-_]+", name)
        if _NEGATIONS.isdisjoint(parts):
            extra = extra or bool(_EXTRA.fullmatch(parts[0]) or _EXTRA.fullmatch(parts[-1]))
            aside = aside or bool(_FRAME.fullmatch(parts[-1]))
    return extra, aside


class Line(NamedTuple):
    text: str
    main: bool


class _Element:
    """An element with the state around it; once closed, its lines are ``first`` to before ``end``."""

    __slots__ = ("article", "aside", "chars", "end", "first", "hidden", "name")

    def __init__(self, name: str, aside: bool, hidden: bool, article: _Element | None, first: int, chars: int) -> None:
        self.name, self.aside, self.hidden, self.article, self.first, self.chars = name, aside, hidden, article, first, chars


def visible_lines(page: str) -> list[Line]:
    """The page's blocks of text outside elements that never hold the main text.

    White space inside a block becomes one space, and so does a line break. End
    tags may be left out: a paragraph ends at the next block, and all elements
    end with their parent. An aside doesn't hide an article that begins in it.
    Readers' comments and adverts always go, and forms inside an article. Other
    forms and elements named like asides are text after all if they hold more
    than half of the article, or of a page without one.
    """
    lines: list[Line] = []
    block: list[str] = []
    opened: list[_Element] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # in ``opened``, by name; all blocks under ""
    asides: list[_Element] = []
    hidden, article, chars, at = False, None, 0, 0

    def end_line() -> None:
        nonlocal chars
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            lines.append(Line(text, article is not None))
            chars += len(text)
        block.clear()

    def last(names: Iterable[str]) -> int:
        return max((places[n][-1] for n in names if places[n]), default=-1)

    def leave(i: int) -> None:
        """Close an element and all that is open inside it."""
        nonlocal hidden, article
        if any(x.aside for x in opened[i:]):
            end_line()
        hidden, article = opened[i].hidden, opened[i].article
        while len(opened) > i:
            x = opened.pop()
            places[x.name].pop()
            if x.name in BLOCKS:
                places[""].pop()
            x.end, x.chars = len(lines), chars - x.chars

    for tag in _TAG.finditer(page):
        if not hidden:
            block.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            if tag["broken"] and not hidden:
                block.append(" ")
            continue
        if name in BLOCKS:
            end_line()
        elif not hidden and name in ("br", "td", "th"):
            block.append(" ")
        if name in VOID and name != "hr" or name in ("html", "body"):
            continue
        if tag["end"]:
            # Only its own end tag closes an article, and only that of a block closes blocks.
            inside = () if name in MAIN else MAIN if name in BLOCKS or name in SIBLINGS else ("", *MAIN)
            if places[name] and places[name][-1] > last(x for x in inside if x != name):
                leave(places[name][-1])
            continue
        if places["p"] and (name in BLOCKS or name in SIBLINGS):
            leave(places["p"][-1])
        if name in SIBLINGS:
            kind, parents = SIBLINGS[name]
            if (i := last(kind)) > last((*parents, *MAIN)):
                leave(i)
        if name == "hr":
            continue
        aside, hides = False, hidden
        names = " ".join(_NAMES.findall(tag["more"])) if tag["more"] and name not in HEADINGS and name != "main" else ""
        extra, named_aside = _named(names) if names else (False, False)
        begins = name in MAIN and not extra
        if begins:
            hides = hidden and article is not None
        elif not hidden:
            hides = extra or name in ASIDE or name == "header" and not article or name == "form" and article is not None
            aside = not hides and (name == "form" or named_aside)
            if hides or aside:
                end_line()
        element = _Element(name, aside, hidden, article, len(lines), chars)
        if aside:
            asides.append(element)
        places[name].append(len(opened))
        if name in BLOCKS:
            places[""].append(len(opened))
        opened.append(element)
        hidden = hides
        if begins:
            article = element
    if not hidden:
        block.append(page[at:])
    end_line()
    if opened:
        leave(0)
    dropped, done = set(), {True: 0, False: 0}
    for x in asides:
        main = x.article is not None
        if 2 * x.chars <= (x.article.chars if main else chars):
            dropped.update(i for i in range(max(x.first, done[main]), x.end) if lines[i].main == main)
            done[main] = max(done[main], x.end)
    return [x for i, x in enumerate(lines) if i not in dropped]


def shared_positions(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``.

    One row of the usual table is one whole number: a bit is 0 where the
    length grows.
    """
    where: dict[str, int] = {}
    for j, text in enumerate(other):
        where[text] = where.get(text, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for text in own:
        row = rows[-1]
        same = row & where.get(text, 0)
        rows.append((row + same | row - same) & full)
    found, i, j = set(), len(own), len(other)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def near_copies(own: list[str], other: list[str], shared: set[int]) -> bool:
    """Whether two pages tell the same story, given the positions in ``own`` of the lines they share.

    Lines count by the square of their length, as stories have long lines and
    menus short ones. Near copies share three quarters of one page, such as the
    shorter version, and a quarter of the other.
    """
    common = sum(len(own[i]) ** 2 for i in shared)
    less, more = sorted(sum(len(x) ** 2 for x in page) for page in (own, other))
    return 4 * common >= 3 * less and 4 * common >= more


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """The lines marked as main text; on a page without any, those shared with no neighbour but near copies."""
    marked = [x.text for x in lines if x.main]
    if marked:
        return "\n".join(marked)
    own, gone = [x.text for x in lines], set()
    for neighbour in neighbours:
        other = [x.text for x in neighbour]
        shared = shared_positions(own, other)
        if not near_copies(own, other, shared):
            gone |= shared
    return "\n".join(x for i, x in enumerate(own) if i not in gone)


def _same_story(lines: list[Line], others: list[Line]) -> bool:
    """Whether neighbouring pages are near copies. Pages that both mark their text need no neighbours and count as different."""
    if any(x.main for x in lines) and any(x.main for x in others):
        return False
    own, other = [x.text for x in lines], [x.text for x in others]
    return near_copies(own, other, shared_positions(own, other))


def main_texts(pages: Iterable[tuple[object, str, list[Line]]]) -> Iterator[tuple[object, str]]:
    """Name and main text of pages (name, host, lines) that come in order.

    A page is compared with the nearest pages of its host on both sides that
    aren't near copies of it. Near copies in a row wait for the next other page,
    on disk if they are many.
    """
    host, before, last = None, [], None
    with tempfile.SpooledTemporaryFile(WAITING_BYTES) as waiting:

        def decide(after: list[list[Line]]) -> Iterator[tuple[object, str]]:
            end = waiting.tell()
            waiting.seek(0)
            while waiting.tell() < end:
                name, lines = pickle.load(waiting)
                yield name, main_text(lines, before + after)
            waiting.seek(0)

        for name, at, lines in pages:
            if last is None or at != host:
                yield from decide([])
                host, before = at, []
            elif not _same_story(last, lines):
                yield from decide([lines])
                before = [last]
            last = lines
            if any(x.main for x in lines):
                yield name, main_text(lines, [])
            else:
                pickle.dump((name, lines), waiting)
        yield from decide([])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages that belong to each range; the others are only neighbours."""
    kind = None

    def pages() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch["key"].type
            for key, url, host, page, part, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield (key, url, own), (part, host), visible_lines(page or "")

    texts = ((*name[:2], text) for name, text in main_texts(pages()) if name[2])
    while some := list(itertools.islice(texts, 1000)):
        keys, urls, found = zip(*some, strict=True)
        columns = [pa.array(keys, kind), pa.array(urls, pa.string()), pa.array(found, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "url", "text"])


def _in_ranges(rows: DataFrame) -> DataFrame:
    """Add ``part``, the range of places a page is in, and ``own``.

    The first and the last page of a range are also in the range next to them,
    there with ``own`` false. The ranges come from the addresses alone.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct("host", "path", "key")
    ranges = (
        rows.select("host", "path", "key")
        .repartitionByRange(parts, "host", "path", "key")
        .select(F.spark_partition_id().alias("part"), place.alias("place"))
        .groupBy("part")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    )
    # One row, as long as the number of partitions.
    placed = rows.withColumn("place", place).crossJoin(F.broadcast(ranges))
    placed = placed.withColumn("part", F.size(F.filter("ranges", lambda r: r["first"] <= F.col("place"))))
    here = F.get("ranges", F.col("part") - 1)
    parts_of = F.array(
        F.struct(F.col("part"), F.lit(True).alias("own")),
        F.when(here["first"] == F.col("place"), F.struct((F.col("part") - 1).alias("part"), F.lit(False).alias("own"))),
        F.when(here["last"] == F.col("place"), F.struct((F.col("part") + 1).alias("part"), F.lit(False).alias("own"))),
    )
    inside = F.filter(parts_of, lambda x: x["part"].between(1, F.size("ranges")))
    return placed.select(*rows.columns, inside.alias("in")).select(*rows.columns, F.inline("in"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Key, URL and main text of every page, its blocks joined by line feeds.

    Hosts with many pages are spread over many partitions, which also get the
    pages next to their edges. Near copies of a page aren't compared with it,
    but the nearest other pages are, as far as the partition has them. Null or empty pages have
    an empty text; pages without a URL are neighbours of each other.
    """
    whole = F.coalesce(F.col(url), F.lit(""))
    address = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    rows = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        F.lower(F.regexp_extract(whole, address, 1)).alias("host"),
        F.regexp_extract(whole, address, 2).alias("path"),
        F.col(page).alias("page"),
    )
    ordered = _in_ranges(rows).repartitionByRange("part").sortWithinPartitions("part", "host", "path", "key", "url")
    kind = pages.schema[key].dataType.simpleString()
    out = ordered.select("key", "url", "host", "page", "part", "own").mapInArrow(_extract, f"key {kind}, url string, text string")
    return out.select(F.col("key").alias(key), F.col("url").alias(url), "text")
