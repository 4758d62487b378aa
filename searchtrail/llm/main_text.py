"""Main text of web pages, found by comparing each page with the nearest one by url.

Pages of one site share menus, notices and footers. Each page is paired with the page of
the same host whose url has the longest beginning in common with its own. The text lines
of both are aligned by a longest common subsequence, and lines in common are deleted.
What a page marks as its article (``article`` or ``main``) is exempt, since articles may
repeat each other. Elements that hold no running text by their kind or class, such as
navigation, forms, adverts and reader comments, are passed over everywhere.

Null and empty pages have an empty text. Copies of a page within a host get the same text
each, and are never compared with each other.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ..session import written
from .url_filter import host_of

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"""<(/?)([a-z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>""", re.I | re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that don't end a line of text.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without running text, by name and by words of their class, id or role.
ASIDE = set("nav aside footer form button menu dialog object audio video canvas".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comments comment
consent contentinfo cookie cookies disqus navbar menu modal nav navigation newsletter notice pager pagination popup
promo promoted related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE, MAIN, PAGE = 2, 1, 0


def text_lines(page: str) -> list[tuple[int, str]]:
    """The lines of running text of a page, each with the innermost mark around it:
    ARTICLE, MAIN or, outside both, PAGE."""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    inside, depth, skipped, nested, at = [], PAGE, "", 0, 0

    def end_line() -> None:
        if parts and (line := " ".join(html.unescape("".join(parts)).split())):
            lines.append((depth, line))
        parts.clear()

    for token in _TOKEN.finditer(page):
        if not skipped:
            parts.append(page[at:token.start()])
        at = token.end()
        if token[3] is None:
            continue
        name, closes = token[3].lower(), bool(token[2])
        mark = ARTICLE if name == "article" else MAIN if name == "main" else None
        if skipped:
            if name == skipped:
                nested += -1 if closes else 1
                skipped = skipped if nested else ""
                continue
            if mark is None or closes or depth:
                continue
            skipped = ""  # an element that was never closed doesn't hide the article
        if name in INLINE:
            if closes or not token[4] or not _is_aside(name, token[4]):
                continue
        end_line()
        if closes:
            if mark in inside:
                while inside.pop() != mark:
                    pass
                depth = max(inside, default=PAGE)
        elif name not in VOID and (name in ASIDE or name == "header" and not depth or _is_aside(name, token[4])):
            skipped, nested = name, 1
        elif mark:
            inside.append(mark)
            depth = max(inside)
    if not skipped:
        parts.append(page[at:])
    end_line()
    return lines


def _is_aside(name: str, attributes: str) -> bool:
    return name not in ("html", "body", "main") and any(
        word in ASIDE_WORDS for _, value in _NAMED.findall(attributes) for word in re.split(r"[^a-z]+", value.lower()))


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``. Lines that
    repeat are matched first with first, second with second, and so on."""
    places: dict[tuple[int, int], int] = {}
    seen: Counter[int] = Counter()
    for j, line in enumerate(other):
        places[line, seen[line]] = j
        seen[line] += 1
    seen.clear()
    ends: list[int] = []
    chain: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(own):
        j = places.get((line, seen[line]))
        seen[line] += 1
        if j is None:
            continue
        k = bisect_left(ends, j)
        before[i] = chain[k - 1] if k else -1
        ends[k:k + 1], chain[k:k + 1] = [j], [i]
    found, i = set(), chain[-1] if chain else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def loose_lines(lines: list[tuple[int, str]]) -> list[int]:
    """Places of the lines that the page doesn't mark as its article."""
    best = max((depth for depth, _ in lines), default=PAGE)
    return [i for i, (depth, _) in enumerate(lines) if depth == PAGE or depth < best]


def main_text(page: str, deleted: list[int]) -> str:
    """The text of a page without the lines at the places ``deleted``."""
    gone = set(deleted)
    return " ".join(text for i, (_, text) in enumerate(text_lines(page)) if i not in gone)


@F.arrow_udf(StructType([StructField("lines", ArrayType(LongType())), StructField("loose", ArrayType(IntegerType()))]))
def _page_lines(pages: pa.Array) -> pa.Array:
    """Hashes of all lines, and which lines are loose."""
    found = [text_lines(p.as_py() or "") for p in pages]
    lines = pa.array([[xxhash.xxh64_intdigest(text) - 2**63 for _, text in page] for page in found], pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([lines, pa.array(map(loose_lines, found), pa.list_(pa.int32()))], ["lines", "loose"])


@F.arrow_udf(ArrayType(IntegerType()))
def _shared_with_nearest(lines: pa.Array, loose: pa.Array, place: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    """Places of the loose lines that a page shares with the nearer of its neighbours."""
    out = []
    for own, free, at, *near in zip(*(c.to_pylist() for c in (lines, loose, place, before, after)), strict=True):
        other = max((n for n in near if n), key=lambda n: len(commonprefix([at, n["place"]])), default={"lines": []})
        out.append([free[i] for i in sorted(shared_lines([own[i] for i in free], other["lines"]))])
    return pa.array(out, pa.list_(pa.int32()))


def _neighbours(texts: DataFrame) -> DataFrame:
    """``texts`` (host, place, lines) with the structs ``before`` and ``after``: place and
    lines of the neighbours within the host, by place.

    The table is dealt to ranges in that order, so that a host of any size is spread. A
    range finds its own neighbours, and its ends get those of the ranges beside it.
    """
    order = ["host", "place", "tie"]
    tied = texts.withColumn("tie", F.xxhash64("lines"))
    dealt = written(tied.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "pages-by-url")
    own, rank = F.struct("host", "place", "lines"), F.struct(*order)
    ends = dealt.groupBy("range").agg(F.min_by(own, rank).alias("first"), F.max_by(own, rank).alias("last"))
    # One row per range, so this window is small at any size of the table.
    ranges, within = Window.orderBy("range"), Window.partitionBy("range").orderBy(*order)
    beside = ends.select("range", F.lag("last").over(ranges).alias("below"), F.lead("first").over(ranges).alias("above"))
    near = dealt.withColumns({"before": F.lag(own).over(within), "after": F.lead(own).over(within)}).join(beside, "range")
    sides = {side: F.coalesce(side, end) for side, end in (("before", "below"), ("after", "above"))}
    return near.select("host", "place", "lines", *[F.when(n["host"] == F.col("host"), n).alias(side) for side, n in sides.items()])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url and text."""
    places = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.md5("html").alias("copy"))
    place = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit(""))
    parsed = places.select("host", "copy", place.alias("place"), _page_lines("html").alias("page"))
    lines = written(parsed, "page-lines").select("host", "copy", "place", "page.*").where(F.size("lines") > 0)
    near = _neighbours(lines.groupBy("host", "lines").agg(F.min("place").alias("place")))
    compared = lines.select("host", "copy", "lines", "loose").dropDuplicates(["host", "copy"]).join(near, ["host", "lines"])
    shared = compared.select("host", "copy", _shared_with_nearest("lines", "loose", "place", "before", "after").alias("deleted"))
    deleted = written(shared, "shared-lines").where(F.size("deleted") > 0)

    @F.arrow_udf("string")
    def extract(html_: pa.Array, deleted_: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", d.as_py() or []) for p, d in zip(html_, deleted_, strict=True)], pa.string())

    return places.join(deleted, ["host", "copy"], "left").select("page_id", "url", extract("html", "deleted").alias("text"))


def main_text_report(pages: DataFrame) -> DataFrame:
    """The main text of each page and its length in code points."""
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
