"""Main text of web pages: markup first, then comparison with the nearest page.

Pages of one host share their frame: menus, notices, addresses. Each page is cut
into blocks of text and paired with the page of the same host whose URL path is
nearest. The blocks of both are aligned by their longest common subsequence, and
the shared ones are deleted.

What a page says about itself goes first. Scripts, forms, navigation, adverts,
comments and the like are dropped by tag, role or class. A page that marks its
text by an ``article`` or ``main`` element is taken at its word: articles of one
host quote and copy each other, so comparison would delete text there. For all
other pages the comparison decides; it deletes nothing if the paired pages are
alike from end to end.

Defined results for odd input: null or empty HTML gives an empty text; a page
with a null or broken URL is compared with none; pages with equal URLs are
neighbours; repeated rows get equal results; broken markup is read as far as it
goes; an empty table gives an empty result; further columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.rows import key
from fleetlake.llm.url_lists import URL
from fleetlake.session import materialize

DROPPED_TAGS = frozenset("head title script style noscript template nav header footer aside form button select "
                         "textarea dialog menu iframe object svg canvas audio video".split())
DROPPED_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu menubar".split())
DROPPED_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar "
                          "comment comments reply replies notice notices cookie cookies consent gdpr newsletter "
                          "subscribe share sharing social related breadcrumb breadcrumbs menu nav navbar navigation "
                          "footer header popup modal".split())
CONTENT_WORDS = frozenset("article content post entry story body main page text".split())
MAIN_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                        "span strike strong sub sup time tt u var wbr img".split())
# Start tags that end an open element whose end tag may be left out: (start tags, elements ended, where the search stops).
_IMPLIED_ENDS = tuple(tuple(frozenset(names.split()) for names in rule) for rule in (
    ("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
     "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul", "p",
     "button caption object table td template th"),
    ("li", "li", "button menu object ol table td template th ul"),
    ("dt dd", "dt dd", "button dl object table td template th"),
    ("option optgroup", "option", "datalist select"),
    ("td th", "td th", "table template tr"),
    ("tr tbody thead tfoot", "tr", "table template"),
))
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Blocks(HTMLParser):
    """Collects (text, inside the main element) for each block outside dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.parts: list[str] = []

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, bool(self.open) and self.open[-1][2]))
            self.parts = []

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]], in_main: bool) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag in DROPPED_TAGS and not (tag == "header" and in_main):
            return True
        named = dict(attrs)
        if "hidden" in named or (named.get("role") or "").lower() in DROPPED_ROLES:
            return True
        for name in f"{named.get('class') or ''} {named.get('id') or ''}".split():
            parts = {part.lower() for part in _NAME_PARTS.findall(name)}
            if parts & DROPPED_WORDS and not parts & CONTENT_WORDS:
                return True
        return False

    def _end_implied(self, tag: str) -> None:
        for starts, ended, stops in _IMPLIED_ENDS:
            if tag in starts:
                for k in range(len(self.open) - 1, -1, -1):
                    if self.open[k][0] in ended:
                        del self.open[k:]
                        break
                    if self.open[k][0] in stops:
                        break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            self._end_implied(tag)
        if tag not in VOID_TAGS:
            _, dropped, in_main = self.open[-1] if self.open else ("", False, False)
            dropped = dropped or self._dropped(tag, attrs, in_main)
            self.open.append((tag, dropped, in_main or tag in MAIN_TAGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            self._end_implied(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def blocks(html: str | None) -> list[tuple[str, bool]]:
    """(text, inside the main element) of each text block of a page, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` that a longest common subsequence with ``other`` covers."""
    start, end = 0, 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    while end < min(len(own), len(other)) - start and own[-1 - end] == other[-1 - end]:
        end += 1
    found = {*range(start), *range(len(own) - end, len(own))}
    places: dict[int, list[int]] = {}
    for j in range(len(other) - end - 1, start - 1, -1):
        places.setdefault(other[j], []).append(j)
    tails: list[int] = []
    chains: list[tuple] = []
    for i in range(start, len(own) - end):
        for j in places.get(own[i], ()):
            k = bisect_left(tails, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                chains.append(chain)
            else:
                tails[k], chains[k] = j, chain
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def neighbours(pages: DataFrame) -> DataFrame:
    """(page, near): for each page of (page, host, path) the one of its host with the nearest path.

    Pages are sorted by host and path over the whole cluster; each looks at the
    page before and the page after it and takes the one that shares more of its
    path. A large host spreads over many partitions, whose edges are joined up.
    """
    ordered = materialize(pages.repartitionByRange("host", "path", "page").withColumn("slice", F.spark_partition_id()),
                          "neighbours")
    entry = F.struct("host", "path", "page")
    edges = ordered.groupBy("slice").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    slices = Window.partitionBy(F.lit(0)).orderBy("slice")
    edges = edges.select("slice", F.lag("last").over(slices).alias("left"), F.lead("first").over(slices).alias("right"))
    inside = Window.partitionBy("slice").orderBy("host", "path", "page")
    both = ordered.withColumns({"before": F.lag(entry).over(inside), "after": F.lead(entry).over(inside)}).join(
        edges, "slice").select("page", "host", "path", F.coalesce("before", "left").alias("before"),
                               F.coalesce("after", "right").alias("after"))

    def common(other: str):
        segments, others = F.split("path", "[/.?]"), F.split(f"{other}.path", "[/.?]")
        alike = F.aggregate(F.zip_with(segments, others, lambda a, b: F.equal_null(a, b)), F.struct(
            F.lit(0).alias("n"), F.lit(True).alias("on")), lambda s, same: F.struct(
            (s["n"] + (s["on"] & same).cast("int")).alias("n"), (s["on"] & same).alias("on")))["n"]
        return F.when(F.col(f"{other}.host") == F.col("host"), alike)

    nearer = F.when(F.coalesce(common("before"), F.lit(-1)) >= F.coalesce(common("after"), F.lit(-1)),
                    F.when(common("before").isNotNull(), F.col("before.page"))).otherwise(F.col("after.page"))
    return both.select("page", nearer.alias("near")).where("near is not null")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every page."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([[text for text, _ in page] for page in found], pa.list_(pa.string())),
                 pa.array([[main for _, main in page] for page in found], pa.list_(pa.bool_()))],
                ["page", "url", "lines", "main"])

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lines, own, other in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                shared = shared_lines(own, other or [])
                texts.append(" ".join(t for k, t in enumerate(lines) if k not in shared or len(shared) == len(own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page", "url", "text"])

    rows = pages.select(key(pages, id_col, html_col).alias("page"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    kind = rows.schema["page"].dataType.simpleString()
    cut_up = materialize(rows.mapInArrow(cut, f"page {kind}, url string, lines array<string>, main array<boolean>")
                         .withColumn("hashes", F.transform("lines", lambda t: F.xxhash64(t))), "page-lines")
    marked = F.exists("main", lambda m: m)
    articles = cut_up.where(marked).select("page", "url", F.array_join(F.transform(F.filter(
        F.arrays_zip("lines", "main"), lambda z: z["main"]), lambda z: z["lines"]), " ").alias("text"))
    near = neighbours(cut_up.select("page", F.lower(F.regexp_extract("url", URL, 1)).alias("host"),
                                    F.regexp_extract("url", URL, 2).alias("path")).where("host <> ''")
                      .dropDuplicates(["page"]))
    others = cut_up.select(F.col("page").alias("near"), F.col("hashes").alias("other")).dropDuplicates(["near"])
    compared = (cut_up.where(~marked).join(near, "page", "left").join(others, "near", "left")
                .select("page", "url", "lines", "hashes", "other").mapInArrow(differ, f"page {kind}, url string, text string"))
    return articles.union(compared).select(F.col("page.id").alias("page_id"), "url", "text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
