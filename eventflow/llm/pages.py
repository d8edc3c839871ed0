"""Main text of web pages by wrapper induction.

Every page is reduced to a tree of its element kinds (equal siblings merged).
Pages of one host are aligned with the host's reference tree by simple tree
matching, so that blocks of text at the same place can be compared over the
whole host.  Blocks that stay constant while the text around them changes are
template; varying slots are content, unless the element that holds them is a
menu, header, footer, sidebar, advert, notice, form or comment section.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import small_batches
from eventflow.session import Workspace, table_path

# A block is template when at least this many different surroundings hold it,
# and this share of all surroundings seen at its place.
MIN_PAGES, MIN_SHARE = 5, 0.8
MAX_DEPTH = 100  # deeper elements count as part of the one at this depth

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_NEVER = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template "
                   "textarea title".split())
_NOT_CONTENT = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies footer menu nav navbar navigation newsletter notice popup promo related share "
                         "sidebar social sponsor sponsored subscribe".split())
# An element of the first kind ends an open one of the second kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset(("ul", "ol", "dl", "table", "body"))


class _Node:
    """One kind of element at one place; its equal siblings share it."""

    __slots__ = ("label", "kids", "skip", "main", "number")

    def __init__(self, label: str, skip: bool, main: bool, number: int):
        self.label, self.skip, self.main, self.number = label, skip, main, number
        self.kids: dict[str, _Node] = {}


class _Page(HTMLParser):
    """Blocks of visible text with the node that holds each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = _Node("", False, False, 0)
        self.nodes = [self.root]
        self.open: list[tuple[str, _Node]] = [("body", self.root)]
        self.blocks: list[tuple[_Node, str]] = []
        self.parts: list[str] = []
        self.holder = self.root
        self.muted = False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.holder, text))
        self.parts = []

    def _close(self, kinds: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in kinds:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("script", "style"):
            self.muted = True
            return
        if tag in _VOID:
            self.parts.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if tag not in _INLINE:
            self._end_block()
            self._close({"p"}, _LISTS | {"article", "section", "div", "td", "th", "li"})
            if tag in _ENDS:
                self._close(_ENDS[tag], _LISTS)
        up = self.open[-1][1]
        if tag in ("html", "body") or len(self.open) > MAX_DEPTH:
            node = up
        else:
            said = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
            names = " ".join(said.values()).lower()
            label = f"{tag}.{re.sub(r'[0-9]+', '0', said['class'])}" if said.get("class") else tag
            node = up.kids.get(label)
            if node is None:
                main = up.main or tag in ("article", "main") or said.get("role") == "main"
                skip = (up.skip or tag in _NEVER or (tag == "header" and not up.main)
                        or not _NOT_CONTENT.isdisjoint(re.split(r"[^a-z]+", names)))
                node = up.kids[label] = _Node(label, skip, main, len(self.nodes))
                self.nodes.append(node)
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style"):
            self.muted = False
            return
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.muted or self.open[-1][1].skip:
            return
        if not self.parts or not self.parts[-1].strip():
            self.holder = self.open[-1][1]
            if self.open[-1][0] in _INLINE:  # a block belongs to the element that shapes it
                self.holder = next((n for t, n in reversed(self.open) if t not in _INLINE), self.root)
        self.parts.append(data)

    def content(self) -> list[tuple[_Node, str]]:
        """The article's blocks if it is marked, else all outside menus and the like."""
        return [(n, t) for n, t in self.blocks if n.main] or self.blocks

    def tree(self) -> list:
        """The page's kinds of elements as nested ``[number, label, children]``."""
        def shape(node: _Node) -> list:
            return [node.number, node.label, [shape(k) for k in node.kids.values()]]
        return shape(self.root)


def match_trees(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the largest order-preserving match of two trees.

    Returns its size and the matched pairs of node numbers."""
    if a[1] != b[1]:
        return 0, []
    rows = [[(0, [])] * (len(b[2]) + 1)]
    for x in a[2]:
        row = [(0, [])]
        for j, y in enumerate(b[2]):
            size, pairs = match_trees(x, y)
            best = max(rows[-1][j + 1], row[j], key=lambda m: m[0])
            if size and rows[-1][j][0] + size > best[0]:
                best = (rows[-1][j][0] + size, rows[-1][j][1] + pairs)
            row.append(best)
        rows.append(row)
    size, pairs = rows[-1][-1]
    return size + 1, [(a[0], b[0]), *pairs]


class _Places(dict):
    """(page tree, reference tree) -> node numbers of the page in the reference."""

    def __missing__(self, trees: tuple[str, str]) -> dict[int, int]:
        if len(self) > 10_000:
            self.clear()
        self[trees] = found = dict(match_trees(*map(json.loads, trees))[1])
        return found


def _hash(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) << 20 | len(text) & 0xFFFFF


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tree and hashed content blocks of every page."""
    for batch in batches:
        trees, nodes, hashes = [], [], []
        for html in batch["html"]:
            page = _Page(html or "")
            blocks = {(n.number, _hash(t)) for n, t in page.content()}
            trees.append(json.dumps(page.tree(), separators=(",", ":")))
            nodes.append([n for n, _ in blocks])
            hashes.append([h for _, h in blocks])
        yield pd.DataFrame({"host": batch["host"], "tree": trees, "nodes": nodes, "hashes": hashes})


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's place in the reference tree, and a hash of the page's other blocks."""
    places = _Places()
    for batch in batches:
        out = []
        for host, tree, nodes, hashes, reference in batch.itertuples(index=False):
            found, rest = places[tree, reference], 0
            for h in hashes:
                rest ^= h
            out += [(host, found[n], h, rest ^ h) for n, h in zip(nodes, hashes) if n in found]
        yield pd.DataFrame(out, columns=["host", "place", "hash", "rest"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Per ``host``: the reference ``tree`` and the ``fixed`` blocks of its template.

    Pages that differ in one block only count once for it, so copies of an
    article don't turn the article into template."""
    small_batches()
    space = Workspace(pages.sparkSession, "wrappers")
    outlines = space.keep(pages.select("host", "html").mapInPandas(
        _outline, "host string, tree string, nodes array<int>, hashes array<long>"), "outlines")
    # The most common tree stands for the host; ties go to the first in order.
    references = (outlines.groupBy("host", "tree").count()
                  .groupBy("host").agg(F.min_by("tree", F.struct(-F.col("count"), "tree")).alias("reference")))
    seen = (outlines.join(references, "host").select("host", "tree", "nodes", "hashes", "reference")
            .mapInPandas(_placed, "host string, place int, hash long, rest long"))
    counts = seen.distinct().groupBy("host", "place", "hash").agg(F.count(F.lit(1)).alias("n"))
    counts = space.keep(counts, "counts")
    totals = outlines.groupBy("host").agg(F.countDistinct(F.xxhash64(F.array_sort("hashes"))).alias("pages"))
    fixed = (counts.where(F.col("n") >= MIN_PAGES).join(totals, "host")
             .where(F.col("n") >= MIN_SHARE * F.col("pages"))
             .groupBy("host").agg(F.collect_list(F.struct("place", "hash")).alias("fixed")))
    return space.keep(references.join(fixed, "host", "left"), "wrappers")


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    places = _Places()
    for batch in batches:
        texts = []
        for html, reference, fixed in zip(batch["html"], batch["reference"], batch["fixed"]):
            page = _Page(html or "")
            blocks = page.content()
            if fixed is not None and len(fixed):
                found = places[json.dumps(page.tree(), separators=(",", ":")), reference]
                template = {(f["place"], f["hash"]) for f in fixed}
                blocks = [(n, t) for n, t in blocks if (found.get(n.number), _hash(t)) not in template]
            texts.append("\n".join(t for _, t in blocks))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text``.

    ``pages`` has ``page_id, url, html``.  A NULL page, or one without content,
    has an empty text; pages without a readable host share one wrapper; repeated
    rows are each returned."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][^:/?#]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    return (hosted.join(induce_wrappers(hosted), "host", "left")
            .select("page_id", "url", "html", "reference", "fixed")
            .mapInPandas(_extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_pages(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
