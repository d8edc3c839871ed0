"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of 5-word shingles.  It gets ``COLLECTIONS`` small groups of
minhashes, and every *pair* of groups forms one hash table: 54 minhashes serve
153 tables of six, about the square root of what separate tables need.  Two sets
of similarity 0.75 share no table with a probability under 0.1 %.

Candidates are confirmed on the full sets.  Copies of a set are one candidate.  In
each table group, members are first compared with the group's smallest, then with
its largest one, which joins large groups at linear cost.  Members still in different
components are then paired by their rare shingles, which finds every similar pair
among them; so no group is cut short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.batches import remembered, small_batches
from eventflow.operators.graph import component_links
from eventflow.session import Workspace, table_path

SHINGLE = 5
SIMILAR = 75       # per cent of the union that two sets must share
COLLECTIONS = 18   # groups of minhashes; every two of them make a table
HASHES = 3         # minhashes in a group

_RANDOM = np.random.default_rng(75).integers(0, 2**63, (2, COLLECTIONS * HASHES), np.int64).astype(np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 20_000  # shingles hashed at once
_HEAD = 10       # rarest shared shingles by which a pair is recognised as named before


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    return (x ^ (x >> np.uint64(29))) * _FACTOR


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's 5-word shingles.

    Words lie between ASCII white space, with A-Z in lower case.  A text of fewer
    words is one shingle, a text without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.array([hashes[w] for w in words], np.uint64)
    size = min(SHINGLE, len(ids))
    rolled = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = _mixed(rolled + ids[i:len(ids) - size + 1 + i])
    return np.unique(rolled)


def collection_keys(found: np.ndarray) -> np.ndarray:
    """One key per group of minhashes of a non-empty set."""
    low = np.full(_RANDOM.shape[1], np.iinfo(np.uint64).max)
    for start in range(0, len(found), _SLICE):
        part = found[start:start + _SLICE]
        np.minimum(low, (part[None, :] * (_RANDOM[0] | np.uint64(1))[:, None] + _RANDOM[1][:, None]).min(axis=1), out=low)
    keys = np.arange(COLLECTIONS, dtype=np.uint64)
    for column in low.reshape(COLLECTIONS, HASHES).T:
        keys = _mixed(keys + column)
    return keys.astype(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = remembered("shingles", "words", _WordHashes)
    for batch in batches:
        sets = [shingles(t, hashes) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets],
            "parts": [collection_keys(s) if len(s) else None for s in sets]})


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = remembered("shingles", "words", _WordHashes)
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"], "members": [shingles(t, hashes).astype(np.int64) for t in batch["text"]]})


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    return rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key))).where("_n > 1").drop("_n")


def _table_rows(classes: DataFrame) -> DataFrame:
    """(key, id, n) for every table group that holds several sets.

    Groups of minhashes that nobody shares drop out before they are paired."""
    parts = _shared(classes.select("id", "n", F.explode("parts").alias("part")), "part")
    paired = parts.groupBy("id", "n").agg(F.array_sort(F.collect_list("part")).alias("parts"))

    def with_later(part: Column, i: Column) -> Column:
        return F.transform(F.slice("parts", i + 2, F.size("parts")), lambda other: F.xxhash64(part, other))

    return _shared(paired.select("id", "n", F.explode(F.flatten(F.transform("parts", with_later))).alias("key")), "key")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("right")), "b"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.where(100 * common >= SIMILAR * union).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _undecided(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of table groups whose members lie in different components so far."""
    group = Window.partitionBy("key")
    return (rows.join(labels.select(F.col("node").alias("id"), "label"), "id", "left")
            .select("key", "id", "n", F.coalesce("label", "id").alias("label"))
            .withColumns({"lo": F.min("label").over(group), "hi": F.max("label").over(group)}).where("lo < hi"))


def _fits(n: str, m: str) -> Column:
    return 100 * F.least(n, m) >= SIMILAR * F.greatest(n, m)


def _with_one(rows: DataFrame, choose) -> DataFrame:
    """Pairs of every member of a table group with the one that ``choose`` picks."""
    met = rows.withColumn("p", choose(F.struct("id", "n", "label")).over(Window.partitionBy("key")))
    return (met.where((F.col("label") != F.col("p.label")) & _fits("n", "p.n"))
            .select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct())


def _with_rare_shingle(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of undecided documents that can still be similar.

    Ordered from rare to common, two similar sets share a shingle within their
    first quarters (and one more).  Documents that merely hold the same common
    passage don't, so they are never paired.  Where one component holds most of a
    shingle's documents, only the others look for partners."""
    docs = rows.select("id", "n", "label").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("label"))
    held = docs.withColumn("size", size).join(sets, "id").select("id", "n", "label", "size", F.explode("members").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # A shingle that nobody shares takes a place in the first quarter but pairs nothing.
    shared = held.join(often, "shingle").groupBy("id", "n", "label", "size").agg(
        F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared"))
    left = F.size("shared") - F.ceil(F.col("n") * SIMILAR / 100) + 1
    first = (shared.where(left > 0).select(
        "id", "n", "label", "size", F.slice("shared.shingle", 1, _HEAD).alias("head"), F.size("shared").alias("n_shared"),
        F.posexplode(F.slice("shared.shingle", 1, left.cast("int"))).alias("i", "shingle"))
        .select("id", "n", "label", "size", "head", "shingle", (F.col("n_shared") - F.col("i")).alias("rest")))
    largest = F.max(F.struct("size", "label")).over(Window.partitionBy("shingle"))["label"]
    first = first.withColumn("main", largest)
    x, y = first.where("label <> main").alias("x"), first.alias("y")
    different = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label")) & _fits("x.n", "y.n")
    # What follows the first common shingle must suffice; later common ones needn't name the pair again.
    different &= (100 + SIMILAR) * F.least("x.rest", "y.rest") >= SIMILAR * (F.col("x.n") + F.col("y.n"))
    different &= F.coalesce(F.get(F.array_intersect("x.head", "y.head"), F.lit(0)), F.col("x.shingle")) == F.col("x.shingle")
    return x.join(y, different).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their shingle sets share 75 % of their union; the
    component is named by its smallest id.  Texts without words are linked with
    nothing.  Ids should be unique: rows that repeat one share its component.  A
    row without an id stands alone, with a NULL component."""
    small_batches()
    spark = docs.sparkSession
    space = Workspace(spark, "neardup")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sketches = space.keep(texts.mapInPandas(
        _sketch, f"doc_id {id_type}, n_shingles long, digest binary, parts array<long>"), "sketches")
    named = sketches.where("digest is not null and doc_id is not null")
    classes = space.keep(named.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("parts").alias("parts")), "classes")
    rows = space.keep(_table_rows(classes), "rows")
    wanted = rows.select("id").distinct()
    sets = space.keep(texts.join(wanted, texts["doc_id"] == wanted["id"], "left_semi")
                      .mapInPandas(_full_sets, f"id {id_type}, members array<long>"), "sets")
    links = labels = classes.select(F.col("id").alias("src"), F.col("id").alias("dst")).limit(0)
    labels = labels.toDF("node", "label")
    meetings = (lambda r: _with_one(r, F.min), lambda r: _with_one(r, F.max), lambda r: _with_rare_shingle(r, sets))
    for step, meet in enumerate(meetings):
        pairs = space.keep(meet(_undecided(rows, labels)), f"pairs-{step}")
        links = links.union(space.keep(_confirmed(pairs, sets), f"links-{step}"))
        labels = component_links(links)
    for name in ("rows", "sets"):
        space.drop(name)
    of_class = (classes.join(labels, classes["id"] == labels["node"], "left")
                .select("digest", F.coalesce("label", "id").alias("component_id")))
    grouped = named.join(of_class, "digest").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("digest is null or doc_id is null")
    return grouped.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return group_near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group, with all its columns; rows without an id stay."""
    dropped = Workspace(spark, "duplicates").keep(
        group_near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct(), "ids")
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
