"""Benchmark passages in training texts, with built-in Spark functions only.

Benchmark items are cut into windows of 13 words.  Wherever such a window occurs
in a document, it spans one of the document's own aligned blocks of 7 words, so
the hashes of all 7-word runs of the benchmark form a set that every task probes
with those blocks only.  Texts with a hit are read again, to compare whole
windows word by word and to mark what is covered.

The set is broadcast while it is below ``BROADCAST_BYTES``; beyond that Spark
shuffles both sides.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import Workspace, table_path

WINDOW = 13
SHARE = 20  # a text is contaminated when at least one word in this many is covered
BROADCAST_BYTES = 64_000_000
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than letters and digits


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, _BREAK), "")


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    return _split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _coarse(text: Column) -> Column:
    """All letters in lower case, whatever stands beside them.

    This is faster than changing A-Z alone.  The small sigma at the end of a word is made
    the usual one, since what counts as an end depends on the text around it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _windows(words: Column, size: int, make, step: int = 1) -> Column:
    """``make(place, run)`` of the runs of ``size`` words that begin every ``step`` words."""
    last = F.size(words) - size + 1
    return F.transform(F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>")),
                       lambda i: make(i, F.slice(words, i, size)))


def _sized(df: DataFrame, size: Column) -> DataFrame:
    """Mark a table for broadcasting if its measured size allows it."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (``window``, its ``size`` in words) and the ``items`` that hold them.

    An item of fewer than 13 words is one window; one without words has none.
    Ids are texts; a NULL id is the empty text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words(F.col("text")).alias("words")).where(F.size("words") > 0)
    cut = F.when(F.size("words") < WINDOW, F.array(F.array_join("words", " "))).otherwise(
        _windows(F.col("words"), WINDOW, lambda i, run: F.array_join(run, " ")))
    return (items.select("item", F.least(F.size("words"), F.lit(WINDOW)).alias("size"), F.explode(cut).alias("window"))
            .groupBy("window", "size").agg(F.array_sort(F.collect_set("item")).alias("items")))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every distinct text that holds a window: its ``digest`` (MD5), the number of
    covered words ``n_hit`` and the ``items`` found."""
    space = Workspace(docs.sparkSession, "contamination")
    known = space.keep(benchmark_windows(benchmark), "windows")
    sizes = [r["size"] for r in known.select("size").distinct().orderBy("size").collect()]  # 13 at most
    texts = docs.select(F.md5("text").alias("digest"), "text").where("text is not null")
    if not sizes:
        return texts.select("digest", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)

    # Equal words are equal in this coarser form too, so no hit is lost here.
    def blocks(words: Column, window: int, step: int) -> Column:
        return _windows(words, (window + 1) // 2, lambda i, run: F.xxhash64(run), step)

    known_words = F.split(_coarse(F.col("window")), " ")
    of_size = [known.where(F.col("size") == n).select(F.explode(blocks(known_words, n, 1)).alias("key")) for n in sizes]
    known_keys = space.keep(reduce(DataFrame.union, of_size).distinct(), "keys")
    plain = texts.select("digest", _split(_coarse(F.col("text"))).alias("words"))
    keys = F.concat(*[blocks(F.col("words"), n, (n + 1) // 2) for n in sizes])
    hit = space.keep(plain.select("digest", F.explode(keys).alias("key"))
                     .join(_sized(known_keys, F.lit(16)), "key", "left_semi").select("digest").distinct(), "hit")

    suspects = texts.join(_sized(hit, F.lit(64)), "digest", "left_semi").select("digest", words(F.col("text")).alias("words"))
    runs = F.concat(*[_windows(F.col("words"), n, lambda i, run: F.struct(i.alias("at"), F.array_join(run, " ").alias("window")))
                      for n in sizes])
    found = (suspects.select("digest", F.explode(runs).alias("run")).select("digest", "run.at", "run.window")
             .join(_sized(known, F.octet_length("window") + 16 * F.size("items")), "window")
             .groupBy("digest", "at", "size").agg(F.first("items").alias("items")))  # copies of a text count once
    places = F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1)))
    return found.groupBy("digest").agg(F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (SHARE * n_hit >= n_words)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it is covered by benchmark windows and whose."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = contaminated_texts(docs, spark.read.parquet(table_path(folder, "benchmark")))
    counted = docs.select("doc_id", F.md5("text").alias("digest"),
                          F.coalesce(F.size(_split(F.lower("text"))), F.lit(0)).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "digest", "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        _is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that benchmark windows cover by a twentieth or more."""
    found = contaminated_texts(docs, spark.read.parquet(table_path(folder, "benchmark")))
    bad = (docs.select(F.md5("text").alias("digest"), "text").join(found, "digest")
           .where(_is_contaminated(F.col("n_hit"), F.size(_split(F.lower("text"))))).select("digest").distinct())
    bad = Workspace(spark, "contaminated").keep(bad, "digests")
    return docs.join(bad, F.md5(docs["text"]) == bad["digest"], "left_anti")
