"""Toxicity of documents by logistic regression over hashed words, n-grams and skip-grams.

A text is the set of its hashed words, pairs, triples and pairs with one word
between them; a set, so that one insult counts the same in a short text and in a
very long one.  The weights are learnt online by FTRL-proximal: every coordinate has
its own learning rate, and the L1 penalty keeps all but a few hundred weights at
exactly zero, so the model that goes to the executors is a few kilobytes.

Fitting reads a bounded sample of the labelled rows (``max_fit_rows``); every row is
scored, over its whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import remembered, small_batches
from eventflow.session import Workspace, table_path

BITS = 20                            # a text's features fall into 2**BITS hash buckets
RATE, SMOOTH, SPARSE = 2.0, 1.0, 6.0  # learning rate, its smoothing, and the L1 penalty
PASSES = 2                           # times that training reads the sample
PIECE = 50_000                       # words hashed at once, which bounds memory for long texts

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd 64-bit multiplier that spreads word hashes


class _Hashes(dict):
    """Word -> hash, remembered for the words of one Python worker."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = zlib.crc32(word.encode("utf-8", "replace")) + 1
        return value


def _grams(words: np.ndarray) -> np.ndarray:
    """Buckets of all words, pairs, triples and pairs with a gap of one."""
    with np.errstate(over="ignore"):
        mixed = words * _MIX
        pairs = (mixed[:-1] + words[1:]) * _MIX
        gaps = (mixed[:-2] + words[2:] * np.uint64(5)) * _MIX
        triples = (pairs[:-1] + words[2:]) * _MIX
    return (np.concatenate([mixed, pairs, gaps, triples]) >> np.uint64(64 - BITS)).astype(np.int32)


def _pieces(text: str | None, hashes: _Hashes) -> Iterator[np.ndarray]:
    """Feature buckets of a text, a bounded piece at a time; they may repeat."""
    text = (text or "").lower()
    if len(text) <= 8 * PIECE:
        yield _grams(np.fromiter(map(hashes.__getitem__, _WORD.findall(text)), np.uint64))
        return
    piece: list[int] = []
    for word in _WORD.finditer(text):
        piece.append(hashes[word.group()])
        if len(piece) == PIECE:
            yield _grams(np.array(piece, np.uint64))
            piece = piece[-2:]  # so that no pair or triple is lost between pieces
    yield _grams(np.array(piece, np.uint64))


@dataclass
class ToxicityModel:
    """The non-zero weights by bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.buckets] = self.weights
        return table


class Ftrl:
    """FTRL-proximal over sets of buckets, one text at a time.

    ``z`` sums the adjusted gradients of a coordinate and ``n`` their squares; the
    weight follows from both, and is zero while ``z`` is within the L1 penalty."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, free = self.z[at], at == 1 << BITS  # the last coordinate is the intercept, without penalty
        over = np.sign(z) * np.maximum(np.abs(z) - np.where(free, 0.0, SPARSE), 0)
        return -over * RATE / (SMOOTH + np.sqrt(self.n[at]))

    def learn(self, at: np.ndarray, toxic: float) -> None:
        at = np.append(at, 1 << BITS)
        weights, n = self.weights(at), self.n[at]
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -50, 50))) - toxic
        self.z[at] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / RATE * weights
        self.n[at] += error**2


def fit(docs: DataFrame, labels: DataFrame, max_fit_rows: int = 20_000) -> ToxicityModel:
    """Learn toxicity from ``labels`` (``doc_id``, ``toxic`` 0 or 1; NULLs are ignored).

    At most ``max_fit_rows`` labelled rows are used, half of them toxic if there are
    so many, chosen by a hash of their id; the intercept is then set back to the share
    of toxic rows among all.  Without any toxic row every text scores 0."""
    small_batches()
    space = Workspace(docs.sparkSession, "toxicity")
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")))
    half = [known.where(c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows // 2) for c in ("toxic", "not toxic")]
    chosen = space.keep(half[0].union(half[1]), "chosen")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = remembered("toxicity", "hashes", _Hashes)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [
                np.unique(np.concatenate(list(_pieces(t, hashes)))) for t in batch["text"]]})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Ftrl()
        for batch in batches:
            for at, toxic in zip(batch["at"], batch["toxic"]):
                model.learn(at, float(toxic))
        every = np.arange((1 << BITS) + 1)
        weights = model.weights(every)
        kept = np.flatnonzero((weights != 0) | (every == 1 << BITS))
        yield pd.DataFrame({"bucket": kept, "weight": weights[kept]})

    stored = space.keep(sample.mapInPandas(features, "toxic boolean, at array<int>"), "sample")
    passes = stored
    for _ in range(PASSES - 1):
        passes = passes.union(stored)
    # Online learning goes through the bounded sample in one task, a batch at a time.
    learnt = passes.coalesce(1).mapInPandas(train, "bucket int, weight double").toPandas().sort_values("bucket")
    every, used = ({r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()} for rows in (known, chosen))
    for name in ("chosen", "sample"):
        space.drop(name)
    if not used.get(True):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    shift = np.log(every[True] / used[True]) - np.log(every.get(False, 1) / used.get(False, 1))
    buckets, weights = learnt["bucket"].to_numpy(), learnt["weight"].to_numpy()
    return ToxicityModel(buckets[:-1], weights[:-1], float(weights[-1] + shift))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) for each row's whole ``text``.

    NULL and empty texts get the score of a text without words; all other columns pass
    through, except one already named ``score``, which is replaced."""
    small_batches()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few KB; never more than the buckets

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, hashes = shared.value.dense(), remembered("toxicity", "hashes", _Hashes)

        def logit(text: str | None) -> float:
            found = [at[weights[at] != 0] for at in _pieces(text, hashes)]
            return float(weights[np.unique(np.concatenate(found))].sum()) + shared.value.intercept

        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip([logit(t) for t in texts], -700, 700))), dtype="float64")

    return docs.withColumn("score", rate("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score(docs, fit(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
