"""Document quality from random-indexing word vectors and a small neural network.

Every token owns a sparse random index vector derived from its hash.  A token's
*context vector* is the sum of the index vectors of its neighbours over the
fitting texts, added up in Spark per hash bucket.  A document is the mean and
spread of its tokens' vectors; a two-layer network turns that into a logit and a
temperature fitted on held-back rows turns the logit into a probability.

Fitting reads a bounded sample of the labelled rows (``max_fit_rows``); every
row is scored, over its whole text.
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

BUCKETS = 1 << 14      # hash buckets of token context vectors
DIMS = 24              # length of index and context vectors
WINDOW = 2             # neighbours on either side that make up a context
PIECE = 50_000         # tokens handled at once, which bounds memory for long texts
THRESHOLD = 0.7        # a score from here on predicts good quality

# Words and runs of symbols; case is kept, since shouting is a quality signal.
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def _index_vectors() -> np.ndarray:
    """Sparse ternary index vector of every bucket: four entries of +1 or -1."""
    rng = np.random.default_rng(20)
    table = np.zeros((BUCKETS, DIMS), np.float32)
    for _ in range(4):
        table[np.arange(BUCKETS), rng.integers(0, DIMS, BUCKETS)] += rng.choice([-1.0, 1.0], BUCKETS)
    return table


class _Buckets(dict):
    """Token -> hash bucket, remembered for the tokens of one task."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = bucket = zlib.crc32(token.encode("utf-8", "replace")) % BUCKETS
        return bucket


def _pieces(text: str | None, buckets: _Buckets) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's tokens, a bounded piece at a time."""
    piece: list[int] = []
    for match in _TOKEN.finditer(text or "") if len(text or "") > 8 * PIECE else _TOKEN.findall(text or ""):
        piece.append(buckets[match if isinstance(match, str) else match.group()])
        if len(piece) == PIECE:
            yield np.array(piece)
            piece = []
    if piece:
        yield np.array(piece)


def _neighbour_sums(rows: np.ndarray) -> np.ndarray:
    """For each position, the sum of the vectors up to WINDOW places away."""
    out = np.zeros_like(rows)
    for k in range(1, WINDOW + 1):
        out[k:] += rows[:-k]
        out[:-k] += rows[k:]
    return out


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Context vector per bucket, summed over ``text`` of every given row.

    Each task sums its rows first, so the shuffle carries at most one row per
    bucket and task and the result has a fixed size."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, buckets = _index_vectors(), _Buckets()
        total = np.zeros((BUCKETS, DIMS), np.float64)
        for batch in batches:
            for text in batch["text"]:
                for ids in _pieces(text, buckets):
                    np.add.at(total, ids, _neighbour_sums(index[ids]))
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pd.DataFrame({"bucket": used, **{f"v{i}": total[used, i] for i in range(DIMS)}})

    names = [f"v{i}" for i in range(DIMS)]
    sums = (texts.select("text").mapInPandas(partial, "bucket int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names])).toPandas()
    table = np.zeros((BUCKETS, DIMS), np.float32)
    table[sums["bucket"].to_numpy()] = sums[names].to_numpy()
    norm = np.linalg.norm(table, axis=1, keepdims=True)
    return np.concatenate([table / np.maximum(norm, 1e-9), _index_vectors() / 2], axis=1)


def pooled(text: str | None, vectors: np.ndarray, buckets: _Buckets) -> np.ndarray:
    """Mean and spread of a text's token vectors; an empty text gives zeros."""
    n, total, squares = 0, np.zeros(vectors.shape[1]), np.zeros(vectors.shape[1])
    for ids in _pieces(text, buckets):
        rows = vectors[ids]
        n += len(ids)
        total += rows.sum(axis=0)
        squares += np.einsum("ij,ij->j", rows, rows)
    if not n:
        return np.zeros(2 * len(total) + 1, np.float32)
    mean = total / n
    return np.concatenate([mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), [1.0]]).astype(np.float32)


@dataclass
class QualityModel:
    """Token vectors and the fitted network; its size does not depend on the data."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1)
        return hidden @ self.w2 + self.b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 24, steps: int = 800) -> QualityModel:
    """Fit the two-layer network with Adam and its temperature on a held-back fifth."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5:]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z, t = (x[used] - centre) / scale, y[used]
    params = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        h = np.tanh(z @ params[0] + params[1])
        error = (1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -500, 500))) - t) / len(t)
        back = np.outer(error, params[2]) * (1 - h**2)
        grads = [z.T @ back + 1e-3 * params[0], back.sum(axis=0), h.T @ error + 1e-3 * params[2],
                 np.array([error.sum()])]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            params[i] = params[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, *params[:3], float(params[3][0]), 1.0)
    if len(held):
        logits = model.logits(x[held])
        model.temperature = min(np.geomspace(0.25, 8, 60), key=lambda c: _loss(logits / c, y[held]))
    return model


def fit(docs: DataFrame, labels: DataFrame, max_fit_rows: int = 6000) -> QualityModel:
    """Learn quality from ``labels`` (``doc_id``, ``quality`` 0 or 1; NULLs are ignored).

    At most ``max_fit_rows`` labelled rows are used, chosen by a hash of their
    id.  Without any labelled row every text scores one half."""
    small_batches()
    space = Workspace(docs.sparkSession, "quality")
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows))
    sample = space.keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "sample")
    vectors = context_vectors(sample)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "x": [pooled(t, vectors, buckets) for t in batch["text"]]})

    rows = (sample.select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInPandas(features, "doc_id long, quality int, x array<float>").toPandas()
            .sort_values("doc_id", kind="stable"))
    space.drop("sample")
    if rows.empty:
        n = 2 * vectors.shape[1] + 1
        return QualityModel(vectors, np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    return train(np.stack(rows["x"].to_numpy()).astype(np.float64), rows["quality"].to_numpy(np.float64), vectors)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) for each row's whole ``text``.

    NULL and empty texts get the score of a text without tokens; all other
    columns pass through, except one already named ``score``, which is replaced."""
    small_batches()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size, a few MB

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted, buckets = shared.value, remembered("quality", "buckets", _Buckets)
        for texts in batches:
            if len(texts):
                x = np.stack([pooled(t, fitted.vectors, buckets) for t in texts])
                yield pd.Series(fitted.scores(x.astype(np.float64)))
            else:
                yield pd.Series([], dtype="float64")

    return docs.withColumn("score", rate("text"))


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit(docs, labels.where(_remainder(4) != 2))
    return score(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier rejects; the others keep all columns."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = score(docs, fit(docs, labels.where(_remainder(4) != 2)))
    return scored.where(F.col("score") >= THRESHOLD).select(*docs.columns)
