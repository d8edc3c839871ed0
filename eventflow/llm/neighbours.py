"""Nearest neighbours by cosine, from a neighbour graph built by NN-descent.

Equal vectors are one node of the graph.  The graph starts from random projection
leaves and improves by joining neighbours of neighbours: each node introduces its
neighbours, and those that list it, to one another, until the lists hardly change.
Queries then walk the graph greedily, always expanding the best nodes found so far.
Every comparison uses the original vectors in double precision, so the nearest of
many almost equal vectors are told apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import Workspace, table_path

DEGREE = 40       # neighbours kept for each node
TREES = 10        # random projections that start the graph
LEAF = 1500       # nodes in a leaf, about; larger ones are compared in parts
SHARES = 4        # steps in which all nodes introduce their neighbours once
SETTLED = 0.05    # share of neighbours replaced in these steps at which the graph is done
MET = 12          # best new neighbours that one introduction brings a node
TOGETHER = 160    # neighbours introduced at once; nodes with more do so in parts
BEAM, STEP = 64, 32  # best nodes a search keeps in view, and expands at once


def _pack(rows: np.ndarray) -> list[bytes]:
    """Vectors as bytes; doubles are scaled so that their squares stay finite."""
    if rows.dtype != np.float32:
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return [r.tobytes() for r in rows]


def _units(packed: np.ndarray, kind: str) -> np.ndarray:
    """Packed vectors as rows of length one."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _groups(batches: Iterator[pd.DataFrame], key: str, most: int) -> Iterator[pd.DataFrame]:
    """Runs of rows with one key from sorted batches, in parts of at most ``most`` rows."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[key].to_numpy()
        cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(rows)]
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            for at in range(start, end, most):
                yield rows.iloc[at:min(at + most, end)]
        rest = rows.iloc[cuts[-2]:] if len(rows) else None
        while rest is not None and len(rest) > most:
            yield rest.iloc[:most]
            rest = rest.iloc[most:]
    if rest is not None and len(rest):
        yield rest


def _introduce(key: str, most: int, best: int, kind: str) -> Callable:
    """Compare all nodes of a group and report each one's best partners.

    Partners worse than a node's ``worst`` neighbour are left out."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for group in _groups(batches, key, most):
            nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            rows, worst = _units(group["packed"].to_numpy()[first], kind), group["worst"].to_numpy()[first]
            near = rows @ rows.T
            np.fill_diagonal(near, -9)
            take = min(best, len(nodes) - 1)
            picked = np.argpartition(-near, take - 1, axis=1)[:, :take]
            score = np.take_along_axis(near, picked, 1)
            at, column = np.nonzero(score > worst[:, None])
            parts.append((nodes[at], nodes[picked[at, column]], score[at, column]))
            size += len(at)
            if size > 100_000:
                yield pd.DataFrame(dict(zip(("node", "other", "score"), map(np.concatenate, zip(*parts)))))
                parts, size = [], 0
        if parts:
            yield pd.DataFrame(dict(zip(("node", "other", "score"), map(np.concatenate, zip(*parts)))))

    return meet


_PAIRS = "node long, other long, score double"


def _closest(pairs: DataFrame) -> DataFrame:
    """The best ``DEGREE`` partners of every node, best first."""
    met = F.sort_array(F.collect_set(F.struct("score", "other")), asc=False)
    return pairs.groupBy("node").agg(F.slice(met, 1, DEGREE).alias("near"))


def _leaves(nodes: DataFrame, dims: int, kind: str, count: int) -> DataFrame:
    """Every node once for each random projection, with the leaf that it falls in.

    ``along`` orders a leaf, so that the parts of a large one hold close nodes."""
    bits = max(0, math.ceil(math.log2(max(count, 1) / LEAF)))
    planes = np.random.default_rng(1).normal(size=(TREES if bits else 1, dims, bits + 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _units(batch["packed"].to_numpy(), kind)
                for tree, plane in enumerate(planes):
                    at = rows @ plane
                    side = (at[:, 1:] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pd.DataFrame({"leaf": side * len(planes) + tree, "along": at[:, 0], "node": batch["node"],
                                        "packed": batch["packed"], "worst": -2.0})

    return nodes.mapInPandas(place, "leaf long, along double, node long, packed binary, worst double")


def neighbour_graph(nodes: DataFrame, dims: int, kind: str, space: Workspace) -> DataFrame:
    """``near``, the closest other nodes, for each ``node`` with its ``packed`` vector."""
    count = nodes.count()
    leaves = _leaves(nodes, dims, kind, count)
    first = (leaves.repartition("leaf").sortWithinPartitions("leaf", "along", "node")
             .mapInPandas(_introduce("leaf", 2 * LEAF, DEGREE // 2, kind), _PAIRS))
    graph = space.keep(_closest(first), "graph-0")
    changed: list[float] = []
    while count > LEAF and (len(changed) < SHARES or sum(changed[-SHARES:]) > SETTLED):
        step = len(changed) + 1
        # Only some nodes introduce their neighbours at once: this bounds the vectors on their way.
        hosts = F.pmod(F.xxhash64("host"), F.lit(SHARES)) == step % SHARES
        known = nodes.join(graph, "node").select(
            "node", "packed", "near",
            F.when(F.size("near") < DEGREE, F.lit(-2.0)).otherwise(F.element_at("near", -1)["score"]).alias("worst"))
        listed = graph.select(F.col("node").alias("host"), F.explode("near.other").alias("node")).where(hosts)
        guests = listed.join(known.select("node", "packed", "worst"), "node").select("host", "node", "packed", "worst")
        guests = guests.union(known.select(F.explode("near.other").alias("host"), "node", "packed", "worst").where(hosts))
        met = (guests.repartition("host").sortWithinPartitions("host", F.xxhash64("node"))
               .mapInPandas(_introduce("host", TOGETHER, MET, kind), _PAIRS))
        old = graph.select("node", F.explode("near").alias("n")).select("node", "n.other", "n.score")
        better = space.keep(_closest(old.union(met)), f"graph-{step}")
        fresh = F.size(F.array_except("near.other", "before"))
        share = (better.join(graph.select("node", F.col("near.other").alias("before")), "node")
                 .agg(F.sum(fresh) / F.sum(F.size("near"))).first()[0])
        changed.append(share or 0.0)
        space.drop(f"graph-{step - 1}")
        graph = better
    return graph


def _score(kind: str) -> Callable:
    """Cosine of the two vectors in each row; those up to ``worst`` are left out."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = np.einsum("ij,ij->i", _units(batch["asked"].to_numpy(), kind), _units(batch["packed"].to_numpy(), kind))
                yield batch[["query", "node"]].assign(score=cosine)[cosine > batch["worst"].to_numpy()]

    return score


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, kind: str, space: Workspace) -> DataFrame:
    """Greedy search for each distinct node of ``queries``: ``query, node, score``.

    It ends when the ``BEAM`` best nodes found have all been expanded."""
    asked = space.keep(queries.select("node").distinct().join(nodes, "node").select(
        F.col("node").alias("query"), F.col("packed").alias("asked")), "asked")
    seen = space.keep(asked.select("query", F.col("query").alias("node"), F.lit(1.0).alias("score"),
                                   F.lit(False).alias("done")), "seen-0")
    ranked, step = Window.partitionBy("query").orderBy(F.desc("score"), "node"), 0
    while True:
        step += 1
        view = seen.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= BEAM)
        view = view.withColumn("worst", F.when(F.count(F.lit(1)).over(Window.partitionBy("query")) < BEAM, F.lit(-2.0))
                               .otherwise(F.min("score").over(Window.partitionBy("query"))))
        turn = F.row_number().over(Window.partitionBy("query", "done").orderBy("place"))
        view = space.keep(view.withColumn("next", ~F.col("done") & (turn <= STEP)), f"view-{step}")
        frontier = view.where("next")
        if frontier.isEmpty():
            return view.select("query", "node", "score")
        around = (frontier.join(graph, "node").select("query", "worst", F.explode("near.other").alias("node")).distinct()
                  .join(view.select("query", "node"), ["query", "node"], "left_anti"))
        found = (around.join(nodes, "node").join(asked, "query").select("query", "node", "worst", "asked", "packed")
                 .mapInPandas(_score(kind), "query long, node long, score double"))
        seen = space.keep(view.select("query", "node", "score", (F.col("done") | F.col("next")).alias("done"))
                          .union(found.withColumn("done", F.lit(False))), f"seen-{step}")


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors found for each query row of ``table``.

    ``table`` has ``vec_id`` and ``embedding``.  Vectors that are NULL, zero, or
    hold a NULL or non-finite component take no part, nor do those of another
    length than most.  Repeated rows count once.  Ties go to the smaller id."""
    spark = table.sparkSession
    space = Workspace(spark, "neighbours")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = usual["dims"] if usual else 1
    rows = rows.where(F.size("embedding") == dims)
    # Of equal vectors only the first k + 1 ids can be among a query's nearest.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    firsts = rows.select("embedding", "vec_id").distinct().withColumn("_i", F.row_number().over(alike)).where(F.col("_i") <= k + 1)
    classes = space.keep(firsts.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(
        F.collect_list("vec_id")).alias("ids")), "classes")

    kind = "f4" if rows.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"node": batch["node"], "packed": _pack(np.stack(batch["embedding"].to_numpy()).astype(kind))})

    nodes = space.keep(classes.select("node", "embedding").mapInPandas(packed, "node long, packed binary"), "nodes")
    queries = space.keep(rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
                         .join(classes.select("embedding", "node"), "embedding").select("query_id", "node"), "queries")
    found = search(queries, nodes, neighbour_graph(nodes, dims, kind, space), kind, space)
    scored = (found.join(classes.select(F.col("node").alias("query"), F.col("embedding").alias("a")), "query")
              .join(classes.select("node", F.col("embedding").alias("b"), "ids"), "node")
              .select("query", "ids", _cosine("a", "b").alias("score")))
    each = (queries.join(scored, queries["node"] == scored["query"])
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0)
