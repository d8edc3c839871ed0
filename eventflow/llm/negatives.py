"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

Blocks of candidates are laid out by dimension.  An anchor reads the dimensions in
descending order of its own magnitudes; after each few, the smallest and largest values
of the remaining ones bound what a candidate can still gain or lose.  Candidates that can
no longer enter a wanted range of scores leave the bitmap, and the few that stay have
exact scores at the end.

The first scan finds each anchor's best rows of its own label (positives), the second
the rows of other labels that score within a share of each positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.batches import small_batches
from eventflow.llm.vectors import of_one_length
from eventflow.session import Workspace

BLOCK = 1 << 17    # components in a block of candidates
ANCHORS = 1 << 20  # components of the anchors that one task compares with candidates
SHARES = 12        # tasks that divide the candidates of the same anchors
STEP = 8           # dimensions read between two looks at the bounds
FAR = 1 << 62


class Block:
    """Candidates by dimension, with the least and greatest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, cells: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(cells.reshape(len(ids), -1).T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of all candidates that are among the ``k`` best within
        one of the ranges ``low`` to ``high``, and perhaps of some others.

        ``alive`` is the bitmap of candidates to begin with."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        less, more = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        at = np.flatnonzero(alive)
        score = np.zeros(len(at), anchor.dtype)
        for start in range(0, len(order), STEP):
            if not len(at):
                break
            dims = order[start:start + STEP]
            read = self.columns[dims]
            score += anchor[dims] @ (read if len(at) == len(self.ids) else read[:, at])
            after = min(start + STEP, len(order))
            lowest, highest = score + less[after], score + more[after]
            keep = np.zeros(len(at), bool)
            for bottom, top in zip(low, high):
                inside = lowest[(lowest >= bottom) & (highest <= top)]
                if len(inside) > k:  # k candidates are sure to score at least this much
                    bottom = np.partition(inside, -k)[-k]
                keep |= (highest >= bottom) & (lowest <= top)
            at, score = at[keep], score[keep]
        return at, score


class Best:
    """The ``k`` best candidates met so far within each range of each anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores = np.full((*low.shape, k), -FAR)
        self.ids = np.full((*low.shape, k), FAR)

    def bottom(self, i: int) -> np.ndarray:
        return np.maximum(self.low[i], self.scores[i, :, -1])

    def meet(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for j, (bottom, top) in enumerate(zip(self.bottom(i), self.high[i])):
            fits = (scores >= bottom) & (scores <= top)
            if fits.any():
                s, d = np.append(self.scores[i, j], scores[fits]), np.append(self.ids[i, j], ids[fits])
                first = np.lexsort((d, -s))[:self.k]
                self.scores[i, j], self.ids[i, j] = s[first], d[first]

    def found(self, anchors: np.ndarray) -> pa.RecordBatch:
        i, j, r = np.nonzero(self.scores > -FAR)
        return pa.RecordBatch.from_pydict({"anchor_id": anchors[i], "range": j.astype(np.int32),
                                           "vec_id": self.ids[i, j, r], "score": self.scores[i, j, r]})


def _percent(values: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of whole numbers, rounded down, without leaving 64 bits."""
    return values // 100 * share + values % 100 * share // 100


def _scan(k: int, low: int, high: int, kind: str):
    """Compare anchors, which come first in each group, with the blocks that follow.

    Anchors without ``wanted`` scores look for their own label, others for other labels
    with ``low`` to ``high`` percent of a wanted score."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, names, labels, cells, same = None, None, None, None, True
        for batch in batches:
            for row in range(batch.num_rows):
                ids, marks, values, wanted = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "labels", "cells", "wanted"))
                if batch.column("leads")[row].as_py():
                    if best is not None:
                        yield best.found(names)
                    names, labels, cells, same = ids, marks, values.astype(kind).reshape(len(ids), -1), not len(wanted)
                    wanted = wanted.reshape(len(ids), -1)
                    best = (Best(np.full((len(ids), 1), -FAR), np.full((len(ids), 1), FAR), k) if same
                            else Best(-_percent(-wanted, low), _percent(wanted, high), k))
                    continue
                block = Block(ids, marks, values.astype(kind))
                for i, anchor in enumerate(cells):
                    alive = (marks == labels[i]) & (ids != names[i]) if same else marks != labels[i]
                    at, scores = block.scan(anchor, alive, best.bottom(i), best.high[i], k)
                    best.meet(i, ids[at], scores.astype(np.int64))
        if best is not None:
            yield best.found(names)

    return scan


def _packed(rows: DataFrame, parts: int, *columns: Column) -> DataFrame:
    """Rows dealt over ``parts`` blocks, each in one row of flat arrays."""
    member = F.struct("vec_id", "label", "vector", *columns)
    return (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("block")).agg(F.collect_list(member).alias("m"))
            .select("block", F.col("m.vec_id").alias("ids"), F.col("m.label").alias("labels"), F.flatten("m.vector").alias("cells"),
                    (F.flatten("m.wanted") if columns else F.array().cast("array<long>")).alias("wanted")))


def _search(anchors: DataFrame, groups: int, blocks: DataFrame, scan, k: int) -> DataFrame:
    """The ``k`` best rows for each ``anchor_id`` and ``range``.

    Every block of candidates goes to one task for each group of anchors; each task keeps
    ``k`` rows for an anchor's range, however many candidates it reads."""
    task = F.col("group") * SHARES + F.col("share")
    lead = anchors.withColumnRenamed("block", "group").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    follow = (blocks.withColumn("share", F.col("block") % SHARES).drop("block")
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    met = lead.withColumn("leads", F.lit(True)).unionByName(follow.withColumn("leads", F.lit(False)))
    found = (met.withColumn("task", task.cast("int")).repartitionById(groups * SHARES, F.col("task"))
             .sortWithinPartitions("task", F.desc("leads")).select("leads", "ids", "labels", "cells", "wanted")
             .mapInArrow(scan, "anchor_id long, range int, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` rows of
    other labels that score ``low`` to ``high`` percent of what the positive does.

    ``table`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers (see
    ``vectors.fixed_point``); a score is their exact inner product, which must fit into 64
    bits.  Ties go to the smaller id.  Rows without label, and those whose vector is NULL,
    empty, holds a NULL or has another length than most, take no part.  Of rows with the
    same id, the one with the smallest label and vector counts.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``."""
    small_batches()
    space = Workspace(table.sparkSession, "negatives")
    usable = table.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    clean, dims = of_one_length(usable, "vector")
    rows = space.keep(clean.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("vec_id", "r.*"), "rows")
    size = rows.agg(F.count(F.lit(1)), F.count_if("asks"),
                    F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()
    count, asked, largest = (v or 0 for v in size)
    kind = "f8" if largest**2 * dims < 2**53 else "i8"  # doubles are faster, and exact up to here
    blocks = space.keep(_packed(rows, max(SHARES, math.ceil(count * dims / BLOCK))), "blocks")
    groups = max(1, math.ceil(asked * dims / ANCHORS))
    anchors = rows.where("asks")

    own = space.keep(_search(_packed(anchors, groups), groups, blocks, _scan(positives, low, high, kind), positives), "own")
    # A score of -1 stands for a missing positive; nothing lies between its bounds.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    filled = F.slice(F.concat(scores, F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    wanting = anchors.join(own.groupBy(F.col("anchor_id").alias("vec_id")).agg(filled.alias("wanted")), "vec_id")
    others = _search(_packed(wanting, groups, F.col("wanted")), groups, blocks, _scan(negatives, low, high, kind), negatives)
    return (others.select("anchor_id", (F.col("range") + 1).alias("_place"), "rank", F.col("vec_id").alias("negative_id"),
                          F.col("score").alias("negative_score"))
            .join(own.select("anchor_id", F.col("rank").alias("_place"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score")), ["anchor_id", "_place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
