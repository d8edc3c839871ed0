"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never gathered, and no covariance matrix is formed.  Each step
multiplies X by one right vector and its transpose by the left vector that results, in
one pass over the stored rows, and orthogonalises both against all earlier ones.  The
singular values of the small triangular matrix of coefficients, and its right vectors,
give the components and their deviations.

Left vectors have an entry for every row.  They are not stored either: a row finds its
entries again from X V = U R, where V and R are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.batches import small_batches
from eventflow.llm.vectors import of_one_length
from eventflow.session import Workspace

FLAT = 1e-10  # components that deviate less than this share of the first are constant


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _centring(sums: list[int], n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Subtract the mean; its whole part first, which is exact."""
    whole = np.array([s // n for s in sums])
    part = np.array([s % n / n for s in sums])
    return lambda x: (x - whole) - part


class Rows:
    """Stored rows of whole numbers with their exact sums."""

    def __init__(self, table: DataFrame, dims: int):
        self.table, self.dims, self.n = table, dims, table.count()
        self.sums = [int(v) for v in self.total(lambda x: x.sum(axis=0), "decimal(38,0)")]
        self.centred = _centring(self.sums, max(self.n, 1))

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """Sum over all batches of what ``part`` makes of one.

        Tasks add up their own batches first, so only short vectors are shuffled."""
        dims = self.dims

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    found = part(_matrix(batch, dims))
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

        sums = (self.table.select("vector").mapInArrow(add, f"at int, value {'double' if kind == 'double' else 'long'}")
                .groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value")))
        return np.array([r["value"] for r in sorted(sums.collect())])


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def components(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """All right singular vectors of the centred rows (as columns) and the singular values.

    There are as many steps as dimensions, so equal deviations are all found.  Where a
    step leads nowhere new, the next one starts from a fresh direction."""
    dims, centred, rng = rows.dims, rows.centred, np.random.default_rng(3)
    right = np.zeros((dims, 0))           # V
    upper = np.zeros((0, 0))              # R, with one row for every left vector
    crossed = np.zeros((dims, 0))         # Xᵀ U
    leading: list[int] = []               # columns of V that brought a left vector
    ahead, link, scale = rng.normal(size=dims), 0.0, 0.0
    for step in range(dims):
        v = _orthogonal(ahead, right)
        v /= np.linalg.norm(v)
        known, solved = right[:, leading], np.linalg.inv(upper[:, leading]) if leading else np.zeros((0, 0))
        taken = np.zeros(len(leading))    # shares of earlier left vectors in X v
        if link:
            taken[-1] = link
        while True:
            def part(x: np.ndarray) -> np.ndarray:
                x = centred(x)
                left = (x @ known) @ solved
                new = x @ v - left @ taken
                return np.concatenate([left.T @ new, x.T @ new, [new @ new]])

            found = rows.total(part)
            overlap, across, square = found[:len(leading)], found[len(leading):-1], found[-1]
            taken = taken + overlap
            if overlap @ overlap <= 1e-4 * square or square <= (FLAT * 1e-3 * scale)**2:
                break
        size = np.sqrt(max(square - overlap @ overlap, 0))
        scale = max(scale, size)
        right = np.column_stack([right, v])
        upper = np.column_stack([upper, taken])
        if size > FLAT * 1e-3 * scale:
            across = (across - crossed @ overlap) / size
            upper = np.vstack([upper, np.append(np.zeros(step), size)])
            crossed, leading = np.column_stack([crossed, across]), leading + [step]
            ahead = _orthogonal(across - size * v, right)
            link = float(np.linalg.norm(ahead))
        else:
            link = 0.0
        if link <= FLAT * 1e-3 * scale:
            ahead, link = rng.normal(size=dims), 0.0
    _, values, turned = np.linalg.svd(upper)
    return right @ turned.T, np.append(values, np.zeros(dims - len(values)))


def whiten(table: DataFrame, count: int = 32) -> DataFrame:
    """Whitened coordinates of every row along up to ``count`` principal components.

    ``table`` has ``vec_id`` and ``vector``, an array of whole numbers (see
    ``vectors.fixed_point``).  Rows whose vector is NULL, empty, holds a NULL or has another
    length than most are dropped; repeated rows count each time.  Directions without
    any deviation have no component, so equal rows alone give no result.

    Returns ``vec_id``, ``component`` (from 1, widest first), ``n`` (rows used),
    ``deviation`` (sum over dimensions of the squared ``n * x - sum``; NULL beyond 64
    bits), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest entry of the covariance of ``whitened`` minus the identity)."""
    small_batches()
    clean, dims = of_one_length(table.select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "vector")
    rows = Rows(Workspace(table.sparkSession, "whitening").keep(clean, "rows"), dims)
    axes, widths = components(rows) if rows.n else (np.zeros((0, 0)), np.zeros(0))
    kept = np.flatnonzero(widths > FLAT * widths.max(initial=0))[:count]
    project = axes[:, kept] * (np.sqrt(max(rows.n, 1)) / widths[kept])
    k = len(kept)

    n, centre = rows.n, rows.centred

    def moments(x: np.ndarray) -> np.ndarray:
        white = centre(x) @ project
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    error = 0.0
    if k:
        found = rows.total(moments) / n
        error = float(np.abs(found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:]) - np.eye(k)).max())
    sums = np.array([s % 2**64 for s in rows.sums], np.uint64).astype(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch, dims)
                centred = centre(x)
                far = x * np.int64(n) - sums   # exact modulo 2**64, as is the sum of squares
                exact, about = (far * far).sum(axis=1), float(n)**2 * (centred**2).sum(axis=1)
                white = centred @ project
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), pa.array(exact, mask=(about >= 2.0**63) | (exact < 0)),
                    pa.ListArray.from_arrays(np.arange(0, white.size + 1, k, dtype=np.int32), white.ravel())],
                    ["vec_id", "deviation", "white"])

    shares = F.array(*[F.lit(float(w)) for w in widths[kept]**2 / max((widths**2).sum(), 1e-300)]).cast("array<double>")
    kind = clean.schema["vec_id"].dataType.simpleString()
    placed = rows.table.mapInArrow(place, f"vec_id {kind}, deviation long, white array<double>")
    return (placed.select("vec_id", "deviation", F.posexplode("white").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))
