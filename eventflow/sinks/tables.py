"""Keyed tables maintained by merging updates ("latest row per key").

A merge keeps, per key, the row with the greatest ordering tuple and adds up
counts.  Both operations are associative and commutative, so batches merged in
any order, or split differently, give the same table.  Each merge writes a new
version folder and readers take the newest complete version, so a failed merge
leaves the previous version intact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow import fs


def merge_latest(rows: DataFrame, keys: list[str], order: list[str], values: list[str],
                 counts: dict[str, str] | None = None, mins: list[str] | None = None) -> DataFrame:
    """Per key: the ``values`` of the row with the greatest ``order`` tuple, plus
    sums of the ``counts`` columns (``{output: input}``) and least values of the
    ``mins`` columns.  ``order`` columns are returned too so results can be
    merged again."""
    counts = counts or {}
    mins = mins or []
    packed = F.struct(*[F.col(c) for c in order + [v for v in values if v not in order]])
    aggs = [F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_latest")]
    aggs += [F.sum(src).alias(out) for out, src in counts.items()]
    aggs += [F.min(c).alias(c) for c in mins]
    merged = rows.groupBy(*keys).agg(*aggs)
    cols = list(dict.fromkeys(order + values))
    return merged.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols],
                         *[F.col(out).cast("bigint").alias(out) for out in counts], *mins)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of a table (those whose write finished)."""
    found = []
    for name in fs.list_names(spark, path):
        m = re.fullmatch(r"version=(\d+)", name)
        if m and fs.exists(spark, f"{path}/{name}/_SUCCESS"):
            found.append(int(m.group(1)))
    return sorted(found)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/version={versions[-1]}")


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
           order: list[str], values: list[str], count_col: str | None = None,
           mins: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``path`` and return the new version.

    ``updates`` rows are single events; the table's rows carry their running
    ``count_col`` (when given).
    """
    if count_col:
        updates = updates.withColumn(count_col, F.lit(1).cast("bigint"))
    current = read_current(spark, path)
    mins = mins or []
    cols = list(dict.fromkeys(keys + order + values + ([count_col] if count_col else []) + mins))
    rows = updates.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    merged = merge_latest(rows, keys, order, values, {count_col: count_col} if count_col else None, mins)
    versions = _versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 0
    merged.write.mode("overwrite").parquet(f"{path}/version={nxt}")
    return spark.read.parquet(f"{path}/version={nxt}")
