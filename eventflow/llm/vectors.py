"""Columns of vectors: reading components exactly, and leaving out unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: str, unit: int) -> Column:
    """Components as whole numbers of 1/``unit``, rounded down; NULL for non-finite ones."""
    def whole(v: Column) -> Column:
        v = v.cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) < float("inf")), F.floor(v * unit))
    return F.transform(vector, whole)


def of_one_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has no NULL component and the most common length, and that length."""
    rows = rows.where(F.forall(vector, lambda v: v.isNotNull()) & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = usual["dims"] if usual else 0
    return rows.where(F.size(vector) == dims), dims
