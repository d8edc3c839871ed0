"""Bounded-memory summaries: heavy hitters and distinct counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches, column: str, capacity: int):
    summary = pd.Series(dtype="int64")
    for pdf in batches:
        counts = pdf[column].value_counts(dropna=False)
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > capacity:
            # Misra-Gries merge: subtract the (capacity+1)-th largest counter from
            # the larger ones.  Values tied with it stay at one, as they were seen.
            largest = summary.nlargest(capacity + 1)
            summary = (largest.iloc[:-1] - largest.iloc[-1]).clip(lower=1)
    if len(summary):
        yield pd.DataFrame({column: summary.index.astype(object), "count": summary.values.astype("int64")})


def heavy_hitters(df: DataFrame, column: str, capacity: int = 5000) -> DataFrame:
    """Approximate occurrence counts of the most frequent values of ``column``.

    Each partition keeps a Misra-Gries summary of at most ``capacity``
    counters while it streams through its rows; the summaries are then summed
    per value.  An estimate never exceeds the true count and falls short of it
    by at most N / (capacity + 1) over N rows, and every value occurring more
    than N / (capacity + 1) times is present.
    """
    schema = f"`{column}` string, count bigint"
    partial = df.select(column).mapInPandas(
        lambda it: _misra_gries(it, column, capacity), schema)
    return partial.groupBy(column).agg(F.sum("count").alias("count"))


def distinct_estimate(col: Column, lg_k: int = 16) -> Column:
    """Distinct count of ``col`` from an HLL sketch (relative error ~0.4% at lg_k 16).

    Small cardinalities are counted exactly by the sketch's list mode.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def rank_quantiles(col: Column, quantiles: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles that are actual values of ``col``.

    Rank error is at most 1/accuracy of the group's count.
    """
    return F.percentile_approx(col, quantiles, accuracy)
