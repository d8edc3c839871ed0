"""Order-dependent scans that stay parallel when one key is very large.

A window partitioned by key alone sends all rows of a hot key (one bot user,
one busy partition, one feed stream) to a single task.  These helpers cut each
key's order range into buckets, solve the problem inside each bucket with a
window over (key, bucket), and then stitch neighbouring buckets together using
one summary row per bucket.  Only the summaries are ordered per key, and there
are few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.session import materialize


def _bucket(col: Column, width: int) -> Column:
    return F.floor(col / F.lit(width)).cast("bigint")


# A (key, time bucket) with more rows than this is cut into finer buckets.
BUCKET_TARGET_ROWS = 1_000_000
_MAX_SPLITS = 1_000_000


def time_buckets(rows: DataFrame, key: str, micros: str, bucket_seconds: int,
                 target_rows: int = BUCKET_TARGET_ROWS) -> DataFrame:
    """Add ``_b``: a time bucket per row, finer where one key is very busy.

    Buckets are ``bucket_seconds`` wide; a (key, bucket) holding more than
    ``target_rows`` rows is split into proportionally narrower sub-buckets.
    Bucket numbers grow with time within a key, which is all the stitching
    steps need.  Only the busy (key, bucket) pairs are looked up, and there are
    at most (rows / target_rows) of them, so that lookup is broadcast.
    """
    width = bucket_seconds * 1_000_000
    rows = rows.withColumn("_coarse", _bucket(F.col(micros), width))
    busy = (rows.groupBy(key, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > target_rows)
            .select(key, "_coarse",
                    F.least(F.ceil(F.col("_n") / F.lit(target_rows)), F.lit(_MAX_SPLITS)).alias("_splits")))
    rows = rows.join(F.broadcast(busy), [key, "_coarse"], "left")
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    sub = F.floor((F.col(micros) - F.col("_coarse") * F.lit(width)) * splits / F.lit(width)).cast("bigint")
    return (rows.withColumn("_b", F.col("_coarse") * F.lit(_MAX_SPLITS) + sub)
            .drop("_coarse", "_splits"))


def value_gaps(df: DataFrame, keys: Sequence[str], col: str, *,
               bucket_width: int = 1 << 20) -> DataFrame:
    """Runs of absent integers between the smallest and greatest ``col`` per key.

    Returns ``keys, gap_start, gap_end, missing``; repeated values change
    nothing.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    values = values.withColumn("_b", _bucket(F.col("_v"), bucket_width))
    inner_w = Window.partitionBy(*keys, "_b").orderBy("_v")
    inner = (values.withColumn("_prev", F.lag("_v").over(inner_w))
             .where(F.col("_v") > F.col("_prev") + 1)
             .select(*keys, (F.col("_prev") + 1).alias("gap_start"), (F.col("_v") - 1).alias("gap_end")))
    spans = values.groupBy(*keys, "_b").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    outer_w = Window.partitionBy(*keys).orderBy("_b")
    outer = (spans.withColumn("_prev_hi", F.lag("_hi").over(outer_w))
             .where(F.col("_lo") > F.col("_prev_hi") + 1)
             .select(*keys, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")))
    return (inner.unionByName(outer)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def by_bucket(df: DataFrame, order: str, *, bucket_width: int = 1 << 16) -> DataFrame:
    """Shuffle rows by ranges of ``order`` that :func:`running_index` can number in place.

    The range is in ``_b``; ``distinct`` keeps the rows where they are, too."""
    return df.withColumn("_b", _bucket(F.col(order), bucket_width)).repartition("_b")


def running_index(df: DataFrame, keys: Sequence[str], order: str, *,
                  bucket_width: int = 1 << 16, name: str = "seq") -> DataFrame:
    """1-based position of each row within its key, ordered by integer ``order``.

    ``order`` must be unique within a key.  Rows that come from :func:`by_bucket` are
    not shuffled again; that is for few keys, as a row for each key and bucket is broadcast.
    """
    keys = list(keys)
    in_place = "_b" in df.columns
    tagged = df if in_place else df.withColumn("_b", _bucket(F.col(order), bucket_width))
    sizes = tagged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    local = Window.partitionBy(*keys, "_b").orderBy(order)
    return (tagged.join(F.broadcast(before) if in_place else before, [*keys, "_b"])
            .withColumn(name, (F.col("_before") + F.row_number().over(local)).cast("bigint"))
            .drop("_b", "_before"))


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, *,
                bucket_width: int = 1 << 16, name: str = "running") -> DataFrame:
    """Sum of ``value`` over all earlier rows of the key (exclusive prefix sum)."""
    keys = list(keys)
    tagged = df.withColumn("_b", _bucket(F.col(order), bucket_width))
    totals = tagged.groupBy(*keys, "_b").agg(F.sum(value).alias("_t"))
    before = totals.withColumn(
        "_before",
        F.coalesce(F.sum("_t").over(Window.partitionBy(*keys).orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_t")
    local = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(before, [*keys, "_b"])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(local), F.lit(0)))
            .drop("_b", "_before"))


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, *,
             bucket_seconds: int = 3600, target_rows: int = BUCKET_TARGET_ROWS) -> DataFrame:
    """Activity sessions per key: a new session starts after a silence longer
    than ``gap_seconds``; equal times share a session.

    Returns ``key, session_start, session_end, events``.  Sessions are first
    cut inside fixed time buckets, then bucket fragments closer than the gap
    are joined, so a very active key is spread over many tasks.
    """
    gap = gap_seconds * 1_000_000
    rows = (df.select(F.col(key).alias("_k"), F.col(ts).alias("_t"))
            .withColumn("_us", F.unix_micros(F.col("_t"))))
    rows = time_buckets(rows, "_k", "_us", bucket_seconds, target_rows)
    w = Window.partitionBy("_k", "_b").orderBy("_us")
    starts = F.when(F.lag("_us").over(w).isNull() | (F.col("_us") - F.lag("_us").over(w) > gap), 1).otherwise(0)
    frags = (rows.withColumn("_new", starts)
             .withColumn("_frag", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("_k", "_b", "_frag")
             .agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"), F.count(F.lit(1)).alias("_n")))
    fw = Window.partitionBy("_k").orderBy("_lo")
    prev_hi = F.lag("_hi").over(fw)
    joined = (frags.withColumn("_new", F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi > gap), 1).otherwise(0))
              .withColumn("_session", F.sum("_new").over(fw.rowsBetween(Window.unboundedPreceding, 0))))
    return (joined.groupBy("_k", "_session")
            .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("events"))
            .select(F.col("_k").alias(key),
                    F.timestamp_micros(F.col("_lo")).alias("session_start"),
                    F.timestamp_micros(F.col("_hi")).alias("session_end"),
                    F.col("events").cast("bigint")))


def change_runs(df: DataFrame, key: str, ts: str, tiebreak: str, values: Sequence[str], *,
                bucket_seconds: int = 3600, target_rows: int = BUCKET_TARGET_ROWS) -> DataFrame:
    """Number the runs of unchanged ``values`` per key in (ts, tiebreak) order.

    A new run starts at a key's first row and wherever ``values`` differ from
    the previous row's (NULL equals NULL).  Adds ``run`` (1-based) to every
    row.  Rows are cut into time buckets; inside a bucket a window compares
    neighbours, and one summary row per bucket carries the last values and
    the number of runs started into the next bucket, so a key with a huge
    history is still processed by many tasks.
    """
    values = list(values)
    rows = time_buckets(df.withColumn("_us", F.unix_micros(F.col(ts))), key, "_us", bucket_seconds,
                        target_rows).drop("_us")
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    packed = F.struct(*[F.col(v) for v in values])
    prev = F.lag(packed).over(w)
    rows = rows.withColumn("_vals", packed).withColumn("_prev", prev)
    inner_change = F.col("_prev").isNotNull() & ~F.col("_vals").eqNullSafe(F.col("_prev"))
    rows = rows.withColumn("_inner", inner_change.cast("int"))
    order = F.struct(F.col(ts), F.col(tiebreak))
    summary = rows.groupBy(key, "_b").agg(
        F.min_by(F.col("_vals"), order).alias("_first"),
        F.max_by(F.col("_vals"), order).alias("_last"),
        F.sum("_inner").alias("_inner_runs"))
    bw = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(bw)
    summary = summary.withColumn(
        "_first_starts", (prev_last.isNull() | ~F.col("_first").eqNullSafe(prev_last)).cast("int"))
    summary = summary.withColumn("_starts", F.col("_first_starts") + F.col("_inner_runs"))
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum("_starts").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.join(summary.select(key, "_b", "_first_starts", "_before"), [key, "_b"])
    is_first = F.col("_prev").isNull()
    start = F.when(is_first, F.col("_first_starts")).otherwise(F.col("_inner"))
    rows = rows.withColumn("_start", start)
    running = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("run", (F.col("_before") + running).cast("int"))
            .drop("_b", "_vals", "_prev", "_inner", "_first_starts", "_before", "_start"))


def least_beyond(df: DataFrame, steps: DataFrame, keys: Sequence[str], order: str, value: str, *,
                 bucket_width: int = 1 << 16) -> DataFrame:
    """Add the smallest ``value`` among all ``steps`` of the same key whose integer
    ``order`` is greater than the row's; NULL where there is none.

    An as-of join without pairs: rows and steps are scanned together from the far end of
    each bucket, and one summary row per bucket carries the smallest value on, so neither
    many steps nor a key with most of the rows gathers anything in one task.  Rows keep
    their number and columns; for the last step *before* a row, negate both columns.
    """
    keys = list(keys)
    rows = df.select(*keys, order, F.struct(*df.columns).alias("_row"))
    both = (rows.unionByName(steps.select(*keys, order, F.col(value).alias("_v")), allowMissingColumns=True)
            .withColumn("_b", _bucket(F.col(order), bucket_width)))
    further = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_b").agg(F.min("_v").alias("_least"))
               .select(*keys, "_b", F.min("_least").over(further).alias("_carried")))
    # In descending order a frame that ends at -1 holds the strictly greater values only.
    near = Window.partitionBy(*keys, "_b").orderBy(F.desc(order)).rangeBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("_near", F.min("_v").over(near)).where(F.col("_row").isNotNull())
            .join(carried, [*keys, "_b"]).select("_row.*", F.least("_near", "_carried").alias(value)))


def statement(df: DataFrame, key: str, order: Sequence[str], value: str, *, entry: str = "entry",
              total: str = "running_total") -> DataFrame:
    """Number the rows of each key in the given order, and add up ``value`` so far.

    ``order`` may name several columns of any sortable type, unique together within a key.
    Rows are range-partitioned by key *and* order, from a sample, so a key with a third of
    all rows, or many rows of one instant, is cut into as many parts as its size asks for;
    one summary row per part carries the count and the sum on.
    """
    parts = materialize(df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
              .select(F.col(key).alias("_key"), F.col("_part").alias("_at"),
                      *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")]))
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    so_far = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return (parts.withColumns({entry: F.row_number().over(inside), total: so_far})
            .join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_at")))
            .withColumns({entry: F.col(entry) + F.col("_n_before"), total: F.col(total) + F.col("_sum_before")})
            .drop("_part", "_key", "_at", "_n_before", "_sum_before"))
