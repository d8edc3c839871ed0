"""Jobs that relate records to the positions of consumer groups: how long records waited,
and moving topics with their groups into an empty cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.operators.ordered import least_beyond
from eventflow.plans.topics import latest_commits
from eventflow.session import configure, materialize, run_folder, table_path
from eventflow.sources.archive import RECORD_ID, all_archives, distinct_records

PARTITION = ["topic", "partition"]


def processing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and topic: how long records waited until they were processed.

    A record is done when its group first commits a position beyond it, even if the group
    is reset later; until then it is waiting.  The delay runs from the record's own time,
    in seconds, so it is negative for records dated ahead.  Quantiles are delays that
    occur, within a ten-thousandth of the exact rank.
    """
    configure(spark)
    commits = spark.read.parquet(table_path(folder, "subscriber_offsets")).select(
        "group_id", *PARTITION, F.col("committed_offset").alias("offset"),
        F.unix_micros(F.col("committed_at").cast("timestamp")).alias("done_at"))
    written = distinct_records(all_archives(spark, folder, ["timestamp"])).select(
        *RECORD_ID, F.unix_micros(F.col("timestamp").cast("timestamp")).alias("written_at"))
    followed = written.join(commits.select("group_id", *PARTITION).distinct(), PARTITION)
    first = commits.groupBy("group_id", *PARTITION, "offset").agg(F.min("done_at").alias("done_at"))
    timed = least_beyond(followed, first, ["group_id", *PARTITION], "offset", "done_at")
    delay = (F.col("done_at") - F.col("written_at")) / F.lit(1_000_000.0)
    report = timed.withColumn("delay", delay).groupBy("group_id", "topic").agg(
        F.count("delay").alias("done"), F.count_if(F.col("delay").isNull()).alias("waiting"),
        F.percentile_approx("delay", [0.5, 0.99], 10_000).alias("q"), F.max("delay").alias("max_delay"))
    return (commits.select("group_id", "topic").distinct().join(report, ["group_id", "topic"], "left")
            .select("group_id", "topic", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("done", "waiting")],
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_delay"))


def record_runs(archive: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Runs of consecutive offsets in an archive, each with its first ``old_offset``, its
    number of ``records`` and the ``place`` of its first record within its offset bucket.

    Copies change nothing.  There is a row per gap and per bucket, not per record, and
    only record ids are read."""
    inside = Window.partitionBy(*PARTITION, "_b").orderBy("offset")
    placed = _in_buckets(archive.select(*RECORD_ID), bucket_width).withColumn("_place", F.dense_rank().over(inside))
    # Along consecutive offsets the place grows by one as well.
    return (placed.groupBy(*PARTITION, "_b", (F.col("offset") - F.col("_place")).alias("_run"))
            .agg(F.min("offset").alias("old_offset"), F.min("_place").alias("place"),
                 (F.max("offset") - F.min("offset") + 1).alias("records")).drop("_run"))


def _in_buckets(records: DataFrame, bucket_width: int) -> DataFrame:
    return records.withColumn("_b", F.floor(F.col("offset") / bucket_width))


def _before_buckets(runs: DataFrame) -> DataFrame:
    """The number of records in all earlier buckets of the partition, for each bucket."""
    earlier = Window.partitionBy(*PARTITION).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = runs.groupBy(*PARTITION, "_b").agg(F.sum("records").alias("_n"))
    return sizes.select(*PARTITION, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))


def renumbered(archive: DataFrame, runs: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Each archived record once, with ``offset`` counted from 0 without gaps in the order
    of its ``old_offset``.

    Records are numbered within offset buckets, after the number of records in earlier
    buckets, which comes from the archive's :func:`record_runs`.  Payloads are shuffled
    once, and a partition that holds most of a topic is numbered by many tasks."""
    inside = Window.partitionBy(*PARTITION, "_b").orderBy("offset")
    return (_in_buckets(archive, bucket_width).withColumn("_place", F.dense_rank().over(inside))
            .withColumn("_before_it", F.lag("offset").over(inside))
            .where("_before_it is null or _before_it <> offset").join(_before_buckets(runs), [*PARTITION, "_b"])
            .select(*PARTITION, (F.col("_before") + F.col("_place") - 1).cast("long").alias("offset"),
                    F.col("offset").alias("old_offset"), "key", "value", "timestamp", "timestampType"))


def moved_positions(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Each group's latest position per partition in terms of the new offsets.

    The new position is the number of records below the old one, so the group goes on with
    exactly the records that it had not read.  It lies in or behind the last run that
    starts below the old position."""
    latest = latest_commits(commits).withColumn("_old", -F.col("committed_offset"))
    starts = (runs.join(_before_buckets(runs), [*PARTITION, "_b"])
              .select(*PARTITION, "old_offset", "records", (F.col("_before") + F.col("place") - 1).alias("_start")))
    steps = starts.select(*PARTITION, (-F.col("old_offset")).alias("_old"), (-F.col("_start")).alias("_last"))
    followed = least_beyond(latest, steps, PARTITION, "_old", "_last").withColumn("_start", -F.col("_last"))
    read = F.least(F.col("committed_offset") - F.col("old_offset"), F.col("records"))
    return followed.join(starts, [*PARTITION, "_start"], "left").select(
        "group_id", *PARTITION, F.coalesce(F.col("_start") + read, F.lit(0)).cast("long").alias("committed_offset"))


def run_restore(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write the restored topics and the groups' new positions under ``out``.

    Both are replaced as a whole, so a run that was stopped can simply be repeated."""
    configure(spark)
    paths = {"topics": f"{out}/topics", "positions": f"{out}/positions"}
    archive = all_archives(spark, folder, ["key", "value", "timestamp", "timestampType"])
    runs = materialize(record_runs(archive))
    renumbered(archive, runs).write.mode("overwrite").parquet(paths["topics"])
    commits = spark.read.parquet(table_path(folder, "subscriber_offsets"))
    moved_positions(commits, runs).write.mode("overwrite").parquet(paths["positions"])
    return paths


def restore_topics(spark: SparkSession, folder: str) -> DataFrame:
    """All archived topics as restored into an empty cluster: no repeats and no gaps, with
    every record's old offset beside its new one.  The groups' new positions are written
    next to them."""
    paths = run_restore(spark, folder, run_folder(spark, "restore_topics"))
    return spark.read.parquet(paths["topics"]).select(
        *PARTITION, "offset", "old_offset", "key", "value", F.col("timestamp").cast("timestamp").alias("timestamp"), "timestampType")
