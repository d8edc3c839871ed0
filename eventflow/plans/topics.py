"""Jobs over all topic archives: layout statistics, gaps, copies and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.ordered import value_gaps
from eventflow.session import configure, run_folder, table_path
from eventflow.sources.archive import ARCHIVE_TABLES, RECORD_ID, all_archives, dedupe_archive, distinct_records


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct records, offset and time range, NULL keys
    and values, and value bytes."""
    configure(spark)
    recs = distinct_records(all_archives(spark, folder, ["key", "value", "timestamp"])
                            .select(*RECORD_ID, F.col("key").isNull().alias("nk"),
                                    F.col("value").isNull().alias("nv"),
                                    F.coalesce(F.length("value"), F.lit(0)).alias("vb"), "timestamp"))
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min(F.col("timestamp").cast("timestamp")).alias("first_ts"),
        F.max(F.col("timestamp").cast("timestamp")).alias("last_ts"),
        F.count(F.when(F.col("nk"), 1)).alias("null_keys"),
        F.count(F.when(F.col("nv"), 1)).alias("null_values"),
        F.sum("vb").cast("bigint").alias("value_bytes"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition's archived range."""
    configure(spark)
    offsets = all_archives(spark, folder, [])
    return value_gaps(offsets, ["topic", "partition"], "offset").select(
        "topic", "partition", "gap_start", "gap_end", "missing")


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records held more than once, and whether all copies are equal.

    Copies are compared through two independent 64- and 32-bit hashes of key,
    value and timestamp, so only record ids and hashes are shuffled.  The job
    also writes a de-duplicated copy of each archive.
    """
    configure(spark)
    out = run_folder(spark, "archive_duplicates")
    for table in ARCHIVE_TABLES:
        dedupe_archive(spark, folder, table, f"{out}/{table}")
    rows = all_archives(spark, folder, ["key", "value", "timestamp"]).select(
        *RECORD_ID,
        F.xxhash64(F.col("key").isNull(), "key", F.col("value").isNull(), "value", "timestamp").alias("h1"),
        F.hash(F.col("key").isNull(), "key", F.col("value").isNull(), "value", "timestamp").alias("h2"))
    grouped = rows.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("h1", "h2")).alias("lo"), F.max(F.struct("h1", "h2")).alias("hi"))
    return (grouped.where(F.col("copies") > 1)
            .select(*RECORD_ID, "copies", (F.col("lo") == F.col("hi")).alias("same_content")))


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's latest commit per partition: greatest committed_at, ties to
    the greater offset."""
    order = F.struct("committed_at", "committed_offset")
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), order).alias("c")).select(
        "group_id", "topic", "partition",
        F.col("c.committed_offset").alias("committed_offset"),
        F.col("c.committed_at").cast("timestamp").alias("committed_at"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's latest committed position trails the partition end."""
    configure(spark)
    commits = latest_commits(spark.read.parquet(table_path(folder, "subscriber_offsets")))
    offsets = distinct_records(all_archives(spark, folder, []))
    # Copies do not change a maximum, so the partition ends skip de-duplication.
    ends = all_archives(spark, folder, []).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))
    positions = commits.select("group_id", "topic", "partition", "committed_offset")
    behind = (offsets.join(positions, ["topic", "partition"])
              .where(F.col("offset") >= F.col("committed_offset"))
              .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("behind")))
    return (commits.join(ends, ["topic", "partition"], "left")
            .join(behind, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "committed_at", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
                    F.coalesce(F.col("behind"), F.lit(0)).cast("bigint").alias("behind")))


# Reference SQL (DuckDB dialect) over the archive tables registered as views.
_ALL_ARCHIVES = """(SELECT key, value, topic, "partition", "offset", "timestamp" FROM state_amounts
   UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM change_records
   UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM payment_records
   UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM text_records)"""

TOPIC_PARTITION_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM """ + _ALL_ARCHIVES + """ a)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM r GROUP BY topic, "partition"
"""

ARCHIVE_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': "timestamp"}) = 1 AS same_content
FROM """ + _ALL_ARCHIVES + """ a
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM """ + _ALL_ARCHIVES + """ a),
l AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM l WHERE nxt > "offset" + 1
"""

CONSUMER_LAG_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM subscriber_offsets),
c AS (SELECT group_id, topic, "partition", committed_offset, committed_at FROM ranked WHERE rn = 1),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM """ + _ALL_ARCHIVES + """ a),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY topic, "partition"),
b AS (SELECT c.group_id, c.topic, c."partition", count(r."offset") AS behind
      FROM c LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition"
                          AND r."offset" >= c.committed_offset
      GROUP BY c.group_id, c.topic, c."partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.committed_at, e.end_offset,
       e.end_offset - c.committed_offset AS lag, b.behind
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
JOIN b ON b.group_id = c.group_id AND b.topic = c.topic AND b."partition" = c."partition"
"""
