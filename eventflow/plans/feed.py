"""Jobs over captured server-sent change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.times import timestamp_or_null
from eventflow.operators.ordered import running_index, value_gaps
from eventflow.session import configure, run_folder, table_path
from eventflow.sinks.topics import DURABLE_PRODUCER, append_topic
from eventflow.sources.feed import blocks, events

FEED_TABLE = "feed_chunks"


def feed_events(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    chunks = spark.read.parquet(table_path(folder, FEED_TABLE))
    return events(blocks(chunks))


def change_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events as topic records: ``stream, seq, key`` (event name), ``value`` (data)."""
    e = running_index(feed_events(spark, folder), ["stream"], "block", name="seq")
    return e.select("stream", "seq", F.col("event").alias("key"), F.col("data").alias("value"))


def publish_change_feed(spark: SparkSession, folder: str, *, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """Publish every feed event to the change topic keyed by event name.

    Each record carries its ``stream`` and ``seq`` as headers, so readers can
    restore the order of a stream whatever the topic's partitions.  A Kafka
    target gets the idempotent, fully acknowledged producer settings, and one
    task sends a stream from first to last, so that records with equal keys
    also arrive in order.
    """
    records = change_feed_records(spark, folder)
    out = run_folder(spark, "publish_change_feed")
    # Range partitioning keeps each file a contiguous run of one stream's
    # sequence, so feed order is kept without sending a stream to one task.
    ordered = records.repartitionByRange("stream", "seq").sortWithinPartitions("stream", "seq")
    ordered.write.mode("overwrite").parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    sends = written.repartition("stream").sortWithinPartitions("stream", "seq") if fmt == "kafka" else written
    append_topic(sends.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                              F.array(_header("stream"), _header("seq")).alias("headers")),
                 f"{out}/topic", topic="site.changes", fmt=fmt, options={**DURABLE_PRODUCER, **(options or {})})
    return written


def _header(name: str) -> Column:
    return F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))


def feed_capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream offsets missing from each capture, read from the event id lines."""
    e = feed_events(spark, folder).where(F.col("id").isNotNull())
    ident = J.parse_first(F.col("id"))
    first = J.member(ident, "$[0]")
    located = e.select("stream",
                       J.whole_member(first, "$.partition", "int").alias("partition"),
                       J.whole_member(first, "$.offset").alias("offset"))
    located = located.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    return value_gaps(located, ["stream", "partition"], "offset").select(
        "stream", "partition", "gap_start", "gap_end", "missing")


def change_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed stream: how long after a change happened its event was captured.

    The capture time of an event is when the read holding the end of its block
    arrived; the change time is the ``timestamp`` member (epoch seconds) of its
    data.  Reports events, events with a readable change time, and the median,
    90th and 99th percentile and maximum lag in seconds.
    """
    e = feed_events(spark, folder)
    doc = J.parse_first(F.col("data"))
    changed = timestamp_or_null(J.number_member(doc, "$.timestamp", "decimal(20,6)"))
    lag = (F.unix_micros("captured_at") - F.unix_micros(changed)) / F.lit(1_000_000.0)
    timed = e.select("stream", lag.alias("lag"))
    q = timed.groupBy("stream").agg(
        F.count(F.lit(1)).alias("events"), F.count("lag").alias("timed_events"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000).alias("q"), F.max("lag").alias("max_lag_seconds"))
    return q.select("stream", "events", "timed_events",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_lag_seconds", "p90_lag_seconds",
                                                                    "p99_lag_seconds"])],
                    "max_lag_seconds")
