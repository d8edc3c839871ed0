"""Writing records to topics and quarantine tables.

A topic target is either Kafka (``fmt="kafka"``, options passed through: the
idempotent, fully acknowledged producer settings go in ``options`` as
``kafka.*`` keys) or a Parquet archive in the envelope layout.  A Parquet write
has no broker to assign offsets: :func:`assign_positions` does that where readers
need them, otherwise partition and offset stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordered import running_index

# Producer settings for durable delivery: every replica acknowledges, retries
# cannot duplicate or reorder records.
DURABLE_PRODUCER = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.retries": "2147483647",
}


def assign_positions(df: DataFrame, order: str, partitions: int) -> DataFrame:
    """Give records a ``partition`` by key and an ``offset`` in the order of the
    unique integer ``order``, as a broker would; records without a key are spread."""
    spread = F.when(F.col("key").isNull(), F.xxhash64(order)).otherwise(F.xxhash64("key"))
    placed = df.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int"))
    return running_index(placed, ["partition"], order, name="offset").withColumn("offset", F.col("offset") - 1)


def topic_frame(df: DataFrame, topic: str) -> DataFrame:
    """Envelope columns for rows that carry ``key`` and ``value``, and their ``headers`` if they have some."""
    cols = set(df.columns)
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(None)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else F.lit(None)).cast("bigint").alias("offset"),
        (F.col("timestamp") if "timestamp" in cols else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *(["headers"] if "headers" in cols else []),
    )


def append_topic(df: DataFrame, target: str, *, topic: str, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Append keyed records to a topic; returns once the sink has finished."""
    if fmt == "kafka":
        opts = {**DURABLE_PRODUCER, **(options or {}), "topic": topic}
        df.select("key", "value", *(["headers"] if "headers" in df.columns else [])).write.format("kafka").options(**opts).save()
        return
    topic_frame(df, topic).write.mode("append").parquet(target)


def quarantine(df: DataFrame, target: str) -> None:
    """Append rejected rows (with their ``reject_reason``) to a quarantine table."""
    df.write.mode("append").parquet(target)

