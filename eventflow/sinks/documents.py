"""A replay-safe document store kept as a Parquet table.

Documents are addressed by id.  The store is partitioned by the source topic
and partition, and every write first removes ids already stored: the check
reads only the partitions and offset ranges the incoming batch touches, so its
cost follows the batch, not the store.  Writing the same batch twice (a replay
after a crash between write and commit) leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventflow import fs

STORE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("source", StringType()),
    StructField("offset", LongType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
])


def ensure_store(spark: SparkSession, path: str) -> None:
    """Create the store (an empty partitioned table) when it is absent."""
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        (spark.createDataFrame([], STORE_SCHEMA).write.mode("append")
         .partitionBy("topic", "partition").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def upsert_documents(docs: DataFrame, path: str) -> None:
    """Add documents whose id is not stored yet.

    ``docs`` carries ``id, source, topic, partition, offset``; a document's
    payload never changes for a given id, so keeping the stored copy is the
    same as overwriting it.
    """
    spark = docs.sparkSession
    ensure_store(spark, path)
    incoming = docs.dropDuplicates(["id"]).persist()
    try:
        ranges = (incoming.groupBy("topic", "partition")
                  .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
        if not ranges:
            return
        touched = None
        for r in ranges:
            cond = ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                    & F.col("offset").between(r["lo"], r["hi"]))
            touched = cond if touched is None else touched | cond
        stored = read_store(spark, path).where(touched).select("id")
        fresh = incoming.join(stored, "id", "left_anti")
        # Each task writes a run of offsets, so a batch adds few files to a partition folder.
        (fresh.select(*[f.name for f in STORE_SCHEMA.fields]).repartitionByRange("topic", "partition", "offset")
         .write.mode("append").partitionBy("topic", "partition").parquet(path))
    finally:
        incoming.unpersist()
