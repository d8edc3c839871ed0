"""Topic archives: tables of records in the Kafka source envelope.

An archive holds ``key, value, topic, partition, offset, timestamp,
timestampType`` per record.  ``(topic, partition, offset)`` names a record; an
archive appended twice holds some records more than once, always as identical
rows.  :func:`distinct_records` gives each record once.

The same code reads a live topic: pass ``fmt="kafka"`` and the Kafka options,
and the source returns the same envelope columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow import fs
from eventflow.session import configure, table_path

RECORD_ID = ["topic", "partition", "offset"]
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

ARCHIVE_TABLES = ("state_amounts", "change_records", "payment_records", "text_records")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch read of one Parquet table in a data folder."""
    configure(spark)
    return spark.read.parquet(table_path(folder, table))


def read_archive(spark: SparkSession, folder: str, table: str,
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Batch read of an archive, pruned to ``columns`` plus the record id."""
    df = read_table(spark, folder, table)
    if columns is not None:
        wanted = list(dict.fromkeys([*RECORD_ID, *columns]))
        df = df.select(*wanted)
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies of a record are identical in every column, so distinct rows of any
    projection that keeps the record id are exactly the distinct records.
    ``distinct`` groups on all projected columns, which Spark runs as a hash
    aggregate (map-side first, then a shuffle balanced on the near-unique
    row); keeping other columns as aggregate values would force a sort-based
    aggregate for binary payloads.  Project the needed columns before calling
    it to keep the shuffle narrow.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def records(spark: SparkSession, folder: str, table: str,
            columns: Iterable[str] | None = None) -> DataFrame:
    """Distinct records of an archive with the requested columns."""
    return distinct_records(read_archive(spark, folder, table, columns))


def all_archives(spark: SparkSession, folder: str, columns: Iterable[str],
                 tables: Iterable[str] = ARCHIVE_TABLES) -> DataFrame:
    """The archives of several topics as one DataFrame (union by column name)."""
    frames = [read_archive(spark, folder, t, columns) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_topic_stream(spark: SparkSession, folder: str, table: str, *,
                      fmt: str = "parquet", options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic.

    With ``fmt="parquet"`` the archive files of ``table`` in ``folder`` are the
    topic: files added later arrive as new records.  With ``fmt="kafka"`` the
    options (bootstrap servers, subscribe, startingOffsets, ...) go straight to
    the Kafka source, whose columns are the same envelope.
    """
    configure(spark)
    reader = spark.readStream
    if fmt == "kafka":
        return reader.format("kafka").options(**(options or {})).load()
    path = table_path(folder, table)
    schema = spark.read.parquet(path).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fs.is_file(spark, path):
        # A one-file table: watch its folder, admitting only that file name.
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def start_latest(spark: SparkSession, stream: DataFrame, folder: str, table: str,
                 positions_path: str) -> DataFrame:
    """Let a new subscriber see only records that arrive after it starts.

    The first start saves each partition's greatest archived offset next to
    the query's checkpoint; later starts read the saved positions back, so a
    restart neither skips nor repeats records.  Partitions that did not exist
    at the first start are read from their beginning.  (A Kafka source gets
    the same with ``startingOffsets="latest"``.)
    """
    if not fs.exists(spark, f"{positions_path}/_SUCCESS"):
        (read_archive(spark, folder, table, []).groupBy("topic", "partition")
         .agg(F.max("offset").alias("_start_after")).write.mode("overwrite").parquet(positions_path))
    positions = spark.read.parquet(positions_path)
    return (stream.join(positions, ["topic", "partition"], "left")
            .where(F.col("_start_after").isNull() | (F.col("offset") > F.col("_start_after")))
            .drop("_start_after"))


def start_at_time(spark: SparkSession, stream: DataFrame, folder: str, table: str,
                  positions_path: str, joined: str) -> DataFrame:
    """Let a new subscriber join a topic at a point in time.

    It starts, per partition, at the smallest offset written at or after ``joined``, and
    behind the last record where there is none; from there on it sees everything, records
    dated earlier included.  The first start saves these positions next to the query's
    checkpoint before anything is read, so no restart moves them.  Partitions that did not
    exist then are read from their beginning.
    """
    if not fs.exists(spark, f"{positions_path}/_SUCCESS"):
        after = F.col("timestamp").cast("timestamp") >= F.lit(joined).cast("timestamp")
        (read_archive(spark, folder, table, ["timestamp"]).groupBy("topic", "partition")
         .agg(F.coalesce(F.min(F.when(after, F.col("offset"))), F.max("offset") + 1).alias("_start"))
         .write.mode("overwrite").parquet(positions_path))
    return (stream.join(spark.read.parquet(positions_path), ["topic", "partition"], "left")
            .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start"))


def deliver_in_two_parts(spark: SparkSession, folder: str, table: str, landing: str,
                         first_share: float = 0.5):
    """Deliver an archive into a landing folder in two parts, as a topic
    receives records over time.

    Returns two functions: the first appends, per topic partition, the records
    up to the offset that splits it at ``first_share``; the second appends the
    rest.  Records are never altered; each copy of a record travels with it.
    """
    arch = spark.read.parquet(table_path(folder, table))
    cut = arch.groupBy("topic", "partition").agg(
        F.percentile_approx("offset", first_share, 1000).alias("_cut"))
    tagged = arch.join(cut, ["topic", "partition"]).withColumn("_first", F.col("offset") <= F.col("_cut"))
    target = table_path(landing, table)

    def first() -> None:
        tagged.where("_first").drop("_cut", "_first").write.mode("append").parquet(target)

    def rest() -> None:
        tagged.where(~F.col("_first")).drop("_cut", "_first").write.mode("append").parquet(target)

    return first, rest


def write_archive(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to an archive (Parquet) in the envelope layout.

    Records are range-partitioned on (topic, partition, offset) and sorted, so
    each file holds a contiguous offset range (later offset-range reads skip
    most files and row groups) and a partition holding most of the records is
    still written by many tasks.
    """
    (df.repartitionByRange("topic", "partition", "offset")
       .sortWithinPartitions("topic", "partition", "offset")
       .write.mode(mode).parquet(path))


def dedupe_archive(spark: SparkSession, folder: str, table: str, out_path: str) -> DataFrame:
    """Write a de-duplicated copy of an archive (one row per record) and read it back."""
    write_archive(records(spark, folder, table), out_path, mode="overwrite")
    return spark.read.parquet(out_path)

