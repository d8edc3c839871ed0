"""Jobs over the change topic: bot labels, the typed change table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.operators import changes as C
from eventflow.operators.graph import components, star_edges
from eventflow.operators.ordered import sessions
from eventflow.operators.sketches import distinct_estimate, rank_quantiles
from eventflow.session import configure, materialize, run_folder
from eventflow.sinks.documents import read_store, upsert_documents
from eventflow.sinks.tables import upsert
from eventflow.sinks.topics import quarantine
from eventflow.sources.archive import deliver_in_two_parts, read_topic_stream, records, start_at_time
from eventflow.streaming.runner import changelog_sink, drain, latest_per_key, read_changelog
from eventflow.streaming.unique import first_copies

CHANGE_TOPIC = "change_records"
RECORD_ID = ["topic", "partition", "offset"]


def change_view(spark: SparkSession, folder: str) -> DataFrame:
    """Derived columns of every distinct change record."""
    configure(spark)
    return C.change_view(records(spark, folder, CHANGE_TOPIC, ["value", "timestamp"]))


TYPED = [*C.FLAT_COLUMNS, "label", "reject_reason", "loose_wiki", "minor", "comment", "server_name"]


def typed_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct change record parsed once into typed columns, labels and
    reasons, stored so that later filters read values instead of re-parsing.

    Records are de-duplicated before parsing: the parse then runs once per
    record, spread over the shuffle's partitions.
    """
    view = change_view(spark, folder)
    return materialize(view.select(*TYPED, F.col("doc").isNotNull().alias("is_object")))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed change table (records that are exactly one JSON object)."""
    return typed_view(spark, folder).where(F.col("is_object")).select(*C.FLAT_COLUMNS)


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bot / non-bot / parse-error label, or the reject reason, per record."""
    return C.classify(change_view(spark, folder))


def flatten_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed change table and quarantine non-object records."""
    out = run_folder(spark, "flatten_changes")
    changes(spark, folder).write.mode("overwrite").parquet(f"{out}/changes")
    quarantine(C.not_objects(change_view(spark, folder)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/changes")


def bot_share_by_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Per wiki: bot and non-bot changes and the bot share."""
    v = typed_view(spark, folder).where(F.col("label").isin(C.BOT, C.NON_BOT) & F.col("loose_wiki").isNotNull())
    agg = v.groupBy(F.col("loose_wiki").alias("wiki")).agg(
        F.sum(F.when(F.col("label") == C.BOT, 1).otherwise(0)).cast("bigint").alias("bot_changes"),
        F.sum(F.when(F.col("label") == C.NON_BOT, 1).otherwise(0)).cast("bigint").alias("non_bot_changes"))
    return agg.withColumn("bot_share", F.col("bot_changes") / (F.col("bot_changes") + F.col("non_bot_changes")))


def _top(df: DataFrame, keys: list[str], n: int, metrics: list) -> DataFrame:
    counted = df.groupBy(*keys).agg(*metrics)
    order = [F.col("changes").desc(), *[F.col(k).asc() for k in keys]]
    top = counted.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_editors(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The users with the most changes, ranked."""
    c = changes(spark, folder).where(F.col("user").isNotNull())
    return _top(c, ["user"], n, [F.count(F.lit(1)).alias("changes")]).select("rank", "user", "changes")


def busiest_pages_topk(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The most changed pages per (wiki, title), with distinct editors."""
    c = changes(spark, folder).where(F.col("wiki").isNotNull() & F.col("title").isNotNull())
    top = _top(c, ["wiki", "title"], n, [F.count(F.lit(1)).alias("changes"),
                                          F.countDistinct("user").alias("editors")])
    return top.select("rank", "wiki", "title", "changes", "editors")


def distinct_editors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per wiki from HLL sketches."""
    c = changes(spark, folder).where(F.col("wiki").isNotNull() & F.col("user").isNotNull())
    return c.groupBy("wiki").agg(distinct_estimate(F.col("user")).alias("editors_estimate"))


def late_changes(spark: SparkSession, folder: str, threshold_seconds: int = 600) -> DataFrame:
    """Changes recorded more than ``threshold_seconds`` after they happened."""
    c = changes(spark, folder).where(F.col("event_time").isNotNull())
    delay_us = F.unix_micros("record_time") - F.unix_micros("event_time")
    return (c.where(delay_us > threshold_seconds * 1_000_000)
            .select("topic", "partition", "offset", "event_time", "record_time",
                    F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds")))


def edit_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """p50/p90/p99 of the size change of edits, per wiki."""
    c = changes(spark, folder).where(
        (F.col("change_type") == "edit") & F.col("wiki").isNotNull()
        & F.col("length_old").isNotNull() & F.col("length_new").isNotNull())
    q = (c.withColumn("delta", F.col("length_new") - F.col("length_old"))
         .groupBy("wiki").agg(F.count(F.lit(1)).alias("edits"),
                              rank_quantiles(F.col("delta"), [0.5, 0.9, 0.99]).alias("q")))
    return q.select("wiki", "edits", *[F.col("q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(["p50", "p90", "p99"])])


def user_edit_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's changes grouped into sessions split by 30 idle minutes."""
    c = changes(spark, folder).where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
    return sessions(c, "user", "event_time", gap_seconds).withColumnRenamed("events", "changes")


def change_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each top-level member name with each JSON type."""
    return (C.member_types(change_view(spark, folder))
            .groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("documents")))


def page_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each page's latest revision into a page table keyed by wiki and title."""
    c = changes(spark, folder).where(F.col("wiki").isNotNull() & F.col("title").isNotNull()
                                     & F.col("revision_new").isNotNull())
    table = upsert(spark, run_folder(spark, "page_latest_revision"),
                   c.select("wiki", "title", "revision_new", "event_time", "partition", "offset", "user"),
                   keys=["wiki", "title"], order=["revision_new", "event_time", "partition", "offset"],
                   values=["user"], count_col="changes")
    return table.select("wiki", "title", F.col("revision_new").alias("revision"), "user",
                        F.col("event_time").alias("changed_at"), "changes")


def editor_bot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose changes carry both bot and non-bot labels."""
    v = typed_view(spark, folder).where(F.col("user").isNotNull() & F.col("label").isin(C.BOT, C.NON_BOT))
    agg = v.groupBy("user").agg(
        F.sum(F.when(F.col("label") == C.BOT, 1).otherwise(0)).cast("bigint").alias("bot_changes"),
        F.sum(F.when(F.col("label") == C.NON_BOT, 1).otherwise(0)).cast("bigint").alias("non_bot_changes"))
    return agg.where((F.col("bot_changes") > 0) & (F.col("non_bot_changes") > 0))


def co_edit_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of users linked by pages they both changed."""
    c = (changes(spark, folder)
         .where(F.col("user").isNotNull() & F.col("wiki").isNotNull() & F.col("title").isNotNull())
         .select("user", "wiki", "title"))
    nodes = c.select(F.col("user").alias("node")).distinct()
    labels = components(nodes, star_edges(c, "user", ["wiki", "title"]))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("user"), F.col("label").alias("component"),
                    F.col("component_size").cast("bigint")))


# ---------------------------------------------------------------- streaming jobs

def _stream_view(spark: SparkSession, folder: str, table: str = CHANGE_TOPIC) -> DataFrame:
    configure(spark)
    src = read_topic_stream(spark, folder, table).select(*RECORD_ID, "value", "timestamp")
    return src, C.change_view(first_copies(src))


def run_bot_stats(spark: SparkSession, folder: str, out: str, table: str = CHANGE_TOPIC) -> str:
    """Run (or resume) the running bot counter into ``out``.

    Running counts per label live in the checkpointed state; every micro-batch
    publishes each changed label's new total as ``label, count, value_json``
    (the output topic's key and value); rejected records go to quarantine.
    """
    src, view = _stream_view(spark, folder, table)
    # Rejected records are counted under a NULL label and left out when
    # publishing: filtering before the aggregation would repeat the JSON parse
    # inside the pushed-down filter.
    counts = view.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    value_json = F.when(F.col("label").isNotNull(), C.bot_json(F.col("label"), F.col("count")))
    published = counts.select("label", "count", value_json.alias("value_json"))
    drain(published, checkpoint=f"{out}/checkpoint", output_mode="update",
          batch_sink=changelog_sink(f"{out}/changelog", keep=F.col("label").isNotNull()))
    rejects = view.where(F.col("reject_reason").isNotNull()).select(*RECORD_ID, "reject_reason")
    drain(rejects, checkpoint=f"{out}/rejects_checkpoint", output_mode="append", path=f"{out}/rejects")
    return f"{out}/changelog"


def bot_totals(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, changelog), ["label"], ["count", "value_json"])


def bot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per bot label, drained from the restartable stream."""
    out = run_folder(spark, "bot_stats")
    return bot_totals(spark, run_bot_stats(spark, folder, out))


def bot_stats_resume(spark: SparkSession, folder: str, first_share: float = 0.5) -> DataFrame:
    """The bot counter stopped midway and resumed from its checkpoint.

    The change archive is delivered into a landing folder in two parts (the
    records before and after an offset cut per partition); the counter runs
    after the first part, stops, and resumes on the same checkpoint after the
    second part arrives.
    """
    configure(spark)
    out = run_folder(spark, "bot_stats_resume")
    landing = f"{out}/landing"
    first, rest = deliver_in_two_parts(spark, folder, CHANGE_TOPIC, landing, first_share)
    first()
    changelog = run_bot_stats(spark, landing, out)
    rest()
    run_bot_stats(spark, landing, out)
    return bot_totals(spark, changelog)


def run_change_rate(spark: SparkSession, folder: str, out: str, table: str = CHANGE_TOPIC) -> str:
    """Run (or resume) the per-minute change counter into ``out``; returns the
    changelog folder.  No watermark: a late record still updates its window,
    however late it arrives."""
    _, view = _stream_view(spark, folder, table)
    flat = C.flatten(view)
    counts = (flat.groupBy(F.window("event_time", "1 minute").start.alias("window_start"), "change_type")
              .agg(F.count(F.lit(1)).alias("changes"),
                   F.sum(F.when(F.col("is_bot"), 1).otherwise(0)).cast("bigint").alias("bot_changes")))
    drain(counts, checkpoint=f"{out}/checkpoint", output_mode="update",
          batch_sink=changelog_sink(f"{out}/changelog", keep=F.col("window_start").isNotNull()))
    return f"{out}/changelog"


def change_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming changes per one-minute event-time window and change type."""
    out = run_folder(spark, "change_rate_per_minute")
    changelog = run_change_rate(spark, folder, out)
    return latest_per_key(read_changelog(spark, changelog), ["window_start", "change_type"],
                          ["changes", "bot_changes"])


def run_index_changes(spark: SparkSession, folder: str, store: str, out: str,
                      table: str = CHANGE_TOPIC, joined: str | None = None) -> None:
    """Stream change records into the document store, starting at the earliest
    offset or, given a time ``joined``, at the end of the topic as it was then;
    positions are committed only after each batch's write succeeded."""
    configure(spark)
    src = read_topic_stream(spark, folder, table).select(*RECORD_ID, "value", "timestamp")
    if joined:
        src = start_at_time(spark, src, folder, table, f"{out}/positions", joined)

    def write(batch: DataFrame, batch_id: int) -> None:
        view = C.change_view(batch).select(*RECORD_ID, "text", "doc").persist()
        try:
            docs = view.where(F.col("doc").isNotNull()).select(
                F.concat(F.col("topic"), F.lit("_"), F.col("partition").cast("string"), F.lit("_"),
                         F.col("offset").cast("string")).alias("id"),
                F.col("text").alias("source"), "topic", "partition", "offset")
            upsert_documents(docs, store)
            C.not_objects(view).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        finally:
            view.unpersist()

    drain(src, checkpoint=f"{out}/checkpoint", output_mode="append", batch_sink=write)


def index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load every change document into the store under topic_partition_offset ids."""
    out = run_folder(spark, "index_changes")
    store = f"{out}/store"
    run_index_changes(spark, folder, store, out)
    return read_store(spark, store).select("id", "source")


def index_new_changes(spark: SparkSession, folder: str, joined: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """The store of an indexer that joined the change topic at ``joined`` without saved
    positions: it holds only documents that arrived from then on."""
    out = run_folder(spark, "index_new_changes")
    store = f"{out}/store"
    run_index_changes(spark, folder, store, out, joined=joined)
    return read_store(spark, store).select("id", "source")
