"""Jobs over the state-orders topic: UTF-8 state keys, 8-byte double amounts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow import fs
from eventflow.functions.binary import be_double, be_int64
from eventflow.functions.text import utf8_text
from eventflow.operators.ordered import by_bucket, running_index
from eventflow.operators.sketches import rank_quantiles
from eventflow.plans.topics import latest_commits
from eventflow.session import configure, materialize, run_folder, table_path
from eventflow.sinks.topics import append_topic, assign_positions
from eventflow.sources.archive import RECORD_ID, read_archive, read_topic_stream, records
from eventflow.streaming.runner import changelog_sink, drain, latest_per_key, read_changelog
from eventflow.streaming.unique import first_copies

STATE_TOPIC = "state_amounts"
TOPIC_NAME = "state-orders"

# The 50 US state codes a well-formed state-orders key holds.
US_STATES = (
    "AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()

# The independent subscribers of the topic.
SUBSCRIBER_GROUPS = ("finance-consumer", "audit-consumer")


def decode(df: DataFrame) -> DataFrame:
    """State (key as UTF-8), amount (8-byte big-endian double) and reject reason."""
    value = F.col("value")
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(F.length(value) != 8, F.lit("bad_length")))
    return df.withColumn("_bits", be_int64(value)).select(
        *df.columns,
        utf8_text(F.col("key")).alias("state"),
        F.when(reason.isNull(), be_double(value, 1, F.col("_bits"))).alias("amount"),
        reason.alias("reject_reason"))


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records with typed columns.

    Copies are dropped by their bytes, because comparing decoded amounts would
    turn -0.0 into 0.0.  The result is stored once, so later filters on the
    amount read stored values instead of re-running the decode inside the filter.
    """
    configure(spark)
    return materialize(decode(records(spark, folder, STATE_TOPIC, ["key", "value", "timestamp"])).drop("key", "value"))


def decode_state_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct state-order record decoded, or flagged when it does not decode."""
    return decoded(spark, folder).select(
        "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
        "state", "amount", "reject_reason")


def valid_orders(df: DataFrame) -> DataFrame:
    """Decoded orders with a state and a finite amount."""
    return df.where(F.col("state").isNotNull() & F.col("amount").isNotNull()
                    & ~F.isnan("amount") & (F.abs("amount") != F.lit(float("inf"))))


def _run_stream(spark: SparkSession, folder: str, name: str, build, columns=lambda src: src) -> str:
    """Run ``build`` over the topic's distinct records; ``columns`` computes what it needs of each before that."""
    out = run_folder(spark, name)
    src = read_topic_stream(spark, folder, STATE_TOPIC).select(*RECORD_ID, "key", "value", "timestamp")
    result = build(first_copies(columns(src)))
    drain(result, checkpoint=f"{out}/checkpoint", output_mode="update",
          batch_sink=changelog_sink(f"{out}/changelog"))
    return f"{out}/changelog"


def orders_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of records per raw key (NULL keys or values skipped)."""
    configure(spark)

    def build(src):
        kept = src.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        return kept.groupBy(utf8_text(F.col("key")).alias("state")).agg(F.count(F.lit(1)).alias("records"))

    changelog = _run_stream(spark, folder, "orders_per_state", build)
    return latest_per_key(read_changelog(spark, changelog), ["state"], ["records"])


def _totals(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def state_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-state count, sum, mean, min and max of valid amounts."""
    configure(spark)
    changelog = _run_stream(spark, folder, "state_amount_totals",
                            lambda orders: _totals(valid_orders(orders), ["state"]),
                            lambda src: decode(src).select(*RECORD_ID, "state", "amount"))
    return latest_per_key(read_changelog(spark, changelog), ["state"],
                          ["orders", "total_amount", "avg_amount", "min_amount", "max_amount"])


def state_amount_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming per-state orders and amount per one-hour window of record time.

    No watermark: a late record updates the window of its own timestamp.
    """
    configure(spark)

    def build(orders):
        v = valid_orders(orders)
        return (v.groupBy(F.window(F.col("timestamp").cast("timestamp"), "1 hour").start.alias("window_start"),
                          "state")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")))

    changelog = _run_stream(spark, folder, "state_amount_hourly", build,
                            lambda src: decode(src).select(*RECORD_ID, "timestamp", "state", "amount"))
    return latest_per_key(read_changelog(spark, changelog), ["window_start", "state"],
                          ["orders", "total_amount"])


def state_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: exact order count and p50, p95, p99 of amount."""
    v = valid_orders(decoded(spark, folder))
    q = v.groupBy("state").agg(F.count(F.lit(1)).alias("orders"),
                               rank_quantiles(F.col("amount"), [0.5, 0.95, 0.99]).alias("q"))
    return q.select("state", "orders", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def state_key_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keys with their record counts, canonical state code and exactness."""
    configure(spark)
    r = records(spark, folder, STATE_TOPIC, ["key"])
    counts = r.groupBy(utf8_text(F.col("key")).alias("raw_key")).agg(F.count(F.lit(1)).alias("records"))
    cleaned = F.upper(F.trim(F.col("raw_key")))
    canonical = F.when(cleaned.isin(*US_STATES), cleaned)
    return counts.select("raw_key", "records", canonical.alias("canonical"),
                         F.coalesce(F.col("raw_key") == canonical, F.lit(False)).alias("exact_match"))


def compact_state_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted topic: per key and partition the record with the greatest
    offset, unless that record is a tombstone."""
    configure(spark)
    # Copies of a record do not change which one is the latest.
    r = read_archive(spark, folder, STATE_TOPIC, ["key", "value"]).where(F.col("key").isNotNull())
    latest = r.groupBy("key", "partition").agg(F.max_by(F.struct("value", "offset"), F.col("offset")).alias("l"))
    return (latest.where(F.col("l.value").isNotNull())
            .select("key", F.col("l.value").alias("value"), "partition", F.col("l.offset").alias("offset")))


def replay_from_time(spark: SparkSession, folder: str,
                     start: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Records from the first offset at or after ``start`` in each partition on,
    as a subscriber seeking by timestamp reads them (later offsets with earlier
    timestamps included)."""
    configure(spark)
    r = records(spark, folder, STATE_TOPIC, ["key", "value", "timestamp"])
    ts = F.col("timestamp").cast("timestamp")
    # Copies do not change a minimum, so the start offsets skip de-duplication.
    starts = (read_archive(spark, folder, STATE_TOPIC, ["timestamp"]).where(ts >= F.lit(start))
              .groupBy("partition").agg(F.min("offset").alias("start_offset")))
    return (r.join(starts, ["partition"])
            .where(F.col("offset") >= F.col("start_offset"))
            .select("partition", "offset", "key", "value", ts.alias("timestamp")))


def amount_text(amount: Column) -> Column:
    """A double as the shortest decimal that reads back as the same number.

    Casting to string may give a digit or two more than needed; the number is
    rounded to fewer and keeps its notation if it still reads back.
    """
    text = amount.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_replace(text, "E.*", ""), r"^[-0.]+|\.", ""))

    def rounded(fewer: int) -> Column:
        places = F.greatest(digits - fewer - 1, F.lit(1)).cast("string")
        short = F.call_function("format_string", F.concat(F.lit("%."), places, F.lit("e")), amount)
        return F.when((digits > 2) & (short.try_cast("double") == amount), short)

    short = F.coalesce(rounded(2), rounded(1))
    scientific = F.concat(F.regexp_replace(F.substring_index(short, "e", 1), "(?<=[0-9])0+$", ""), F.lit("E"),
                          F.substring_index(short, "e", -1).cast("int").cast("string"))
    plain = F.regexp_replace(short.try_cast("decimal(38,20)").cast("string"), "(?<=[0-9])0+$", "")
    cut = F.regexp_replace(text, "[0-9](E.*)?$", "$1")  # where rounding goes up to another number
    return F.coalesce(F.when(text.contains("E"), scientific).otherwise(plain),
                      F.when((digits > 2) & (cut.try_cast("double") == amount), cut), text)


def _log_columns(df: DataFrame) -> DataFrame:
    null = F.lit("null")
    return df.select(
        "*",
        F.concat(F.lit("K:"), F.coalesce(F.col("state"), null), F.lit(" || V:"),
                 F.coalesce(amount_text(F.col("amount")), null)).alias("log_kv"),
        F.concat(F.lit("P:"), F.col("partition").cast("string"), F.lit(" || O:"),
                 F.col("offset").cast("string")).alias("log_po"))


def relay_state_orders(spark: SparkSession, folder: str,
                       groups: tuple[str, ...] = SUBSCRIBER_GROUPS) -> DataFrame:
    """What each subscriber group reads when it resumes from its committed
    positions: every record at or beyond its position per partition (from the
    first record where it never committed), decoded and formatted as log lines."""
    out = run_folder(spark, "relay_state_orders")
    logs = [spark.read.parquet(run_subscriber(spark, folder, group, out)) for group in groups]
    return reduce(DataFrame.unionByName, logs).select(
        "group_id", "partition", "offset", "state", "amount", "log_kv", "log_po")


def run_subscriber(spark: SparkSession, folder: str, group_id: str, out: str) -> str:
    """One subscriber group as a resumable stream of log lines; returns their folder.

    Its first start saves the positions that the group has committed so far in
    ``subscriber_offsets`` and reads from there.  From then on its own
    checkpoint under ``out`` holds its position, so it goes on after a stop
    without loss or repetition, whatever other groups do.
    """
    configure(spark)
    own = f"{out}/{group_id}"
    if not fs.exists(spark, f"{own}/positions/_SUCCESS"):
        commits = latest_commits(spark.read.parquet(table_path(folder, "subscriber_offsets"))
                                 .where((F.col("topic") == TOPIC_NAME) & (F.col("group_id") == group_id)))
        (commits.select("partition", F.col("committed_offset").alias("position"))
         .write.mode("overwrite").parquet(f"{own}/positions"))
    positions = spark.read.parquet(f"{own}/positions")
    unread = (read_topic_stream(spark, folder, STATE_TOPIC).join(positions, "partition", "left")
              .where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position"))
    logged = _log_columns(decode(first_copies(unread)).select("partition", "offset", "state", "amount"))
    drain(logged.withColumn("group_id", F.lit(group_id)), checkpoint=f"{own}/checkpoint", output_mode="append",
          path=f"{own}/log")
    return f"{own}/log"


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Send every state order to a fresh topic and report where each one landed,
    or that it failed.

    The producer knows the key, value and order of its sends; partition and
    offset come from the records read back from the topic.
    """
    configure(spark)
    log = read_archive(spark, folder, STATE_TOPIC, ["key", "value", "timestamp"])
    # Sends of one source partition keep their order.
    sends = log.select((F.col("partition").cast("bigint") * F.lit(1 << 44) + F.col("offset")).alias("send_id"),
                       "key", "value", "timestamp")
    target = f"{run_folder(spark, 'delivery_receipts')}/topic"
    # One shuffle serves both to drop the archive's copies and to give out offsets.
    once = by_bucket(sends, "send_id").distinct()
    append_topic(assign_positions(once, "send_id", partitions=6), target, topic="state-orders-copy")
    return receipts(sends.withColumnRenamed("timestamp", "sent_at"), spark.read.parquet(target))


def receipts(sends: DataFrame, landed: DataFrame, busy_rows: int = 1_000_000) -> DataFrame:
    """Match sends (``send_id``, key, value, ``sent_at``) to the records of a topic.

    The n-th send of a key and value is paired with the n-th landed record that
    holds them, so repeated payloads pair one to one; a send without a partner
    failed, and a send listed twice counts once.  Sends and records meet in one shuffle
    by payload.  Only payloads among those with more than ``busy_rows`` rows are numbered
    by a bucketed scan, so a payload sent very often is still numbered in parallel.
    """
    place = F.col("partition").cast("bigint") * F.lit(1 << 44) + F.col("offset")
    both = (sends.select("key", "value", F.lit(True).alias("sent"), F.col("send_id").alias("place"), "sent_at")
            .unionByName(landed.select("key", "value", F.lit(False).alias("sent"), place.alias("place")),
                         allowMissingColumns=True)
            .withColumn("bin", F.pmod(F.xxhash64("key", "value"), F.lit(1 << 16))))
    busy = materialize(both.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
                       .where(F.col("rows") > busy_rows).select("bin"))
    nth = F.dense_rank().over(Window.partitionBy("key", "value", "sent").orderBy("place"))
    matched = _paired(both.join(F.broadcast(busy), "bin", "left_anti").drop("bin")
                      .repartition("key", "value").withColumn("n", nth))
    if busy.isEmpty():
        return matched
    payload = F.sha2(F.concat(F.when(F.col("key").isNull(), F.lit("-")).otherwise(F.sha2("key", 256)),
                              F.when(F.col("value").isNull(), F.lit("-")).otherwise(F.sha2("value", 256))), 256)
    often = both.join(F.broadcast(busy), "bin", "left_semi").distinct().withColumn("payload", payload)
    return matched.unionByName(_paired(running_index(often, ["payload", "sent"], "place", name="n")))


def _paired(numbered: DataFrame) -> DataFrame:
    """A receipt for each send, from the sends and records that share a payload and its number ``n``."""
    at = F.col("at")
    return (numbered.groupBy("key", "value", "n")
            .agg(F.max(F.when(F.col("sent"), F.col("place"))).alias("send_id"), F.max("sent_at").alias("sent_at"),
                 F.max(F.when(~F.col("sent"), F.col("place"))).alias("at"))
            .where(F.col("send_id").isNotNull())
            .select("send_id", "key", "value", "sent_at", F.shiftright(at, 44).cast("int").alias("partition"),
                    at.bitwiseAND(F.lit((1 << 44) - 1)).alias("offset"),
                    F.when(at.isNull(), "failed").otherwise("delivered").alias("status")))


def state_amount_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each state's hourly order count and amount for the day after
    the data ends.

    The model is a seasonal profile: for every state and hour of day, the
    mean hourly volume over all days of the topic, scaled by the
    state's recent level trend (last-day total over the mean daily total).
    It is learnt from hourly aggregates only and saved as a table.
    """
    v = valid_orders(decoded(spark, folder)).withColumn("ts", F.col("timestamp").cast("timestamp"))
    hourly = materialize(v.groupBy("state", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    first_day, last_day = hourly.agg(F.min(F.to_date("hour")), F.max(F.to_date("hour"))).first()
    if last_day is None:
        return spark.createDataFrame([], "state string, forecast_hour timestamp, orders_forecast double, amount_forecast double")
    history_days = (last_day - first_day).days + 1
    profile = hourly.groupBy("state", F.hour("hour").alias("hod")).agg(
        (F.sum("orders") / history_days).alias("mean_orders"),
        (F.sum("amount") / history_days).alias("mean_amount"))
    level = hourly.groupBy("state").agg(
        (F.sum(F.when(F.to_date("hour") == F.lit(last_day), F.col("orders")).otherwise(0))
         / F.greatest(F.sum("orders") / history_days, F.lit(1e-9))).alias("trend"))
    model = profile.join(level, "state")
    out = run_folder(spark, "state_amount_forecast")
    model.write.mode("overwrite").parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    next_day = last_day + dt.timedelta(days=1)
    return model.select(
        "state",
        (F.lit(dt.datetime.combine(next_day, dt.time(), dt.timezone.utc)) + F.make_interval(hours=F.col("hod"))).alias("forecast_hour"),
        (F.col("mean_orders") * F.col("trend")).alias("orders_forecast"),
        (F.col("mean_amount") * F.col("trend")).alias("amount_forecast"))


# Reference SQL (DuckDB dialect) over the tables registered as views.
_DISTINCT_STATE_RECORDS = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM state_amounts'

ORDERS_PER_STATE_SQL = """
WITH r AS (""" + _DISTINCT_STATE_RECORDS + """)
SELECT decode(key) AS state, count(*) AS records
FROM r WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1
"""

STATE_KEY_QUALITY_SQL = """
WITH r AS (""" + _DISTINCT_STATE_RECORDS + """),
k AS (SELECT decode(key) AS raw_key, count(*) AS records FROM r GROUP BY 1)
SELECT raw_key, records,
       CASE WHEN upper(trim(raw_key)) IN (""" + ", ".join(f"'{s}'" for s in US_STATES) + """)
            THEN upper(trim(raw_key)) END AS canonical,
       coalesce(raw_key = upper(trim(raw_key)) AND upper(trim(raw_key)) IN (""" + ", ".join(f"'{s}'" for s in US_STATES) + """), false) AS exact_match
FROM k
"""

COMPACT_STATE_TOPIC_SQL = """
WITH r AS (""" + _DISTINCT_STATE_RECORDS + """ WHERE key IS NOT NULL),
l AS (SELECT key, value, "partition", "offset",
             row_number() OVER (PARTITION BY key, "partition" ORDER BY "offset" DESC) AS rn FROM r)
SELECT key, value, "partition", "offset" FROM l WHERE rn = 1 AND value IS NOT NULL
"""

REPLAY_FROM_TIME_SQL = """
WITH r AS (""" + _DISTINCT_STATE_RECORDS + """),
s AS (SELECT "partition", min("offset") AS start_offset FROM r
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY "partition")
SELECT r."partition", r."offset", r.key, r.value, r."timestamp"
FROM r JOIN s ON r."partition" = s."partition" WHERE r."offset" >= s.start_offset
"""
