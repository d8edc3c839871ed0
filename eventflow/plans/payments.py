"""Jobs over the payments topic: decoding, validation, publishing and reports.

Payment values are registry-framed Avro ``Order`` records (``userId`` string,
``totalAmount`` float, ``nbOfItems`` int) written with one of several writer
schemas.  A payment is kept when the user id is not empty, it has fewer than
1000 items and its amount is below 10000; kept payments get an upper-cased
user id and are published framed with the first registered schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import binary as B
from eventflow.functions.text import utf8_text
from eventflow.operators import avro
from eventflow.operators.ordered import statement
from eventflow.operators.sketches import rank_quantiles
from eventflow.session import configure, run_folder, table_path
from eventflow.sinks.topics import quarantine
from eventflow.sources.archive import read_topic_stream, records
from eventflow.streaming.runner import changelog_sink, drain, latest_per_key, read_changelog
from eventflow.streaming.unique import first_copies

PAYMENT_TOPIC = "payment_records"
PAYMENT_SUBJECT = "payments-value"
ORDER_FIELDS = ["userId", "totalAmount", "nbOfItems"]
RECORD_ID = ["topic", "partition", "offset"]

# Validation rules of the payment filter, in the order they are checked.
MAX_ITEMS = 1000
MAX_AMOUNT = 10000.0


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "avro_schemas"))


def decode_payments(df: DataFrame, schemas: dict[int, list[avro.Field]]) -> DataFrame:
    """Typed payment columns, schema id and reject reason for framed values."""
    out = avro.decode_framed(df, "value", schemas, ORDER_FIELDS)
    return (out.withColumn("transaction_id", utf8_text(F.col("key")))
            .withColumn("userId", F.col("userId").cast("string"))
            .withColumn("totalAmount", F.col("totalAmount").cast("float"))
            .withColumn("nbOfItems", F.col("nbOfItems").cast("int")))


def outcome(decoded: DataFrame) -> DataFrame:
    """The first filter outcome that applies to each decoded record."""
    o = (F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
         .when(F.col("userId") == "", F.lit("empty_user"))
         .when(F.col("nbOfItems") >= MAX_ITEMS, F.lit("too_many_items"))
         .when(~(F.col("totalAmount") < F.lit(MAX_AMOUNT).cast("float")), F.lit("amount_too_high"))
         .otherwise(F.lit("kept")))
    return decoded.withColumn("outcome", o)


def decoded_payments(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    schemas = avro.registry_schemas(registry(spark, folder), PAYMENT_SUBJECT)
    recs = records(spark, folder, PAYMENT_TOPIC, ["key", "value", "timestamp"])
    return decode_payments(recs, schemas)


def kept_payments(decoded: DataFrame) -> DataFrame:
    """Payments that pass the rules, with the user id upper-cased."""
    return (outcome(decoded).where(F.col("outcome") == "kept")
            .withColumn("userId", F.upper(F.col("userId"))))


def publish_frame(kept: DataFrame, schema_id: int, fields: list[avro.Field]) -> DataFrame:
    """Output records keyed by transaction id, framed Avro in the field order of
    the schema ``schema_id``."""
    body = avro.encode_body({n: F.col(n) for n in ORDER_FIELDS}, fields)
    return kept.select(F.col("key"), B.framed(schema_id, body).alias("value"), "timestamp")


VALIDATED = ["topic", "partition", "offset", "transaction_id", "userId", "totalAmount", "nbOfItems"]


def decode_payment_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment record under one reader schema, or why it cannot be decoded.

    Decoded rows go to a typed table and rejected rows to a quarantine table.
    """
    d = decoded_payments(spark, folder).select(
        *RECORD_ID, "transaction_id", "schema_id", "userId", "totalAmount", "nbOfItems", "reject_reason")
    out = run_folder(spark, "decode_payment_records")
    d.write.mode("overwrite").parquet(f"{out}/all")
    written = spark.read.parquet(f"{out}/all")
    written.where(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(f"{out}/payments")
    quarantine(written.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine")
    return written


def run_validate_payments(spark: SparkSession, folder: str, out: str, *, publish_schema: int | None = None,
                          table: str = PAYMENT_TOPIC) -> dict:
    """Stream the payments topic through decoding and the filter, resumably.

    Per micro-batch: undecodable records go to quarantine with their reason,
    the counts entering and leaving the filter are recorded, and kept
    payments are published framed with ``publish_schema`` (default: the
    lowest registered id).
    """
    configure(spark)
    reg = registry(spark, folder)
    schemas = avro.registry_schemas(reg, PAYMENT_SUBJECT)
    publish_schema = publish_schema or min(schemas)
    src = first_copies(read_topic_stream(spark, folder, table))

    def write(batch: DataFrame, batch_id: int) -> None:
        traced = Observation()
        d = outcome(decode_payments(batch, schemas)).observe(
            traced, F.count(F.lit(1)).alias("records_in"), F.count_if(F.col("outcome") == "kept").alias("records_out")).persist()
        try:
            d.where(F.col("reject_reason").isNotNull()).select(
                *RECORD_ID, "reject_reason", F.lit(batch_id).alias("batch_id")
            ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            # Counted while the first write read the batch.
            spark.createDataFrame([traced.get], "records_in long, records_out long").write.mode("overwrite").parquet(
                f"{out}/counts/batch_id={batch_id}")
            kept = d.where(F.col("outcome") == "kept").withColumn("userId", F.upper(F.col("userId")))
            kept.select(*VALIDATED, "timestamp").write.mode("overwrite").parquet(f"{out}/kept/batch_id={batch_id}")
            (publish_frame(kept, publish_schema, schemas[publish_schema])
             .write.mode("overwrite").parquet(f"{out}/topic/batch_id={batch_id}"))
        finally:
            d.unpersist()

    drain(src, checkpoint=f"{out}/checkpoint", output_mode="append", batch_sink=write)
    return {"kept": f"{out}/kept", "counts": f"{out}/counts", "quarantine": f"{out}/quarantine",
            "topic": f"{out}/topic"}


def validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Kept payments after decoding and the three rules, from the resumable job."""
    out = run_folder(spark, "validate_payments")
    paths = run_validate_payments(spark, folder, out)
    return spark.read.parquet(paths["kept"]).select(*VALIDATED)


def publish_payments_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The published payments as their readers see them: key and value bytes of
    every record on the output topic, and the fields that the value decodes to."""
    paths = run_validate_payments(spark, folder, run_folder(spark, "publish_payments_topic"))
    schemas = avro.registry_schemas(registry(spark, folder), PAYMENT_SUBJECT)
    topic = spark.read.parquet(paths["topic"]).select("key", "value")
    return avro.decode_framed(topic, "value", schemas, ORDER_FIELDS).select("key", "value", *ORDER_FIELDS)


def validated(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the validated payments, with record timestamps."""
    return kept_payments(decoded_payments(spark, folder)).select(*VALIDATED, "timestamp")


def payment_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many records each filter outcome accounts for."""
    return (outcome(decoded_payments(spark, folder))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("records")))


def payment_schema_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per writer schema id: records, decoded, and whether it is registered."""
    configure(spark)
    ids = avro.registry_ids(registry(spark, folder), PAYMENT_SUBJECT)
    d = decoded_payments(spark, folder)
    return (d.groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("decoded"))
        .withColumn("registered", F.coalesce(F.col("schema_id").isin(*ids), F.lit(False))))


def payment_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per upper-cased user: kept payments, amount, items and last payment time."""
    v = validated(spark, folder)
    return v.groupBy("userId").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("totalAmount").cast("double")).alias("total_amount"),
        F.sum(F.col("nbOfItems").cast("bigint")).alias("total_items"),
        F.max(F.col("timestamp").cast("timestamp")).alias("last_payment_at"))


def payment_retry_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose key was written at two or more positions."""
    configure(spark)
    r = records(spark, folder, PAYMENT_TOPIC, ["key", "value"]).where(F.col("key").isNotNull())
    agg = r.groupBy(utf8_text(F.col("key")).alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(F.col("value").isNull().alias("n"), F.col("value").alias("v"))).alias("distinct_values"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return agg.where(F.col("copies") >= 2)


def payment_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of kept amounts per UTC hour of day, plus an all-hours row."""
    v = validated(spark, folder).withColumn("hour", F.hour(F.col("timestamp").cast("timestamp")))
    q = v.rollup("hour").agg(F.count(F.lit(1)).alias("payments"),
                             rank_quantiles(F.col("totalAmount"), [0.5, 0.9, 0.99]).alias("q"))
    return q.select(F.col("hour").cast("int"), "payments",
                    *[F.col("q")[i].cast("float").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def run_hourly_volume(spark: SparkSession, folder: str, out: str, *,
                      max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the count and amount of kept payments per hour and user into ``out``;
    returns the changelog folder.

    The state has one entry for each hour and user, so a micro-batch looks up and publishes
    only the pairs that it changes, and no hour's users are held in one place.  No
    watermark: a late record updates the hour of its own timestamp."""
    configure(spark)
    schemas = avro.registry_schemas(registry(spark, folder), PAYMENT_SUBJECT)
    src = first_copies(read_topic_stream(spark, folder, PAYMENT_TOPIC, max_files_per_trigger=max_files_per_trigger))
    hour = F.window(F.col("timestamp").cast("timestamp"), "1 hour").start
    pairs = (kept_payments(decode_payments(src, schemas)).groupBy(hour.alias("window_start"), "userId")
             .agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("totalAmount").cast("double")).alias("total_amount")))
    drain(pairs, checkpoint=f"{out}/checkpoint", output_mode="update", batch_sink=changelog_sink(f"{out}/changelog"))
    return f"{out}/changelog"


def hourly_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Count, amount and distinct users per hour from the latest totals of each user."""
    latest = latest_per_key(read_changelog(spark, changelog), ["window_start", "userId"], ["payments", "total_amount"])
    return latest.groupBy("window_start").agg(
        F.sum("payments").cast("bigint").alias("payments"), F.sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("users"))


def payment_hourly_volume(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming count, amount and distinct users of kept payments per hour."""
    out = run_folder(spark, "payment_hourly_volume")
    return hourly_totals(spark, run_hourly_volume(spark, folder, out, max_files_per_trigger=max_files_per_trigger))


def payment_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment booked once, with its place and the running total in its user's statement.

    Records with one transaction id are the same payment, sent again; the earliest is
    booked, even if later ones name another user or amount.  A record without transaction
    id is a payment of its own."""
    order = ["booked_at", *RECORD_ID]
    rows = validated(spark, folder).withColumn("booked_at", F.col("timestamp").cast("timestamp"))
    alone = [F.when(F.col("transaction_id").isNull(), F.col(c)).alias(f"_{c}") for c in RECORD_ID]
    booked = (rows.groupBy("transaction_id", *alone)
              .agg(F.min(F.struct(*order, "userId", "totalAmount")).alias("first"), F.count(F.lit(1)).alias("copies"))
              .select("transaction_id", "first.*", "copies", F.col("first.totalAmount").cast("double").alias("_amount")))
    return statement(booked, "userId", order, "_amount").select(
        *RECORD_ID, "transaction_id", "userId", "totalAmount", "booked_at", "copies",
        F.col("entry").cast("bigint").alias("entry"), "running_total")


def payment_anomaly_model(spark: SparkSession, folder: str, min_history: int = 5) -> DataFrame:
    """Score every kept payment by how unusual it is for its user.

    The model is each user's mean and spread of log amount and item count,
    learnt from kept payments and saved as a table; users with fewer than
    ``min_history`` payments fall back to the population figures.  The score
    is the larger absolute z-score of the two measures.
    """

    def size(name):  # negative values lie as far below zero as positive ones above
        x = F.col(name).cast("double")
        return F.signum(x) * F.log1p(F.abs(x))

    v = validated(spark, folder).withColumns({"la": size("totalAmount"), "li": size("nbOfItems")})
    stats = [F.count(F.lit(1)).alias("n"), F.avg("la").alias("mu_a"), F.stddev_pop("la").alias("sd_a"),
             F.avg("li").alias("mu_i"), F.stddev_pop("li").alias("sd_i")]
    out = run_folder(spark, "payment_anomaly_model")
    v.groupBy("userId").agg(*stats).write.mode("overwrite").parquet(f"{out}/user_model")
    v.agg(*stats).write.mode("overwrite").parquet(f"{out}/population_model")
    users = spark.read.parquet(f"{out}/user_model")
    pop = spark.read.parquet(f"{out}/population_model").first()  # one aggregate row
    scored = v.join(users, "userId", "left")
    use_user = F.col("n") >= min_history

    def z(x, mu, sd):
        m = F.when(use_user, F.col(mu)).otherwise(F.lit(pop[mu]))
        s = F.when(use_user, F.col(sd)).otherwise(F.lit(pop[sd]))
        return F.abs(F.col(x) - m) / F.greatest(s, F.lit(0.05))

    score = F.greatest(z("la", "mu_a", "sd_a"), z("li", "mu_i", "sd_i"))
    return scored.select(*RECORD_ID, "userId", "totalAmount", "nbOfItems", score.alias("anomaly_score"),
                         (score > 3.0).alias("is_anomaly"))


# Reference SQL (DuckDB dialect) over the tables registered as views.
PAYMENT_RETRY_COPIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM payment_records WHERE key IS NOT NULL)
SELECT decode(key) AS transaction_id, count(*) AS copies, count(DISTINCT {'v': value}) AS distinct_values,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM r GROUP BY 1 HAVING count(*) >= 2
"""
