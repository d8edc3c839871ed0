"""Jobs over user-tracking events: the Avro key/value contract and user tables.

A tracking event is published as an Avro ``User`` key (user id, user name,
birth date as days since 1970-01-01) and an Avro ``Product`` value (three
enums), each framed with its registry schema id.  Events with a missing user
field, no product or a symbol outside an enum are refused with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import binary as B
from eventflow.operators import avro
from eventflow.operators.ordered import change_runs
from eventflow.session import configure, run_folder, table_path
from eventflow.sinks.tables import upsert
from eventflow.sinks.topics import append_topic, quarantine

TRACKING_TABLE = "tracking_events"
KEY_SUBJECT = "tracking-key"
VALUE_SUBJECT = "tracking-value"

# Enum symbols of the Product value in ordinal order, used when the registry
# does not carry the schema.
COLORS = ("GREEN", "BLUE", "PURPLE")
PRODUCT_TYPES = ("TSHIRT", "DESIGN")
DESIGN_TYPES = ("NONE", "SUITCASE", "CAR", "WARNING")

PUBLISHED = ["event_id", "userId", "username", "dateOfBirth", "Color", "ProductType", "DesignType"]


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tracking events, flattened (rows repeating an event id are copies)."""
    configure(spark)
    raw = spark.read.parquet(table_path(folder, TRACKING_TABLE))
    # Rows repeating an event id are identical copies, so distinct rows are
    # distinct events (a hash aggregate over the flattened columns).
    return raw.select(
        "event_id", F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("internalUser").isNull().alias("no_user"),
        F.col("internalUser.userId").alias("userId"), F.col("internalUser.username").alias("username"),
        F.col("internalUser.dateOfBirth").cast("timestamp").alias("dateOfBirth"),
        F.col("internalProduct").isNull().alias("no_product"),
        F.col("internalProduct.color").alias("color"), F.col("internalProduct.productType").alias("productType"),
        F.col("internalProduct.designType").alias("designType")).distinct()


def _schemas(spark: SparkSession, folder: str):
    reg = spark.read.parquet(table_path(folder, "avro_schemas"))
    key = avro.registry_schemas(reg, KEY_SUBJECT)
    value = avro.registry_schemas(reg, VALUE_SUBJECT)
    return key, value


def contract_reason(df: DataFrame, colors=COLORS, product_types=PRODUCT_TYPES,
                    design_types=DESIGN_TYPES) -> DataFrame:
    """The first contract check an event fails, or NULL."""
    reason = (F.when(F.col("no_user") | F.col("userId").isNull() | F.col("username").isNull()
                     | F.col("dateOfBirth").isNull(), F.lit("missing_user_field"))
              .when(F.col("no_product"), F.lit("missing_product"))
              .when(~F.coalesce(F.col("color").isin(*colors), F.lit(False)), F.lit("bad_color"))
              .when(~F.coalesce(F.col("productType").isin(*product_types), F.lit(False)), F.lit("bad_product_type"))
              .when(~F.coalesce(F.col("designType").isin(*design_types), F.lit(False)), F.lit("bad_design_type")))
    return df.withColumn("reason", reason)


def _symbols(fields: list[avro.Field], name: str, default):
    for f in fields:
        if f.name == name and f.symbols:
            return f.symbols
    return default


def published(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(published rows with key and value bytes, refused events with reasons)."""
    keys, values = _schemas(spark, folder)
    key_id, key_fields = min(keys.items())
    value_id, value_fields = min(values.items())
    colors = _symbols(value_fields, "Color", COLORS)
    ptypes = _symbols(value_fields, "ProductType", PRODUCT_TYPES)
    dtypes = _symbols(value_fields, "DesignType", DESIGN_TYPES)
    checked = contract_reason(events(spark, folder), colors, ptypes, dtypes)
    ok = checked.where(F.col("reason").isNull()).select(
        "event_id", "userId", "username",
        F.unix_date(F.to_date(F.col("dateOfBirth"))).alias("dateOfBirth"),
        F.col("color").alias("Color"), F.col("productType").alias("ProductType"),
        F.col("designType").alias("DesignType"))
    cols = {c: F.col(c) for c in ok.columns}
    rows = ok.select(*PUBLISHED,
                     B.framed(key_id, avro.encode_body(cols, key_fields)).alias("key_bytes"),
                     B.framed(value_id, avro.encode_body(cols, value_fields)).alias("value_bytes"))
    refused = checked.where(F.col("reason").isNotNull()).select("event_id", "reason")
    return rows, refused


def publish_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each valid event as framed Avro key and value; quarantine the rest.

    The topic write finishes before the published rows are read back, so the
    result lists only records the sink has accepted.
    """
    rows, refused = published(spark, folder)
    out = run_folder(spark, "publish_tracking")
    rows.write.mode("overwrite").parquet(f"{out}/published")
    written = spark.read.parquet(f"{out}/published")
    append_topic(written.select(F.col("key_bytes").alias("key"), F.col("value_bytes").alias("value")),
                 f"{out}/topic", topic="tracking")
    quarantine(refused, f"{out}/rejects")
    return written


def tracking_contract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Events refused by the key and value schemas, with the first reason."""
    return published(spark, folder)[1]


def decode_tracking_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read published tracking records back: decode the framed Avro keys and values."""
    keys, values = _schemas(spark, folder)
    pub = published(spark, folder)[0].select("event_id", "key_bytes", "value_bytes")
    key_names = [f.name for f in next(iter(keys.values()))]
    value_names = [f.name for f in next(iter(values.values()))]
    k = avro.decode_framed(pub.withColumnRenamed("key_bytes", "value"), "value", keys, key_names)
    k = k.select("event_id", *key_names, "value_bytes")
    v = avro.decode_framed(k.withColumnRenamed("value_bytes", "value"), "value", values, value_names)
    return v.select("event_id", *key_names, *value_names)


def tracking_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Published events over colour, product type and design type with all subtotals."""
    rows, _ = published(spark, folder)
    return rows.cube("Color", "ProductType", "DesignType").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users"))


def tracking_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: events and distinct non-NULL user ids."""
    e = events(spark, folder)
    return e.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users"))


def tracking_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each user's latest username and birth date into a user table."""
    e = events(spark, folder).where(F.col("userId").isNotNull())
    table = upsert(spark, run_folder(spark, "tracking_user_profiles"),
                   e.select("userId", "created_at", "event_id", "username", "dateOfBirth",
                            F.col("created_at").alias("first_seen")),
                   keys=["userId"], order=["created_at", "event_id"], values=["username", "dateOfBirth"],
                   count_col="events", mins=["first_seen"])
    return table.select("userId", "username", "dateOfBirth", F.col("created_at").alias("updated_at"),
                        "first_seen", "events")


def tracking_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned user history: one row per period of unchanged username and birth date."""
    e = events(spark, folder).where(F.col("userId").isNotNull()).select(
        "userId", "created_at", "event_id", "username", "dateOfBirth")
    runs = change_runs(e, "userId", "created_at", "event_id", ["username", "dateOfBirth"])
    order = F.struct("created_at", "event_id")
    versions = runs.groupBy("userId", F.col("run").alias("version")).agg(
        F.min_by(F.struct("created_at", "username", "dateOfBirth"), order).alias("f"),
        F.count(F.lit(1)).alias("events"))
    versions = versions.select("userId", "version", F.col("f.created_at").alias("valid_from"),
                               F.col("f.username").alias("username"), F.col("f.dateOfBirth").alias("dateOfBirth"),
                               "events")
    following = versions.select("userId", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["userId", "version"], "left")
            .select("userId", F.col("version").cast("int"), "valid_from", "valid_to", "username",
                    "dateOfBirth", "events"))


# Reference SQL (DuckDB dialect) over the tables registered as views.
_DISTINCT_EVENTS = "SELECT DISTINCT ON (event_id) * FROM tracking_events"

TRACKING_DAILY_ACTIVE_USERS_SQL = """
WITH e AS (""" + _DISTINCT_EVENTS + """)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS events,
       count(DISTINCT internalUser.userId) AS users
FROM e GROUP BY 1
"""

TRACKING_CONTRACT_REJECTS_SQL = """
WITH e AS (""" + _DISTINCT_EVENTS + """),
c AS (SELECT event_id, CASE
        WHEN internalUser IS NULL OR internalUser.userId IS NULL OR internalUser.username IS NULL
             OR internalUser.dateOfBirth IS NULL THEN 'missing_user_field'
        WHEN internalProduct IS NULL THEN 'missing_product'
        WHEN NOT coalesce(internalProduct.color IN ('GREEN', 'BLUE', 'PURPLE'), false) THEN 'bad_color'
        WHEN NOT coalesce(internalProduct.productType IN ('TSHIRT', 'DESIGN'), false) THEN 'bad_product_type'
        WHEN NOT coalesce(internalProduct.designType IN ('NONE', 'SUITCASE', 'CAR', 'WARNING'), false)
             THEN 'bad_design_type'
      END AS reason FROM e)
SELECT event_id, reason FROM c WHERE reason IS NOT NULL
"""

TRACKING_USER_PROFILES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, created_at, internalUser.userId AS userId,
                  internalUser.username AS username, internalUser.dateOfBirth AS dateOfBirth
           FROM tracking_events),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY created_at DESC, event_id DESC) AS rn,
             min(created_at) OVER (PARTITION BY userId) AS first_seen,
             count(*) OVER (PARTITION BY userId) AS events
      FROM e WHERE userId IS NOT NULL)
SELECT userId, username, dateOfBirth, created_at AS updated_at, first_seen, events FROM r WHERE rn = 1
"""
