"""Jobs over stored weather poll responses and the configured city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.avro_nested import from_framed, to_framed
from eventflow.operators.weather import parse_responses
from eventflow.session import configure, materialize, run_folder, table_path
from eventflow.sinks.tables import upsert
from eventflow.sinks.topics import quarantine, topic_frame
from eventflow.sources.archive import read_topic_stream
from eventflow.streaming.runner import drain

POLLS = "weather_polls"
CITIES = "weather_cities"

# Schemas of the weather topic: its key is the city, its value one reading.
KEY_SCHEMA_ID, VALUE_SCHEMA_ID = 301, 302
KEY_SCHEMA = '{"type": "record", "name": "WeatherKey", "fields": [{"name": "id", "type": "long"}]}'
VALUE_SCHEMA = """{"type": "record", "name": "WeatherValue", "fields": [
  {"name": "name", "type": "string"},
  {"name": "weather", "type": {"type": "array", "items": {"type": "record", "name": "Condition", "fields": [
    {"name": "id", "type": "long"}, {"name": "main", "type": "string"},
    {"name": "description", "type": "string"}, {"name": "icon", "type": "string"}]}}},
  {"name": "main", "type": {"type": "record", "name": "Measures", "fields": [
    {"name": "temp", "type": "float"}, {"name": "pressure", "type": "int"}, {"name": "humidity", "type": "int"},
    {"name": "temp_min", "type": "float"}, {"name": "temp_max", "type": "float"}]}},
  {"name": "wind", "type": ["null", {"type": "record", "name": "Wind", "fields": [
    {"name": "speed", "type": ["null", "float"]}, {"name": "deg", "type": ["null", "int"]}]}]}]}"""


def polls(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, POLLS)).withColumn(
        "requested_at", F.col("requested_at").cast("timestamp"))


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every poll parsed once into typed columns (stored, so that filters on
    the outcome do not re-run the parse)."""
    return materialize(parse_responses(polls(spark, folder)))


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder).where(F.col("reject_reason").isNull())


def parse_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every poll as accepted or rejected with a reason, with the flat reading."""
    return parsed(spark, folder).select(
        "poll_id", "status", "reject_reason", "city_id", "observed_at", "temp", "pressure",
        "humidity", "wind_speed", "wind_deg")


def weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed weather records {id} -> {name, weather, main, wind} from accepted polls.

    The raw responses stay in their table, so parsing can be replayed; rejected
    polls go to quarantine with their reason and the records are published
    with the key struct and the value struct.
    """
    p = parsed(spark, folder)
    out = run_folder(spark, "weather_ingest")
    records = p.where(F.col("reject_reason").isNull()).select(
        "poll_id", F.col("city_id").alias("id"), "name", "weather", "main", "wind")
    records.write.mode("overwrite").parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    (written.select(F.struct("id").alias("key"), F.struct("name", "weather", "main", "wind").alias("value"),
                    "poll_id").write.mode("overwrite").parquet(f"{out}/topic"))
    quarantine(p.where(F.col("reject_reason").isNotNull()).select("poll_id", "status", "reject_reason"),
               f"{out}/quarantine")
    return written


def weather_frame(readings: DataFrame) -> DataFrame:
    """Key and value bytes of parsed readings."""
    return readings.select(to_framed(F.struct(F.col("city_id").alias("id")), KEY_SCHEMA_ID, KEY_SCHEMA).alias("key"),
                           to_framed(F.struct("name", "weather", "main", "wind"), VALUE_SCHEMA_ID, VALUE_SCHEMA).alias("value"))


def read_weather_topic(topic: DataFrame) -> DataFrame:
    """Published weather records with the typed fields that their bytes hold."""
    both = topic.select("key", "value", from_framed(F.col("key"), KEY_SCHEMA_ID, KEY_SCHEMA).alias("_k"),
                        from_framed(F.col("value"), VALUE_SCHEMA_ID, VALUE_SCHEMA).alias("_v"))
    return both.select("key", "value", "_k.id", "_v.name", "_v.weather", "_v.main", "_v.wind")


def run_publish_weather(responses: DataFrame, out: str) -> dict[str, str]:
    """Run (or resume) the way from raw responses to published records.

    ``responses`` is a stream with ``status`` and ``body``: stored polls, or the folder that
    a running poll writes.  Each micro-batch is parsed once; readings go to the topic as
    framed Avro and rejected responses to quarantine, both under the batch's id, so a batch
    that is repeated after a failure replaces what it wrote."""
    spark = responses.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed_batch = parse_responses(batch).persist()
        try:
            readings = parsed_batch.where(F.col("reject_reason").isNull())
            topic_frame(weather_frame(readings), "weather").write.mode("overwrite").parquet(f"{out}/topic/batch_id={batch_id}")
            (parsed_batch.where(F.col("reject_reason").isNotNull()).select(*batch.columns, "reject_reason")
             .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        finally:
            parsed_batch.unpersist()

    configure(spark)
    drain(responses, checkpoint=f"{out}/checkpoint", output_mode="append", batch_sink=write)
    return {"topic": f"{out}/topic", "quarantine": f"{out}/quarantine"}


def publish_weather_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The weather topic as its readers see it, after all stored polls went through the
    stream that parses, rejects and publishes them."""
    paths = run_publish_weather(read_topic_stream(spark, folder, POLLS), run_folder(spark, "publish_weather_topic"))
    return read_weather_topic(spark.read.parquet(paths["topic"]))


def weather_latest_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest accepted reading per city into a table keyed by city id."""
    a = accepted(spark, folder).select("city_id", "observed_at", "requested_at", "poll_id", "temp",
                                       "pressure", "humidity", "wind_speed", "wind_deg")
    table = upsert(spark, run_folder(spark, "weather_latest_by_city"), a, keys=["city_id"],
                   order=["observed_at", "requested_at", "poll_id"],
                   values=["temp", "pressure", "humidity", "wind_speed", "wind_deg"])
    return table.select("city_id", "poll_id", "observed_at", "temp", "pressure", "humidity",
                        "wind_speed", "wind_deg")


def weather_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per city and observation time from repeated polls."""
    a = accepted(spark, folder).where(F.col("observed_at").isNotNull())
    first = F.min_by(F.struct("poll_id", "temp", "pressure", "humidity"), F.struct("requested_at", "poll_id"))
    g = a.groupBy("city_id", "observed_at").agg(
        first.alias("f"), F.count(F.lit(1)).alias("polls"), F.countDistinct("body").alias("variants"))
    return g.select("city_id", "observed_at", F.col("f.poll_id").alias("poll_id"), F.col("f.temp").alias("temp"),
                    F.col("f.pressure").alias("pressure"), F.col("f.humidity").alias("humidity"),
                    "polls", "variants")


def weather_city_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and UTC day: min, max and mean temperature over distinct readings."""
    r = weather_distinct_readings(spark, folder)
    daily = r.groupBy("city_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.avg(F.col("temp").cast("double")).alias("avg_temp"))
    cities = spark.read.parquet(table_path(folder, CITIES)).select("city_id", "name", "country")
    return daily.join(cities, ["city_id"], "left").select(
        "city_id", "day", "name", "country", "readings", "min_temp", "max_temp", "avg_temp")


def weather_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each weather condition appears across accepted polls."""
    a = accepted(spark, folder).select("poll_id", F.explode("weather").alias("w"))
    return a.groupBy(F.col("w.id").alias("condition_id"), F.col("w.main").alias("main")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("poll_id").alias("polls"))


def weather_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per connector task and configured city: polls, accepted, HTTP errors and
    rejected bodies."""
    p = parsed(spark, folder)
    return p.groupBy("task_id", "city").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("status") != 200, 1)).alias("http_errors"),
        F.count(F.when((F.col("status") == 200) & F.col("reject_reason").isNotNull(), 1)).alias("rejected_bodies"))
