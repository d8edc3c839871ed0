"""The weather topic: published bytes, and the way from polled responses to records."""

import json

from pyspark.sql import functions as F

from eventflow.plans import weather
from eventflow.session import run_folder
from eventflow.sources.http import poll_by_key

READING = "city_id long, name string, weather array<struct<id:long,main:string,description:string,icon:string>>, " \
          "main struct<temp:float,pressure:int,humidity:int,temp_min:float,temp_max:float>, wind struct<speed:float,deg:int>"


def test_published_bytes(spark):
    rows = [(5, "Ab", [], (1.0, 1000, 50, 0.5, 2.0), (1.0, None)), (5, "Ab", [(800, "Clear", "sky", "01d")], (1.0, 1000, 50, 0.5, 2.0), None)]
    first, second = weather.weather_frame(spark.createDataFrame(rows, READING)).collect()
    assert first.key.hex() == "000000012d0a"
    assert first.value.hex() == "000000012e044162000000803fd00f640000003f0000004002020000803f00"
    assert second.value.hex() == "000000012e044162" + "02c00c0a436c65617206736b7906303164" + "00" + "0000803fd00f640000003f00000040" + "00"


def test_topic_reads_back_as_the_accepted_readings(spark, odd):
    got = weather.publish_weather_topic(spark, odd)
    assert got.columns == ["key", "value", "id", "name", "weather", "main", "wind"]
    want = weather.weather_ingest(spark, odd).select("id", "name", "weather", "main", "wind")
    have = got.select(*want.columns)
    assert have.count() == want.count() > 100
    assert have.exceptAll(want).isEmpty() and want.exceptAll(have).isEmpty()


def test_polled_responses_are_published_and_a_restart_repeats_none(spark):
    # Made-up responses of a weather service: one reading and one error in each round.
    body = json.dumps({"id": 7, "name": "X", "weather": [], "main": {"temp": 1, "pressure": 2, "humidity": 3, "temp_min": 0, "temp_max": 2}})
    out = run_folder(spark, "poll-and-publish")
    cities = spark.createDataFrame([("x",), ("y",)], "query string")
    published = []
    for _ in range(2):
        poll = poll_by_key(cities, lambda batch: ([200 if q == "x" else 404 for q in batch["query"]], [body] * len(batch)), f"{out}/poll", interval_seconds=1)
        while poll.isActive and not poll.lastProgress:
            poll.awaitTermination(1)
        poll.stop()
        stored = spark.read.parquet(f"{out}/poll/responses")
        stream = spark.readStream.schema(stored.schema).parquet(f"{out}/poll/responses")
        paths = weather.run_publish_weather(stream, out)
        readings = weather.read_weather_topic(spark.read.parquet(paths["topic"]))
        published.append(readings.where("id = 7 and name = 'X' and wind is null").count())
        assert published[-1] == stored.where("status = 200").count() == stored.count() // 2
        assert spark.read.parquet(paths["quarantine"]).where(F.col("reject_reason") == "http_status").count() == stored.count() // 2
    assert published[1] > published[0] > 0
