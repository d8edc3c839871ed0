"""Polling an HTTP API for a list of keys (cities), in parallel.

``fetch_by_key`` sends one request per key from executor tasks and returns the
raw status and body, so parsing can be replayed later from stored responses.
``poll_by_key`` repeats the fetch on a fixed interval as a restartable stream.
The transport is injectable: :func:`http_transport` calls the weather API with
the ``q`` and ``APPID`` parameters; a caller may pass any function of a pandas
DataFrame of keys that returns ``(status, body)`` lists.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_WEATHER_URL = "https://api.openweathermap.org/data/2.5/weather"

Transport = Callable[[pd.DataFrame], tuple[list[int], list[str]]]


def http_transport(base_url: str, api_key: str, key_col: str = "query",
                   timeout: float = 10.0) -> Transport:
    """GET ``base_url?q=<key>&APPID=<api_key>`` for every key of a batch."""
    def send(batch: pd.DataFrame) -> tuple[list[int], list[str]]:
        statuses, bodies = [], []
        for key in batch[key_col]:
            url = f"{base_url}?{urllib.parse.urlencode({'q': key, 'APPID': api_key})}"
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    statuses.append(resp.status)
                    bodies.append(resp.read().decode("utf-8", "replace"))
            except urllib.error.HTTPError as err:
                statuses.append(err.code)
                bodies.append(err.read().decode("utf-8", "replace"))
            except OSError as err:
                statuses.append(0)
                bodies.append(str(err))
        return statuses, bodies
    return send


def fetch_by_key(keys: DataFrame, transport: Transport, *, key_col: str = "query",
                 tasks: int | None = None) -> DataFrame:
    """One request per key, sent from executor tasks.

    Returns the input columns plus ``status``, ``body`` and ``fetched_at``.
    Keys are spread over ``tasks`` partitions (default: the current ones).
    """
    spread = keys.repartition(tasks, key_col) if tasks else keys
    schema = spread.schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            statuses, bodies = transport(batch)
            out = batch.copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["fetched_at"] = pd.Timestamp.now(tz="UTC")
            yield out

    return spread.mapInPandas(run, f"{schema}, status int, body string, fetched_at timestamp")


def poll_by_key(keys: DataFrame, transport: Transport, out: str, *, key_col: str = "query",
                interval_seconds: float = 10.0, tasks: int = 4) -> StreamingQuery:
    """Fetch every key once per interval for as long as the returned query runs.

    Round N of the poll is stored under ``out/responses/poll_round=N``.  The
    checkpoint under ``out`` counts the rounds: a restarted poll goes on with
    the next one, and a round that was interrupted is fetched again and
    replaces its first attempt.
    """
    def fetch(_: DataFrame, poll_round: int) -> None:
        (fetch_by_key(keys, transport, key_col=key_col, tasks=tasks)
         .withColumn("task_id", F.spark_partition_id())
         .write.mode("overwrite").parquet(f"{out}/responses/poll_round={poll_round}"))

    ticks = keys.sparkSession.readStream.format("rate").load()
    return (ticks.writeStream.foreachBatch(fetch).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(processingTime=f"{int(interval_seconds * 1000)} milliseconds").start())


def key_table(spark: SparkSession, text: str, key_col: str = "query") -> DataFrame:
    """The keys of a comma-separated list, such as a setting, as a table."""
    listed = spark.range(1).select(F.explode(F.split(F.lit(text), ",")).alias(key_col))
    return listed.select(F.trim(key_col).alias(key_col)).where(F.col(key_col) != "")
