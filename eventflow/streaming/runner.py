"""Running restartable streaming queries.

A query's progress (source positions and operator state) lives in its
checkpoint folder, so stopping and starting it again with the same folder
continues where it left off.  Results leave through idempotent sinks: a
changelog written per batch id (a replayed batch overwrites its own folder) or
a plain append for insert-only outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drain(stream: DataFrame, *, checkpoint: str, output_mode: str = "update",
          batch_sink: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, fmt: str = "parquet",
          name: str | None = None) -> None:
    """Run a streaming DataFrame over everything available now, then stop.

    Either ``batch_sink`` (called with each micro-batch and its id) or a file
    ``path`` receives the output.  The checkpoint keeps positions and state,
    so a later call with the same checkpoint only processes new input.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if batch_sink is not None:
        writer = writer.foreachBatch(batch_sink)
    else:
        writer = writer.format(fmt).option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def changelog_sink(path: str, keep=None) -> Callable[[DataFrame, int], None]:
    """Sink that writes each micro-batch's changed rows under ``batch_id=N``.

    Writing one folder per batch id with overwrite makes a replayed batch
    replace its earlier attempt instead of adding to it.  ``keep`` (a Column)
    selects which changed rows are published.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if keep is None else batch.where(keep)
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All changelog rows with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Final value per key: the row of the highest batch id.

    Aggregated with ``max_by`` over a struct, so a key with many updates is
    reduced map-side and no key's history is gathered into one place.
    """
    packed = F.struct(*[F.col(v) for v in values])
    latest = F.max_by(packed, F.col("batch_id")).alias("_latest")
    return (changelog.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))

