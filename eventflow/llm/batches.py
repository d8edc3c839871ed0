"""How texts reach Python workers."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

ROWS, BYTES = 2000, 4_000_000


def small_batches() -> None:
    """Hand texts to Python workers in batches of a bounded size.

    By default a batch holds 10,000 rows, whatever their length."""
    conf = SparkSession.active().conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES))


_remembered: dict[str, tuple[str, Any]] = {}


def remembered(name: str, version: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept for later tasks of the same Python worker.

    One object is kept for each name; a new version replaces it."""
    if _remembered.get(name, ("",))[0] != version:
        _remembered[name] = version, make()
    return _remembered[name][1]
