"""Times from numbers in outside data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds up to the end of the year 9999.
LAST_SECOND = 253_402_300_799


def timestamp_or_null(seconds: Column) -> Column:
    """The time of an epoch second, or NULL outside the years that Spark can show."""
    return F.when(F.abs(seconds) <= LAST_SECOND, F.timestamp_seconds(F.when(F.abs(seconds) <= LAST_SECOND, seconds)))
