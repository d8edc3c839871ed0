"""eventflow: keyed event data as Spark DataFrame operators.

Topic archives, captured change feeds, tracking events and polled weather
responses become typed, validated tables and running counts.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a batch table and on a Structured Streaming source.
"""

__version__ = "0.1.0"
