"""Captured server-sent event feeds, parsed in parallel.

A capture is stored as network reads (chunks); concatenating a stream's
chunks in ``chunk_id`` order gives the feed text.  Blocks end at a blank line
and may span chunks.  Instead of concatenating a whole stream in one place,
each chunk finds the block terminators it contains (a line feed that starts an
empty line, which may depend on the previous chunk's last character), a
bucketed prefix sum numbers the blocks across chunks, and only the pieces of
one block are gathered to assemble it.

Inside a block, lines starting with ``:`` are comments and ``name: value``
sets a field (one space after the colon is dropped); ``event`` names the
event (``message`` by default) and every ``data`` line adds a line to the
payload.  A block without a data line, and a final block that never ended,
produce nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordered import running_index, running_sum

_MARK = "\u0000"


def blocks(chunks: DataFrame) -> DataFrame:
    """One row per ended block: ``stream, block, text`` (text excludes the
    blank line that ended it) and ``captured_at``, when its last piece was
    received."""
    received = (F.col("received_at") if "received_at" in chunks.columns else F.lit(None)).cast("timestamp")
    # Empty reads add no text and would hide how the text before them ended.
    filled = chunks.where(F.length("body") > 0)
    c = running_index(filled.select("stream", "chunk_id", "body", received.alias("received_at")),
                      ["stream"], "chunk_id", name="seq")
    ends_nl = c.select("stream", (F.col("seq") + 1).alias("seq"), F.col("body").endswith("\n").alias("prev_nl"))
    c = c.join(ends_nl, ["stream", "seq"], "left").withColumn(
        "prev_nl", F.coalesce(F.col("prev_nl"), F.lit(True)))
    # Mark every line feed that begins an empty line; at the chunk's start
    # that depends on whether the previous chunk ended a line.
    c = c.withColumn("_m", F.regexp_replace(F.col("body"), "(?<=\n)\n", _MARK))
    c = c.withColumn("_m", F.when(F.col("prev_nl") & F.col("_m").startswith("\n"),
                                  F.concat(F.lit(_MARK), F.expr("substring(_m, 2)"))).otherwise(F.col("_m")))
    c = c.withColumn("_ends", F.size(F.split(F.col("_m"), _MARK, -1)) - 1)
    c = running_sum(c, ["stream"], "seq", "_ends", name="_base")
    pieces = c.select("stream", "seq", "_base", "received_at",
                      F.posexplode(F.split(F.col("_m"), _MARK, -1)).alias("k", "piece"))
    pieces = pieces.withColumn("block", F.col("_base") + F.col("k"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "piece"))),
                                    lambda x: x["piece"]), "")
    assembled = pieces.groupBy("stream", "block").agg(
        text.alias("text"), F.max("received_at").alias("captured_at"))
    totals = c.groupBy("stream").agg(F.sum("_ends").alias("_total"))
    return (assembled.join(totals, "stream")
            .where(F.col("block") < F.col("_total")).drop("_total"))


def events(block_rows: DataFrame) -> DataFrame:
    """Parse blocks into ``stream, block, event, data, id, captured_at``;
    blocks without a data line are dropped."""
    lines = block_rows.select("stream", "block", "captured_at",
                              F.posexplode(F.split(F.col("text"), "\n", -1)).alias("i", "line"))
    lines = lines.where(~F.col("line").startswith(":"))
    name = F.when(F.instr(F.col("line"), ":") > 0, F.substring_index(F.col("line"), ":", 1)).otherwise(F.col("line"))
    rest = F.when(F.instr(F.col("line"), ":") > 0,
                  F.expr("substring(line, instr(line, ':') + 1)")).otherwise(F.lit(""))
    value = F.when(rest.startswith(" "), F.expr("substring(rest_, 2)")).otherwise(rest)
    lines = (lines.withColumn("name", name).withColumn("rest_", rest)
             .withColumn("value", value).where(F.col("name").isin("event", "data", "id")))
    order = F.col("i")
    parsed = lines.groupBy("stream", "block", "captured_at").agg(
        F.max_by(F.when(F.col("name") == "event", F.col("value")),
                 F.when(F.col("name") == "event", order)).alias("event"),
        F.max_by(F.when(F.col("name") == "id", F.col("value")),
                 F.when(F.col("name") == "id", order)).alias("id"),
        F.array_sort(F.collect_list(F.when(F.col("name") == "data", F.struct(order.alias("i"), "value")))).alias("data"))
    return (parsed.where(F.size("data") > 0)
            .select("stream", "block",
                    F.when(F.coalesce(F.col("event"), F.lit("")) == "", F.lit("message"))
                    .otherwise(F.col("event")).alias("event"),
                    F.array_join(F.transform("data", lambda x: x["value"]), "\n").alias("data"),
                    "id", "captured_at"))
