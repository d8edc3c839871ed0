r"""Chat transcripts as training text, with Spark expressions only.

A conversation becomes one string::

    <|turn|>user
    Hello<|end|>
    <|turn|>assistant
    Hi<|more|>How can I help?<|end|>

Adjacent rows of one role share a turn; ``<|more|>`` keeps them apart.  Inside
texts a ``<`` that is followed by backslashes and ``|`` gets one more backslash,
so no text can hold a mark and every text can be read back unchanged.

``loss_spans`` lists the assistant texts in the string as UTF-8 byte offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import table_path

TURN, MORE, END = "<|turn|>", "<|more|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(rows: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.  Rows
    are ordered by turn, then role and text, so ties have one order; repeated
    rows are all kept, a NULL turn comes first, and a NULL role or text is empty.
    A conversation is one training example and so must fit into one row."""
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        opening = F.concat(F.lit(TURN), F.url_encode(turn["role"]), F.lit("\n"))
        same = F.get("turns", i - 1)["role"] == turn["role"]
        return F.struct(
            F.when(i == 0, opening).when(same, F.lit(MORE)).otherwise(F.concat(F.lit(END), opening)).alias("mark"),
            escape(turn["text"]).alias("body"), (turn["role"] == loss_role).alias("loss"))

    def place(done: Column, p: Column) -> Column:
        start = done["at"] + F.octet_length(p["mark"])
        span = F.struct(start.alias("start"), F.octet_length(p["body"]).alias("length"))
        return F.struct((start + F.octet_length(p["body"])).alias("at"),
                        F.when(p["loss"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
                        .alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["body"])), ""),
                 F.lit(END)).alias("formatted"),
        F.aggregate("pieces", nothing, place, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The rows of a formatted conversation, as an array of ``role`` and ``text``."""

    def rows(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|more\|>"),
                           lambda text: F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text")))

    turns = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(turns, F.lit(2), F.size(turns)), rows))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, with nothing between them."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.decode(
        F.substring(formatted.cast("binary"), s["start"] + 1, s["length"]), "UTF-8"))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the result."""
    read = format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every formatted conversation of the ``conversations`` table."""
    return conversation_digests(spark.read.parquet(table_path(folder, "conversations")))
