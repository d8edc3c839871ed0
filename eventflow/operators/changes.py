"""Change documents: labelling, flattening and profiling.

Each change record's value is UTF-8 JSON.  :func:`change_view` decodes it once
and exposes every derived column; Catalyst prunes the columns a job does not
select, so a job pays only for what it reads.

Two readings of a document exist:

* the *lenient* one reads the first JSON value of the text and ignores what
  follows it; the bot label uses it;
* the *exact* one accepts only a text that is one JSON object with nothing but
  whitespace around it; the typed change table and the document index use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.text import utf8_text
from eventflow.functions.times import timestamp_or_null

BOT, NON_BOT, PARSE_ERROR = "bot", "non-bot", "parse-error"

FLAT_COLUMNS = ["topic", "partition", "offset", "record_time", "event_time", "change_id",
                "change_type", "namespace", "title", "user", "is_bot", "wiki",
                "length_old", "length_new", "revision_old", "revision_new"]

_MEMBERS = ["timestamp", "id", "type", "namespace", "title", "user", "bot", "wiki", "length", "revision", "minor",
            "comment", "server_name"]


def _label_and_reason(text: Column, loose: Column) -> tuple[Column, Column]:
    blank = F.coalesce(text.rlike(r"^\s*$"), F.lit(False))
    is_obj = J.is_object(loose)
    bot = J.member(loose, "$.bot")
    reason = (F.when(text.isNull(), F.lit("null_value"))
              .when(blank, F.lit("blank"))
              .when(loose.isNull(), F.lit(None))
              .when(~is_obj, F.lit("not_object"))
              .when(bot.isNull(), F.lit("no_bot_field")))
    label = (F.when(text.isNull() | blank, F.lit(None))
             .when(loose.isNull(), F.lit(PARSE_ERROR))
             .when(~is_obj | bot.isNull(), F.lit(None))
             .when(J.lenient_truth(bot), F.lit(BOT))
             .otherwise(F.lit(NON_BOT)))
    return label, reason


def change_view(records: DataFrame) -> DataFrame:
    """All derived columns of change records (one row per input row)."""
    text = utf8_text(F.col("value"))
    base = records.select("topic", "partition", "offset",
                          F.col("timestamp").cast("timestamp").alias("record_time"),
                          text.alias("text"))
    base = base.withColumn("loose", J.parse_first(F.col("text")))
    base = base.withColumn("exact", J.parse_exact(F.col("text")))
    base = base.withColumn("doc", F.when(J.is_object(F.col("exact")), F.col("exact")))
    base = base.withColumn("members", J.members(F.col("doc"), _MEMBERS))
    label, reason = _label_and_reason(F.col("text"), F.col("loose"))
    doc = F.col("members")
    return base.select(
        "topic", "partition", "offset", "record_time", "text", "loose", "doc",
        label.alias("label"), reason.alias("reject_reason"),
        timestamp_or_null(J.number_member(doc["timestamp"], "$", "decimal(20,6)")).alias("event_time"),
        J.whole_member(doc["id"], "$").alias("change_id"),
        J.string_member(doc["type"], "$").alias("change_type"),
        J.whole_member(doc["namespace"], "$", "int").alias("namespace"),
        J.string_member(doc["title"], "$").alias("title"),
        J.string_member(doc["user"], "$").alias("user"),
        J.boolean_member(doc["bot"], "$").alias("is_bot"),
        J.string_member(doc["wiki"], "$").alias("wiki"),
        J.whole_member(doc["length"], "$.old").alias("length_old"),
        J.whole_member(doc["length"], "$.new").alias("length_new"),
        J.whole_member(doc["revision"], "$.old").alias("revision_old"),
        J.whole_member(doc["revision"], "$.new").alias("revision_new"),
        J.string_member(F.col("loose"), "$.wiki").alias("loose_wiki"),
        J.boolean_member(doc["minor"], "$").alias("minor"),
        J.string_member(doc["comment"], "$").alias("comment"),
        J.string_member(doc["server_name"], "$").alias("server_name"),
    )


def classify(view: DataFrame) -> DataFrame:
    """Label per record (bot, non-bot, parse-error) or the reason it is rejected."""
    return view.select("topic", "partition", "offset", "label", "reject_reason")


def flatten(view: DataFrame) -> DataFrame:
    """Typed change table: records whose value is exactly one JSON object."""
    return view.where(F.col("doc").isNotNull()).select(*FLAT_COLUMNS)


def not_objects(view: DataFrame) -> DataFrame:
    """Records that are not a single JSON object, for quarantine."""
    reason = (F.when(F.col("text").isNull(), F.lit("null_value"))
              .when(F.col("text").rlike(r"^\s*$"), F.lit("blank"))
              .when(J.parse_exact(F.col("text")).isNull(), F.lit("malformed"))
              .otherwise(F.lit("not_object")))
    return (view.where(F.col("doc").isNull())
            .select("topic", "partition", "offset", "text", reason.alias("reject_reason")))


def member_types(view: DataFrame) -> DataFrame:
    """One row per (document, top-level member) with the member's JSON type."""
    members = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
    return (view.where(F.col("doc").isNotNull())
            .select(F.explode(members).alias("field", "member"))
            .select("field", J.json_type(F.col("member")).alias("json_type")))


def bot_json(label: Column, count: Column) -> Column:
    """A label's count rendered as a one-member JSON object, e.g. {"bot":3}."""
    return F.to_json(F.create_map(label, count))
