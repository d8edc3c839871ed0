"""Prepare a corpus of documents for training a language model.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
kept, and the folder with the tables ``documents``, ``labels`` and
``benchmark``.  Its result is written as Parquet and read again by the next
one, so a lost executor costs one stage.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.bpe import encode_documents
from eventflow.llm.contamination import drop_contaminated
from eventflow.llm.neardup import drop_near_duplicates
from eventflow.llm.quality import keep_good
from eventflow.llm.secrets import redact_secrets
from eventflow.session import Workspace, table_path

STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table: clean documents with their ``token_ids``."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for i, (name, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, folder), name)
        if i:
            space.drop(STAGES[i - 1][0])
    return docs
