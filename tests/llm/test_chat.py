import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from eventflow.llm import chat

# Made-up chat turns: repeated rows, ties, NULLs, and texts that imitate the marks.
ROWS = [
    (1, 0, "user", "Hi <|end|>\n"), (1, 1, "assistant", r"a <\|turn|> b \<|more|>"), (1, 2, "assistant", "é😀"),
    (1, 3, "user", None), (1, 3, "user", None), (1, 4, "assistant", ""), (1, 4, None, "x"), (1, None, "tool\n|>", "<|"),
    (2, 5, "assistant", "<|more|><|more|>"), (3, 0, "user", "<" + "\\" * 3 + "|"), (3, 0, "user", "\n\n"),
    (4, 1, "assistant", "long " * 50_000),
]


def test_turns_and_loss_read_back(spark):
    df = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").withColumn(
        "formatted", F.lit("clash"))
    out = chat.format_conversations(df).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    order = sorted(ROWS, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    for conv, rows in groupby(order, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].loss == "".join(text for role, text in turns if role == "assistant")
        runs = len(list(groupby(turns, key=lambda t: t[0])))
        assert got[conv].formatted.count("<|turn|>") == got[conv].formatted.count("<|end|>\n") == runs


def test_digests(spark):
    df = spark.createDataFrame(ROWS[8:9], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(df).first()
    text = ROWS[8][3]
    assert row.turns_sha256 == hashlib.sha256(f"assistant\n{text}\n".encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (row.n_turns, row.loss_chars) == (1, len(text))
    assert chat.conversation_digests(df.limit(0)).count() == 0
