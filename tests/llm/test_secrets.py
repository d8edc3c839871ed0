import random
import re

from pyspark.sql import functions as F

from eventflow.llm import secrets as S

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 10
HEX = "0123456789abcdef" * 2


def plain(text: str) -> list[tuple]:
    found = []
    for i, rule in enumerate(S.RULES):
        for m in re.finditer(rule.pattern, text):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), i, m.end()))
    return [(S.RULES[i].kind, start, end) for start, i, end in sorted(found)]


def test_queries_name_the_mandatory_trigrams():
    assert S.trigram_query(r"[0-9a-f]+") == []
    assert S.trigram_query(r"AKIA[A-Z0-9]+") == [[frozenset({b"aki", b"kia"})]]
    words = {b"".join(sorted(q)) for q in S.trigram_query(S.RULES[0].pattern)[0]}
    assert b"".join(sorted({b"tok", b"oke", b"ken"})) in words
    assert S.trigram_query(r"(?:abc)+x*(?:def|gh)") == [[frozenset({b"abc"})]]


def test_same_spans_as_plain_patterns_and_redaction(spark):
    rng = random.Random(11)
    parts = ["PassWord", "passwd", "toKen", "ſecret", "secret", "api_key", "APIKEY", ": ", "=", " ", '"', "'", "ab12", HEX, KEY,
             "é😀", "\n", "AKIA", "abc.def/==", "ghp_" + "x" * 36, "K", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = [None, "", "secret:token: abcdefgh", "é" * 10 + f"token = '{HEX}' x", "word " * 100_000 + KEY]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(800)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit(1))
    got = df.withColumn("found", S.find_secrets("text")).withColumn("clean", S.redact(F.col("text"), F.col("found"))).collect()
    for row in got:
        text = texts[row.doc_id]
        spans = plain(text or "")
        assert [tuple(s) for s in row.found] == spans
        covered = bytearray(len(text or ""))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        outside = "".join(c for c, hit in zip(text or "", covered) if not hit)
        assert (row.clean or "").replace("[SECRET]", "") == outside
    stage = S.redact_secrets(spark, df.limit(0), "")
    assert stage.columns == df.columns and stage.count() == 0
