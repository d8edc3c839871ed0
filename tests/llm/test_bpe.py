import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm import bpe

ODD = ["", None, " \n\t", "aaaaaaa aaaa", "It's THE end's 'S x'll", "ΑΣ Σ ΟΔΟΣ.", "İstanbul ß ﬁ Ǆ", "é a ́b", "x\x1cy \x1d z\x85q\xa0r",
       "<|endoftext|>", "ab<|startoftext|>cd<|endoftext|><|endoftext", "12345 ²³ Ⅷ ½", "日本語 한국어 😀😀👍🏽", "\x00 \x7f​﻿",
       "word " * 30_000, "x" * 5000, "a</w>b </w>"]


def test_same_ids_and_texts_as_the_library(spark):
    rng = random.Random(3)
    letters = "abcdeéTHΣs'’.,-!0 9 \n\t#%üßñ中<|>_́ 　"
    # Letters of recent Unicode versions, some of which have a case.
    newer = [f"a{chr(c)}B {chr(c)}" for c in (0x1C89, 0xA7CB, 0xA7DA, 0x10D50, 0x105C0, 0x1E5D0, 0x2EBF0, 0x1FAE9, 0x11DE0)]
    texts = ODD + newer + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(1500)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    got = df.withColumn("ids", bpe.encode(spark, "text")).withColumn("decoded", bpe.decode(spark, "ids")).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id][:50]
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_unknown_ids(spark):
    df = spark.createDataFrame([([320, 99_999, -1, None, 49407],), (None,), ([],)], "ids array<int>")
    assert [r.t for r in df.select(bpe.decode(spark, "ids").alias("t")).collect()] == ["a</w> <|endoftext|>", "", ""]
    assert df.limit(0).select(bpe.decode(spark, "ids")).count() == 0
