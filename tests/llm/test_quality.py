"""Quality scores on made-up texts: held-out accuracy and odd rows."""

import random

from pyspark.sql import functions as F

from eventflow.llm import quality

GOOD = "the river carries cold water past old stone bridges and quiet green fields".split()
BAD = "CLICK here $$$ free winner !!! buy now cheap pills offer >>>".split()


def made_up(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(GOOD if i % 2 else BAD, k=rng.randint(5, 60))), i % 2) for i in range(n)]


def test_accuracy_on_texts_not_learnt_from(spark):
    rows = spark.createDataFrame(made_up(600, 1), "doc_id long, text string, quality int")
    model = quality.fit(rows.select("doc_id", "text"), rows.where("doc_id < 400").select("doc_id", "quality"))
    held = quality.score(rows.where("doc_id >= 400"), model).collect()
    assert len(held) == 200
    assert sum((r.score >= quality.THRESHOLD) == (r.quality == 1) for r in held) >= 190


def test_odd_rows_all_get_a_score(spark):
    rows = spark.createDataFrame(made_up(100, 2), "doc_id long, text string, quality int")
    # Labels that repeat, lack an id or lack a value.
    labels = rows.select("doc_id", "quality").union(spark.createDataFrame(
        [(1, 1), (None, 1), (2, None), (10**9, 0)], "doc_id long, quality int"))
    model = quality.fit(rows.select("doc_id", "text"), labels)
    odd = spark.createDataFrame([(1, None, 0.0), (None, "", 0.0), (3, "   ", 0.0), (3, "water " * 400_000, 0.0), (3, "\ud7ff\0", 0.0)],
                                "doc_id long, text string, score double")
    got = quality.score(odd, model)
    assert got.columns == ["doc_id", "text", "score"]
    scores = {r.text: r.score for r in got.collect()}
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores.values())
    assert scores[None] == scores[""] == scores["   "]
    assert quality.score(odd.limit(0), model).count() == 0


def test_without_labels_every_text_scores_one_half(spark):
    rows = spark.createDataFrame(made_up(10, 3), "doc_id long, text string, quality int")
    model = quality.fit(rows.select("doc_id", "text"), rows.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score(rows, model).select(F.col("score")).collect()} == {0.5}
