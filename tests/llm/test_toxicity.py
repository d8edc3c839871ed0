import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.llm import toxicity
from eventflow.session import table_path

LABELS = "doc_id long, toxic int"


def test_held_out_documents_are_judged_right(spark, sf001):
    got = toxicity.document_toxicity(spark, sf001)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    docs = spark.read.parquet(table_path(sf001, "documents"))
    rows = got.join(spark.read.parquet(table_path(sf001, "labels")), "doc_id", "left").toPandas()
    assert sorted(rows["doc_id"]) == sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    assert rows["score"].between(0, 1).all() and ((rows["score"] >= 0.5) == (rows["predicted"] == 1)).all()
    held = rows[rows["held_out"] & rows["toxic"].notna()]
    assert (held["predicted"] == held["toxic"]).mean() > 0.93
    assert held.loc[held["toxic"] == 0, "predicted"].mean() < 0.03


def test_a_short_insult_is_found_in_a_very_long_text_and_odd_rows_get_a_score(spark):
    # Made-up texts: the invented word "grobbel" marks the toxic ones.
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(rng.choice(words, 30)) + (" grobbel" if i % 5 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(400), "text": texts}))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(7, None), (None, 1)], LABELS)
    model = toxicity.fit(docs, labels)
    assert len(model.buckets) < 2000
    long = " ".join(rng.choice(words, 120_000))
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, long, "c"), (4, long + " Grobbel", "d"), (4, "grobbel", "d")],
                                "doc_id long, text string, score string")
    scored = {(r["doc_id"], len(r["text"] or "") > 10): r["score"] for r in toxicity.score(odd, model).collect()}
    assert scored[1, False] == scored[2, False] < 0.5
    assert scored[3, True] < 0.5 < scored[4, True] and scored[4, False] > 0.5


def test_weights_follow_the_update_rule_of_a_single_coordinate():
    model, z, n = toxicity.Ftrl(), 0.0, 0.0
    at = np.array([5])
    for toxic in [1.0] * 30 + [0.0] * 3:
        bias = -model.z[-1] * toxicity.RATE / (toxicity.SMOOTH + np.sqrt(model.n[-1]))
        weight = 0.0 if abs(z) <= toxicity.SPARSE else (
            -(z - np.sign(z) * toxicity.SPARSE) / ((toxicity.SMOOTH + np.sqrt(n)) / toxicity.RATE))
        gradient = 1 / (1 + np.exp(-(weight + bias))) - toxic
        z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / toxicity.RATE * weight
        n += gradient**2
        model.learn(at, toxic)
        assert np.isclose(model.z[5], z) and np.isclose(model.n[5], n)


def test_without_toxic_rows_or_documents_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = toxicity.fit(docs, spark.createDataFrame([(1, 0)], LABELS))
    assert [r["score"] for r in toxicity.score(docs, none).collect()] == [pytest.approx(0)]
    assert toxicity.score(docs.where(F.lit(False)), toxicity.fit(docs.where(F.lit(False)), spark.createDataFrame([], LABELS))).count() == 0
