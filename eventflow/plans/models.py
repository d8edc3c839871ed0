"""Learnt models over the change topic."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.plans.changes import change_view
from eventflow.session import run_folder

HOLDOUT_MODULUS = 5

_NUMERIC = ["namespace_f", "minor_f", "len_old", "len_new", "len_delta", "len_abs_delta",
            "comment_len", "title_len", "hour", "delay_s", "has_revision", "rev_gap"]


def change_features(view: DataFrame) -> DataFrame:
    """Model features of changes; the bot flag and user names are not used."""
    delta = F.col("length_new") - F.col("length_old")
    return view.select(
        "topic", "partition", "offset", "is_bot",
        F.coalesce(F.col("change_type"), F.lit("none")).alias("change_type_s"),
        F.coalesce(F.col("namespace").cast("double"), F.lit(-1.0)).alias("namespace_f"),
        F.coalesce(F.col("minor").cast("double"), F.lit(-1.0)).alias("minor_f"),
        F.coalesce(F.col("length_old").cast("double"), F.lit(-1.0)).alias("len_old"),
        F.coalesce(F.col("length_new").cast("double"), F.lit(-1.0)).alias("len_new"),
        F.coalesce(delta.cast("double"), F.lit(0.0)).alias("len_delta"),
        F.coalesce(F.abs(delta).cast("double"), F.lit(0.0)).alias("len_abs_delta"),
        F.coalesce(F.length("comment").cast("double"), F.lit(-1.0)).alias("comment_len"),
        F.coalesce(F.length("title").cast("double"), F.lit(-1.0)).alias("title_len"),
        F.coalesce(F.hour("event_time").cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce((F.unix_seconds("record_time") - F.unix_seconds("event_time")).cast("double"),
                   F.lit(0.0)).alias("delay_s"),
        F.col("revision_new").isNotNull().cast("double").alias("has_revision"),
        F.coalesce((F.col("revision_new") - F.col("revision_old")).cast("double"), F.lit(-1.0)).alias("rev_gap"))


def bot_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Train a gradient-boosted classifier of the bot flag on changes whose
    offset is not a multiple of 5, score the held-out ones, and save the model
    with its held-out area under the ROC curve."""
    feats = change_features(change_view(spark, folder)).withColumn("label", F.col("is_bot").cast("double"))
    holdout = F.col("offset") % HOLDOUT_MODULUS == 0
    out = run_folder(spark, "bot_detector")
    # Only what the model needs is parsed, and once: a filter before the write would parse again.
    feats.write.mode("overwrite").parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features").where(F.col("is_bot").isNotNull())
    train, test = feats.where(~holdout), feats.where(holdout)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="change_type_s", outputCol="change_type_i", handleInvalid="keep"),
        VectorAssembler(inputCols=["change_type_i", *_NUMERIC], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        "topic", "partition", "offset", "label",
        vector_to_array(F.col("probability"))[1].alias("bot_probability"))
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(json.dumps({"heldout_auc": auc}),)], "metrics string") \
        .write.mode("overwrite").text(f"{out}/metrics")
    return scored.select("topic", "partition", "offset", "bot_probability")
