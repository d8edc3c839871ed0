"""Restartable jobs: stop after part of a topic, resume, and replay deliveries."""

from pyspark.sql import functions as F

from eventflow.plans import changes as C
from eventflow.plans import payments as P
from eventflow.session import run_folder
from eventflow.sinks.documents import read_store


def _land(spark, source_folder, table, landing, where):
    arch = spark.read.parquet(f"{source_folder}/{table}.parquet")
    arch.where(where).write.mode("append").parquet(f"{landing}/{table}.parquet")


def test_index_replay_leaves_store_unchanged(spark, odd):
    out = run_folder(spark, "index-replay")
    landing, store = f"{out}/landing", f"{out}/store"
    _land(spark, odd, "change_records", landing, F.lit(True))
    C.run_index_changes(spark, landing, store, out)
    before = sorted((r.id, r.source) for r in read_store(spark, store).collect())
    _land(spark, odd, "change_records", landing, F.lit(True))
    C.run_index_changes(spark, landing, store, out)
    after = sorted((r.id, r.source) for r in read_store(spark, store).collect())
    assert before == after
    assert len(after) == len({r[0] for r in after})


def test_validate_payments_resumes(spark, odd):
    out = run_folder(spark, "payments-resume")
    landing = f"{out}/landing"
    spark.read.parquet(f"{odd}/avro_schemas.parquet").write.parquet(f"{landing}/avro_schemas.parquet")
    _land(spark, odd, "payment_records", landing, F.col("offset") % 2 == 0)
    P.run_validate_payments(spark, landing, out)
    _land(spark, odd, "payment_records", landing, F.col("offset") % 2 == 1)
    paths = P.run_validate_payments(spark, landing, out)
    kept = spark.read.parquet(paths["kept"])
    assert kept.count() == P.validated(spark, odd).count()
    counts = spark.read.parquet(paths["counts"]).agg(F.sum("records_in"), F.sum("records_out")).first()
    distinct = spark.read.parquet(f"{odd}/payment_records.parquet").select("topic", "partition", "offset") \
        .distinct().count()
    assert counts[0] == distinct and counts[1] == kept.count()
    assert spark.read.parquet(paths["topic"]).count() == kept.count()
