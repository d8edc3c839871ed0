"""Payment decoding and validation against a plain-Python Avro reader."""

import math
import struct
from collections import Counter

import pytest

from eventflow.operators import avro
from eventflow.plans import payments as P
from tests.reference import decode_order, distinct_records, payment_registry


def _outcome(fields, reason):
    if reason:
        return "rejected"
    if fields["userId"] == "":
        return "empty_user"
    if fields["nbOfItems"] >= 1000:
        return "too_many_items"
    amount = struct.unpack("<f", struct.pack("<f", fields["totalAmount"]))[0]
    if not amount < 10000:
        return "amount_too_high"
    return "kept"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_and_filter_audit(spark, folder, request):
    path = request.getfixturevalue(folder)
    reg = payment_registry(path)
    want, outcomes = {}, Counter()
    for r in distinct_records(path, "payment_records"):
        sid, fields, reason = decode_order(r["value"], reg)
        want[(r["partition"], r["offset"])] = (sid, reason, fields)
        outcomes[_outcome(fields, reason)] += 1
    got = {(r.partition, r.offset): r for r in P.decode_payment_records(spark, path).collect()}
    assert set(got) == set(want)
    for key, (sid, reason, fields) in want.items():
        row = got[key]
        assert (row.schema_id, row.reject_reason) == (sid, reason)
        if fields:
            assert row.userId == fields["userId"] and row.nbOfItems == fields["nbOfItems"]
            assert (math.isnan(row.totalAmount) and math.isnan(fields["totalAmount"])) \
                or row.totalAmount == fields["totalAmount"]
    audit = {r.outcome: r.records for r in P.payment_filter_audit(spark, path).collect()}
    assert audit == dict(outcomes)
    kept = P.validate_payments(spark, path).collect()
    assert len(kept) == outcomes["kept"]
    assert all(r.userId == r.userId.upper() for r in kept)


@pytest.mark.parametrize("schema_id", [101, 102])
def test_published_payments_decode_with_their_schema(spark, sf001, schema_id):
    schemas = avro.registry_schemas(P.registry(spark, sf001), P.PAYMENT_SUBJECT)
    kept = P.kept_payments(P.decoded_payments(spark, sf001))
    framed = P.publish_frame(kept, schema_id, schemas[schema_id]).select("value")
    back = avro.decode_framed(framed, "value", schemas, P.ORDER_FIELDS)
    fields = ["userId", "totalAmount", "nbOfItems"]
    assert back.where(f"reject_reason IS NOT NULL OR schema_id != {schema_id}").count() == 0
    assert Counter(map(tuple, back.select(fields).collect())) == Counter(map(tuple, kept.select(fields).collect()))


def test_published_topic_holds_the_validated_payments(spark, odd):
    fields = ["userId", "totalAmount", "nbOfItems"]
    got = P.publish_payments_topic(spark, odd).collect()
    want = P.validate_payments(spark, odd).select(fields).collect()
    assert Counter((r.userId, r.totalAmount, r.nbOfItems) for r in got) == Counter(map(tuple, want))
    assert all(bytes(r.value[:5]).hex() == "0000000065" for r in got)


def test_payments_are_decoded_once(spark, sf001):
    plan = P.validated(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ArrowEvalPython") == 1


def test_upper_case_mapping(spark):
    df = spark.createDataFrame([("straße",), ("ı",), (" a ",)], "userId string")
    from pyspark.sql import functions as F
    assert [r[0] for r in df.select(F.upper("userId")).collect()] == ["STRASSE", "I", " A "]


def test_schema_mix(spark, odd):
    reg = payment_registry(odd)
    records, decoded = Counter(), Counter()
    for r in distinct_records(odd, "payment_records"):
        sid, _, reason = decode_order(r["value"], reg)
        records[sid] += 1
        decoded[sid] += reason is None
    got = {r.schema_id: (r.records, r.decoded, r.registered) for r in P.payment_schema_mix(spark, odd).collect()}
    assert got == {sid: (n, decoded[sid], sid in reg) for sid, n in records.items()}
