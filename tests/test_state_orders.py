"""State-order decoding, subscriber reads and receipts."""

import datetime as dt
import math
import random
import struct
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from eventflow.plans import state_orders as S
from eventflow.sources.archive import deliver_in_two_parts
from tests.reference import distinct_records, rows


def test_decode_state_amounts(spark, odd):
    want = {}
    for r in distinct_records(odd, "state_amounts"):
        v = r["value"]
        reason = "null_value" if v is None else ("bad_length" if len(v) != 8 else None)
        amount = struct.unpack(">d", v)[0] if reason is None else None
        state = r["key"].decode("utf-8", "replace") if r["key"] is not None else None
        want[(r["partition"], r["offset"])] = (state, amount, reason)
    got = {(r.partition, r.offset): (r.state, r.amount, r.reject_reason)
           for r in S.decode_state_amounts(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (state, amount, reason) in want.items():
        g = got[k]
        assert g[0] == state and g[2] == reason
        assert (amount is None and g[1] is None) or (math.isnan(amount) and math.isnan(g[1])) or g[1] == amount


def test_amounts_are_decoded_by_compiled_code_that_reads_their_bytes_once(spark):
    numbers = [1.5, -2.75, 0.0, -0.0, 5e-324, -2.2250738585072009e-308, 2.2250738585072014e-308, 1.7976931348623157e308,
               float("inf"), float("-inf"), float("nan"), 0.1]
    values = [struct.pack(">d", n) for n in numbers] + [None, b"", b"\xff" * 7, b"\xff" * 9]
    decoded = S.decode(spark.createDataFrame([(i, b"NY", v) for i, v in enumerate(values)], "id int, key binary, value binary"))
    plan = decoded.select("id", "amount")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("conv(") == 2 and "lambda" not in plan  # once for each half, and nothing is interpreted
    assert decoded.columns == ["id", "key", "value", "state", "amount", "reject_reason"]
    got = [r.amount for r in decoded.orderBy("id").collect()]
    assert [struct.pack(">d", x) for x in got[:12]] == values[:12] and got[12:] == [None] * 4


def test_relay_positions_and_log_lines(spark, sf001):
    commits = defaultdict(list)
    for c in rows(sf001, "subscriber_offsets"):
        if c["topic"] == "state-orders" and c["group_id"] in S.SUBSCRIBER_GROUPS:
            commits[(c["group_id"], c["partition"])].append((c["committed_at"], c["committed_offset"]))
    position = {k: max(v)[1] for k, v in commits.items()}
    recs = distinct_records(sf001, "state_amounts")
    want = sum(1 for g in S.SUBSCRIBER_GROUPS for r in recs
               if r["offset"] >= position.get((g, r["partition"]), -1))
    got = S.relay_state_orders(spark, sf001)
    assert got.count() == want
    sample = got.where("amount IS NOT NULL AND amount = 2995.0").first()
    if sample is not None:
        assert sample.log_kv.endswith(" || V:2995.0")
        assert sample.log_po == f"P:{sample.partition} || O:{sample.offset}"


def test_java_double_text(spark):
    df = spark.createDataFrame([(1e9,), (100.0,), (float("nan"),), (12.5,)], "amount double")
    assert [r[0] for r in df.select(F.col("amount").cast("string")).collect()] == ["1.0E9", "100.0", "NaN", "12.5"]


def n_digits(text):
    return len(Decimal(text).normalize().as_tuple().digits)


def test_amounts_print_as_the_shortest_decimal(spark):
    values = [5.684341886080802e-14, -5.684341886080802e-14, 0.1, 1 / 3, 2 / 3, 1e7, 123456.789, 2.0 ** -30, 1e-5, -0.0,
              1.7976931348623157e308, 5e-324, 2.2250738585072014e-308, 9007199254740993.0, 0.001, 1.1 * 1.1]
    rng = random.Random(5)
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-20, 20) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    for v, text in df.select("amount", S.amount_text(F.col("amount"))).collect():
        assert float(text) == v
        # Two digits are always written, as in 1.0.
        assert n_digits(text) <= max(2, n_digits(repr(v))), text
        assert ("E" in text) == (v != 0 and not 1e-3 <= abs(v) < 1e7)


def test_receipts_tell_lost_records(spark, sf001):
    from eventflow.session import run_folder
    from eventflow.sinks.topics import append_topic, assign_positions
    sent = distinct_records(sf001, "state_amounts")
    got = S.delivery_receipts(spark, sf001)
    assert got.count() == len(sent) and got.where("status != 'delivered'").count() == 0
    assert got.select("partition", "offset").distinct().count() == len(sent)

    # Made-up sends: payload 7 three times, the others once; the topic loses one 7 and all of 3.
    payloads = [7, 1, 2, 7, 3, 4, 7]
    sends = spark.createDataFrame([(i, b"k", bytes([p]), None) for i, p in enumerate(payloads)],
                                  "send_id long, key binary, value binary, sent_at timestamp")
    target = run_folder(spark, "lossy") + "/topic"
    append_topic(assign_positions(sends, "send_id", 2).where("send_id NOT IN (4, 6)"), target, topic="lossy")
    report = {r.send_id: r.status for r in S.receipts(sends, spark.read.parquet(target)).collect()}
    assert {i for i, status in report.items() if status == "failed"} == {4, 6} and len(report) == 7


def test_receipts_shuffle_sends_and_records_once(spark):
    # Made-up sends: few payloads, some without key or value, and one send listed twice.
    sends = [(i, None if i % 5 == 0 else b"k", None if i % 7 == 0 else bytes([i % 3]), dt.datetime(2026, 3, 9)) for i in range(200)]
    sends = spark.createDataFrame(sends + sends[:1], "send_id long, key binary, value binary, sent_at timestamp")
    landed = spark.createDataFrame([(r.key, r.value, r.send_id % 2, r.send_id) for r in sends.collect()[:200] if r.send_id % 11],
                                   "key binary, value binary, partition int, offset long")
    report = S.receipts(sends, landed)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    want = {}
    for payload in {(r.key, r.value) for r in sends.collect()}:
        ids = sorted({r.send_id for r in sends.collect() if (r.key, r.value) == payload})
        places = sorted((r.partition, r.offset) for r in landed.collect() if (r.key, r.value) == payload)
        want |= dict(zip(ids, places + [(None, None)] * len(ids)))
    for busy_rows in (1_000_000, 0):  # all payloads rare, all payloads frequent
        got = S.receipts(sends, landed, busy_rows).collect()
        assert len(got) == 200 and {r.send_id: (r.partition, r.offset) for r in got} == want
        assert all((r.status == "failed") == (r.offset is None) for r in got)


def test_subscribers_resume_independently(spark, odd):
    from eventflow.session import run_folder
    out = run_folder(spark, "subscribers")
    landing = f"{out}/landing"
    sent = {(r["partition"], r["offset"]) for r in distinct_records(odd, "state_amounts")}
    partition, position = sorted(sent)[3]
    # Made-up commits: the finance group has read three records of one partition.
    spark.createDataFrame([("finance-consumer", "state-orders", partition, position, dt.datetime(2026, 3, 9))],
                          "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"
                          ).write.parquet(f"{landing}/subscriber_offsets.parquet")
    first, rest = deliver_in_two_parts(spark, odd, "state_amounts", landing)

    def lines(path):
        return Counter((r.partition, r.offset) for r in spark.read.parquet(path).collect())

    first()
    finance = S.run_subscriber(spark, landing, "finance-consumer", out)
    early = lines(finance)
    rest()
    S.run_subscriber(spark, landing, "finance-consumer", out)
    audit = S.run_subscriber(spark, landing, "audit-consumer", out)
    assert early and early < lines(finance)
    assert lines(finance) == Counter(sent - set(sorted(sent)[:3]))
    assert lines(audit) == Counter(sent)


def test_latest_start_sees_only_new_records(spark, odd):
    from eventflow.session import run_folder
    from eventflow.sources.archive import read_topic_stream, start_latest
    from eventflow.streaming.runner import drain
    out = run_folder(spark, "latest")
    landing = f"{out}/landing"
    arch = spark.read.parquet(f"{odd}/state_amounts.parquet")
    cut = arch.agg(F.percentile_approx("offset", 0.5)).first()[0]
    arch.where(F.col("offset") <= cut).write.parquet(f"{landing}/state_amounts.parquet")
    stream = start_latest(spark, read_topic_stream(spark, landing, "state_amounts"), landing, "state_amounts",
                          f"{out}/positions")
    drain(stream, checkpoint=f"{out}/cp", output_mode="append", path=f"{out}/seen")
    arch.where(F.col("offset") > cut).write.mode("append").parquet(f"{landing}/state_amounts.parquet")
    stream = start_latest(spark, read_topic_stream(spark, landing, "state_amounts"), landing, "state_amounts",
                          f"{out}/positions")
    drain(stream, checkpoint=f"{out}/cp", output_mode="append", path=f"{out}/seen")
    seen = spark.read.parquet(f"{out}/seen")
    first_max = arch.where(F.col("offset") <= cut).groupBy("partition").agg(F.max("offset").alias("m"))
    want = arch.join(first_max, "partition", "left").where(F.col("m").isNull() | (F.col("offset") > F.col("m")))
    assert seen.count() == want.count()
