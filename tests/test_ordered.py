"""Bucketed order-dependent scans against direct Python computations.

Small buckets force hot keys across many buckets so the stitching is tested.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventflow.operators.ordered import change_runs, running_index, sessions, value_gaps


def test_value_gaps(spark):
    rnd = random.Random(3)
    data = [("hot", v) for v in rnd.sample(range(0, 5000), 2000)] + [("cold", 7), ("cold", 7), ("cold", 12)]
    df = spark.createDataFrame(data, "k string, v long")
    got = sorted(tuple(r) for r in value_gaps(df, ["k"], "v", bucket_width=64)
                 .select("k", "gap_start", "gap_end", "missing").collect())
    want = []
    for k in {"hot", "cold"}:
        vals = sorted({v for kk, v in data if kk == k})
        want += [(k, a + 1, b - 1, b - a - 1) for a, b in zip(vals, vals[1:]) if b > a + 1]
    assert got == sorted(want)


def test_running_index(spark):
    data = [("a", i * 3) for i in range(500)] + [("b", 5)]
    df = spark.createDataFrame(data, "k string, o long")
    got = {(r.k, r.o): r.seq for r in running_index(df, ["k"], "o", bucket_width=16).collect()}
    assert got[("a", 0)] == 1 and got[("a", 1497)] == 500 and got[("b", 5)] == 1
    assert sorted(v for (k, _), v in got.items() if k == "a") == list(range(1, 501))


def test_sessions_across_buckets(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    ts = sorted(rnd.randint(0, 3 * 86400) for _ in range(800))
    data = [("hot", base + dt.timedelta(seconds=t)) for t in ts] + [("one", base)]
    df = spark.createDataFrame(data, "u string, t timestamp")
    got = sessions(df, "u", "t", 1800, bucket_seconds=600)
    want = 1 + sum(1 for a, b in zip(ts, ts[1:]) if b - a > 1800) + 1
    assert got.count() == want
    assert got.agg(F.sum("events")).first()[0] == len(data)


def test_change_runs_across_buckets(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    names = ["a", "a", None, None, "b", "a", "a", "a", None, "b"]
    data = [("u", base + dt.timedelta(hours=5 * i), i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(data, "k string, t timestamp, id long, name string")
    got = [r.run for r in change_runs(df, "k", "t", "id", ["name"], bucket_seconds=3600 * 7)
           .orderBy("t").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 4, 4, 5, 6]


def test_busy_keys_get_finer_buckets(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # One very busy key: 600 events inside one hour, with a few long pauses.
    ts = sorted(rnd.randint(0, 3599) for _ in range(600)) + [7200, 7300, 20000]
    data = [("hot", base + dt.timedelta(seconds=t), i, "n%d" % (i // 50)) for i, t in enumerate(ts)]
    df = spark.createDataFrame(data, "u string, t timestamp, id long, name string")
    got = sessions(df, "u", "t", 60, target_rows=40)
    uniq = sorted(ts)
    want = 1 + sum(1 for a, b in zip(uniq, uniq[1:]) if b - a > 60)
    assert got.count() == want and got.agg(F.sum("events")).first()[0] == len(ts)
    runs = [r.run for r in change_runs(df, "u", "t", "id", ["name"], target_rows=40).orderBy("t", "id").collect()]
    ordered = sorted(data, key=lambda r: (r[1], r[2]))
    expect, cur = [], 0
    for i, r in enumerate(ordered):
        if i == 0 or r[3] != ordered[i - 1][3]:
            cur += 1
        expect.append(cur)
    assert runs == expect
