"""Aggregate reports against plain-Python computations over the same rows."""

import datetime as dt
import math
import struct
from collections import Counter, defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventflow.plans import changes as C
from eventflow.plans import models, payments, state_orders
from tests.reference import (bot_label, decode_order, distinct_records, exact_json_value, first_json_value,
                             payment_registry)

EPOCH = dt.datetime(1970, 1, 1)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _changes(folder):
    out = []
    for r in distinct_records(folder, "change_records"):
        label, _ = bot_label(r["value"])
        text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        ok, doc = exact_json_value(text) if text is not None else (False, None)
        lok, loose = first_json_value(text) if text is not None else (False, None)
        out.append({"id": (r["topic"], r["partition"], r["offset"]), "label": label,
                    "doc": doc if ok and isinstance(doc, dict) else None,
                    "loose": loose if lok and isinstance(loose, dict) else None,
                    "record_time": r["timestamp"]})
    return out


def _s(doc, key):
    v = doc.get(key) if doc else None
    return v if isinstance(v, str) else None


def _quantile_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(tolerance * n, 0) for r in ranks) or (
        ranks and min(ranks) <= target <= max(ranks))


def test_change_reports(spark, sf001):
    rows = _changes(sf001)
    share = defaultdict(Counter)
    conflicts = defaultdict(Counter)
    for r in rows:
        wiki = _s(r["loose"], "wiki")
        if r["label"] in ("bot", "non-bot") and wiki is not None:
            share[wiki][r["label"]] += 1
        user = _s(r["doc"], "user")
        if r["label"] in ("bot", "non-bot") and user is not None:
            conflicts[user][r["label"]] += 1
    got = {x.wiki: (x.bot_changes, x.non_bot_changes) for x in C.bot_share_by_wiki(spark, sf001).collect()}
    assert got == {w: (c["bot"], c["non-bot"]) for w, c in share.items()}
    got = {x.user: (x.bot_changes, x.non_bot_changes) for x in C.editor_bot_conflicts(spark, sf001).collect()}
    assert got == {u: (c["bot"], c["non-bot"]) for u, c in conflicts.items() if c["bot"] and c["non-bot"]}

    late, deltas, editors, pages, minutes = set(), defaultdict(list), defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        d = r["doc"]
        if d is None:
            continue
        t = d.get("timestamp")
        if _is_int(t):
            event = EPOCH + dt.timedelta(seconds=t)
            rec = r["record_time"].replace(tzinfo=None)
            if (rec - event).total_seconds() > 600:
                late.add(r["id"])
            minutes[(event.replace(second=0), _s(d, "type"))] += 1
        length = d.get("length") if isinstance(d.get("length"), dict) else {}
        if _s(d, "type") == "edit" and _s(d, "wiki") and _is_int(length.get("old")) and _is_int(length.get("new")):
            deltas[d["wiki"]].append(length["new"] - length["old"])
        if _s(d, "wiki") and _s(d, "user"):
            editors[d["wiki"]].add(d["user"])
        if _s(d, "wiki") and _s(d, "title"):
            pages[(d["wiki"], d["title"])].append(_s(d, "user"))
    assert {(x.topic, x.partition, x.offset) for x in C.late_changes(spark, sf001).collect()} == late
    for x in C.edit_size_quantiles(spark, sf001).collect():
        assert x.edits == len(deltas[x.wiki])
        for q, v in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            assert _quantile_ok(deltas[x.wiki], q, v, 0.01), (x.wiki, q)
    for x in C.distinct_editors_approx(spark, sf001).collect():
        exact = len(editors[x.wiki])
        assert abs(x.editors_estimate - exact) <= (2 if exact < 100 else 0.02 * exact)
    ranked = sorted(((len(u), k, len({x for x in u if x is not None})) for k, u in pages.items()),
                    key=lambda t: (-t[0], t[1][0].encode(), t[1][1].encode()))[:50]
    got = [(x.changes, (x.wiki, x.title), x.editors) for x in C.busiest_pages_topk(spark, sf001).orderBy("rank").collect()]
    assert got == ranked
    rate = {(x.window_start, x.change_type): x.changes for x in C.change_rate_per_minute(spark, sf001).collect()}
    assert rate == dict(minutes)


def test_state_amount_reports(spark, sf001):
    per_state, hourly = defaultdict(list), Counter()
    for r in distinct_records(sf001, "state_amounts"):
        if r["key"] is None or r["value"] is None or len(r["value"]) != 8:
            continue
        amount = struct.unpack(">d", r["value"])[0]
        if math.isnan(amount) or math.isinf(amount):
            continue
        state = r["key"].decode("utf-8", "replace")
        per_state[state].append(amount)
        hourly[(r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None), state)] += 1
    totals = {x.state: x for x in state_orders.state_amount_totals(spark, sf001).collect()}
    assert set(totals) == set(per_state)
    for s, vals in per_state.items():
        t = totals[s]
        assert t.orders == len(vals) and math.isclose(t.total_amount, sum(vals), rel_tol=1e-9)
        assert t.min_amount == min(vals) and t.max_amount == max(vals)
    got = {(x.window_start, x.state): x.orders for x in state_orders.state_amount_hourly(spark, sf001).collect()}
    assert got == dict(hourly)
    for x in state_orders.state_amount_quantiles(spark, sf001).collect():
        for q, v in ((0.5, x.p50), (0.95, x.p95), (0.99, x.p99)):
            assert _quantile_ok(per_state[x.state], q, v, 0.01)


def test_payment_reports(spark, sf001):
    reg = payment_registry(sf001)
    users, hours = defaultdict(list), defaultdict(set)
    for r in distinct_records(sf001, "payment_records"):
        sid, f, reason = decode_order(r["value"], reg)
        if reason or f["userId"] == "" or f["nbOfItems"] >= 1000 or not f["totalAmount"] < 10000:
            continue
        users[f["userId"].upper()].append(f["totalAmount"])
        hours[r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].add(f["userId"].upper())
    got = {x.userId: (x.payments, x.total_amount) for x in payments.payment_user_totals(spark, sf001).collect()}
    assert {u: p for u, (p, _) in got.items()} == {u: len(v) for u, v in users.items()}
    for u, (_, total) in got.items():
        assert math.isclose(total, sum(users[u]), rel_tol=1e-9)
    vol = {x.window_start: x.users for x in payments.payment_hourly_volume(spark, sf001).collect()}
    assert vol == {h: len(s) for h, s in hours.items()}


def test_bot_detector_held_out_quality(spark, sf001):
    pred = models.bot_detector(spark, sf001)
    labels = C.changes(spark, sf001).select("topic", "partition", "offset", F.col("is_bot").cast("double").alias("label"))
    joined = pred.join(labels, ["topic", "partition", "offset"])
    assert joined.count() == pred.count() == labels.where("label IS NOT NULL AND offset % 5 = 0").count()
    assert pred.where("bot_probability < 0 OR bot_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_hourly_volume_over_several_batches(spark, sf001):
    from eventflow.session import run_folder
    landing = run_folder(spark, "payments-landing")
    arch = spark.read.parquet(f"{sf001}/payment_records.parquet")
    for part in range(3):
        (arch.where(F.col("offset") % 3 == part)
         .write.mode("append").parquet(f"{landing}/payment_records.parquet"))
    spark.read.parquet(f"{sf001}/avro_schemas.parquet").write.parquet(f"{landing}/avro_schemas.parquet")
    single = {r.window_start: tuple(r)[1:] for r in payments.payment_hourly_volume(spark, sf001).collect()}
    several = {r.window_start: tuple(r)[1:]
               for r in payments.payment_hourly_volume(spark, landing, max_files_per_trigger=1).collect()}
    assert set(single) == set(several)
    for k, (n, amount, users) in single.items():
        assert several[k][0] == n and several[k][2] == users and math.isclose(several[k][1], amount, rel_tol=1e-9)


def test_late_changes_update_their_windows_across_batches(spark, odd):
    from eventflow.session import run_folder
    from eventflow.sources.archive import deliver_in_two_parts
    from eventflow.streaming.runner import latest_per_key, read_changelog
    out = run_folder(spark, "rate-resume")
    first, rest = deliver_in_two_parts(spark, odd, "change_records", f"{out}/landing", 0.5)
    first()
    changelog = C.run_change_rate(spark, f"{out}/landing", out)
    rest()
    C.run_change_rate(spark, f"{out}/landing", out)
    resumed = {(r.window_start, r.change_type): (r.changes, r.bot_changes)
               for r in latest_per_key(read_changelog(spark, changelog), ["window_start", "change_type"],
                                       ["changes", "bot_changes"]).collect()}
    once = {(r.window_start, r.change_type): (r.changes, r.bot_changes)
            for r in C.change_rate_per_minute(spark, odd).collect()}
    assert resumed == once
