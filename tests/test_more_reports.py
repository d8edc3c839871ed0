"""Further reports against plain-Python computations."""

import itertools
import math
import struct
from collections import Counter, defaultdict

from eventflow.plans import changes as C
from eventflow.plans import payments, tracking
from tests.reference import decode_order, distinct_records, exact_json_value, payment_registry, rows


def _json_type(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "string"
    if v is None:
        return "null"
    return "array" if isinstance(v, list) else "object"


def _docs(folder):
    out = []
    for r in distinct_records(folder, "change_records"):
        if r["value"] is None:
            continue
        ok, doc = exact_json_value(r["value"].decode("utf-8", "replace"))
        if ok and isinstance(doc, dict):
            out.append((r, doc))
    return out


def test_field_profile_and_latest_revision(spark, odd):
    docs = _docs(odd)
    profile = Counter((k, _json_type(v)) for _, d in docs for k, v in d.items())
    got = {(x.field, x.json_type): x.documents for x in C.change_field_profile(spark, odd).collect()}
    assert got == dict(profile)
    pages = defaultdict(list)
    for r, d in docs:
        rev = d.get("revision") if isinstance(d.get("revision"), dict) else {}
        new = rev.get("new")
        if isinstance(d.get("wiki"), str) and isinstance(d.get("title"), str) and isinstance(new, int) \
                and not isinstance(new, bool):
            t = d.get("timestamp")
            t = t if isinstance(t, int) and not isinstance(t, bool) else None
            pages[(d["wiki"], d["title"])].append(((new, t is not None, t or 0, r["partition"], r["offset"]),
                                                  d.get("user") if isinstance(d.get("user"), str) else None))
    got = {(x.wiki, x.title): (x.revision, x.user, x.changes) for x in C.page_latest_revision(spark, odd).collect()}
    want = {}
    for k, items in pages.items():
        best = max(items, key=lambda i: i[0])
        want[k] = (best[0][0], best[1], len(items))
    assert got == want


def test_product_mix_cube(spark, odd):
    pub = tracking.publish_tracking(spark, odd).collect()
    want = {}
    for mask in itertools.product([True, False], repeat=3):
        groups = defaultdict(list)
        for r in pub:
            key = tuple(v if m else None for v, m in zip((r.Color, r.ProductType, r.DesignType), mask))
            groups[key].append(r.userId)
        for key, users in groups.items():
            want[key] = (len(users), len(set(users)))
    got = {(x.Color, x.ProductType, x.DesignType): (x.events, x.users)
           for x in tracking.tracking_product_mix(spark, odd).collect()}
    assert got == want


def test_payment_amount_quantiles(spark, odd):
    reg = payment_registry(odd)
    by_hour = defaultdict(list)
    for r in distinct_records(odd, "payment_records"):
        sid, f, reason = decode_order(r["value"], reg)
        if reason or f["userId"] == "" or f["nbOfItems"] >= 1000:
            continue
        amount = struct.unpack("<f", struct.pack("<f", f["totalAmount"]))[0]
        if not amount < 10000:
            continue
        by_hour[r["timestamp"].hour].append(amount)
        by_hour[None].append(amount)
    got = {x.hour: x for x in payments.payment_amount_quantiles(spark, odd).collect()}
    assert set(got) == set(by_hour)
    for h, vals in by_hour.items():
        vals.sort()
        n = len(vals)
        assert got[h].payments == n
        for q, v in ((0.5, got[h].p50), (0.9, got[h].p90), (0.99, got[h].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + (0 if min(ranks) > target or max(ranks) < target else n)


def test_daily_users_match_rows(spark, odd):
    evs = {r["event_id"]: r for r in rows(odd, "tracking_events")}
    days = defaultdict(set)
    counts = Counter()
    for r in evs.values():
        d = r["created_at"].date()
        counts[d] += 1
        if r["internalUser"] and r["internalUser"]["userId"] is not None:
            days[d].add(r["internalUser"]["userId"])
    got = {x.day: (x.events, x.users) for x in tracking.tracking_daily_active_users(spark, odd).collect()}
    assert got == {d: (n, len(days[d])) for d, n in counts.items()}
