"""Change-topic jobs against plain-Python statements of the same rules."""

from collections import Counter, defaultdict

import pytest

from eventflow.plans import changes as P
from tests.reference import bot_label, distinct_records, exact_json_value


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classify_changes(spark, folder, request):
    path = request.getfixturevalue(folder)
    want = {(r["topic"], r["partition"], r["offset"]): bot_label(r["value"])
            for r in distinct_records(path, "change_records")}
    got = {(r.topic, r.partition, r.offset): (r.label, r.reject_reason)
           for r in P.classify_changes(spark, path).collect()}
    assert got == want


def test_bot_stats_counts_labels_once(spark, odd):
    labels = Counter(bot_label(r["value"])[0] for r in distinct_records(odd, "change_records"))
    labels.pop(None, None)
    got = {r.label: (r["count"], r.value_json) for r in P.bot_stats(spark, odd).collect()}
    assert got == {k: (v, '{"%s":%d}' % (k, v)) for k, v in labels.items()}


def test_stopped_and_resumed_counter_equals_single_run(spark, sf001):
    once = {r.label: r["count"] for r in P.bot_stats(spark, sf001).collect()}
    resumed = {r.label: r["count"] for r in P.bot_stats_resume(spark, sf001).collect()}
    assert once == resumed


def _flat_docs(folder):
    docs = {}
    for r in distinct_records(folder, "change_records"):
        if r["value"] is None:
            continue
        ok, doc = exact_json_value(r["value"].decode("utf-8", "replace"))
        if ok and isinstance(doc, dict):
            docs[(r["topic"], r["partition"], r["offset"])] = doc
    return docs


def test_flatten_changes_typed_members(spark, odd):
    docs = _flat_docs(odd)
    got = {(r.topic, r.partition, r.offset): r for r in P.flatten_changes(spark, odd).collect()}
    assert set(got) == set(docs)
    for key, doc in docs.items():
        row = got[key]
        user = doc.get("user")
        assert row.user == (user if isinstance(user, str) else None)
        bot = doc.get("bot")
        assert row.is_bot == (bot if isinstance(bot, bool) else None)
        length = doc.get("length") if isinstance(doc.get("length"), dict) else {}
        new = length.get("new")
        if isinstance(new, int) and not isinstance(new, bool):
            assert row.length_new == new


def test_top_editors_and_sessions(spark, sf001):
    docs = _flat_docs(sf001)
    per_user = Counter(d["user"] for d in docs.values() if isinstance(d.get("user"), str))
    ranked = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.user, r.changes) for r in P.top_editors(spark, sf001).orderBy("rank").collect()]
    assert got == ranked
    times = defaultdict(list)
    for d in docs.values():
        t = d.get("timestamp")
        if isinstance(d.get("user"), str) and isinstance(t, int) and not isinstance(t, bool):
            times[d["user"]].append(t)
    want = 0
    for ts in times.values():
        ts.sort()
        want += 1 + sum(1 for a, b in zip(ts, ts[1:]) if b - a > 1800)
    sessions = P.user_edit_sessions(spark, sf001)
    assert sessions.count() == want
    assert sessions.groupBy().sum("changes").first()[0] == sum(len(v) for v in times.values())


def test_index_changes_one_document_per_record(spark, odd):
    docs = _flat_docs(odd)
    got = {r.id: r.source for r in P.index_changes(spark, odd).collect()}
    assert set(got) == {f"{t}_{p}_{o}" for (t, p, o) in docs}


def test_co_edit_components_match_union_find(spark, sf001):
    docs = _flat_docs(sf001)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pages = defaultdict(list)
    for d in docs.values():
        if all(isinstance(d.get(k), str) for k in ("user", "wiki", "title")):
            pages[(d["wiki"], d["title"])].append(d["user"])
            find(d["user"])
    for users in pages.values():
        for u in users[1:]:
            parent[find(u)] = find(users[0])
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for u in members:
            want[u] = (smallest, len(members))
    got = {r.user: (r.component, r.component_size) for r in P.co_edit_components(spark, sf001).collect()}
    assert got == want
