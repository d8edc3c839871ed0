"""Feed capture parsing and the tracking contract against direct computations."""

import datetime as dt

from pyspark.sql import functions as F

from eventflow.plans import feed, tracking
from eventflow.sources.feed import blocks, events
from tests.reference import rows


def _sse(text):
    out, cur = [], []
    for line in text.split("\n")[:-1]:
        if line == "":
            ev, data = None, []
            for x in cur:
                if x.startswith(":"):
                    continue
                n, v = (x.split(":", 1) + [""])[:2] if ":" in x else (x, "")
                v = v[1:] if v.startswith(" ") else v
                if n == "event":
                    ev = v
                elif n == "data":
                    data.append(v)
            if data:
                out.append((ev or "message", "\n".join(data)))
            cur = []
        else:
            cur.append(line)
    return out


def test_feed_records_match_sequential_parse(spark, odd):
    chunks = rows(odd, "feed_chunks")
    want = []
    for st in sorted({c["stream"] for c in chunks}):
        text = "".join(c["body"] for c in sorted((c for c in chunks if c["stream"] == st), key=lambda c: c["chunk_id"]))
        want += [(st, i + 1, k, v) for i, (k, v) in enumerate(_sse(text))]
    got = sorted(tuple(r) for r in feed.change_feed_records(spark, odd).collect())
    assert got == sorted(want)


def test_blocks_spanning_chunks(spark):
    # Made-up capture split at awkward places: inside a line, between the two
    # line feeds that end a block, and right after a comment.
    text = ':keep-alive\n\nevent: message\nid: 1\ndata: {"bot":true}\n\ndata: {"bot":\ndata: false}\n\nevent: x\ndata: tail'
    cuts = [5, 13, 47, 48, 60]
    parts = [text[a:b] for a, b in zip([0] + cuts, cuts + [len(text)])]
    df = spark.createDataFrame([(i, "s", p) for i, p in enumerate(parts)], "chunk_id long, stream string, body string")
    got = sorted((r.event, r.data) for r in events(blocks(df)).collect())
    assert got == [("message", '{"bot":\nfalse}'), ("message", '{"bot":true}')]


def test_empty_reads_do_not_merge_events(spark):
    # Made-up capture: an empty read falls between the two line feeds that end a block.
    reads = ["data: a\n", "", "\ndata: b\n", "", "", "\n"]
    df = spark.createDataFrame([("s", i, r) for i, r in enumerate(reads)], "stream string, chunk_id long, body string")
    assert sorted(r.data for r in events(blocks(df)).collect()) == ["a", "b"]


def test_topic_alone_gives_the_order_of_each_stream(spark, odd):
    published = feed.publish_change_feed(spark, odd)
    topic = spark.read.parquet(published.inputFiles()[0].rsplit("/records/", 1)[0] + "/topic")
    got = set()
    for r in topic.collect():
        place = {h.key: bytes(h.value).decode() for h in r.headers}
        got.add((place["stream"], int(place["seq"]), bytes(r.key).decode(), bytes(r.value).decode()))
    assert got == {tuple(r) for r in published.select("stream", "seq", "key", "value").collect()}


def test_capture_gaps(spark, tmp_path):
    # Made-up capture of one stream: upstream offsets 5, 6 and 9 of partition 2, and an unreadable id.
    text = "".join(f'id: [{{"partition":2,"offset":{n}}}]\ndata: x\n\n' for n in (5, 9, 6)) + "id: none\ndata: x\n\n"
    spark.createDataFrame([("s", 0, text)], "stream string, chunk_id long, body string").write.parquet(
        f"{tmp_path}/feed_chunks.parquet")
    assert [tuple(r) for r in feed.feed_capture_gaps(spark, str(tmp_path)).collect()] == [("s", 2, 7, 8, 2)]


def test_publish_and_decode_round_trip(spark, odd):
    published = tracking.publish_tracking(spark, odd).select(*tracking.PUBLISHED)
    decoded = tracking.decode_tracking_records(spark, odd)
    assert published.exceptAll(decoded).count() == 0 and decoded.exceptAll(published).count() == 0
    rejects = tracking.tracking_contract_rejects(spark, odd)
    distinct = spark.read.parquet(f"{odd}/tracking_events.parquet").select("event_id").distinct().count()
    assert published.count() + rejects.count() == distinct


def test_birth_day_numbers(spark):
    df = spark.createDataFrame([(dt.datetime(1990, 1, 1, 20, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1969, 12, 31, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert [r[0] for r in df.select(F.unix_date(F.to_date("t"))).collect()] == [7305, -1]


def test_user_history_versions(spark, odd):
    evs = {}
    for r in rows(odd, "tracking_events"):
        evs.setdefault(r["event_id"], r)
    per_user = {}
    for r in evs.values():
        u = r["internalUser"]
        if u is None or u["userId"] is None:
            continue
        per_user.setdefault(u["userId"], []).append((r["created_at"], r["event_id"], u["username"], u["dateOfBirth"]))
    want = 0
    for items in per_user.values():
        items.sort(key=lambda x: (x[0], x[1]))
        want += 1 + sum(1 for a, b in zip(items, items[1:]) if (a[2], a[3]) != (b[2], b[3]))
    hist = tracking.tracking_user_history(spark, odd)
    assert hist.count() == want
    assert hist.agg(F.sum("events")).first()[0] == sum(len(v) for v in per_user.values())


def test_feed_lag(spark, odd):
    import json
    chunks = rows(odd, "feed_chunks")
    want = {}
    for st in sorted({c["stream"] for c in chunks}):
        ordered = sorted((c for c in chunks if c["stream"] == st), key=lambda c: c["chunk_id"])
        text, owner = "", []
        for c in ordered:
            text += c["body"]
            owner += [c["received_at"]] * len(c["body"])
        lags, pos, cur_start = [], 0, 0
        for line in text.split("\n")[:-1]:
            end = pos + len(line)
            if line == "":
                block = text[cur_start:pos]
                data = [x[5:].lstrip(" ") if x.startswith("data:") else None for x in block.split("\n")]
                data = [d for d, x in zip(data, block.split("\n")) if x.startswith("data:")]
                if data:
                    doc = None
                    try:
                        doc = json.loads("\n".join(data))
                    except ValueError:
                        pass
                    t = doc.get("timestamp") if isinstance(doc, dict) else None
                    if isinstance(t, (int, float)) and not isinstance(t, bool):
                        lags.append((owner[pos].timestamp() - t))
                cur_start = end + 1
            pos = end + 1
        want[st] = lags
    got = {r.stream: r for r in feed.change_feed_lag(spark, odd).collect()}
    for st, lags in want.items():
        if lags:
            assert got[st].timed_events == len(lags)
            assert abs(got[st].max_lag_seconds - max(lags)) < 1e-6
