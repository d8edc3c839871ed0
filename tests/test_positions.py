"""Records beside the positions of consumer groups."""

import random

import pytest
from pyspark.sql import functions as F

from eventflow.operators.ordered import least_beyond
from eventflow.plans import changes, positions
from eventflow.session import run_folder, table_path
from eventflow.sources.archive import all_archives


@pytest.mark.parametrize("seed", [1, 2])
def test_least_beyond_equals_a_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), rng.randint(-50, 300), i) for i in range(400)] + [("c", 1, 999)]
    steps = [(rng.choice("abd"), rng.randint(-50, 300), rng.randint(0, 1000)) for _ in range(60)] + [("a", 5, None)]
    got = least_beyond(spark.createDataFrame(rows, "k string, at long, id int"), spark.createDataFrame(steps, "k string, at long, v int"),
                       ["k"], "at", "v", bucket_width=16)
    assert got.columns == ["k", "at", "id", "v"]
    want = [(k, at, i, min((v for s, t, v in steps if s == k and t > at and v is not None), default=None)) for k, at, i in rows]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])


def _records(spark, folder):
    rows = all_archives(spark, folder, ["timestamp"]).distinct().withColumn("timestamp", F.unix_micros(F.col("timestamp").cast("timestamp")))
    return [tuple(r) for r in rows.select("topic", "partition", "offset", "timestamp").collect()]


def test_delays_equal_a_plain_search(spark, odd):
    commits = spark.read.parquet(table_path(odd, "subscriber_offsets")).withColumn(
        "committed_at", F.unix_micros(F.col("committed_at").cast("timestamp"))).collect()
    archived, want = {}, {}
    for topic, partition, offset, written in _records(spark, odd):
        archived.setdefault((topic, partition), []).append((offset, written))
    for group, topic in {(c.group_id, c.topic) for c in commits}:
        delays, waiting = [], 0
        for partition in {c.partition for c in commits if (c.group_id, c.topic) == (group, topic)}:
            own = sorted({(c.committed_at, c.committed_offset) for c in commits if (c.group_id, c.topic, c.partition) == (group, topic, partition)})
            for offset, written in archived.get((topic, partition), []):
                at = next((t for t, o in own if o > offset), None)
                delays, waiting = (delays, waiting + 1) if at is None else (delays + [(at - written) / 1e6], waiting)
        want[group, topic] = sorted(delays), waiting
    got = positions.processing_delay(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        delays, waiting = want[r.group_id, r.topic]
        assert (r.done, r.waiting, r.max_delay) == (len(delays), waiting, max(delays, default=None))
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            assert value is None if not delays else abs(delays.index(value) + 1 - q * len(delays)) <= 0.01 * len(delays) + 1


def test_groups_go_on_with_the_same_records_after_a_restore(spark, odd):
    out = run_folder(spark, "restore-test")
    paths = positions.run_restore(spark, odd, out)
    restored = [tuple(r) for r in spark.read.parquet(paths["topics"]).select("topic", "partition", "old_offset", "offset").collect()]
    old = {}
    for topic, partition, offset, _ in _records(spark, odd):
        old.setdefault((topic, partition), []).append(offset)
    assert sorted(restored) == sorted((*p, o, i) for p, offsets in old.items() for i, o in enumerate(sorted(offsets)))
    latest = {}
    for c in spark.read.parquet(table_path(odd, "subscriber_offsets")).collect():
        key = (c.group_id, c.topic, c.partition)
        latest[key] = max(latest.get(key, (c.committed_at, c.committed_offset)), (c.committed_at, c.committed_offset))
    moved = {(r.group_id, r.topic, r.partition): r.committed_offset for r in spark.read.parquet(paths["positions"]).collect()}
    assert moved == {k: sum(o < c[1] for o in old.get(k[1:], [])) for k, c in latest.items()}
    # Restoring the archive again changes nothing, and payloads are those archived.
    columns = ["topic", "partition", "offset", "old_offset", "key", "value", "timestamp", "timestampType"]
    first = spark.read.parquet(paths["topics"])
    again = positions.restore_topics(spark, odd)
    assert again.columns == columns
    assert again.exceptAll(first.select(*columns[:6], F.col("timestamp").cast("timestamp"), "timestampType")).isEmpty()
    source = all_archives(spark, odd, ["key", "value"]).select("topic", "partition", "offset", "key", "value").distinct()
    assert source.exceptAll(first.select("topic", "partition", "old_offset", "key", "value")).isEmpty()


def test_positions_move_by_runs_of_offsets_and_not_by_records(spark):
    offsets = {0: [*range(5, 40), *range(50, 90), 200], 1: [-3, -2, 7]}
    rows = [("t", p, o, b"k", None, 0, 0) for p, places in offsets.items() for o in places]
    odd_rows = [(None, 0, 6, b"k", None, 0, 0), ("t", None, 6, b"k", None, 0, 0), ("t", 0, None, b"k", None, 0, 0)]
    archive = spark.createDataFrame(rows + rows[10:60] + rows[:3] + odd_rows,
                                    "topic string, partition int, offset long, key binary, value binary, timestamp long, timestampType int")
    runs = positions.record_runs(archive, bucket_width=32)
    known = runs.where("topic is not null and partition is not null and old_offset is not null")
    assert sorted((r.partition, r.old_offset, r.records) for r in known.collect()) == [
        (0, 5, 27), (0, 32, 8), (0, 50, 14), (0, 64, 26), (0, 200, 1), (1, -3, 2), (1, 7, 1)]
    restored = positions.renumbered(archive, runs, bucket_width=32).select("partition", "old_offset", "offset").collect()
    assert sorted(map(tuple, restored)) == sorted((p, o, i) for p, places in offsets.items() for i, o in enumerate(places))
    asked = [(p, o) for p in (0, 1, 2) for o in (-9, -3, -2, -1, 5, 6, 31, 32, 33, 39, 40, 45, 50, 51, 89, 90, 91, 200, 201, 999)]
    commits = spark.createDataFrame([(f"g{o}", "t", p, o, 1) for p, o in asked] + [("g", None, 0, 7, 1)],
                                    "group_id string, topic string, partition int, committed_offset long, committed_at long")
    commits = commits.withColumn("committed_at", F.timestamp_seconds("committed_at"))
    moved = positions.moved_positions(commits, runs).select("partition", "group_id", "committed_offset").collect()
    assert sorted(map(tuple, moved)) == sorted((p, f"g{o}", sum(x < o for x in offsets.get(p, []))) for p, o in asked)


def test_a_new_indexer_stores_only_what_arrives_after_it_joined(spark, odd):
    joined = "2026-03-09T00:00:00Z"
    source = spark.read.parquet(table_path(odd, "change_records"))
    starts = {r.partition: r.start for r in source.where(F.col("timestamp").cast("timestamp") >= F.lit(joined).cast("timestamp"))
              .groupBy("partition").agg(F.min("offset").alias("start")).collect()}
    every = {r.id: r.source for r in changes.index_changes(spark, odd).collect()}
    want = {i: s for i, s in every.items() if int(i.split("_")[-1]) >= starts.get(int(i.split("_")[-2]), 1 << 60)}
    assert 0 < len(want) < len(every)
    assert {r.id: r.source for r in changes.index_new_changes(spark, odd, joined).collect()} == want
    # Two starts with a delivery in between: the saved positions stay where they were.
    out = run_folder(spark, "new-indexer")
    source.where("offset % 2 = 0").write.parquet(f"{out}/in/change_records.parquet")
    changes.run_index_changes(spark, f"{out}/in", f"{out}/store", out, joined=joined)
    before = sorted(map(tuple, spark.read.parquet(f"{out}/positions").collect()))
    source.where("offset % 2 = 1").write.mode("append").parquet(f"{out}/in/change_records.parquet")
    changes.run_index_changes(spark, f"{out}/in", f"{out}/store", out, joined=joined)
    assert sorted(map(tuple, spark.read.parquet(f"{out}/positions").collect())) == before
    stored = {r.id for r in changes.read_store(spark, f"{out}/store").collect()}
    starts = {partition: start for _, partition, start in before}  # a partition that came later is read whole
    assert stored == {i for i in every if int(i.split("_")[-1]) >= starts.get(int(i.split("_")[-2]), 0)}
